"""Cluster cities by economic profile using k-means on their activity division shares."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from firmlake.errors import ConvergenceError
from firmlake.sources.tables import create_empty_df
from firmlake.workspace import stage

NUM_CLUSTERS = 6
DIVISION_WIDTH = 100_000
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CityClusters:
    """Cluster assignments (`cities`, with `grupo` and `distancia`) and centroids (`profiles`)."""

    cities: DataFrame
    profiles: DataFrame


def cluster_cities(
    establishments: DataFrame, k: int = NUM_CLUSTERS, seed: int = 0
) -> CityClusters:
    """Group cities into `k` clusters, or fewer if there are not enough distinct profiles."""
    spark = establishments.sparkSession
    division = expr(f"int(cnae_fiscal DIV {DIVISION_WIDTH}) AS divisao")
    valid_df = establishments.filter("cod_municipio > 0 AND cnae_fiscal > 0")
    # Safe to collect: a 32-bit code allows about 20,000 divisions, and the real list has under 100.
    counts = stage(
        valid_df.groupBy("cod_municipio", division).count(), seen=collect_set("divisao")
    )
    if not counts.rows:
        return CityClusters(
            create_empty_df(
                spark, "cod_municipio INT, qtd BIGINT, grupo INT, distancia DOUBLE"
            ),
            create_empty_df(spark, "grupo INT, divisao INT, fatia DOUBLE"),
        )
    divisions_sql = f"array({', '.join(map(str, sorted(counts.metrics['seen'])))})"
    city_profiles = _build_city_profiles(counts.frame, divisions_sql)

    model = KMeans(k=k, seed=seed, tol=0, maxIter=MAX_ITERATIONS).fit(city_profiles)
    assignments, centroids = _refine_clusters(
        city_profiles, np.array(model.clusterCenters()), k
    )
    distance_sql = _squared_distance_sql(f"{_vectors_to_sql(centroids)}[grupo]")
    shares_sql = f"explode(map_from_arrays({divisions_sql}, mean)) AS (divisao, fatia)"
    centroids_df = spark.sql(
        f"SELECT posexplode({_vectors_to_sql(centroids)}) AS (grupo, mean)"
    )
    return CityClusters(
        assignments.selectExpr(
            "cod_municipio", "qtd", "grupo", f"{distance_sql} AS distancia"
        ),
        centroids_df.selectExpr("grupo", shares_sql),
    )


def _build_city_profiles(counts: DataFrame, divisions_sql: str) -> DataFrame:
    """Compute each city's row share per division as a `profile` array and a `features` vector."""
    counts_by_city = counts.groupBy("cod_municipio").agg(
        expr("sum(count) AS qtd"),
        expr("map_from_entries(collect_list(struct(divisao, count))) AS mix"),
    )
    shares_sql = (
        f"transform({divisions_sql}, d -> coalesce(mix[d], 0) / qtd) AS profile"
    )
    profiles = stage(
        counts_by_city.selectExpr("cod_municipio", "qtd", shares_sql)
    ).frame
    return profiles.withColumn("features", array_to_vector(col("profile")))


def _refine_clusters(
    cities: DataFrame, centroids: np.ndarray, k: int
) -> tuple[DataFrame, np.ndarray]:
    """Iterate to convergence and return the cities with their `grupo` and the exact centroids.

    K-means can leave a cluster empty. The city farthest from its centroid then seeds a new one.
    """
    for _ in range(MAX_ITERATIONS):
        assignments = _assign_nearest_cluster(cities, centroids)
        clusters = (
            assignments.groupBy("grupo")
            .agg(
                Summarizer.mean(col("features")).alias("mean"),
                expr("max(struct(distances[grupo] AS distance, profile)) AS farthest"),
            )
            .take(k)
        )
        new_centroids = centroids.copy()
        for cluster in clusters:
            new_centroids[cluster.grupo] = cluster.mean.toArray()
        farthest = max(cluster.farthest for cluster in clusters)
        if not np.allclose(
            new_centroids, centroids, rtol=0, atol=CONVERGENCE_TOLERANCE
        ):
            centroids = new_centroids
        elif len(clusters) < k and farthest.distance > CONVERGENCE_TOLERANCE**2:
            centroids = np.array(
                [*(cluster.mean.toArray() for cluster in clusters), farthest.profile]
            )
        else:
            return assignments, new_centroids
    raise ConvergenceError(
        f"the groups of cities still moved after {MAX_ITERATIONS} further steps"
    )


def _assign_nearest_cluster(cities: DataFrame, centroids: np.ndarray) -> DataFrame:
    distances_sql = f"transform({_vectors_to_sql(centroids)}, centre -> {_squared_distance_sql('centre')})"
    nearest_sql = "int(array_position(distances, array_min(distances)) - 1)"
    return cities.withColumn("distances", expr(distances_sql)).withColumn(
        "grupo", expr(nearest_sql)
    )


def _squared_distance_sql(centroid_sql: str) -> str:
    squared_diffs_sql = (
        f"zip_with(profile, {centroid_sql}, (a, b) -> (a - b) * (a - b))"
    )
    return f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)"


def _vectors_to_sql(vectors: np.ndarray) -> str:
    return f"from_json('{vectors.tolist()}', 'ARRAY<ARRAY<DOUBLE>>')"
