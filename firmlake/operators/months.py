"""Change detection between monthly snapshots: establishments, city totals, gold rows and fields.

Snapshots are unioned and compared in one aggregation, so duplicates are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
)

from firmlake import functions as fn
from firmlake.operators.cleaning import clean_companies
from firmlake.operators.companies import RECORD_ORDER
from firmlake.operators.gold import KEY
from firmlake.operators.joins import skew_join
from firmlake.operators.segments import ACTIVE_STATUS

BRANCH_KEY = (KEY, "cnpj_ordem")
ADDRESS_COLUMNS = ("logradouro", "numero", "cep")
COPIES_PER_RUN = 100_000


def detect_establishment_changes(
    raw_prior: DataFrame, raw_current: DataFrame
) -> DataFrame:
    """Return opened, removed, closed, reopened or moved establishments, in that precedence."""
    was_active, is_active = (
        f"{side}.situacao = {ACTIVE_STATUS}" for side in ("before", "after")
    )
    has_moved = "before.city != after.city OR before.address != after.address"
    return (
        _pair_branch_snapshots(raw_prior, raw_current, "situacao", "city", "address")
        .withColumn("moved", expr(f"coalesce({has_moved}, false)"))
        .selectExpr(
            *BRANCH_KEY,
            f"""CASE WHEN before IS NULL THEN 'opened' WHEN after IS NULL THEN 'removed'
                     WHEN {was_active} AND NOT {is_active} THEN 'closed'
                     WHEN {is_active} AND NOT {was_active} THEN 'reopened'
                     WHEN moved THEN 'moved' END AS mudanca""",
            "moved AS mudou_local",
            "before.situacao AS situacao_antes",
            "after.situacao AS situacao_depois",
            "before.city AS municipio_antes",
            "after.city AS municipio_depois",
        )
        .filter("mudanca IS NOT NULL")
    )


def compute_capital_bridge(
    raw_companies: Sequence[DataFrame], raw_establishments: Sequence[DataFrame]
) -> DataFrame:
    """Break down each city's month-over-month capital change by cause.

    Each argument is a (prior, current) pair. An establishment contributes its company's full
    capital in months where that capital is positive. Relocations are valued at the prior capital,
    and capital changes are attributed to the current city.
    """
    cleaned = [clean_companies(raw, *RECORD_ORDER) for raw in raw_companies]
    prior_capital, current_capital = (
        f"greatest({side}.capital_social, 0)" for side in ("before", "after")
    )
    # Reduce the join input: keep only companies with capital, and store current capital as a delta.
    capital = (
        _get_latest_per_snapshot(*cleaned, [KEY], ["capital_social"])
        .filter(f"{prior_capital} > 0 OR {current_capital} > 0")
        .selectExpr(
            KEY,
            f"{prior_capital} AS held",
            f"CAST({current_capital} - {prior_capital} AS DECIMAL(18,2)) AS change",
        )
    )
    cities = _pair_branch_snapshots(*raw_establishments, "city").selectExpr(
        KEY,
        "before.city AS old_city",
        "nullif(after.city, before.city) AS new_city",
        "before.city <=> after.city AS stayed",
    )
    branches = skew_join(cities, capital, KEY).selectExpr(
        "held",
        "held + change AS holds",
        "if(held > 0, old_city, NULL) AS origin",
        "if(held + change > 0, if(stayed, old_city, new_city), NULL) AS destination",
    )
    # Metric name -> (city it is attributed to, establishment filter, amount to sum).
    metrics = {
        "capital_antes": ("origin", "true", "held"),
        "entradas": ("destination", "origin IS NULL", "holds"),
        "saidas": ("origin", "destination IS NULL", "held"),
        "chegadas": ("destination", "origin != destination", "held"),
        "partidas": ("origin", "origin != destination", "held"),
        "ajustes": ("destination", "origin IS NOT NULL", "holds - held"),
        "capital_depois": ("destination", "true", "holds"),
    }
    agg_exprs = [
        fn.total_amount(
            f"if(cod_municipio = {city} AND {condition}, {amount}, 0)"
        ).alias(name)
        for name, (city, condition, amount) in metrics.items()
    ]
    affected_city = explode(array_distinct(array("origin", "destination")))
    branch_cities = branches.withColumn("cod_municipio", affected_city).filter(
        "cod_municipio IS NOT NULL"
    )
    return branch_cities.groupBy("cod_municipio").agg(*agg_exprs)


def compare_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in `before` (`qtd_antes`) and `after` (`qtd_depois`)."""
    counts = "count_if(NOT _current) AS qtd_antes", "count_if(_current) AS qtd_depois"
    return (
        _union_snapshots(before, after).groupBy(*before.columns).agg(*map(expr, counts))
    )


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in `count_col`, exploding in batches to limit array size."""
    return (
        df.filter(f"{count_col} > 0")
        .withColumn(
            "_left", expr(f"explode(sequence({count_col}, 1, -{COPIES_PER_RUN}))")
        )
        .withColumn(
            "_copy", expr(f"explode(sequence(1, least(_left, {COPIES_PER_RUN})))")
        )
        .drop("_left", "_copy", count_col)
    )


def compute_field_drift(
    prior: DataFrame, current: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute both months' row, null and distinct counts, and their drift, per field (`campo`).

    `novos` counts values found only in the current month. `distancia` is the total variation
    distance between the two value distributions, or null if either month is empty.
    """
    prior_count = prior.count()
    current_count = current.count()
    unpivot = f"posexplode(array({', '.join(fields)})) AS (field, value)"
    value_counts = compare_row_counts(
        prior.selectExpr(unpivot), current.selectExpr(unpivot)
    )
    # A zero-count placeholder row keeps each field in the result when both months are empty.
    placeholders = prior.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "id", "NULL", "0", "0"
    )
    share_diff = f"try_divide(qtd_antes, {prior_count}D) - try_divide(qtd_depois, {current_count}D)"
    metrics = [
        "sum(qtd_antes) AS qtd_antes",
        "sum(qtd_depois) AS qtd_depois",
        "sum(if(value IS NULL, qtd_antes, 0)) AS nulos_antes",
        "sum(if(value IS NULL, qtd_depois, 0)) AS nulos_depois",
        "count_if(value IS NOT NULL AND qtd_antes > 0) AS distintos_antes",
        "count_if(value IS NOT NULL AND qtd_depois > 0) AS distintos_depois",
        "count_if(value IS NOT NULL AND qtd_antes = 0) AS novos",
        f"sum(abs({share_diff})) / 2 AS distancia",
    ]
    field_name = lit(list(fields))[col("field").cast("int")].alias("campo")
    return value_counts.union(placeholders).groupBy(field_name).agg(*map(expr, metrics))


def _union_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    return prior.selectExpr("*", "false AS _current").unionByName(
        current.selectExpr("*", "true AS _current")
    )


def _get_latest_per_snapshot(
    prior: DataFrame, current: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's latest record per snapshot as `before` and `after`, null where missing.

    Rows with a null in any key column are dropped. Each record is a struct of its position
    followed by `value_cols`, so the maximum is the latest record.
    """
    latest_record = f"max(struct({', '.join([*RECORD_ORDER, *value_cols])}))"
    agg_exprs = [
        f"{latest_record} FILTER (WHERE NOT _current) AS before",
        f"{latest_record} FILTER (WHERE _current) AS after",
    ]
    return (
        _union_snapshots(prior, current)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*map(expr, agg_exprs))
    )


def _pair_branch_snapshots(
    raw_prior: DataFrame, raw_current: DataFrame, *value_cols: str
) -> DataFrame:
    city = fn.parse_code("cod_municipio").alias("city")
    # The address is only compared, so concatenate its three parts to reduce shuffle size. They are
    # uppercased, so they cannot collide with the lowercase separator or null marker.
    address_parts = [
        coalesce(fn.normalize_name(name), lit("null")) for name in ADDRESS_COLUMNS
    ]
    columns = [
        *(fn.normalize_key(name).alias(name) for name in BRANCH_KEY),
        *RECORD_ORDER,
        city,
        fn.parse_code("situacao_cadastral").alias("situacao"),
        concat_ws("x", *address_parts).alias("address"),
    ]
    snapshots = raw_prior.select(*columns), raw_current.select(*columns)
    return _get_latest_per_snapshot(*snapshots, BRANCH_KEY, value_cols)
