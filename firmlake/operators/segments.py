"""Market analyses across all sectors and cities.

Rows are aggregated by label first. Window functions then run over labels or years rather than
establishments, so their input size is bounded by the lookup tables and the date range.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, least, lit, when, xxhash64

from firmlake import functions as fn
from firmlake.operators import board
from firmlake.operators.board import ALL_CITIES, ALL_SECTORS, MarketTables
from firmlake.operators.codes import distinct_labels, join_code_list, get_valid_labels
from firmlake.operators.gold import KEY, compute_company_weights
from firmlake.operators.ordering import top_k
from firmlake.workspace import stage

# Registry status code for an active establishment.
ACTIVE_STATUS = 2


def kpi_cube(market: MarketTables) -> DataFrame:
    """Compute KPIs and distinct company counts for every non-empty segment.

    Labels are shuffled as 64-bit hashes, and branches are aggregated by company before the cube.
    """
    label_hash = when(col("descricao").isNotNull(), xxhash64("descricao"))
    lookups = {"setor": market.sectors, "cidade": market.cities}
    sectors, cities = (
        codes.withColumn("descricao", label_hash) for codes in lookups.values()
    )
    weighted = replace(market, sectors=sectors, cities=cities).weighted()
    company_totals = weighted.groupBy(KEY, *lookups).agg(*board.weighted_aggregates())
    cube = company_totals.cube(*lookups).agg(
        expr("grouping(setor) = 1 AS any_sector"),
        expr("grouping(cidade) = 1 AS any_city"),
        expr(f"count(DISTINCT {KEY}) AS empresas"),
        *board.weighted_aggregates(),
    )
    segments = cube.filter(
        "(any_sector OR setor IS NOT NULL) AND (any_city OR cidade IS NOT NULL)"
    )
    for dimension, codes in lookups.items():
        label_lookup = distinct_labels(codes).withColumn(dimension, label_hash)
        labelled = join_code_list(segments, label_lookup, dimension, "left")
        segments = labelled.drop(dimension).withColumnRenamed("descricao", dimension)
    return board.with_mean_capital(
        segments.selectExpr(
            """CASE WHEN any_sector AND any_city THEN 'all' WHEN any_city THEN 'sector'
                    WHEN any_sector THEN 'city' ELSE 'both' END AS nivel""",
            f"coalesce(setor, '{ALL_SECTORS}') AS setor",
            f"coalesce(cidade, '{ALL_CITIES}') AS cidade",
            "qtd",
            "empresas",
            "capital_total",
        )
    )


def compute_opening_trend(weighted: DataFrame) -> DataFrame:
    """Compute yearly openings per sector, with a running total and year-over-year growth."""
    yearly = board.openings_by_year(weighted.filter("setor IS NOT NULL"), ["setor"])
    window = Window.partitionBy("setor").orderBy("ano")
    return yearly.withColumns(
        {
            "acumulado": F.sum("qtd").over(window),
            "qtd_anterior": coalesce(
                F.sum("qtd").over(window.rangeBetween(-1, -1)), lit(0)
            ),
        }
    ).selectExpr("*", "try_divide(qtd - qtd_anterior, qtd_anterior) AS variacao")


def forecast_openings(
    weighted: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Fit a least-squares trend per sector over the given years and forecast the next year.

    Years without openings count as 0. They do not affect the sums, so no gap filling is needed.
    """
    n_years = last_year - first_year + 1
    if n_years < 2:
        raise ValueError("a trend needs at least two years")
    # Doubling the offset from the midpoint year makes it an integer, which keeps the sums exact.
    offset = f"(2 * year(data_abertura) - {first_year + last_year})"
    slope = f"(6D * moment / {n_years * (n_years**2 - 1)})"
    return (
        weighted.filter(
            f"setor IS NOT NULL AND year(data_abertura) BETWEEN {first_year:d} AND {last_year:d}"
        )
        .groupBy("setor")
        .agg(expr("sum(qtd) AS rows"), expr(f"sum({offset} * qtd) AS moment"))
        .selectExpr(
            "setor",
            "rows AS qtd",
            f"round({slope}, 6) AS tendencia",
            f"round(greatest(rows / {n_years} + {slope} * {n_years + 1} / 2, 0D), 6) AS previsao",
        )
    )


def compute_cohort_survival(weighted: DataFrame) -> DataFrame:
    """Compute total and active counts and the active share (`situacao_cadastral`) by opening year."""
    active = when(
        fn.parse_code("situacao_cadastral") == ACTIVE_STATUS, col("qtd")
    ).otherwise(0)
    return (
        weighted.groupBy(fn.opening_year("data_abertura").alias("ano"))
        .agg(F.sum("qtd").alias("qtd"), F.sum(active).alias("ativos"))
        .filter("ano IS NOT NULL")
        .selectExpr("*", "ativos / qtd AS fatia_ativa")
    )


def compute_location_quotients(weighted: DataFrame) -> DataFrame:
    """Compute each sector's share of each city and its ratio to the sector's market-wide share."""
    labelled = weighted.filter("setor IS NOT NULL AND cidade IS NOT NULL")
    counts = stage(
        labelled.groupBy("cidade", "setor").agg(expr("sum(qtd) AS qtd")),
        total=F.sum("qtd"),
    )
    city_share = col("qtd") / F.sum("qtd").over(Window.partitionBy("cidade"))
    market_share = F.sum("qtd").over(Window.partitionBy("setor")) / (
        counts.metrics["total"] or 1
    )
    return counts.frame.withColumns(
        {"fatia_cidade": city_share, "quociente": city_share / market_share}
    )


def top_companies_per_city(
    market: MarketTables, k: int = board.TOP_COMPANIES
) -> DataFrame:
    """Return each city's top `k` distinct companies by capital, with their row counts there."""
    companies = (
        market.funded_companies()
        .groupBy(KEY)
        .agg(
            expr("count(*) AS records"),
            expr("max(capital_social) AS capital"),
            expr(
                "min_by(razao_social, struct(-capital_social, razao_social IS NULL, razao_social))"
            ).alias("razao_social"),
        )
    )
    candidates = (
        _count_branches_per_city(market)
        .filter("cidade IS NOT NULL")
        .join(companies, KEY)
    )
    return top_k(candidates, k, [desc("capital"), KEY], ["cidade"]).selectExpr(
        "cidade",
        "posicao",
        KEY,
        "razao_social",
        "capital AS capital_social",
        "branches * records AS qtd",
    )


def compute_capital_allocation(market: MarketTables) -> DataFrame:
    """Sum capital by city three ways: once per branch, once per company, and prorated by branch."""
    branch_share = col("branches") / F.sum("branches").over(Window.partitionBy(KEY))
    return (
        _count_branches_per_city(market)
        .withColumn("share", branch_share)
        .join(compute_company_weights(market.funded_companies()), KEY)
        .filter("cidade IS NOT NULL")
        .groupBy("cidade")
        .agg(
            expr("sum(branches * qtd) AS qtd"),
            expr("count(*) AS empresas"),
            expr("sum(branches * capital_total) AS capital_painel"),
            fn.total_amount("capital_maximo").alias("capital_unico"),
            expr("sum(share * capital_maximo) AS capital_rateado"),
        )
        # Cap prorated capital so floating-point error cannot push it above the full amount.
        .withColumn("capital_rateado", least("capital_rateado", "capital_unico"))
    )


def compute_sector_reach(
    raw_establishments: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Count establishments per sector label, split into primary and secondary-only activity."""
    activities = raw_establishments.select(
        fn.parse_code("cnae_fiscal").alias("main"),
        fn.parse_code_list("cnae_secundaria").alias("others"),
    ).selectExpr("main", "array_remove(array_union(array(main), others), 0) AS codes")
    sector_lookup = get_valid_labels(sectors, "code", "setor").selectExpr(
        "*", "count(*) OVER (PARTITION BY setor) > 1 AS shared"
    )
    exploded = activities.selectExpr("*", "explode_outer(codes) AS code")
    # A row can only match a label more than once when several codes share that label. Group by
    # the row's code array only in that case, so the duplicate matches can be divided out.
    return (
        join_code_list(exploded, sector_lookup, "code")
        .groupBy("setor", expr("if(shared, codes, NULL) AS profile"))
        .agg(
            expr("count_if(code = main) AS as_main"),
            expr("count(*) DIV count(DISTINCT code) AS rows"),
        )
        .groupBy("setor")
        .agg(
            expr("sum(as_main) AS principal"), expr("sum(rows - as_main) AS secundaria")
        )
    )


def _count_branches_per_city(market: MarketTables) -> DataFrame:
    """Count labelled establishments by company and city; even the largest company has few groups."""
    labelled = market.labelled(market.establishments.filter(f"{KEY} IS NOT NULL"))
    return labelled.groupBy(KEY, "cidade").agg(expr("count(*) AS branches"))
