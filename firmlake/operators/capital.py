"""Share capital of companies: totals, bands and means by legal nature.

`company_natures` has one row per company with positive capital and matching legal nature entry.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, lit, map_from_arrays, posexplode

from firmlake import functions as fn
from firmlake.functions.amounts import BAND_LABELS
from firmlake.operators.board import with_mean_capital
from firmlake.operators.cleaning import filter_positive_capital
from firmlake.operators.codes import join_code_list, join_nature, get_valid_labels
from firmlake.operators.gold import KEY
from firmlake.operators.ordering import top_k

TOP_NATURES = 10
BAND_COLUMNS = ("ate_10k", "de_10k_a_100k", "de_100k_a_1m", "acima_1m")


def nature_pairs(companies: DataFrame, natures: DataFrame) -> DataFrame:
    """Join companies with positive capital to `natures`; return `natureza` and `capital_social`."""
    return join_nature(filter_positive_capital(companies), natures).select(
        "natureza", "capital_social"
    )


def capital_summary(companies: DataFrame) -> DataFrame:
    """Return one row with the count, sum, max and mean of positive capital, for any nature."""
    return (
        filter_positive_capital(companies)
        .agg(
            expr("count(*) AS total"),
            fn.total_amount("capital_social").alias("soma"),
            expr("max(capital_social) AS maximo"),
        )
        .withColumn("media", fn.mean_amount("soma", "total"))
    )


def with_formatted_summary(summary: DataFrame, generated_at: datetime) -> DataFrame:
    """Add the sum, mean and wall-clock generation time, formatted for the report."""
    timestamp_sql = f"TIMESTAMP_NTZ '{generated_at:%Y-%m-%d %H:%M:%S}'"
    return summary.withColumn("mean", fn.rounded_mean("soma", "total")).select(
        *summary.columns,
        fn.format_brl("soma").alias("soma_texto"),
        fn.format_brl("mean").alias("media_texto"),
        fn.format_report_time(timestamp_sql).alias("gerado_em"),
    )


def mean_capital_by_nature(company_natures: DataFrame) -> DataFrame:
    """Compute `qtd`, `capital_total` and `media` per non-null label, across codes that share it."""
    return (
        company_natures.filter("natureza IS NOT NULL")
        .groupBy("natureza")
        .agg(
            expr("count(*) AS qtd"),
            fn.total_amount("capital_social").alias("capital_total"),
        )
        .withColumn("media", fn.mean_amount("capital_total", "qtd"))
    )


def rank_natures(company_natures: DataFrame) -> DataFrame:
    """Rank legal natures by mean capital. The unpartitioned window has only one row per label."""
    return mean_capital_by_nature(company_natures).selectExpr(
        "natureza",
        "row_number() OVER (ORDER BY media DESC, natureza) AS posicao",
        "qtd",
        "capital_total",
        "media",
    )


def top_natures(company_natures: DataFrame, k: int = TOP_NATURES) -> DataFrame:
    """Return the top `k` legal nature labels by mean capital."""
    top_df = top_k(
        mean_capital_by_nature(company_natures), k, [desc("media"), "natureza"]
    )
    return top_df.select("posicao", "natureza", "qtd", "media")


def count_by_band(company_natures: DataFrame) -> DataFrame:
    """Return `ordem`, `faixa_capital` and `qtd` for all four bands, including empty ones."""
    counts_by_label = map_from_arrays(lit(list(BAND_LABELS)), array(*BAND_COLUMNS))
    exploded_df = _band_counts(company_natures).select(posexplode(counts_by_label))
    return exploded_df.selectExpr(
        "pos + 1 AS ordem", "key AS faixa_capital", "value AS qtd"
    )


def band_matrix(company_natures: DataFrame) -> DataFrame:
    """Return one row per legal nature label with a count per capital band and the total `qtd`."""
    counts = _band_counts(company_natures.filter("natureza IS NOT NULL"), "natureza")
    return counts.selectExpr("*", f"{' + '.join(BAND_COLUMNS)} AS qtd")


def nature_sector_capital(
    companies: DataFrame,
    establishments: DataFrame,
    natures: DataFrame,
    sectors: DataFrame,
) -> DataFrame:
    """Aggregate companies and capital by nature and sector. `companies` must be unique by key."""
    sector_labels = get_valid_labels(sectors, "cnae_fiscal", "setor")
    company_sectors = join_code_list(
        establishments, sector_labels, "cnae_fiscal"
    ).select(KEY, "setor")
    totals_by_code = (
        company_sectors.distinct()
        .join(filter_positive_capital(companies), KEY)
        .groupBy("natureza_juridica", "setor")
        .agg(
            expr("count(*) AS qtd"),
            fn.total_amount("capital_social").alias("capital_total"),
        )
    )
    nature_labels = get_valid_labels(natures, "natureza_juridica", "natureza")
    totals_by_label = (
        join_code_list(totals_by_code, nature_labels, "natureza_juridica")
        .groupBy("natureza", "setor")
        .agg(expr("sum(qtd) AS qtd"), expr("sum(capital_total) AS capital_total"))
    )
    return with_mean_capital(totals_by_label).withColumnRenamed("qtd", "empresas")


def _band_counts(company_natures: DataFrame, *by: str) -> DataFrame:
    banded_df = company_natures.withColumn(
        "band", fn.capital_band("capital_social", labels=BAND_COLUMNS)
    )
    count_exprs = [
        expr(f"count_if(band = '{name}') AS {name}") for name in BAND_COLUMNS
    ]
    return banded_df.groupBy(*by).agg(*count_exprs)
