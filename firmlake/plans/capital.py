"""Queries for share capital by legal nature: the report, chart data and distribution statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import reports
from firmlake.operators import capital, distribution
from firmlake.plans.inputs import LandedTables
from firmlake.workspace import new_staging_path

REPORT_TIME = datetime(2026, 3, 1, 9, 5)
NATURE_AND_CAPITAL = ("natureza_juridica", "capital_social")


def capital_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum, maximum and mean of positive share capital values."""
    return capital.capital_summary(LandedTables(spark, data_dir).companies())


def mean_capital_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count, total capital and mean capital per legal nature."""
    return capital.mean_capital_by_nature(LandedTables(spark, data_dir).nature_pairs())


def count_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies per capital band, excluding legal natures missing from the lookup table."""
    return capital.count_by_band(LandedTables(spark, data_dir).nature_pairs())


def top_natures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten legal natures by mean share capital."""
    return capital.top_natures(LandedTables(spark, data_dir).nature_pairs())


def capital_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the datasets for the two capital charts and return their union."""
    landed = LandedTables(spark, data_dir)
    charts = reports.write_capital_profile(
        landed.companies(),
        landed.codes("natures"),
        output or new_staging_path(spark, "charts"),
    )
    natures = charts["top_natures"].selectExpr(
        "'natures' AS painel", "posicao", "natureza AS rotulo", "qtd", "media"
    )
    bands = charts["capital_bands"].selectExpr(
        "'bands'", "ordem", "faixa_capital", "qtd", "NULL"
    )
    return natures.union(bands)


def executive_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    generated_at: datetime = REPORT_TIME,
) -> DataFrame:
    """Export the executive report files and return the report summary."""
    landed = LandedTables(spark, data_dir)
    report_dir = output or new_staging_path(spark, "report")
    return reports.write_executive_report(
        landed.companies(), landed.codes("natures"), generated_at, report_dir
    )["summary"]


def nature_band_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count companies by legal nature and capital band."""
    return capital.band_matrix(LandedTables(spark, data_dir).nature_pairs())


def nature_sector_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companies and capital by legal nature and sector, counting each once per group."""
    landed = LandedTables(spark, data_dir)
    return capital.nature_sector_capital(
        landed.unique_companies(NATURE_AND_CAPITAL),
        landed.establishments(),
        landed.codes("natures"),
        landed.codes("sectors"),
    )


def capital_quantiles_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact capital quantiles per legal nature, since large outliers skew the means."""
    return distribution.quantiles_by_nature(
        LandedTables(spark, data_dir).nature_pairs()
    )


def capital_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure capital concentration across and within legal natures."""
    return distribution.concentration_by_nature(
        LandedTables(spark, data_dir).nature_pairs()
    )


def company_capital_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by capital, overall and within each legal nature."""
    return distribution.rank_companies(
        LandedTables(spark, data_dir).unique_companies(NATURE_AND_CAPITAL)
    )


def clipped_mean_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean capital per legal nature, excluding outliers in the declared amounts."""
    return distribution.clipped_mean_by_nature(
        LandedTables(spark, data_dir).nature_pairs()
    )
