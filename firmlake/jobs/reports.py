"""Export the data for the capital charts and the executive report as CSV files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import MissingInputError
from firmlake.jobs.ingest import ingest_companies, load_natures
from firmlake.operators import capital
from firmlake.sources.csv import export_results, read_export
from firmlake.sources.downloads import DownloadFolder
from firmlake.workspace import run_concurrently


def write_capital_profile(
    companies: DataFrame, natures: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Export `top_natures` and `capital_bands` to `folder`, then read back and return both."""
    return _export(_build_chart_data(companies, natures), folder)


def write_executive_report(
    companies: DataFrame, natures: DataFrame, generated_at: datetime, folder: str
) -> dict[str, DataFrame]:
    """Export the `summary` and both chart datasets, then read back and return all three."""
    summary = capital.with_formatted_summary(
        capital.capital_summary(companies), generated_at
    )
    return _export(
        {"summary": summary, **_build_chart_data(companies, natures)}, folder
    )


def report_from_download(
    spark: SparkSession,
    download: str | DownloadFolder,
    month: str,
    root: str,
    generated_at: datetime | None = None,
) -> DataFrame:
    """Load a month's `companies` and `natures` under `root`, then write its `report` there.

    Returns all legal natures ranked by mean capital. If a load fails, no report is written.
    """
    download = DownloadFolder.at(spark, download)
    bundle = download.file(f"{month}.zip")
    companies, natures = run_concurrently(
        spark,
        lambda: ingest_companies(spark, download.subfolder(month), f"{root}/companies"),
        lambda: load_natures(
            spark, bundle, f"{month}/Naturezas.zip", f"{root}/natures"
        ),
    )
    if not companies.rows:
        raise MissingInputError("no company archive gave any records")
    generated_at = generated_at or datetime.now()
    write_executive_report(
        companies.frame, natures.frame, generated_at, f"{root}/report"
    )
    return capital.rank_natures(capital.nature_pairs(companies.frame, natures.frame))


def _build_chart_data(companies: DataFrame, natures: DataFrame) -> dict[str, DataFrame]:
    pairs = capital.nature_pairs(companies, natures)
    return {
        "top_natures": capital.top_natures(pairs),
        "capital_bands": capital.count_by_band(pairs),
    }


def _export(results: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    export_results(results, folder)
    return {
        name: read_export(df.sparkSession, f"{folder}/{name}", df.schema)
        for name, df in results.items()
    }
