"""Queries that ingest the downloaded files in `snapshot_files` into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from firmlake import functions as fn
from firmlake import schemas
from firmlake.jobs import gold, ingest, medallion, reports
from firmlake.jobs.resumable import ResumableLoad
from firmlake.operators.audits import infer_field_types
from firmlake.operators.cleaning import union_shards
from firmlake.plans.inputs import MONTH, LandedTables, empty_if_missing
from firmlake.sources import downloads
from firmlake.sources.archives import read_archives_tolerant
from firmlake.sources.tables import load_counts, create_empty_df
from firmlake.workspace import new_staging_path

UNPACKED = "unpacked"
RANKING = "natureza STRING, posicao INT, qtd BIGINT, capital_total DECIMAL(38,2), media DOUBLE"


def discover_archives(
    spark: SparkSession, data_dir: str, month: str = MONTH
) -> DataFrame:
    """List a month's company archives and their sizes without opening them."""
    return downloads.discover_archives(
        spark, LandedTables(spark, data_dir).snapshot(month)
    )


def head_sample(
    spark: SparkSession,
    data_dir: str,
    month: str = MONTH,
    records: int = ingest.SAMPLE_RECORDS,
) -> DataFrame:
    """Preview a new snapshot by reading the first records of each valid company archive as text."""
    archives = LandedTables(spark, data_dir).snapshot(month).archives("companies")
    sample, _ = read_archives_tolerant(archives, schemas.COMPANY_FIELDS, records)
    return sample.drop("inner_path")


def land_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Land a month's archives as `raw_` tables in a new directory and return their row counts."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    landed = ingest.land_snapshot(
        spark, snapshot, output or new_staging_path(spark, "landed")
    )
    return load_counts(spark, {name: table.frame for name, table in landed.items()})


def ingest_companies(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Load a month's company archives into one cleaned table, tolerating corrupt archives."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    target = output or new_staging_path(spark, "companies")
    return empty_if_missing(
        spark,
        schemas.COMPANIES_SCHEMA,
        lambda: ingest.ingest_companies(spark, snapshot, target).frame,
    )


def resume_company_load(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Load a month's company archives over several runs and return totals per archive.

    The first run stops after one archive. The load then resumes until a run processes nothing new.
    """
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    loader = ResumableLoad(spark, output or new_staging_path(spark, "companies"))
    processed = loader.run(snapshot, stop_after=1)
    while processed:
        processed = loader.run(snapshot)
    agg_exprs = expr("count(*) AS qtd"), fn.total_amount("capital_social").alias(
        "capital_total"
    )
    return loader.rows().groupBy("file_path").agg(*agg_exprs)


def ingest_company_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Load the first 20,000 records of one shard in the month's bundle into a sample table."""
    bundle = LandedTables(spark, data_dir).download().file(f"{month}.zip")
    target = output or new_staging_path(spark, "company-sample")
    return empty_if_missing(
        spark,
        schemas.COMPANY_SAMPLE_SCHEMA,
        lambda: ingest.ingest_company_sample(
            spark, bundle, f"{month}/Empresas1.zip", target
        ).frame,
    )


def load_code_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Load the sector, city and legal-nature lookup tables and return their union."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    lookups = ingest.load_code_tables(
        spark, snapshot, output or new_staging_path(spark, "codes")
    )
    return union_shards(
        create_empty_df(spark, f"tabela STRING, {schemas.CODES_SCHEMA}"),
        *[
            table.frame.withColumn("tabela", lit(name))
            for name, table in lookups.items()
        ],
    )


def load_natures_from_bundle(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Load the legal-nature lookup table from the month's bundle, trimming its labels."""
    bundle = LandedTables(spark, data_dir).download().file(f"{month}.zip")
    target = output or new_staging_path(spark, "natures")
    return empty_if_missing(
        spark,
        schemas.CODES_SCHEMA,
        lambda: ingest.load_natures(
            spark, bundle, f"{month}/Naturezas.zip", target
        ).frame,
    )


def land_company_records(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Land the company archives as raw text, with each record's source file and position."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    target = output or new_staging_path(spark, "bronze-companies")
    return ingest.land_records(spark, snapshot, "companies", target).frame


def land_establishment_records(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Land the establishment archives as raw text, keeping all 30 fields."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    target = output or new_staging_path(spark, "bronze-establishments")
    return ingest.land_records(spark, snapshot, "establishments", target).frame


def land_bundled_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the company records from every nested ZIP bundle in the download."""
    download = LandedTables(spark, data_dir).download()
    target = output or new_staging_path(spark, "bronze-companies")
    return ingest.land_bundled_companies(spark, download, target).frame


def build_gold(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Build and publish the gold table from a month's company and establishment archives."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    return gold.build_gold(
        spark, snapshot, output or new_staging_path(spark, "gold")
    ).frame


def refresh_medallion(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Refresh the bronze, silver and gold layers for a month and return a summary of each table."""
    snapshot = LandedTables(spark, data_dir).snapshot(month)
    return medallion.refresh_medallion(
        spark, snapshot, output or new_staging_path(spark, "lake")
    )


def report_from_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Export the report from a month's archives and return legal natures ranked by mean capital."""
    download = LandedTables(spark, data_dir).download()
    report_dir = output or new_staging_path(spark, "report")
    return empty_if_missing(
        spark,
        RANKING,
        lambda: reports.report_from_download(spark, download, month, report_dir),
    )


def archive_load_report(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Report which files in the download are loadable, corrupt, ignored or missing."""
    download = LandedTables(spark, data_dir).download()
    return ingest.inspect_download(
        spark, download, month, output or new_staging_path(spark, "failures")
    )


def read_unpacked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted company CSV shards, keeping only the four used fields as strings."""
    folder = LandedTables(spark, data_dir).snapshot(UNPACKED)
    return ingest.read_unpacked_companies(spark, folder, only_used_fields=True).drop(
        "record_no"
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each field in the extracted CSV shards from all of its values."""
    records = ingest.read_unpacked_companies(
        spark, LandedTables(spark, data_dir).snapshot(UNPACKED)
    )
    return infer_field_types(records, schemas.COMPANY_FIELDS)
