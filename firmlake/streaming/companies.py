"""Streaming ingestion of companies from whole archives or individual records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from firmlake import schemas
from firmlake.operators.cleaning import clean_companies
from firmlake.operators.companies import (
    RECORD_ORDER,
    keep_last_per_key,
    get_latest_companies,
)
from firmlake.operators.gold import KEY
from firmlake.sources import changes, filesystem
from firmlake.sources.archives import validate_archives, get_failures_path
from firmlake.sources.downloads import DownloadFolder, list_scanned_files
from firmlake.sources.landed import file_stream_options
from firmlake.sources.tables import table_exists, write_partition, write_replace
from firmlake.streaming.batches import BATCH, start
from firmlake.workspace import measured

ARRIVED_COMPANIES = f"file_path STRING, record_no BIGINT, {schemas.COMPANIES_SCHEMA}"
UPSERTED_COMPANIES = (
    f"{schemas.COMPANIES_SCHEMA}, shard INT, record_no BIGINT, origem STRING"
)


def watch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a download directory as a file stream. Move files in only once fully written."""
    root = filesystem.qualify_path(spark, path)
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
        )
        .options(recursiveFileLookup=True, **file_stream_options(spark))
        .load(root)
    )
    return list_scanned_files(files_df, root)


def load_arriving_archives(
    files: DataFrame, month: str, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append cleaned records from each company archive in the `month` subdirectory, exactly once.

    `files` is the output of `watch_folder`, or a stream with `file_path` and `content` columns.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archives = validate_archives(
            DownloadFolder.from_table(batch_df).subfolder(month).archives("companies")
        )
        records = archives.records(schemas.COMPANY_FIELDS_IN_USE)
        companies = clean_companies(records, "file_path", "record_no")
        write_partition(companies, target, BATCH, batch_id, keep_if_empty=True)
        if archives.failed:
            write_partition(
                archives.failures(), get_failures_path(target), BATCH, batch_id
            )
            archives.log_failures()
        archives.manifest.discard()

    return start(files, process_batch, checkpoint, every)


def upsert_companies(
    raw_stream: DataFrame,
    month: str,
    raw_prior: DataFrame,
    prior_month: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest record for each key into `target`, initialized from the prior month.

    Records are ranked by month and source position rather than arrival time, so duplicate and
    out-of-order delivery do not affect the result.
    """
    value_cols = (*schemas.COMPANY_VALUES, *RECORD_ORDER)
    if not table_exists(raw_prior.sparkSession, target):
        prior_df = get_latest_companies(raw_prior, value_cols).withColumn(
            "origem", lit(prior_month)
        )
        write_replace(prior_df, target)

    def get_latest_records(df: DataFrame) -> DataFrame:
        return keep_last_per_key(df, ("origem", *RECORD_ORDER), (*value_cols, "origem"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with measured(batch_df.select(KEY).dropna().distinct()) as keys:
            changes.merge(batch_df, keys, target, get_latest_records)

    updates_df = clean_companies(raw_stream, *RECORD_ORDER).withColumn(
        "origem", lit(month)
    )
    return start(updates_df, process_batch, checkpoint, every)
