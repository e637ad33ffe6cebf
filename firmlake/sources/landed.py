"""Read landing zone tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.sources import filesystem
from firmlake.sources.tables import EDITION

LANDED_SCHEMAS = {
    "raw_companies": schemas.RAW_COMPANIES_SCHEMA,
    "raw_companies_prior": schemas.RAW_COMPANIES_SCHEMA,
    "raw_establishments": schemas.RAW_ESTABLISHMENTS_SCHEMA,
    "raw_establishments_prior": schemas.RAW_ESTABLISHMENTS_SCHEMA,
    "raw_sectors": schemas.RAW_CODES_SCHEMA,
    "raw_cities": schemas.RAW_CODES_SCHEMA,
    "raw_natures": schemas.RAW_CODES_SCHEMA,
    "snapshot_files": schemas.SNAPSHOT_FILES_SCHEMA,
    "accounts": schemas.ACCOUNTS_SCHEMA,
    "account_requests": schemas.ACCOUNT_REQUESTS_SCHEMA,
}

# Limit input per core in each micro-batch, so a backlog is processed in restartable increments.
BATCH_BYTES_PER_CORE = 512 << 20


def landed_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing zone table with its declared schema."""
    reader = spark.read.schema(LANDED_SCHEMAS[table])
    return reader.parquet(landed_path(data_dir, table)).drop(EDITION)


def stream_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing zone table as a file stream with its declared schema."""
    path = landed_path(data_dir, table)
    if filesystem.is_file(spark, path):
        # The file stream source treats a plain path as a directory, but a glob can match one file.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(LANDED_SCHEMAS[table])
    return reader.options(**file_stream_options(spark)).parquet(path).drop(EDITION)


def file_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return options that size micro-batches to the cluster and accept late-arriving files."""
    return {
        "maxBytesPerTrigger": str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        # By default, Spark ignores files more than a week older than the latest file.
        "maxFileAge": "36500d",
    }
