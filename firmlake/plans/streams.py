"""Entry points that run the streaming jobs over all currently available data.

Each job processes the files not yet recorded in its checkpoint under `output` and returns the
table it maintains there. Rerunning with the same `output` processes only new files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmlake import schemas
from firmlake.plans.inputs import MONTH, PRIOR_MONTH, LandedTables
from firmlake.sources.landed import stream_landed
from firmlake.sources.tables import read_partitions, read_table
from firmlake.streaming import accounts, companies, establishments
from firmlake.workspace import new_staging_path


def stream_company_archives(
    spark: SparkSession, data_dir: str, output: str | None = None, month: str = MONTH
) -> DataFrame:
    """Ingest each incoming company archive exactly once."""
    file_stream = stream_landed(spark, data_dir, "snapshot_files")
    job = partial(companies.load_arriving_archives, file_stream, month)
    return _catch_up(spark, job, companies.ARRIVED_COMPANIES, output)


def stream_gold_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append to the gold table as establishment records arrive."""
    establishment_stream = stream_landed(spark, data_dir, "raw_establishments")
    job = partial(
        establishments.append_to_gold,
        establishment_stream,
        LandedTables(spark, data_dir).companies(),
    )
    return _catch_up(spark, job, schemas.GOLD_SCHEMA, output)


def stream_city_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each city's dashboard KPIs as establishment records arrive."""
    landed = LandedTables(spark, data_dir)
    establishment_stream = stream_landed(spark, data_dir, "raw_establishments")
    job = partial(
        establishments.keep_city_figures,
        establishment_stream,
        landed.companies(),
        landed.codes("cities"),
    )
    return _catch_up(spark, job, establishments.CITY_FIGURES, output)


def stream_monthly_openings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count openings per month, handling out-of-order and duplicate records."""
    establishment_stream = stream_landed(spark, data_dir, "raw_establishments")
    job = partial(establishments.keep_monthly_openings, establishment_stream)
    return _catch_up(spark, job, establishments.MONTHLY_OPENINGS, output)


def stream_company_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str = MONTH,
    prior_month: str = PRIOR_MONTH,
) -> DataFrame:
    """Upsert incoming company records into the prior month's table."""
    company_stream = stream_landed(spark, data_dir, "raw_companies")
    prior_df = LandedTables(spark, data_dir).raw("raw_companies_prior")
    job = partial(
        companies.upsert_companies, company_stream, month, prior_df, prior_month
    )
    return _catch_up(spark, job, companies.UPSERTED_COMPANIES, output)


def stream_account_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain account state, handling late, duplicate and out-of-order sign-ups and erasures."""
    request_stream = stream_landed(spark, data_dir, "account_requests")
    job = partial(
        accounts.keep_accounts,
        request_stream,
        LandedTables(spark, data_dir).raw("accounts"),
    )
    output_dir = output or new_staging_path(spark, "stream")
    _catch_up(spark, job, accounts.STREAMED_ACCOUNTS, output_dir)
    accounts.purge_erased(spark, f"{output_dir}/table")
    return read_table(spark, f"{output_dir}/table", accounts.STREAMED_ACCOUNTS).drop(
        "digest"
    )


def stream_request_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total requests and those whose email matches no account, per hour and request type."""
    request_stream = stream_landed(spark, data_dir, "account_requests")
    job = partial(
        accounts.keep_hourly_requests,
        request_stream,
        LandedTables(spark, data_dir).raw("accounts"),
    )
    return _catch_up(spark, job, accounts.HOURLY_REQUESTS, output)


def _catch_up(
    spark: SparkSession,
    job: Callable[[str, str], StreamingQuery],
    schema: str,
    output: str | None,
) -> DataFrame:
    output_dir = output or new_staging_path(spark, "stream")
    job(f"{output_dir}/table", f"{output_dir}/checkpoint").awaitTermination()
    return read_partitions(spark, f"{output_dir}/table", schema)
