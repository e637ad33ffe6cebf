"""Load downloaded archives into tables.

A `snapshot` is one month's folder of archives and a `bundle` is a ZIP of such archives. Either
can be passed as a path, or as a `DownloadFolder` or `FileSelection` backed by a table of
downloaded files.
"""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, lower

from firmlake import schemas
from firmlake.errors import MissingInputError
from firmlake.operators import cleaning
from firmlake.operators.joins import skew_join
from firmlake.operators.ordering import add_row_numbers
from firmlake.sources.archives import (
    validate_archives,
    list_nested_archives,
    read_nested_zip_csv,
    read_registry_csv,
)
from firmlake.sources.downloads import (
    CODE_ARCHIVES,
    CSV_PATTERN,
    SHARD_WORDS,
    FileSelection,
    DownloadFolder,
    archive_pattern,
)
from firmlake.sources.landed import landed_path
from firmlake.sources.tables import WriteResult, write_replace
from firmlake.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

SAMPLE_RECORDS = 20_000


def ingest_companies(
    spark: SparkSession,
    snapshot: str | DownloadFolder,
    target: str,
    backfill: bool = False,
) -> WriteResult:
    """Overwrite `target` with cleaned records from all valid company archives, keeping raw keys.

    With `backfill`, each company also gets a flagged placeholder opening date.
    """
    archives = validate_archives(
        DownloadFolder.at(spark, snapshot).archives("companies")
    )
    if not archives.found:
        raise MissingInputError("the snapshot has no company archive")
    records = archives.records(schemas.COMPANY_FIELDS_IN_USE)
    companies = cleaning.clean_companies(records, strip_key=False)
    if backfill:
        companies = cleaning.with_placeholder_dates(companies)
    return archives.publish(companies, target)


def ingest_company_sample(
    spark: SparkSession,
    bundle: str | FileSelection,
    inner_path: str,
    target: str,
    records: int = SAMPLE_RECORDS,
) -> WriteResult:
    """Overwrite `target` with the first records of one company archive inside a bundle."""
    bundle = FileSelection.at(spark, bundle)
    sample = read_nested_zip_csv(
        bundle, inner_path, schemas.COMPANY_FIELDS_IN_USE, records
    )
    return write_replace(cleaning.cast_company_sample(sample), target)


def load_code_tables(
    spark: SparkSession, snapshot: str | DownloadFolder, root: str
) -> dict[str, WriteResult]:
    """Overwrite `sectors`, `cities` and `natures` under `root` and return the loaded tables.

    A table whose archive is missing or corrupt is left unchanged.
    """
    archives = validate_archives(
        DownloadFolder.at(spark, snapshot).archives(*CODE_ARCHIVES)
    )
    archives.log_failures()
    valid_tables = [table for table in CODE_ARCHIVES if table in archives.sound_roles]
    for table in CODE_ARCHIVES.keys() - valid_tables:
        log.warning(
            "%s is missing or damaged; %s stays as it was", CODE_ARCHIVES[table], table
        )

    def load_table(table: str) -> WriteResult:
        codes = cleaning.clean_codes(archives.records(schemas.CODE_FIELDS, table))
        return write_replace(codes, f"{root}/{table}")

    return dict(
        zip(
            valid_tables,
            run_concurrently(
                spark, *[partial(load_table, table) for table in valid_tables]
            ),
        )
    )


def load_natures(
    spark: SparkSession, bundle: str | FileSelection, inner_path: str, target: str
) -> WriteResult:
    """Overwrite `target` with the legal-nature lookup table from a bundle, trimming its labels."""
    records = read_nested_zip_csv(
        FileSelection.at(spark, bundle), inner_path, schemas.CODE_FIELDS
    )
    return write_replace(cleaning.clean_codes(records, trim_labels=True), target)


def land_records(
    spark: SparkSession, snapshot: str | DownloadFolder, table: str, target: str
) -> WriteResult:
    """Overwrite `target` with raw 'companies' or 'establishments' records and source metadata."""
    archives = validate_archives(DownloadFolder.at(spark, snapshot).archives(table))
    return archives.publish(
        archives.records(schemas.LAYOUTS[table]).drop("inner_path"), target
    )


def land_snapshot(
    spark: SparkSession,
    snapshot: str | DownloadFolder,
    data_dir: str,
    as_prior: bool = False,
) -> dict[str, WriteResult]:
    """Land a month's archives as the `raw_` tables read by the predefined queries.

    With `as_prior`, only companies and establishments are landed, as `_prior` tables. A table
    without a valid archive is left unchanged; results for the others are returned by table name.
    """
    table_names = {role: f"raw_{role}" for role in schemas.LAYOUTS}
    if as_prior:
        table_names = {role: f"raw_{role}_prior" for role in SHARD_WORDS}
    archives = validate_archives(
        DownloadFolder.at(spark, snapshot).archives(*table_names)
    )
    archives.report_failures(f"{data_dir}/{'prior' if as_prior else 'landing'}")
    for role in table_names.keys() - archives.sound_roles:
        log.warning("there is no sound archive for %s", table_names[role])
        del table_names[role]
    shards = _assign_shard_numbers(archives.manifest.frame)

    def land_table(role: str) -> WriteResult:
        fields = schemas.LAYOUTS[role]
        records = archives.records(fields, role)
        if role in SHARD_WORDS:
            records = skew_join(records, shards, "file_path")
            fields = (*fields, "shard", "record_no")
        return write_replace(
            records.select(*fields), landed_path(data_dir, table_names[role])
        )

    return dict(
        zip(
            table_names.values(),
            run_concurrently(
                spark, *[partial(land_table, role) for role in table_names]
            ),
        )
    )


def land_bundled_companies(
    spark: SparkSession, folder: str | DownloadFolder, target: str
) -> WriteResult:
    """Overwrite `target` with the raw company records from every bundle in a folder."""
    bundles = DownloadFolder.at(spark, folder).matching(archive_pattern())
    nested_archives = list_nested_archives(
        bundles, archive_pattern(SHARD_WORDS["companies"])
    )
    members = stage(nested_archives.frame)
    archives = validate_archives(replace(nested_archives, frame=members.frame))
    written = archives.publish(archives.records(schemas.COMPANY_FIELDS), target)
    members.discard()
    return written


def read_unpacked_companies(
    spark: SparkSession, folder: str | DownloadFolder, only_used_fields: bool = False
) -> DataFrame:
    """Read company records from a folder of CSV files as raw strings with source metadata."""
    files = DownloadFolder.at(spark, folder).matching(CSV_PATTERN)
    fields = (
        schemas.COMPANY_FIELDS_IN_USE if only_used_fields else schemas.COMPANY_FIELDS
    )
    return read_registry_csv(files, fields).drop("inner_path")


def inspect_download(
    spark: SparkSession,
    download: str | DownloadFolder,
    month: str,
    failures_target: str,
) -> DataFrame:
    """Report whether loading `month` would use each downloaded file, and its validation status.

    The error message for each corrupt archive is written to `failures_target`.
    """
    snapshot = DownloadFolder.at(spark, download).subfolder(month)
    archives = validate_archives(
        snapshot.archives(*schemas.LAYOUTS), count_records=True
    )
    write_replace(archives.failures(), failures_target)

    files = snapshot.listing.select("file_path", "size", snapshot.role().alias("role"))
    code_paths = [snapshot.prefix + name for name in CODE_ARCHIVES.values()]
    expected = spark.tvf.explode(lit(code_paths)).toDF("file_path")
    validated = archives.manifest.frame.select("file_path", "records", "error")
    return (
        files.join(expected, "file_path", "full")
        .join(validated, "file_path", "left")
        .selectExpr(
            "file_path",
            """CASE WHEN role IN ('companies', 'establishments') THEN role
                    WHEN role IS NOT NULL OR size IS NULL THEN 'codes' ELSE 'other' END AS papel""",
            """CASE WHEN size IS NULL THEN 'missing' WHEN role IS NULL THEN 'ignored'
                    WHEN error IS NOT NULL THEN 'failed' ELSE 'ok' END AS situacao""",
            "size AS tamanho",
            "records AS registros",
        )
    )


def _assign_shard_numbers(manifest: DataFrame) -> DataFrame:
    """Number each table's archives from 0, sorting shorter names first so shard 9 precedes 10."""
    sort_keys = [length("file_path"), lower("file_path"), "file_path"]
    numbered = add_row_numbers(
        manifest.select("role", "file_path"), ["role"], sort_keys
    )
    return stage(numbered.selectExpr("file_path", "int(posicao - 1) AS shard")).frame
