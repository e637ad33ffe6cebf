"""Data quality checks and maintenance for the company tables."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from firmlake import schemas
from firmlake.errors import ConstraintViolationError
from firmlake.operators import audits
from firmlake.operators.companies import deduplicate_companies, merge_snapshot
from firmlake.operators.keyed import check_constraints, flag_constraint_violations
from firmlake.sources.tables import (
    WriteResult,
    create_empty_df,
    read_table,
    table_exists,
    write_replace,
)
from firmlake.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

TRACKED_COMPANIES_SCHEMA = (
    f"{schemas.COMPANIES_SCHEMA}, presente BOOLEAN, alterado_em STRING"
)
MERGE_ACTIONS = ("inserted", "updated", "missing")


def quarantine_companies(raw: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Split raw companies into `valid` and `quarantine` under `root`; return all rows with flags.

    With `strict`, any constraint violation aborts the job before the valid table is written.
    """
    rules = audits.company_rules()
    valid, rejected = check_constraints(raw, rules)
    quarantined = write_replace(rejected, f"{root}/quarantine")
    if strict and quarantined.rows:
        raise ConstraintViolationError(
            f"{quarantined.rows} rows break a rule; see {quarantined.path}"
        )
    write_replace(valid, f"{root}/valid")
    return flag_constraint_violations(raw, rules)


def publish_unique_companies(raw: DataFrame, root: str) -> WriteResult:
    """Deduplicate by key into `root/companies`, and write null-key rows to `root/without_key`."""
    deduplicated, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_replace(deduplicate_companies(raw), f"{root}/companies"),
        lambda: write_replace(raw.filter("cnpj_basico IS NULL"), f"{root}/without_key"),
    )
    return deduplicated


def merge_month(
    snapshot: DataFrame, month: str, target: str
) -> tuple[WriteResult, dict[str, int]]:
    """Upsert a monthly snapshot with one row per key into `target`, creating it if needed.

    Returns the write result and the counts of inserted, updated and missing keys.
    """
    spark = snapshot.sparkSession
    existing = create_empty_df(spark, TRACKED_COMPANIES_SCHEMA)
    if table_exists(spark, target):
        existing = read_table(spark, target, TRACKED_COMPANIES_SCHEMA)
    observation = Observation()
    merged = merge_snapshot(existing, snapshot, month).observe(
        observation,
        *[expr(f"count_if(action = '{name}') AS {name}") for name in MERGE_ACTIONS],
    )
    written = write_replace(merged.drop("action"), target)
    counts = observation.get if written.rows else dict.fromkeys(MERGE_ACTIONS, 0)
    log.info("merged %s into %s: %s", month, target, counts)
    return written, counts


def audit_join(
    raw_companies: DataFrame, raw_establishments: DataFrame, root: str
) -> DataFrame:
    """Write the gold join's unmatched rows under `root` and return a join coverage summary."""
    classified = stage(audits.classify_keys(raw_companies, raw_establishments)).frame

    def write_unmatched(raw: DataFrame, match_status: str, table: str) -> None:
        write_replace(
            audits.find_unmatched_rows(raw, classified, match_status), f"{root}/{table}"
        )

    run_concurrently(
        raw_companies.sparkSession,
        lambda: write_unmatched(raw_companies, "company_only", "unmatched_companies"),
        lambda: write_unmatched(
            raw_establishments, "establishment_only", "unmatched_establishments"
        ),
    )
    return audits.summarize_join_coverage(classified)
