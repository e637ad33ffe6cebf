"""Apply batches of requests to the accounts table. Account ids are never reused."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, count_if, lit, split

from firmlake import schemas
from firmlake.errors import IncompleteErasureError, MissingInputError
from firmlake.operators import accounts
from firmlake.operators.joins import skew_join
from firmlake.operators.keyed import assign_ids, delete_by_key, insert_if_absent
from firmlake.sources import filesystem
from firmlake.sources.tables import (
    list_orphaned_writes,
    get_current_version_path,
    ensure_table,
    read_partitions,
    write_append,
    write_partition,
    write_replace,
)
from firmlake.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

LAST_ID_MARKER = "_last_id-"
BATCH = "lote"


@dataclass(frozen=True)
class RegistrationResult:
    """The outcome of a batch of sign-ups; new account ids start at `first_id`."""

    accepted: int
    rejected: int
    first_id: int


def register(
    requests: DataFrame, target: str, rejected_target: str
) -> RegistrationResult:
    """Append valid sign-ups to `target` and the rest, with a reason, to `rejected_target`.

    A ledger in the table tracks processed requests, making the job idempotent: a replay changes
    neither table and cannot restore an account that has since been erased. An interrupted batch
    is revalidated excluding the accounts it already created, so it produces the same results.
    """
    spark = requests.sparkSession
    ledger_path = f"{target}/_signups"
    existing = ensure_table(spark, target, schemas.ACCOUNTS_SCHEMA)
    _, last_id = _get_row_count_and_max_id(existing, target)
    signups = requests.filter("kind = 'signup'")
    if batch_id := len(filesystem.list_names(spark, ledger_path, "finished-*")):
        processed = read_partitions(
            spark, f"{ledger_path}/handled", f"request_id BIGINT, {BATCH} INT"
        )
        signups = delete_by_key(
            signups, processed.filter(f"{BATCH} < {batch_id}"), "request_id"
        )
    prior_first_ids = _list_marker_numbers(spark, ledger_path, f"begun-{batch_id}-")
    first_id = min(prior_first_ids, default=last_id + 1)
    filesystem.write_text(spark, f"{ledger_path}/begun-{batch_id}-{first_id}", "")

    other_accounts = existing.filter(f"id < {first_id}")
    if is_resumed := last_id >= first_id:
        recent_accounts = existing.filter(f"id >= {first_id}")
        other_accounts = other_accounts.unionByName(
            skew_join(
                recent_accounts, signups, ["email", "hashed_password"], "left_anti"
            )
        )
    validated = stage(
        accounts.validate_signups(other_accounts, signups), rejected=F.count("motivo")
    )
    rejected_count = validated.metrics["rejected"]
    if validated.rows or prior_first_ids or not batch_id:
        accepted, request_ids = validated.frame.filter(
            "motivo IS NULL"
        ), validated.frame.select("request_id")
        rejected = accounts.get_rejected_signups(validated.frame)
        if is_resumed:
            accepted, _ = insert_if_absent(existing, accepted, "email", ["request_id"])
        run_concurrently(
            spark,
            lambda: write_append(_build_new_accounts(accepted, last_id), target),
            lambda: write_partition(
                rejected, get_current_version_path(rejected_target), BATCH, batch_id
            ),
            lambda: write_partition(
                request_ids, f"{ledger_path}/handled", BATCH, batch_id
            ),
        )
    filesystem.write_text(spark, f"{ledger_path}/finished-{batch_id}", "")
    validated.discard()
    return RegistrationResult(validated.rows - rejected_count, rejected_count, first_id)


def erase(requests: DataFrame, target: str) -> int:
    """Hard-delete accounts matching erase requests from `target` and return the number deleted.

    The table retains no old versions, and the job makes no other copy of it. Raises
    `IncompleteErasureError` if a killed run left a copy behind.
    """
    spark = requests.sparkSession
    existing = ensure_table(spark, target, schemas.ACCOUNTS_SCHEMA)
    initial_count, _ = _get_row_count_and_max_id(existing, target)
    remaining = write_replace(
        delete_by_key(existing, requests.filter("kind = 'erase'"), "email"), target
    )
    require_no_incomplete_writes(spark, target)
    log.info("erased %d accounts from %s", initial_count - remaining.rows, target)
    return initial_count - remaining.rows


def require_no_incomplete_writes(spark: SparkSession, *tables: str) -> None:
    """Raise if the tables have incomplete writes. Another run owns them, so none are deleted."""
    folders = [
        folder for table in tables for folder in list_orphaned_writes(spark, table)
    ]
    if non_empty := [folder for folder in folders if filesystem.size(spark, folder)]:
        raise IncompleteErasureError(
            f"erased accounts may remain in {', '.join(non_empty)}; remove that and run again"
        )


def audit_accounts(spark: SparkSession, table: str) -> DataFrame:
    """Audit an accounts table without modifying it, and log the violation count for each rule."""
    if not filesystem.exists(spark, table):
        raise MissingInputError(f"there is no table {table}")
    reasons = split("motivos", ",")
    rules = accounts.ACCOUNT_RULES
    violation_counts = {rule: count_if(array_contains(reasons, rule)) for rule in rules}
    audited = stage(
        accounts.audit(read_partitions(spark, table, schemas.ACCOUNTS_SCHEMA)),
        **violation_counts,
    )
    for rule, count in audited.metrics.items():
        log.log(
            logging.WARNING if count else logging.INFO, "%s: %d accounts", rule, count
        )
    return audited.frame


def replay_requests(requests: DataFrame, target: str) -> DataFrame:
    """Apply mixed requests to `target` chronologically and return each request's `resultado`."""
    existing = ensure_table(requests.sparkSession, target, schemas.ACCOUNTS_SCHEMA)
    _, last_id = _get_row_count_and_max_id(existing, target)
    outcomes = stage(accounts.replay(existing, requests)).frame
    changes = accounts.get_net_changes(outcomes)
    created = _build_new_accounts(changes.filter("resultado = 'created'"), last_id)
    write_replace(
        delete_by_key(existing, changes, "email").unionByName(created), target
    )
    require_no_incomplete_writes(requests.sparkSession, target)
    return outcomes.select("request_id", "kind", "email", "resultado")


def _build_new_accounts(signups: DataFrame, last_id: int) -> DataFrame:
    profiles = signups.select(*accounts.PROFILE_COLUMNS, lit(True).alias("is_active"))
    return assign_ids(profiles, "email", last_id)


def _get_row_count_and_max_id(existing: DataFrame, target: str) -> tuple[int, int]:
    """Return the row count and the id high-water mark, saved in a marker to survive erasures."""
    spark = existing.sparkSession
    row_count, max_id = existing.selectExpr("count(*)", "greatest(max(id), 0)").first()
    last_id = max([max_id, *_list_marker_numbers(spark, target, LAST_ID_MARKER)])
    filesystem.write_text(spark, f"{target}/{LAST_ID_MARKER}{last_id}", "")
    return row_count, last_id


def _list_marker_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of the marker files in `folder` that start with `prefix`."""
    return [
        int(name[len(prefix) :])
        for name in filesystem.list_names(spark, folder, f"{prefix}*")
    ]
