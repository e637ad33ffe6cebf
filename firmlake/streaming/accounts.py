"""Streaming jobs for accounts and traffic that tolerate late, duplicate or out-of-order requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from firmlake import functions as fn
from firmlake.jobs.accounts import require_no_incomplete_writes
from firmlake.operators.accounts import (
    REQUEST_ORDER_SQL,
    REQUEST_ORDER,
    VALID_SIGNUP,
    deduplicate_by_email,
)
from firmlake.operators.joins import skew_join
from firmlake.sources import changes
from firmlake.sources.tables import read_table, table_exists, write_replace
from firmlake.streaming.batches import merge_batch_totals, deduplicate_stream, start
from firmlake.workspace import measured

STREAMED_ACCOUNTS = (
    "digest STRING, email STRING, nome_completo STRING, hashed_password STRING, "
    "is_active BOOLEAN, request_id BIGINT"
)
HOURLY_REQUESTS = "hora TIMESTAMP_NTZ, kind STRING, qtd BIGINT, sem_conta BIGINT"

# Events are keyed by a hash so that an erasure tombstone does not retain the email address.
EMAIL_DIGEST = "sha2(email, 256)"


def keep_accounts(
    requests: DataFrame,
    accounts: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `target`, initialized from `accounts`, as if requests arrived in event-time order.

    A companion table holds the events that can still affect an account. Each micro-batch is merged
    into it, and only the affected accounts are recomputed and written. An erased account disappears
    from reads immediately and is physically deleted by the next compaction or by `purge_erased`.
    """
    spark = accounts.sparkSession
    events_path = _get_events_path(target)
    if not table_exists(spark, events_path):
        write_replace(_build_initial_events(accounts), events_path)
    if not table_exists(spark, target):
        write_replace(_derive_accounts(read_table(spark, events_path)), target)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with measured(batch_df.select("digest").distinct()) as keys:
            changes.merge(batch_df, keys, events_path, _compact_events)
            changes.replace_rows_by_key(
                _derive_accounts(changes.read_rows_by_key(keys, events_path)),
                keys,
                target,
            )

    return start(_build_request_events(requests), process_batch, checkpoint, every)


def purge_erased(spark: SparkSession, target: str) -> None:
    """Physically delete erased accounts from the `keep_accounts` tables. Stop the stream first."""
    for table in (_get_events_path(target), target):
        changes.compact(spark, table)
    require_no_incomplete_writes(spark, _get_events_path(target), target)


def keep_hourly_requests(
    requests: DataFrame,
    accounts: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain total and unknown-account request counts per hour and kind in `target`."""
    known_emails = accounts.selectExpr("email", "true AS known").distinct()

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("hora", "kind").agg(
            expr("sum(qtd) AS qtd"), expr("sum(sem_conta) AS sem_conta")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to avoid join skew: a hot email address is reduced to a few rows per hour.
        counts_df = (
            batch_df.groupBy("hora", "kind", "email")
            .count()
            .join(known_emails, "email", "left")
        )
        metrics_df = counts_df.selectExpr(
            "*", "count AS qtd", "if(known, 0, count) AS sem_conta"
        )
        merge_batch_totals(
            aggregate_totals(metrics_df), batch_id, target, aggregate_totals
        )

    hour = fn.clock_hour("requested_at").alias("hora")
    hourly_df = requests.select("request_id", "kind", "email", hour)
    return start(
        deduplicate_stream(hourly_df, ["request_id"]), process_batch, checkpoint, every
    )


def _get_events_path(target: str) -> str:
    return f"{target}_events"


def _build_initial_events(accounts: DataFrame) -> DataFrame:
    """Convert existing accounts to sign-up events whose null timestamps sort before any request."""
    return deduplicate_by_email(
        accounts, "nome_completo", "hashed_password", "is_active"
    ).selectExpr(
        f"{EMAIL_DIGEST} AS digest",
        "CAST(NULL AS TIMESTAMP_NTZ) AS requested_at",
        "CAST(NULL AS BIGINT) AS request_id",
        "struct(email, nome_completo, hashed_password, is_active) AS signup",
    )


def _build_request_events(requests: DataFrame) -> DataFrame:
    """Convert valid sign-up and erase requests to events; an erasure has a null `signup`."""
    signup = "struct(email, nome_completo, hashed_password, true AS is_active)"
    return requests.filter(
        f"{VALID_SIGNUP} OR kind = 'erase' AND email IS NOT NULL"
    ).selectExpr(
        f"{EMAIL_DIGEST} AS digest",
        *REQUEST_ORDER,
        f"if(kind = 'signup', {signup}, NULL) AS signup",
    )


def _compact_events(events: DataFrame) -> DataFrame:
    """Keep each email's latest erasure and the sign-ups after it.

    Sign-ups rejected as duplicates are kept too, since a late-arriving erasure may precede one.
    """
    erasures = events.filter("signup IS NULL")
    latest_erasures = erasures.groupBy("digest").agg(
        expr(f"max({REQUEST_ORDER_SQL}) AS erased")
    )
    return (
        skew_join(events, latest_erasures, "digest", "left")
        .filter(f"erased IS NULL OR {REQUEST_ORDER_SQL} >= erased")
        .drop("erased")
        .distinct()
    )


def _derive_accounts(compacted_events: DataFrame) -> DataFrame:
    """Return the earliest remaining sign-up for each email."""
    first_signup = expr(
        f"min_by(struct(signup.*, request_id), {REQUEST_ORDER_SQL}) AS first"
    )
    signups = compacted_events.filter("signup IS NOT NULL")
    return signups.groupBy("digest").agg(first_signup).select("digest", "first.*")
