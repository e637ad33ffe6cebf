"""Queries that apply landed requests to an accounts table seeded from the landed accounts."""

from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.jobs import accounts
from firmlake.operators.accounts import (
    login_accounts,
    get_rejected_signups,
    validate_signups,
)
from firmlake.plans.inputs import LandedTables
from firmlake.sources.landed import landed_path
from firmlake.sources.tables import read_table, table_exists, write_replace
from firmlake.workspace import new_staging_path


def register_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register sign-ups and return the accounts table with new accounts flagged as `novo`."""
    requests, target_path = _prepare_requests_and_target(spark, data_dir, output)
    result = accounts.register(requests, target_path, f"{target_path}_rejected")
    stored_accounts = read_table(spark, target_path, schemas.ACCOUNTS_SCHEMA)
    return stored_accounts.selectExpr("*", f"id >= {result.first_id} AS novo")


def erase_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hard-delete accounts with an erasure request and return the remaining accounts."""
    requests, target_path = _prepare_requests_and_target(spark, data_dir, output)
    accounts.erase(requests, target_path)
    return read_table(spark, target_path, schemas.ACCOUNTS_SCHEMA)


def replay_account_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay sign-ups, logins and erasures chronologically and return each request's outcome."""
    return accounts.replay_requests(
        *_prepare_requests_and_target(spark, data_dir, output)
    )


def lookup_login_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account and stored password hash needed to verify each login."""
    landed = LandedTables(spark, data_dir)
    return login_accounts(landed.raw("accounts"), landed.raw("account_requests"))


def signup_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected sign-ups with their rejection reasons."""
    landed = LandedTables(spark, data_dir)
    return get_rejected_signups(
        validate_signups(landed.raw("accounts"), landed.raw("account_requests"))
    )


def audit_stored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts with a duplicate email or a missing field, and count near-duplicate emails."""
    return accounts.audit_accounts(spark, landed_path(data_dir, "accounts"))


def _prepare_requests_and_target(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, str]:
    landed = LandedTables(spark, data_dir)
    target_path = output or new_staging_path(spark, "accounts")
    if not table_exists(spark, target_path):
        write_replace(landed.raw("accounts"), target_path)
    return landed.raw("account_requests"), target_path
