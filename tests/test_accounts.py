"""Tests for account maintenance. All emails and password hashes are synthetic."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, length

from firmlake import schemas
from firmlake.errors import IncompleteErasureError
from firmlake.jobs import accounts as jobs
from firmlake.operators import keyed
from firmlake.operators.accounts import login_accounts
from firmlake.plans import accounts
from firmlake.sources.tables import read_table, write_replace
from tests.by_hand import apply_requests
from tests.support import assert_same_rows, read_rows

PROFILE_COLUMNS = ("nome_completo", "email", "hashed_password", "is_active")


def requests(spark, *kinds_and_emails, first: int = 0):
    timestamp = datetime(2026, 2, 1)
    indexed_pairs = enumerate(kinds_and_emails, first)
    rows = [
        (request_id, timestamp, timestamp, *pair, None, "$mock$")
        for request_id, pair in indexed_pairs
    ]
    return spark.createDataFrame(rows, schemas.ACCOUNT_REQUESTS_SCHEMA)


def assert_accounts_match(rows, expected: dict, initial_accounts: list[dict]) -> None:
    assert_same_rows(
        [[row[name] for name in PROFILE_COLUMNS] for row in rows],
        [[account[name] for name in PROFILE_COLUMNS] for account in expected.values()],
    )
    max_existing_id = max((account["id"] for account in initial_accounts), default=0)
    assert len({row.id for row in rows}) == len(rows)
    for row in rows:
        existing_id = expected[row.email]["id"]
        assert (
            row.id > max_existing_id if existing_id is None else row.id == existing_id
        )


def test_register_accounts_matches_reference_and_is_idempotent(
    spark, data_dir, tmp_path
):
    initial_accounts = read_rows(data_dir, "accounts")
    target = str(tmp_path / "accounts")
    signups = [
        row
        for row in read_rows(data_dir, "account_requests")
        if row["kind"] == "signup"
    ]
    expected, outcomes = apply_requests(initial_accounts, signups)

    rows = accounts.register_accounts(spark, data_dir, target).collect()
    assert_accounts_match(rows, expected, initial_accounts)
    assert all(row.novo == (expected[row.email]["id"] is None) for row in rows)
    rejected_ids = [
        (request_id,)
        for request_id, outcome in outcomes.items()
        if outcome[2] != "created"
    ]
    assert_same_rows(
        read_table(spark, f"{target}_rejected").select("request_id"), rejected_ids
    )

    rejected_rows = read_table(spark, f"{target}_rejected").collect()
    rerun_df = accounts.register_accounts(spark, data_dir, target)
    assert_same_rows(rerun_df, [(*row[:-1], False) for row in rows])
    assert_same_rows(read_table(spark, f"{target}_rejected"), rejected_rows)


def test_retry_after_partial_append_produces_same_outcomes(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path / "accounts")
    rejected_path = str(tmp_path / "rejected")
    batch_df = requests(spark, *[("signup", f"{name}@example.com") for name in "aab"])
    original_append = jobs.write_append

    def fail_after_partial_append(df, table_path):
        original_append(df.filter("email = 'a@example.com'"), table_path)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(jobs, "write_append", fail_after_partial_append)
        jobs.register(batch_df, target, rejected_path)
    assert jobs.register(batch_df, target, rejected_path) == jobs.RegistrationResult(
        2, 1, 1
    )
    late_signup_df = requests(spark, ("signup", "b@example.com"), first=9)
    jobs.register(batch_df.union(late_signup_df), target, rejected_path)

    stored_rows = read_table(spark, target).collect()
    assert (
        sorted(row.email[0] for row in stored_rows) == ["a", "b"]
        and stored_rows[0].id != stored_rows[1].id
    )
    assert_same_rows(
        read_table(spark, rejected_path).select("request_id", "motivo", "aceito_id"),
        [(1, "duplicate_in_batch", 0), (9, "already_registered", None)],
    )


def test_rejects_new_signup_for_email_registered_by_interrupted_batch(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    target = str(tmp_path / "accounts")
    rejected_path = str(tmp_path / "rejected")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(jobs, "write_partition", raise_interrupted)
        jobs.register(
            requests(spark, ("signup", "a@example.com")), target, rejected_path
        )
    conflicting_df = requests(spark, ("signup", "a@example.com"), first=1).replace(
        "$mock$", "$other$"
    )
    assert jobs.register(conflicting_df, target, rejected_path).rejected == 1


def test_replay_matches_sequential_processing(spark, as_if_large, data_dir, tmp_path):
    initial_accounts = read_rows(data_dir, "accounts")
    target = str(tmp_path / "accounts")
    expected, outcomes = apply_requests(
        initial_accounts, read_rows(data_dir, "account_requests")
    )
    replayed_df = accounts.replay_account_requests(spark, data_dir, target)
    assert_same_rows(
        replayed_df,
        [(request_id, *outcome) for request_id, outcome in outcomes.items()],
    )
    assert_accounts_match(
        read_table(spark, target).collect(), expected, initial_accounts
    )


def test_erasure_purges_accounts_from_all_data_files(spark, sample_dir, tmp_path):
    target = str(tmp_path / "accounts")
    remaining_rows = accounts.erase_accounts(spark, sample_dir, target).collect()
    assert len(remaining_rows) < len(read_rows(sample_dir, "accounts"))
    arrow_tables = [pq.ParquetFile(path).read() for path in tmp_path.rglob("*.parquet")]
    stored_emails = [
        email for table in arrow_tables for email in table["email"].to_pylist()
    ]
    assert sorted(stored_emails) == sorted(row.email for row in remaining_rows)
    assert_same_rows(accounts.erase_accounts(spark, sample_dir, target), remaining_rows)


def test_erased_id_is_not_reused(spark, tmp_path):
    target = str(tmp_path / "accounts")
    rejected_path = str(tmp_path / "rejected")
    signup_df = requests(spark, ("signup", "a@example.com"))
    erasures_df = requests(
        spark, *[("erase", email) for email in ("a@example.com", "unknown", None)]
    )
    assert jobs.register(signup_df, target, rejected_path).accepted == 1
    assert (jobs.erase(erasures_df, target), jobs.erase(erasures_df, target)) == (1, 0)
    assert jobs.register(signup_df, target, rejected_path).accepted == 0
    jobs.register(
        requests(spark, ("signup", "a@example.com"), first=1), target, rejected_path
    )
    assert_same_rows(read_table(spark, target).select("id"), [(2,)])


def test_erasure_fails_while_orphaned_staging_files_exist(spark, tmp_path):
    target = str(tmp_path / "accounts")
    erasure_df = requests(spark, ("erase", "a@example.com"))
    jobs.register(
        requests(spark, ("signup", "a@example.com")), target, f"{target}_rejected"
    )
    staging_dir = tmp_path / "accounts/.spark-staging-killed"
    read_table(spark, target).write.parquet(str(staging_dir / "edition=current"))
    for _ in range(2):
        with pytest.raises(IncompleteErasureError, match=staging_dir.name):
            jobs.erase(erasure_df, target)
    assert read_table(spark, target).isEmpty()
    shutil.rmtree(staging_dir)
    assert jobs.erase(erasure_df, target) == 0


def test_audit_reports_all_constraint_violations(spark, tmp_path, caplog):
    rows = [
        (1, "", "a@example.com", "$mock$", True),
        (2, None, "a@example.com", None, False),
        (3, "Ana", " A@example.com ", "", None),
        (4, "Ana", "a@example.com\t", "", None),
        *[(account_id, "Ana", None, "", True) for account_id in (5, 6)],
        (7, "Ana", "É", "", True),
        (8, "Ana", "é", "", True),
    ]
    write_replace(spark.createDataFrame(rows, schemas.ACCOUNTS_SCHEMA), str(tmp_path))
    assert_same_rows(
        jobs.audit_accounts(spark, str(tmp_path)).drop("email"),
        [
            (1, 1, 1, False, "email_repeated"),
            (2, 1, 1, False, "email_repeated,password_null,name_null"),
            (3, 0, 2, True, None),
            *[(account_id, 0, 0, False, "email_null") for account_id in (5, 6)],
            *[(account_id, 0, 0, True, None) for account_id in (4, 7, 8)],
        ],
    )
    assert "email_repeated: 2 accounts" in caplog.text


def test_login_matches_one_account_when_email_is_duplicated(spark):
    rows = [
        (account_id, None, "a@example.com", "$mock$", None) for account_id in (9, 4)
    ]
    accounts_df = spark.createDataFrame(rows, schemas.ACCOUNTS_SCHEMA)
    matched_df = login_accounts(
        accounts_df, requests(spark, ("login", "a@example.com"))
    )
    assert_same_rows(matched_df.select("account_id"), [(4,)])


def test_keyed_operations(spark):
    existing_df = spark.createDataFrame([("a", 0)], "name STRING, arrival INT")
    batch_df = spark.createDataFrame(
        [("b", 3), ("a", 1), ("b", 2), ("A", 4), (None, 5)], existing_df.schema
    )
    accepted_df, rejected_df = keyed.insert_if_absent(
        existing_df, batch_df, "name", ["arrival"]
    )
    assert_same_rows(accepted_df, [("b", 2), ("A", 4)])
    assert_same_rows(rejected_df, [("b", 3), ("a", 1), (None, 5)])
    assert_same_rows(keyed.lookup_by_key(batch_df, existing_df, "name"), [("a", 1)])
    assert keyed.delete_by_key(batch_df, existing_df, "name").count() == 4

    rules = {
        "unnamed": isnull("name"),
        "late": col("arrival") > 3,
        "long": length("name") > 1,
    }
    valid_df, invalid_df = keyed.check_constraints(batch_df, rules)
    assert valid_df.count() == 3
    assert_same_rows(invalid_df, [("A", 4, "late"), (None, 5, "unnamed,late")])


def test_ids_are_contiguous_and_independent_of_partitioning(spark):
    names_df = spark.range(1000).selectExpr("string(id) AS name")
    rows_with_ids = keyed.assign_ids(names_df, "name", after=7).collect()
    assert sorted(row.id for row in rows_with_ids) == list(range(8, 1008))
    assert_same_rows(
        keyed.assign_ids(names_df.repartition(3), "name", after=7), rows_with_ids
    )
