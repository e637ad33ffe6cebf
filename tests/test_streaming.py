"""Tests for streaming jobs across multiple micro-batches, restarts and redeliveries.

All email addresses and password hashes are synthetic.
"""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from firmlake.plans import streams, streams_sql
from firmlake.sources.archives import get_failures_path
from firmlake.sources.landed import LANDED_SCHEMAS, read_landed, stream_landed
from firmlake.sources.tables import read_partitions, read_table
from firmlake.streaming import accounts, batches, companies, establishments
from tests import by_hand
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_rows,
    run_duckdb,
    write_files,
    write_table,
)

SOURCE_TABLE_BY_QUERY = {
    "stream_gold_append": "raw_establishments",
    "stream_city_kpis": "raw_establishments",
    "stream_monthly_openings": "raw_establishments",
    "stream_company_upsert": "raw_companies",
    "stream_account_state": "account_requests",
    "stream_request_activity": "account_requests",
    "stream_company_archives": "snapshot_files",
}


def start_and_stop_after_writing(stream, handle, *arguments):
    """Simulate a worst-case failure: after the batch is written, before the checkpoint commit."""

    def handle_and_fail(batch, batch_id):
        handle(batch, batch_id)
        raise InterruptedError("stopped")

    return batches.start(stream, handle_and_fail, *arguments)


def read_landed_companies(data_dir) -> list[tuple]:
    landed = by_hand.Download(data_dir).landed("companies")
    return [(*row[:2], *by_hand.company(row[2:])) for row in landed]


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    query = getattr(streams, name)
    source_table = SOURCE_TABLE_BY_QUERY[name]
    data_dir = str(tmp_path / "landed")
    output = str(tmp_path / "out")
    for table in LANDED_SCHEMAS.keys() - {source_table}:
        write_table(data_dir, table, read_rows(messy_dir, table))
    rows = read_rows(messy_dir, source_table)
    monkeypatch.setattr("firmlake.sources.changes.MAX_LAYER_SHARE", 1)

    write_table(data_dir, source_table, rows[0::3], "first")
    query(spark, data_dir, output)
    write_table(data_dir, source_table, rows[1::3], "second")
    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
        for module in (accounts, companies, establishments):
            patched.setattr(module, "start", start_and_stop_after_writing)
        query(spark, data_dir, output)
    write_table(data_dir, source_table, rows[2::3], "third")
    # Give the last file to arrive a modification time decades older than the others.
    os.utime(f"{data_dir}/{source_table}.parquet/third.parquet", (1e9, 1e9))

    if name == "stream_company_archives":
        expected = read_landed_companies(messy_dir)
    else:
        _, expected = run_duckdb(messy_dir, getattr(streams_sql, name.upper()))
    assert_same_rows(query(spark, data_dir, output), expected)


def test_late_erasure_makes_subsequent_signup_take_effect(spark, tmp_path):
    data_dir = str(tmp_path / "landed")
    output = tmp_path / "out"
    account = {"id": 1, "email": "a@example.com", "hashed_password": "$0"}
    write_table(data_dir, "accounts", [account])

    def apply_requests_and_get_hashes(*requests: tuple[int, str]) -> list[str]:
        rows = [
            {
                "request_id": hour,
                "requested_at": datetime(2026, 2, 1, hour),
                "kind": kind,
                "email": "a@example.com",
                "hashed_password": f"${hour}",
            }
            for hour, kind in requests
        ]
        write_table(data_dir, "account_requests", rows, f"from-{requests[0][0]}")
        accounts_df = streams.stream_account_state(spark, data_dir, str(output))
        return [row.hashed_password for row in accounts_df.collect()]

    assert apply_requests_and_get_hashes((2, "signup"), (4, "signup")) == ["$0"]
    assert apply_requests_and_get_hashes((3, "erase")) == ["$4"]
    assert apply_requests_and_get_hashes((1, "erase"), (2, "signup")) == ["$4"]
    assert apply_requests_and_get_hashes((5, "erase")) == []
    stored_rows = [
        pq.ParquetFile(path).read().to_pylist() for path in output.rglob("*.parquet")
    ]
    assert "a@example.com" not in json.dumps(stored_rows, default=str)


def test_small_company_batch_does_not_rewrite_existing_files(
    spark, sample_dir, tmp_path
):
    data_dir = str(tmp_path / "landed")
    output = str(tmp_path / "out")
    write_table(
        data_dir, "raw_companies_prior", read_rows(sample_dir, "raw_companies_prior")
    )

    def upsert(name: str, record_no: int):
        row = {
            "cnpj_basico": "7",
            "razao_social": name,
            "shard": 0,
            "record_no": record_no,
        }
        write_table(data_dir, "raw_companies", [row], name)
        return streams.stream_company_upsert(spark, data_dir, output).filter(
            "cnpj_basico = '7'"
        )

    upsert("OLD", 1)
    files_before = list_data_files(output)
    assert_same_rows(upsert("NEW", 2).select("razao_social"), [("NEW",)])
    assert files_before < list_data_files(output)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(output) - files_before
        )
        == 2
    )


def test_small_request_batch_does_not_rewrite_existing_files(
    spark, sample_dir, tmp_path
):
    target = str(tmp_path / "out/accounts")
    initial_accounts = read_landed(spark, sample_dir, "accounts")

    def apply_request_and_get_emails(
        request_id: int, kind: str, email: str
    ) -> set[str]:
        row = {
            "request_id": request_id,
            "requested_at": datetime(2026, 2, 1),
            "hashed_password": "$0",
        }
        write_table(
            tmp_path, "account_requests", [row | {"kind": kind, "email": email}], kind
        )
        requests = stream_landed(spark, str(tmp_path), "account_requests")
        accounts.keep_accounts(
            requests, initial_accounts, target, f"{target}_checkpoint"
        ).awaitTermination()
        return {row.email for row in read_table(spark, target).collect()}

    email_to_erase = initial_accounts.first().email
    emails = apply_request_and_get_emails(1, "signup", "new@example.com")
    files_before = list_data_files(tmp_path / "out")
    assert {"new@example.com", email_to_erase} < emails
    assert apply_request_and_get_emails(2, "erase", email_to_erase) == emails - {
        email_to_erase
    }
    assert files_before < list_data_files(tmp_path / "out")


def test_companies_are_read_once_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firmlake.sources.landed.BATCH_BYTES_PER_CORE", 1)
    for key in "123":
        write_table(tmp_path, "raw_establishments", [{"cnpj_basico": key}], key)
    rows_read = spark.sparkContext.accumulator(0)
    target = str(tmp_path / "gold")
    instrumented_key = udf(lambda row_id: rows_read.add(1) or str(row_id))("id").alias(
        "cnpj_basico"
    )
    companies_df = spark.range(1, 3).select(instrumented_key)
    companies_df = companies_df.selectExpr(
        "*", "'A' AS razao_social", "1 AS capital_social"
    )
    stream = stream_landed(spark, str(tmp_path), "raw_establishments")
    query = establishments.append_to_gold(
        stream, companies_df, target, str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert (query.lastProgress.batchId, rows_read.value) == (2, 2)
    orphans = read_partitions(
        spark, establishments.get_orphans_path(target), "cnpj_basico STRING"
    )
    assert_same_rows(orphans, [("3",)])


def test_merge_batch_totals_rejects_stale_checkpoint(spark, tmp_path):
    batches.merge_batch_totals(spark.range(1), 3, str(tmp_path), lambda df: df)
    with pytest.raises(Exception, match="ahead of this checkpoint"):
        batches.merge_batch_totals(spark.range(1), 0, str(tmp_path), lambda df: df)


def test_archives_are_ingested_from_watched_directory(spark, messy_dir, tmp_path: Path):
    files = list(by_hand.Download(messy_dir).files.items())
    target = str(tmp_path / "companies")
    checkpoint = str(tmp_path / "checkpoint")
    for new_files in (files[0::2], files[1::2]):
        stream = companies.watch_folder(
            spark, write_files(tmp_path / "download", dict(new_files))
        )
        companies.load_arriving_archives(
            stream, "2026-02", target, checkpoint
        ).awaitTermination()
    loaded = read_partitions(spark, target, companies.ARRIVED_COMPANIES)
    assert_same_rows(loaded, read_landed_companies(messy_dir))
    failed = read_partitions(spark, get_failures_path(target), "file_path STRING")
    assert ("2026-02/Empresas3.zip",) in failed.collect()


def test_running_query_processes_new_files(spark, tmp_path):
    def add_source_file(*record_numbers: int) -> str:
        rows = [
            {"shard": 0, "record_no": n, "data_abertura": "20200131"}
            for n in record_numbers
        ]
        write_table(tmp_path / "outside", "raw_establishments", rows)
        source_dir = tmp_path / "raw_establishments.parquet"
        source_dir.mkdir(exist_ok=True)
        (tmp_path / "outside/raw_establishments.parquet").rename(
            source_dir / f"{record_numbers[0]}.parquet"
        )
        return str(tmp_path)

    target = str(tmp_path / "openings")
    checkpoint = str(tmp_path / "checkpoint")
    stream = stream_landed(spark, add_source_file(1, 2), "raw_establishments")
    query = establishments.keep_monthly_openings(
        stream, target, checkpoint, every="1 second"
    )
    try:
        query.processAllAvailable()
        add_source_file(2, 3)
        query.processAllAvailable()
    finally:
        query.stop()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert "RocksDBStateStoreProvider" in Path(checkpoint, "offsets/0").read_text()
    assert_same_rows(
        read_partitions(spark, target, "ano INT, mes INT, qtd BIGINT"), [(2020, 1, 3)]
    )
