"""Tests for the side outputs of the table jobs and their behavior on reruns."""

import pytest

from firmlake.errors import ConstraintViolationError
from firmlake.jobs import companies
from firmlake.plans import market, quality
from firmlake.sources.database import JdbcConfig, read_jdbc
from firmlake.sources.tables import read_table
from tests.support import assert_same_rows, run_duckdb, write_table


def test_quarantine_and_strict_mode(spark, messy_dir, tmp_path):
    with pytest.raises(ConstraintViolationError):
        quality.check_company_constraints(spark, messy_dir, str(tmp_path), strict=True)
    assert not (tmp_path / "valid").exists()

    rows = quality.check_company_constraints(spark, messy_dir, str(tmp_path)).collect()
    valid_df = read_table(spark, str(tmp_path / "valid")).select("record_no")
    quarantine_df = read_table(spark, str(tmp_path / "quarantine")).select(
        "record_no", "motivos"
    )
    assert_same_rows(valid_df, [(row.record_no,) for row in rows if row.valido])
    assert_same_rows(
        quarantine_df, [(row.record_no, row.motivos) for row in rows if row.motivos]
    )


def test_join_audit_writes_unmatched_rows(spark, as_if_large, sample_dir, tmp_path):
    quality.join_coverage_audit(spark, sample_dir, str(tmp_path))
    for table, other_table in (
        ("companies", "establishments"),
        ("establishments", "companies"),
    ):
        join_condition = "ltrim(a.cnpj_basico, '0') = ltrim(b.cnpj_basico, '0')"
        unmatched_sql = (
            f"FROM raw_{table} a ANTI JOIN raw_{other_table} b ON {join_condition}"
        )
        _, expected = run_duckdb(sample_dir, unmatched_sql)
        assert_same_rows(
            read_table(spark, str(tmp_path / f"unmatched_{table}")), expected
        )


def test_monthly_merge_tracks_changes_and_is_idempotent(spark, tmp_path):
    def merge(month: str, **names: str | None):
        names_df = spark.createDataFrame(
            names.items(), "cnpj_basico STRING, razao_social STRING"
        )
        snapshot_df = names_df.selectExpr(
            "*", "1 AS natureza_juridica", "CAST(1 AS DECIMAL(18,2)) AS capital_social"
        )
        merged, counts = companies.merge_month(snapshot_df, month, str(tmp_path))
        state = {
            row[0]: (row[1], row.presente, row.alterado_em)
            for row in merged.frame.collect()
        }
        return state, tuple(
            counts[action] for action in ("inserted", "updated", "missing")
        )

    assert merge("01", a="A", b="B", c=None)[1] == (3, 0, 0)
    february_state = {
        "a": (None, True, "02"),
        "b": ("B", False, "02"),
        "c": (None, True, "01"),
        "d": ("D", True, "02"),
    }
    assert merge("02", a=None, c=None, d="D") == (february_state, (1, 1, 1))
    assert merge("02", a=None, c=None, d="D") == (february_state, (0, 0, 0))
    assert merge("03", a=None, c=None, d="D") == (february_state, (0, 0, 0))
    april_state = february_state | {"b": ("B", True, "04")}
    assert merge("04", a=None, b="B", c=None, d="D") == (april_state, (0, 1, 0))


def test_export_filters_by_city(spark, messy_dir):
    exported_df = market.export_board_csv(spark, messy_dir, city="BOM JESUS")
    assert_same_rows(exported_df.select("cidade").distinct(), [("BOM JESUS",)])


def test_filter_options_are_cached_until_lookup_tables_are_reloaded(spark, tmp_path):
    write_table(tmp_path, "raw_sectors", [])
    data_dir = write_table(tmp_path, "raw_cities", [{"descricao": "OLD"}])
    cached_df = market.board_filter_options(spark, data_dir)
    assert market.board_filter_options(spark, data_dir) is cached_df
    write_table(tmp_path, "raw_cities", [{"descricao": "NEW"}])
    assert ("cidade", 1, "NEW") in market.board_filter_options(
        spark, data_dir
    ).collect()
