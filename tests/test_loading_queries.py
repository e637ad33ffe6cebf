"""Compare ingestion queries with results from the standard library's ZIP and CSV readers."""

import re
from collections import defaultdict
from decimal import Decimal

from firmlake.plans import loading, market, market_sql, streams
from firmlake.schemas import LAYOUTS
from firmlake.sources.landed import read_landed
from tests import by_hand
from tests.by_hand import Download
from tests.support import assert_same_rows, run_duckdb, write_table


def test_land_company_records(spark, data_dir):
    expected = Download(data_dir).landed("companies")
    assert_same_rows(loading.land_company_records(spark, data_dir), expected)


def test_land_establishment_records(spark, data_dir):
    expected = Download(data_dir).landed("establishments")
    assert_same_rows(loading.land_establishment_records(spark, data_dir), expected)


def test_land_bundled_companies(spark, data_dir):
    expected = [
        (path, member, record_no, *fields)
        for path, content in Download(data_dir).files.items()
        if "/" not in path and path.lower().endswith(".zip")
        for member, archive in by_hand.read_bundle_members(content).items()
        if "EMPRE" in member.upper() and member.lower().endswith(".zip")
        for record_no, fields in enumerate(
            by_hand.read_archive_records(archive, 7) or [], 1
        )
    ]
    assert_same_rows(loading.land_bundled_companies(spark, data_dir), expected)


def test_ingest_companies(spark, data_dir):
    records = Download(data_dir).records("companies")
    expected = [(fields[0], *by_hand.company(fields)[1:]) for fields in records]
    assert_same_rows(loading.ingest_companies(spark, data_dir), expected)


def test_stream_company_archives(spark, data_dir):
    landed = Download(data_dir).landed("companies")
    expected = [(*row[:2], *by_hand.company(row[2:])) for row in landed]
    assert_same_rows(streams.stream_company_archives(spark, data_dir), expected)


def test_resume_company_load(spark, data_dir):
    capital_by_path = defaultdict(list)
    for path, _, *fields in Download(data_dir).landed("companies"):
        capital_by_path[path].append(by_hand.capital(fields[4]))
    expected = [
        (path, len(values), sum(values)) for path, values in capital_by_path.items()
    ]
    assert_same_rows(loading.resume_company_load(spark, data_dir), expected)


def test_ingest_company_sample(spark, data_dir):
    sample_records = Download(data_dir).in_bundle("Empresas1.zip", 5)[:20_000]
    expected = []
    for key, name, nature, _, amount in sample_records:
        numeric_key = int(key) if key and key.isdigit() else None
        expected.append(
            (numeric_key, name, by_hand.code(nature), by_hand.capital(amount))
        )
    assert_same_rows(loading.ingest_company_sample(spark, data_dir), expected)


def test_load_code_tables(spark, data_dir):
    expected = [
        (table, by_hand.code(code), label)
        for table in ("sectors", "cities", "natures")
        for code, label in Download(data_dir).records(table)
    ]
    assert_same_rows(loading.load_code_tables(spark, data_dir), expected)


def read_bundled_legal_natures(data_dir) -> list[tuple]:
    records = Download(data_dir).in_bundle("Naturezas.zip", 2)
    return [(by_hand.code(code), label and label.strip()) for code, label in records]


def test_load_natures_from_bundle(spark, data_dir):
    assert_same_rows(
        loading.load_natures_from_bundle(spark, data_dir),
        read_bundled_legal_natures(data_dir),
    )


def test_build_gold(spark, data_dir):
    assert_same_rows(loading.build_gold(spark, data_dir), Download(data_dir).gold())


def test_refresh_medallion(spark, data_dir):
    download = Download(data_dir)

    def summarize_table(layer, table, rows, capital_index=None):
        total = (
            sum(row[capital_index] for row in rows) if rows and capital_index else None
        )
        return layer, table, len(rows), len({row[0] for row in rows} - {None}), total

    parsers = {"companies": by_hand.company, "establishments": by_hand.establishment}
    expected = [summarize_table("gold", "gold", download.gold(), 2)]
    for table in Download.WIDTHS:
        records = download.records(table)
        parsed = list(
            map(parsers.get(table, lambda row: [by_hand.code(row[0])]), records)
        )
        expected.append(summarize_table("bronze", table, records))
        expected.append(
            summarize_table(
                "silver", table, parsed, 3 if table == "companies" else None
            )
        )
    assert_same_rows(loading.refresh_medallion(spark, data_dir), expected)


def test_report_from_snapshot(spark, data_dir):
    natures = read_bundled_legal_natures(data_dir)
    capital_by_label = defaultdict(list)
    for _, _, nature, amount in map(
        by_hand.company, Download(data_dir).records("companies")
    ):
        for code, label in natures:
            if code == nature and label is not None and amount > 0:
                capital_by_label[label].append(amount)
    ranked = sorted(
        capital_by_label.items(),
        key=lambda item: (-sum(item[1]) / len(item[1]), item[0]),
    )
    expected = [
        (label, rank, len(values), sum(values), float(sum(values) / len(values)))
        for rank, (label, values) in enumerate(ranked, 1)
    ]
    assert_same_rows(loading.report_from_snapshot(spark, data_dir), expected)


def test_archive_load_report(spark, data_dir):
    download = Download(data_dir)
    expected = [
        (f"2026-02/{name}", "codes", "missing", None, None)
        for name in Download.CODE_LISTS
        if f"2026-02/{name}" not in download.files
    ]
    for path, content in download.files.items():
        role = download.role(path)
        records = by_hand.read_archive_records(content, 1)
        category = role if role in ("companies", "establishments") else "codes"
        if role is None:
            expected.append((path, "other", "ignored", len(content), None))
        elif records is None:
            expected.append((path, category, "failed", len(content), None))
        else:
            expected.append((path, category, "ok", len(content), len(records)))
    assert_same_rows(loading.archive_load_report(spark, data_dir), expected)


def test_read_unpacked_csv(spark, data_dir):
    expected = [(*row[:4], row[5]) for row in Download(data_dir).unpacked()]
    assert_same_rows(loading.read_unpacked_csv(spark, data_dir), expected)


def test_infer_csv_types(spark, data_dir):
    records = Download(data_dir).unpacked()
    expected = []
    for field_index in range(7):
        values = [
            row[field_index + 1] for row in records if row[field_index + 1] is not None
        ]
        if values and all(re.fullmatch(r"[+-]?\d{1,18}", value) for value in values):
            inferred_type, parse = "integer", int
        elif values and all(
            by_hand.NUMBER_PATTERN.fullmatch(value) for value in values
        ):
            inferred_type, parse = "number", Decimal
        else:
            inferred_type, parse = "text", str
        expected.append(
            (field_index, inferred_type, len(values), len(set(map(parse, values))))
        )
    assert_same_rows(loading.infer_csv_types(spark, data_dir), expected)


def test_serve_board_from_gold(spark, data_dir, tmp_path):
    for role, fields in LAYOUTS.items():
        records = Download(data_dir).records(role)
        write_table(
            tmp_path, f"raw_{role}", [dict(zip(fields, record)) for record in records]
        )
    full_market_cte = "chosen AS (SELECT 'all' AS selecao, * FROM board UNION ALL"
    _, expected = run_duckdb(
        tmp_path, market_sql.MARKET_BOARD.replace("chosen AS (", full_market_cte)
    )
    assert_same_rows(market.serve_board_from_gold(spark, data_dir), expected)


def test_head_sample(spark, data_dir):
    expected = [row for row in Download(data_dir).landed("companies") if row[1] <= 7]
    assert_same_rows(loading.head_sample(spark, data_dir, records=7), expected)


def test_land_snapshot(spark, data_dir):
    counts = {
        table: len(Download(data_dir).records(table)) for table in Download.WIDTHS
    }
    expected = [(f"raw_{table}", count) for table, count in counts.items() if count]
    assert_same_rows(loading.land_snapshot(spark, data_dir), expected)


def test_landed_tables_feed_downstream_queries(spark, messy_dir, tmp_path):
    loading.land_snapshot(spark, messy_dir, str(tmp_path))
    companies = read_landed(spark, str(tmp_path), "raw_companies")
    assert (
        companies.select("shard", "record_no").distinct().count() == companies.count()
    )
    assert_same_rows(
        streams.stream_gold_append(spark, str(tmp_path)), Download(messy_dir).gold()
    )
