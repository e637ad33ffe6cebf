"""Tests for reading archives from the filesystem. All corrupt inputs are synthetic."""

import io
import random
from contextlib import ExitStack
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from firmlake.errors import MissingInputError
from firmlake.jobs import ingest
from firmlake.operators.audits import infer_field_types
from firmlake.plans import loading
from firmlake.schemas import project_layout
from firmlake.sources import archives, ranges, unzip
from firmlake.sources.csv import export_csv, read_export
from firmlake.sources.downloads import (
    CSV_PATTERN,
    FileSelection,
    DownloadFolder,
    discover_archives,
)
from firmlake.sources.records import read_blocks
from firmlake.sources.tables import read_table
from tests import by_hand
from tests.support import assert_same_rows, make_registry_csv, write_files, make_zip

FIELD_FRAGMENTS = [
    "a",
    '"',
    ";",
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "é",
    "\x00",
    "#",
    "\x85",
    "NA",
]
FIELDS = ("a", "b", "c")


def make_edge_case_field(rng: random.Random) -> str:
    return "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 1, 2, 5])))


def split(csv_bytes: bytes, n_fields: int = 3, block_bytes: int = 7) -> list[tuple]:
    with patch("firmlake.sources.records.BLOCK_BYTES", block_bytes):
        blocks = list(read_blocks(io.BytesIO(csv_bytes)))
    block_columns = (
        [block.field(i).to_pylist() for i in range(n_fields)] for block in blocks
    )
    return [record for columns in block_columns for record in zip(*columns)]


@hypothesis_settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.text('a";\n\r\\', max_size=4), min_size=1, max_size=3), max_size=5
    ),
    st.sampled_from(["\n", "\r\n", "\n\n"]),
)
def test_records_are_split_only_outside_quotes(records, line_end):
    csv_bytes = make_registry_csv(records, line_end)
    assert split(csv_bytes) == by_hand.parse_csv_records(csv_bytes, 3)


@hypothesis_settings(database=None, derandomize=True, deadline=None, max_examples=500)
@given(st.text('a";\n', max_size=200), st.integers(1, 200))
def test_malformed_quote_handling_matches_csv_module(text, block_bytes):
    def remove_quotes(records):
        return [
            [(field or "").replace('"', "") for field in record] for record in records
        ]

    expected = by_hand.parse_csv_records(text.encode(), 3)
    assert remove_quotes(split(text.encode(), 3, block_bytes)) == remove_quotes(
        expected
    )


@hypothesis_settings(database=None, derandomize=True, deadline=None, max_examples=500)
@given(st.text('a";\n\r', max_size=120), st.integers(1, 30), st.integers(1, 9))
def test_byte_range_parsing_matches_single_pass(text, range_bytes, block_bytes):
    csv_bytes, records = text.encode(), []
    with patch.object(ranges, "BLOCK_BYTES", block_bytes):
        starts = range(0, len(csv_bytes) - range_bytes, range_bytes)
        scans = [
            ranges.scan_range(io.BytesIO(csv_bytes), start, start + range_bytes)
            for start in starts
        ]
    for byte_range in ranges.merge_range_scans(scans, len(csv_bytes)):
        assert byte_range["records_before"] == len(records)
        records += split(csv_bytes[byte_range["start"] : byte_range["end"]])
    assert records == split(csv_bytes)


def test_quote_in_unquoted_field_preserves_record_boundaries():
    assert split(b'1;12" DISC\n2;B\n', 2) == [("1", '12" DISC'), ("2", "B")]
    assert split(b'1;TUBO 1/2" LTDA;"a\nb";5,00', 4) == [
        ("1", 'TUBO 1/2" LTDA', "a\nb", "5,00")
    ]


def test_unclosed_quote_raises_at_record_size_limit(monkeypatch):
    monkeypatch.setattr("firmlake.sources.records.MAX_RECORD_BYTES", 1000)
    with pytest.raises(ValueError, match="a record is longer"):
        split(b'1;"open\n' + b"2;b\n" * 1000)


def test_corrupt_archive_raises_or_returns_original_content():
    csv_bytes = make_registry_csv([("1", "ALFA")] * 20)
    valid_zip = make_zip({"data": csv_bytes})
    for offset in range(len(valid_zip)):
        for corrupt_zip in (
            valid_zip[:offset],
            valid_zip[:offset] + b"\xff" + valid_zip[offset + 1 :],
        ):
            try:
                with ExitStack() as stack:
                    actual = unzip.open_text(
                        {"content": corrupt_zip}, stack, zipped=True
                    ).read()
            except unzip.DAMAGE:
                continue
            assert actual == csv_bytes


def test_storage_error_is_not_treated_as_corruption(tmp_path):
    with pytest.raises(unzip.StorageError) as exc_info:
        unzip.StoredFile(f"file:{tmp_path}/gone.zip")
    assert not isinstance(exc_info.value, unzip.DAMAGE)


def test_edge_case_field_parsing_matches_csv_module(spark, tmp_path):
    rng = random.Random(3)
    csv_bytes = make_registry_csv(
        [
            [make_edge_case_field(rng) for _ in range(rng.randint(1, 5))]
            for _ in range(9000)
        ]
    )
    folder = DownloadFolder.at(
        spark,
        write_files(
            tmp_path, {"a.zip": make_zip({"a": csv_bytes}), "a.csv": csv_bytes}
        ),
    )
    expected = [
        (n, *fields)
        for n, fields in enumerate(by_hand.parse_csv_records(csv_bytes, 3), 1)
    ]
    for df in (
        archives.read_zip_csv(folder.file("a.zip"), FIELDS),
        archives.read_registry_csv(folder.matching(CSV_PATTERN), FIELDS),
    ):
        assert_same_rows(df.select("record_no", *FIELDS), expected)


def test_large_archive_is_parsed_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "TASK_TEXT_BYTES", 100_000)
    monkeypatch.setattr("firmlake.sources.records.BLOCK_BYTES", 80_000)
    csv_bytes = make_registry_csv([(str(n), "two\nlines") for n in range(1, 100_001)])
    path = write_files(tmp_path, {"a.zip": make_zip({"a": csv_bytes})}) + "/a.zip"
    df = archives.read_zip_csv(FileSelection.at(spark, path), FIELDS)
    partition_counts = (
        df.filter("record_no = a").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 100_000
    assert max(row["count"] for row in partition_counts) < 30_000


def test_large_uncompressed_file_is_read_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "TASK_TEXT_BYTES", 200_000)
    csv_bytes = make_registry_csv(
        [(str(n), '\n"2";"looks like a record"\n') for n in range(1, 50_001)]
    )
    folder = DownloadFolder.at(
        spark, write_files(tmp_path, {"a.csv": csv_bytes, "b.csv": b"", "c.csv": b"1"})
    )
    df = archives.read_registry_csv(folder.matching(CSV_PATTERN), FIELDS)
    assert "text#" not in df._jdf.queryExecution().executedPlan().toString()
    partition_counts = (
        df.groupBy(spark_partition_id(), expr("record_no = a")).count().collect()
    )
    assert all(record_no_matches for _, record_no_matches, _ in partition_counts)
    assert sum(row["count"] for row in partition_counts) == 50_001
    assert max(row["count"] for row in partition_counts) < 15_000
    assert (
        archives.read_registry_csv(folder.file("missing.csv"), FIELDS).collect() == []
    )


def test_filesystem_source_matches_file_table(spark, messy_dir, tmp_path):
    download = by_hand.Download(messy_dir)
    folder = DownloadFolder.at(
        spark, write_files(tmp_path / "my downloads", download.files)
    )
    records_df, failures_df = archives.read_archives_tolerant(
        folder.subfolder("2026-02").archives("companies"), list("abcdefg")
    )
    assert_same_rows(records_df.drop("inner_path"), download.landed("companies"))
    errors_by_path = {row.file_path: row.error for row in failures_df.collect()}
    assert sorted(errors_by_path) == [
        f"2026-02/Empresas{n}.zip" for n in (2, 3, 4, 6, 7)
    ]
    assert "CRC" in errors_by_path["2026-02/Empresas3.zip"]


def test_ingests_bundles_from_filesystem(spark, messy_dir, tmp_path):
    folder = write_files(tmp_path / "download", by_hand.Download(messy_dir).files)
    target = str(tmp_path / "companies")
    result = ingest.land_bundled_companies(spark, folder, target)
    assert_same_rows(
        result.frame, loading.land_bundled_companies(spark, messy_dir).collect()
    )
    assert_same_rows(
        read_table(spark, archives.get_failures_path(target)).drop("error"),
        [("2026-02.zip", "2026-02/Empresas2.zip"), ("2026-02_2.zip", None)],
    )


def test_very_long_fields_and_records(spark, tmp_path):
    records = [
        ("1", '"long"\n' * 400_000, "3"),
        ("1", "2", *["3"] * 50_000),
        ("4", "5", "6"),
    ]
    folder = DownloadFolder.at(
        spark, write_files(tmp_path, {"a.csv": make_registry_csv(records)})
    )
    df = archives.read_registry_csv(folder.file("a.csv"), FIELDS).select(*FIELDS)
    assert_same_rows(df, [record[:3] for record in records])


def test_discovery_ignores_case_subfolders_and_partial_downloads(spark, tmp_path):
    names = [
        "Empresas0.zip",
        "x_EMPRE.ZIP",
        "Empresas1.zip.part",
        "old/Empresas2.zip",
        "Cnaes.zip",
    ]
    archives_df = discover_archives(
        spark, write_files(tmp_path, dict.fromkeys(names, b"12"))
    )
    assert_same_rows(archives_df, [("Empresas0.zip", 2), ("x_EMPRE.ZIP", 2)])


def test_nested_archive_read_returns_first_records_in_file_order(spark, tmp_path):
    inner_zip = make_zip({"data": make_registry_csv([(str(n),) for n in range(10)])})
    path = write_files(
        tmp_path, {"m.zip": make_zip({"m/a.zip": inner_zip, "m/b.zip": inner_zip[:-9]})}
    )
    bundle = FileSelection.at(spark, f"{path}/m.zip")
    head_df = archives.read_nested_zip_csv(bundle, "m/a.zip", ["n"], max_records=2)
    assert_same_rows(
        head_df, [("m.zip", "m/a.zip", 1, "0"), ("m.zip", "m/a.zip", 2, "1")]
    )
    with pytest.raises(MissingInputError, match="damaged"):
        archives.read_nested_zip_csv(bundle, "m/b.zip", ["n"])
    with pytest.raises(MissingInputError, match="missing"):
        archives.read_nested_zip_csv(bundle, "m/c.zip", ["n"])
    with pytest.raises(MissingInputError):
        FileSelection.at(spark, f"{path}/other.zip")


def test_returns_only_projected_columns(spark, tmp_path):
    records = [("0191", 'São; "J"\nfim\\', "1000,00"), ("0272", None, "5,00")]
    folder = DownloadFolder.at(
        spark, write_files(tmp_path, {"a.csv": make_registry_csv(records, "\n")})
    )
    df = archives.read_registry_csv(
        folder.file("a.csv"), project_layout(FIELDS, "a", "c")
    )
    assert df.columns[2:] == ["record_no", "a", "c"]
    assert_same_rows(df.select("a", "c"), [("0191", "1000,00"), ("0272", "5,00")])


def test_large_files_are_assigned_to_separate_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    files = {
        f"{n}.csv": b"x" * (5000 if n < parallelism else 5)
        for n in range(5 * parallelism)
    }
    partitioned_df = (
        DownloadFolder.at(spark, write_files(tmp_path, files))
        .matching(CSV_PATTERN)
        .spread()
    )
    assignments = partitioned_df.select("size", spark_partition_id()).collect()
    assert (
        len({partition_id for size, partition_id in assignments if size == 5000})
        == parallelism
    )


def test_inferred_type_fits_all_values(spark):
    rows = [("0191", "1", "1", "1,5", None), ("+191", " 1.0", "9" * 19, "1,5", None)]
    df = spark.createDataFrame(rows, "a STRING, b STRING, c STRING, d STRING, e STRING")
    assert_same_rows(
        infer_field_types(df, df.columns),
        [
            (0, "integer", 2, 1),
            (1, "number", 2, 1),
            (2, "number", 2, 2),
            (3, "text", 2, 1),
            (4, "text", 0, 0),
        ],
    )


def test_numbers_exceeding_double_precision_remain_distinct(spark):
    df = spark.createDataFrame([(str(2**63 + n),) for n in range(3)], "a STRING")
    assert_same_rows(infer_field_types(df, ["a"]), [(0, "number", 3, 3)])


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        (
            rng.choice([None, make_edge_case_field(rng)]),
            n,
            make_edge_case_field(rng) + "😀",
        )
        for n in range(3000)
    ]
    df = spark.createDataFrame(rows, "a STRING, n INT, b STRING")
    path = str(tmp_path / "export")
    export_csv(df.limit(5), path)
    assert export_csv(df, path) == 3000
    assert_same_rows(read_export(spark, path, df.schema), rows)
    assert next((tmp_path / "export").glob("*.csv")).read_bytes().startswith(b"a,n,b\n")
