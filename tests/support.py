"""Helpers for building inputs and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from firmlake.sources.landed import LANDED_SCHEMAS

# Make Spark plan queries on small inputs as it would on large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_table(folder, table: str, rows: list[dict], part: str | None = None) -> str:
    """Write rows as a landed Parquet table or one of its part files. Omitted columns are null."""
    columns = [column.split() for column in LANDED_SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[sql_type]) for name, sql_type in columns])
    path = Path(folder) / f"{table}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def run_duckdb(folder, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` against the Parquet tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    if hasattr(actual, "collect"):
        actual = actual.collect()
    actual = sorted(map(tuple, actual), key=_key)
    expected = sorted(map(tuple, expected), key=_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_registry_csv(records, line_end: str = "\r\n") -> bytes:
    """Serialize records as registry CSV: Latin-1, semicolon-delimited, every field quoted."""
    lines = [
        ";".join('"' + (f or "").replace('"', '""') + '"' for f in row)
        for row in records
    ]
    return "".join(line + line_end for line in lines).encode("latin-1")


def write_files(root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def list_data_files(table_path) -> set[Path]:
    return set(Path(table_path).rglob("*.parquet"))


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_shuffle_metrics(df, metric: str = "shuffleRecordsWritten") -> list[int]:
    """Execute `df` and return `metric` per shuffle: rows by default, raw bytes for 'dataSize'."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes.extend(children.apply(n) for n in range(children.size()))
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]


def _key(row: tuple):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
