"""Read zipped registry CSV on the executors.

Archives are read in two passes. The first only inflates them, so that a damaged one is known
before any of its rows is used. The second cuts the text into blocks of whole records, and takes
the wanted fields from each. A deflate stream cannot be split, but blocks can be dealt out: when one
archive is larger than a task's fair share, parsing and writing it are spread over the cluster.
"""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.errors import MissingInputError
from firmlake.schemas import build_string_schema
from firmlake.sources import ranges, records, unzip
from firmlake.sources.downloads import FileSelection
from firmlake.sources.tables import WriteResult, write_replace
from firmlake.workspace import StagedTable, run_concurrently, stage

log = logging.getLogger(__name__)

cloudpickle.register_pickle_by_value(ranges)
cloudpickle.register_pickle_by_value(records)
cloudpickle.register_pickle_by_value(unzip)

MANIFEST = (
    "file_path STRING, inner_path STRING, role STRING, "
    "text_bytes BIGINT, records BIGINT, error STRING"
)
BLOCKS = "file_path STRING, inner_path STRING, records_before BIGINT, text BINARY"
OUTCOMES = "outcomes ARRAY<STRUCT<quoted: BOOLEAN, records: BIGINT, end: BIGINT>>"

# Text below the first size is parsed where it is inflated; no task should get more than the second.
SMALL_TEXT_BYTES = 4 << 20
TASK_TEXT_BYTES = 256 << 20

LOGGED_FAILURES = 20

# The names of a file's fields in order, with None for a field that is not wanted.
Layout = Sequence[str | None]


@dataclass(frozen=True)
class Archives:
    """Archives that have been checked, with the manifest of what was found in each."""

    files: FileSelection
    manifest: StagedTable

    @property
    def found(self) -> int:
        return self.manifest.rows

    @property
    def failed(self) -> int:
        return self.manifest.metrics["failed"]

    @property
    def sound_roles(self) -> set[str]:
        """The roles that have at least one undamaged archive."""
        return set(self.manifest.metrics["sound_roles"])

    def failures(self) -> DataFrame:
        """`file_path`, `inner_path` and `error` of each damaged archive."""
        return self.manifest.frame.where("error IS NOT NULL").select(
            "file_path", "inner_path", "error"
        )

    def log_failures(self) -> None:
        if not self.failed:
            return
        log.warning(
            "%d of %d archives are damaged and give no rows", self.failed, self.found
        )
        for path, inner_path, error in (
            self.failures().orderBy("file_path").take(LOGGED_FAILURES)
        ):
            log.warning("%s: %s", f"{path}!{inner_path}" if inner_path else path, error)

    def report_failures(self, table: str) -> None:
        """Log the damaged archives and keep their full list beside their target `table`."""
        write_replace(self.failures(), get_failures_path(table))
        self.log_failures()

    def publish(self, rows: DataFrame, target: str) -> WriteResult:
        """Replace `target` by rows from these archives and report the damaged ones.

        If no archive is sound, the old table stays.
        """
        if not self.sound_roles:
            log.warning("there is no sound archive to load; %s stays as it was", target)
        written, _ = run_concurrently(
            rows.sparkSession,
            partial(write_replace, rows, target, keep_if_empty=not self.sound_roles),
            partial(self.report_failures, target),
        )
        return written

    def require_sound(self, description: str) -> "Archives":
        """Stop unless there is an archive and none is damaged."""
        if not self.found:
            raise MissingInputError(f"{description} is missing")
        if self.failed:
            self.log_failures()
            raise MissingInputError(f"{description} is damaged")
        return self

    def records(
        self, fields: Layout, role: str | None = None, max_records: int | None = None
    ) -> DataFrame:
        """The records of the sound archives, optionally only the first ones of each.

        Columns are `file_path`, `inner_path`, `record_no` and `fields` as untouched text.
        """
        files = self.files.with_role(role) if role else self.files
        if self.failed:
            damaged = self.failures().selectExpr(
                "file_path AS path", "inner_path AS inner"
            )
            same = expr("file_path = path AND inner_path <=> inner")
            files = replace(files, frame=files.frame.join(damaged, same, "left_anti"))
        sizes = self.manifest.metrics
        return _read(
            files, fields, True, sizes["text_bytes"], sizes["largest"], max_records
        )


def validate_archives(files: FileSelection, count_records: bool = False) -> Archives:
    """Test every archive, measuring its text in bytes or, on request, in records."""
    schema = StructType.fromDDL(MANIFEST)
    verify = partial(
        unzip.verify, schema=to_arrow_schema(schema), count_records=count_records
    )
    manifest = stage(
        files.spread().mapInArrow(verify, schema),
        failed=expr("count(error)"),
        sound_roles=expr("collect_set(CASE WHEN error IS NULL THEN role END)"),
        text_bytes=expr("sum(text_bytes)"),
        largest=expr("max(text_bytes)"),
    )
    return Archives(files, manifest)


def list_nested_archives(bundles: FileSelection, pattern: str) -> FileSelection:
    """The archives inside ZIPs of ZIPs whose full member name matches a regular expression."""
    members = partial(unzip.list_members, pattern=pattern)
    return replace(
        bundles, frame=bundles.spread().mapInArrow(members, bundles.frame.schema)
    )


def read_zip_csv(
    files: FileSelection,
    fields: Layout,
    max_records: int | None = None,
    description: str = "an archive",
) -> DataFrame:
    """The records of each archive's first member. A missing or damaged archive stops the read."""
    archives = validate_archives(files).require_sound(description)
    archives.manifest.discard()
    return archives.records(fields, max_records=max_records)


def read_nested_zip_csv(
    bundle: FileSelection,
    inner_path: str,
    fields: Layout,
    max_records: int | None = None,
) -> DataFrame:
    """The records of the archive `inner_path` in a bundle. It must be there and sound."""
    inner = list_nested_archives(bundle, rf"\A{re.escape(inner_path)}\Z")
    return read_zip_csv(
        inner, fields, max_records, f"the bundle or its member {inner_path}"
    )


def read_archives_tolerant(
    files: FileSelection, fields: Layout, max_records: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The records of the sound archives, and the list of the damaged ones."""
    archives = validate_archives(files)
    return archives.records(fields, max_records=max_records), archives.failures()


def read_registry_csv(files: FileSelection, fields: Layout) -> DataFrame:
    """The records of unpacked files. Unlike a multi-line CSV scan, this splits large ones.

    Files on storage are read in byte ranges, so that no task reads the whole of a large one.
    """
    total, largest, enclosed = files.frame.selectExpr(
        "zeroifnull(sum(size))",
        "max(size)",
        "any(uri IS NULL OR inner_path IS NOT NULL)",
    ).first()
    if enclosed:
        return _read(files, fields, False, total, largest)
    share, tasks = _compute_task_sizing(files, total)
    spans = (
        files.frame.where("size > 0")
        .withColumn("start", expr(f"explode(sequence(0L, size - 1, {share}))"))
        .withColumns(
            {"end": col("start") + share, "records_before": lit(0).cast("long")}
        )
    )
    outcomes = StructType.fromDDL(OUTCOMES)
    scanned = spans.repartition(tasks).mapInArrow(
        ranges.scan_ranges, StructType([*spans.schema, *outcomes])
    )
    pieces = scanned.groupBy("uri").applyInArrow(ranges.list_pieces, spans.schema)
    return _parse_blocks(pieces.repartition(tasks), ranges.cut_pieces, fields)


def get_failures_path(table: str) -> str:
    """The table that lists the archives which could not be loaded into `table`."""
    return f"{table}_failures"


def _read(
    files: FileSelection,
    fields: Layout,
    zipped: bool,
    total_bytes: int | None,
    largest_bytes: int | None,
    max_records: int | None = None,
) -> DataFrame:
    """Cut and split the files. Blocks are shuffled only if one file is too much for a task."""
    source = files.spread()
    blocks = partial(unzip.cut_blocks, zipped=zipped, max_records=max_records)
    share, tasks = _compute_task_sizing(files, total_bytes or 0)
    if (largest_bytes or 0) > share:
        source = _repartition_blocks(source, blocks, tasks)
        blocks = unzip.receive_blocks
    rows = _parse_blocks(source, blocks, fields)
    return rows if max_records is None else rows.where(col("record_no") <= max_records)


def _compute_task_sizing(files: FileSelection, total_bytes: int) -> tuple[int, int]:
    """The bytes of text for one task, and the number of tasks."""
    cores = files.frame.sparkSession.sparkContext.defaultParallelism
    share = min(max(total_bytes // cores, SMALL_TEXT_BYTES), TASK_TEXT_BYTES)
    return share, max(cores, total_bytes // share)


def _parse_blocks(source: DataFrame, blocks: Callable, fields: Layout) -> DataFrame:
    positions = {name: position for position, name in enumerate(fields) if name}
    schema = f"file_path STRING, inner_path STRING, record_no BIGINT, {build_string_schema(positions)}"
    return source.mapInArrow(
        lambda batches: unzip.split_fields(blocks(batches), positions), schema
    )


def _repartition_blocks(files: DataFrame, cut: Callable, tasks: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))
    blocks = files.mapInArrow(
        lambda batches: unzip.serialize_blocks(cut(batches), schema), BLOCKS
    )
    return blocks.repartition(tasks, "file_path", "inner_path", "records_before")
