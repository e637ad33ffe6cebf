"""Discover files in download folders and map them to their target tables.

A folder is backed either by a directory, whose files the executors open directly, or by a table
holding each file's binary content. Downstream code handles both the same way.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass, replace
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, least, lit, row_number, when

from firmlake.errors import MissingInputError
from firmlake.sizing import estimate_size_bytes
from firmlake.sources import filesystem

# Registry file naming: shard names contain a keyword, and the three lookup tables have fixed names.
SHARD_WORDS = {"companies": "EMPRE", "establishments": "ESTABELE"}
CODE_ARCHIVES = {
    "sectors": "Cnaes.zip",
    "cities": "Municipios.zip",
    "natures": "Naturezas.zip",
}

CSV_PATTERN = r"(?is)\.csv(?!.)"
BYTES_PER_TASK = 64 << 20
TASKS_PER_BATCH = 1024
# Spark's size estimate defaults to exabytes when the size of a source is unknown.
MAX_SIZE_ESTIMATE_BYTES = 1 << 50


@dataclass(frozen=True)
class FileSelection:
    """Files selected from the folder `prefix`, and the number of tasks to distribute them across.

    `frame` has `file_path`, `inner_path`, `role`, `size`, `error`, and `uri` or `content`. When
    `tasks` is 1, the listing's existing partitioning is preserved.
    """

    frame: DataFrame
    tasks: int
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, path: str | FileSelection) -> FileSelection:
        """Select the single file at `path`. A `FileSelection` is returned unchanged."""
        if isinstance(path, FileSelection):
            return path
        if not filesystem.exists(spark, path):
            raise MissingInputError(f"there is no file {path}")
        folder, name = posixpath.split(filesystem.qualify_path(spark, path))
        listing_df = list_scanned_files(
            spark.read.format("binaryFile").load(path), folder
        )
        return DownloadFolder.from_table(listing_df).file(name)

    def with_role(self, *roles: str) -> FileSelection:
        """Filter to the source files for the given tables."""
        if not CODE_ARCHIVES.keys() >= set(roles):
            return replace(self, frame=self.frame.filter(col("role").isin(*roles)))
        # Lookup tables are small, and filtering on exact paths allows predicate pushdown.
        paths = [self.prefix + CODE_ARCHIVES[role] for role in roles]
        return replace(
            self, frame=self.frame.filter(col("file_path").isin(paths)), tasks=1
        )

    def spread(self) -> DataFrame:
        """Balance files across partitions, largest first, since one file can take minutes.

        Files are ranked within hash buckets, each with its own partitions, to avoid a global sort.
        """
        if self.tasks == 1:
            return self.frame
        num_buckets = -(-self.tasks // TASKS_PER_BATCH)
        bucket = expr(f"pmod(hash(file_path, inner_path), {num_buckets})")
        tasks_per_bucket = self.tasks // num_buckets
        size_window = Window.partitionBy(bucket).orderBy(
            desc("size"), "file_path", "inner_path"
        )
        # Alternate the round-robin direction to pair the largest file with the next round's smallest.
        cycle_index = (row_number().over(size_window) - 1) % (2 * tasks_per_bucket)
        assigned_df = self.frame.withColumn(
            "_task",
            bucket * tasks_per_bucket
            + least(cycle_index, 2 * tasks_per_bucket - 1 - cycle_index),
        )
        return assigned_df.repartitionById(self.tasks, "_task").drop("_task")


@dataclass(frozen=True)
class DownloadFolder:
    """A view of one folder of a download. File paths are relative to the download's root."""

    listing: DataFrame
    tasks: int
    name: str = ""
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, path: str | DownloadFolder) -> DownloadFolder:
        """List the folder at `path` recursively. A `DownloadFolder` is returned unchanged."""
        if isinstance(path, DownloadFolder):
            return path
        if not filesystem.exists(spark, path):
            raise MissingInputError(f"there is no folder {path}")
        root = filesystem.qualify_path(spark, path)
        scan_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(root)
        )
        # The scan skips empty files, but an empty download must be reported as corrupt.
        paths = [
            re.sub(r"^(\w+):///", r"\1:/", unquote(uri)) for uri in scan_df.inputFiles()
        ]
        paths_df = spark.createDataFrame(
            pa.table({"path": pa.array(paths, pa.string())})
        )
        sizes_df = paths_df.join(
            scan_df.select("path", "length"), "path", "left"
        ).fillna({"length": 0})
        return cls(
            list_scanned_files(sizes_df, root),
            _estimate_task_count(scan_df),
            posixpath.basename(root),
        )

    @classmethod
    def from_table(cls, files_df: DataFrame) -> DownloadFolder:
        """Build a folder from `file_path` and `content` columns or `list_scanned_files` output."""
        if "uri" in files_df.columns:
            return cls(files_df, _estimate_task_count(files_df))
        listing_df = files_df.selectExpr(
            "file_path",
            "CAST(length(content) AS BIGINT) AS size",
            "CAST(NULL AS STRING) AS uri",
            "content",
        )
        # A table scan is already partitioned by size, and a shuffle would move all file contents.
        return cls(listing_df, tasks=1)

    def subfolder(self, name: str) -> DownloadFolder:
        return replace(self, name=name, prefix=f"{self.prefix}{name}/")

    def role(self) -> Column:
        """Return the target table for recognized files directly in this folder, otherwise null."""
        file_name = self._own_name()
        role = when(file_name.isNull(), None)
        for table, keyword in SHARD_WORDS.items():
            role = role.when(file_name.rlike(archive_pattern(keyword)), table)
        for table, archive_name in CODE_ARCHIVES.items():
            role = role.when(file_name == archive_name, table)
        return role

    def archives(self, *roles: str) -> FileSelection:
        """Select the source archives for the given tables."""
        return self._choose(lit(True), self.role(), self.tasks).with_role(*roles)

    def matching(self, pattern: str) -> FileSelection:
        """Select the files directly in this folder whose name matches a regex."""
        return self._choose(self._own_name().rlike(pattern), lit("file"), self.tasks)

    def file(self, name: str) -> FileSelection:
        """Select the file with exactly this name, if it exists."""
        return self._choose(col("file_path") == self.prefix + name, lit("file"), 1)

    def _choose(self, condition: Column, role: Column, tasks: int) -> FileSelection:
        filtered_df = self.listing.filter(
            col("file_path").startswith(self.prefix) & condition
        )
        null_string = expr("CAST(NULL AS STRING)")
        files_df = filtered_df.withColumns(
            {"role": role, "inner_path": null_string, "error": null_string}
        )
        return FileSelection(files_df, tasks, self.prefix)

    def _own_name(self) -> Column:
        relative_path = f"substr(file_path, {len(self.prefix) + 1})"
        file_name = expr(
            f"CASE WHEN NOT contains({relative_path}, '/') THEN {relative_path} END"
        )
        return when(col("file_path").startswith(self.prefix), file_name)


def archive_pattern(keyword: str = "") -> str:
    """Build a case-insensitive regex for names that contain `keyword` and end in '.zip'."""
    return rf"(?is){re.escape(keyword)}.*\.zip(?!.)"


def discover_archives(
    spark: SparkSession,
    folder: str | DownloadFolder,
    keyword: str = SHARD_WORDS["companies"],
) -> DataFrame:
    """List `file_path` and `size` of ZIPs directly in `folder` whose name contains `keyword`."""
    selection = DownloadFolder.at(spark, folder).matching(archive_pattern(keyword))
    return selection.frame.select("file_path", "size")


def list_scanned_files(scan_df: DataFrame, root: str) -> DataFrame:
    """List the files in a binaryFile scan of `root` without reading their content."""
    return scan_df.selectExpr(
        f"substr(path, {len(root.rstrip('/')) + 2}) AS file_path",
        "length AS size",
        "path AS uri",
        "CAST(NULL AS BINARY) AS content",
    )


def _estimate_task_count(files_df: DataFrame) -> int:
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(files_df)
    return (
        cores if size > MAX_SIZE_ESTIMATE_BYTES else max(cores, size // BYTES_PER_TASK)
    )
