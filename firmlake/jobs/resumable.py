"""Resumable company load that neither loses nor duplicates records when interrupted.

Archives are loaded in batches. Each batch is written to its own partition and then committed by
recording its archives in a ledger. Readers see only committed batches. An uncommitted batch is
retried with the same batch ID, overwriting any partial output.
"""

import logging
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmlake import schemas
from firmlake.operators.cleaning import clean_companies
from firmlake.sources import filesystem
from firmlake.sources.archives import validate_archives
from firmlake.sources.downloads import FileSelection, DownloadFolder
from firmlake.sources.tables import (
    get_current_version_path,
    read_partitions,
    write_partition,
)

log = logging.getLogger(__name__)

# An interruption loses at most one batch, which is about a minute of work per core.
BATCH_BYTES_PER_CORE = 64 << 20
MAX_ARCHIVES_PER_BATCH = 10_000
LEDGER_SCHEMA = "file_path STRING, error STRING, batch INT"


@dataclass(frozen=True)
class ResumableLoad:
    """Incremental, resumable load of company archives into the `target` table."""

    spark: SparkSession
    target: str

    def run(
        self,
        snapshot: str | DownloadFolder,
        *,
        start_over: bool = False,
        stop_after: int | None = None,
        batch_bytes: int | None = None,
    ) -> int:
        """Load the archives not yet in the ledger and return the number processed.

        An initial load, or one with `start_over` set, overwrites the table. `stop_after` limits
        the number of archives in this run, e.g. to fit a maintenance window. Archives are added
        to a batch until it reaches `batch_bytes`, which by default scales with the core count.
        """
        archives = DownloadFolder.at(self.spark, snapshot).archives("companies")
        batch_id = 0 if start_over else self._finished_batches()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_processed, batch_bytes = 0, batch_bytes or BATCH_BYTES_PER_CORE * num_cores
        while num_processed != stop_after:
            pending_df = archives.frame
            if batch_id:
                pending_df = pending_df.join(self.ledger(), "file_path", "left_anti")
            limit = MAX_ARCHIVES_PER_BATCH
            limit = (
                limit if stop_after is None else min(limit, stop_after - num_processed)
            )
            candidates = (
                pending_df.select("file_path", "size").orderBy("file_path").take(limit)
            )
            offsets = accumulate((file.size for file in candidates), initial=0)
            selected = [
                file
                for file, offset in zip(candidates, offsets)
                if offset < batch_bytes
            ]
            if selected:
                batch_df = pending_df.filter(col("file_path") <= selected[-1].file_path)
                self._load(replace(archives, frame=batch_df), batch_id)
                batch_id = batch_id + 1
                num_processed = num_processed + len(selected)
            if len(selected) == len(candidates) < limit:
                break
        log.info("handled %d archives for %s", num_processed, self.target)
        return num_processed

    def rows(self) -> DataFrame:
        """Return the companies from committed batches, with their source archive's `file_path`."""
        schema = f"file_path STRING, {schemas.COMPANIES_SCHEMA}, batch INT"
        stored_df = read_partitions(self.spark, self._rows_path, schema)
        return stored_df.filter(f"batch < {self._finished_batches()}").drop("batch")

    def ledger(self) -> DataFrame:
        """Return every processed archive with its `batch` and, if it failed, its `error`."""
        return read_partitions(self.spark, self._ledger_path, LEDGER_SCHEMA)

    @property
    def _rows_path(self) -> str:
        return get_current_version_path(self.target)

    @property
    def _ledger_path(self) -> str:
        # Stored under the table path so that overwriting the table also clears the ledger.
        return f"{self._rows_path}/_load/ledger"

    def _finished_batches(self) -> int:
        return len(filesystem.list_names(self.spark, self._ledger_path, "batch=*"))

    def _load(self, files: FileSelection, batch_id: int) -> None:
        archives = validate_archives(files)
        records_df = archives.records(schemas.COMPANY_FIELDS_IN_USE)
        companies_df = clean_companies(records_df, "file_path", strip_key=False)
        if batch_id:
            write_partition(companies_df, self._rows_path, "batch", batch_id)
        else:
            writer = companies_df.withColumn("batch", lit(0)).write.partitionBy("batch")
            writer.option("partitionOverwriteMode", "STATIC").parquet(
                self._rows_path, "overwrite"
            )
        ledger_entries_df = archives.manifest.frame.select("file_path", "error")
        write_partition(ledger_entries_df, self._ledger_path, "batch", batch_id)
        archives.log_failures()
        archives.manifest.discard()


def continue_company_load(
    spark: SparkSession,
    snapshot: str | DownloadFolder,
    target: str,
    start_over: bool = False,
    stop_after: int | None = None,
) -> DataFrame:
    """Append the company archives not yet loaded into `target` and return its ledger."""
    load = ResumableLoad(spark, target)
    load.run(snapshot, start_over=start_over, stop_after=stop_after)
    return load.ledger()
