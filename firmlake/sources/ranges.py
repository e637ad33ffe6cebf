"""Divide an uncompressed CSV file on shared storage into record-aligned splits, in parallel.

Whether a line feed is inside a quoted field depends on the preceding text, so each byte range is
scanned speculatively from both quote states. Merging these small summaries in file order resolves
the actual states, the record boundaries and the preceding record counts. No text is shuffled.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa

from firmlake.sources.records import (
    BLOCK_BYTES,
    MAX_RECORD_BYTES,
    RecordBlock,
    read_blocks,
)
from firmlake.sources.unzip import open_file

# Prefixes that start the parser outside and inside a quoted field, respectively.
LEAD_INS = b"", b'"\n'
OUTCOME = pa.struct({"quoted": pa.bool_(), "records": pa.int64(), "end": pa.int64()})


def scan_range(stream: BinaryIO, start: int, end: int) -> list[dict]:
    """Scan the lines that begin in the byte range (`start`, `end`] from both initial quote states.

    Each outcome holds the final `quoted` state, the count of completed `records`, and the `end`
    offset of the last one (0 if none). A range starting at 0 also includes the file's first line.
    """
    outcomes = [{"quoted": bool(prefix), "records": 0, "end": 0} for prefix in LEAD_INS]
    stream.seek(start)
    offset = start + len(_read_rest_of_line(stream)) if start else 0
    while offset <= end:
        if not (
            lines := stream.read(min(BLOCK_BYTES, end - offset))
            + _read_rest_of_line(stream)
        ):
            break
        # The two quote states converge quickly, after which they share a single scan.
        quote_states = {outcome["quoted"] for outcome in outcomes}
        blocks = {
            quoted: RecordBlock(LEAD_INS[quoted] + lines) for quoted in quote_states
        }
        for outcome in outcomes:
            block = blocks[outcome["quoted"]]
            parsed_bytes = len(block.text) - len(LEAD_INS[outcome["quoted"]])
            outcome.update(
                quoted=parsed_bytes < len(lines),
                records=outcome["records"] + len(block),
            )
            if parsed_bytes > 0:
                outcome["end"] = offset + parsed_bytes
        offset += len(lines)
    return outcomes


def merge_range_scans(scans: Iterable[list[dict]], size: int) -> Iterator[dict]:
    """Yield a file's splits, given the ordered scan results for all but its last range."""
    start, records_before, quoted = 0, 0, False
    for outcomes in scans:
        outcome = outcomes[quoted]
        if outcome["end"]:
            yield {
                "start": start,
                "end": outcome["end"],
                "records_before": records_before,
            }
            start = outcome["end"]
            records_before = records_before + outcome["records"]
        quoted = outcome["quoted"]
    yield {"start": start, "end": size, "records_before": records_before}


def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each range's `outcomes`. A file's last range is skipped, so small files need no scan."""

    def scan(file_range: dict) -> list[dict] | None:
        if file_range["end"] >= file_range["size"]:
            return None
        with ExitStack() as stack:
            return scan_range(
                open_file(file_range, stack), file_range["start"], file_range["end"]
            )

    for batch in batches:
        outcomes = pa.array(map(scan, batch.to_pylist()), pa.list_(OUTCOME))
        yield batch.append_column("outcomes", outcomes)


def list_pieces(scanned: pa.Table) -> pa.Table:
    """Convert one file's scanned ranges to record-aligned splits with `records_before` counts."""
    *preceding_ranges, last_range = scanned.sort_by("start").to_pylist()
    splits = merge_range_scans(
        (file_range["outcomes"] for file_range in preceding_ranges), last_range["size"]
    )
    schema = scanned.drop_columns("outcomes").schema
    return pa.Table.from_pylist([{**last_range, **split} for split in splits], schema)


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, RecordBlock]]:
    """Yield the blocks of each split with their file metadata and preceding record count."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        with ExitStack() as stack:
            stream, records_before = open_file(split, stack), split["records_before"]
            stream.seek(split["start"])
            for block in read_blocks(stream, split["end"] - split["start"]):
                yield {**split, "records_before": records_before}, block
                records_before += len(block)


def _read_rest_of_line(stream: BinaryIO) -> bytes:
    line = stream.readline(MAX_RECORD_BYTES + 1)
    if len(line) > MAX_RECORD_BYTES:
        raise ValueError(f"a record is longer than {MAX_RECORD_BYTES} bytes")
    return line
