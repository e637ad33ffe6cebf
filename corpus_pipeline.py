"""Process raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR TARGET_DIR

DATA_DIR contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output
of the previous one, and all but the last preserve their input columns. Each stage is materialized
before the next starts, so losing an executor only reruns tasks of the current stage. Every stage
returns an empty table for empty input.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from firmlake import build_session
from firmlake.llm.decontamination import drop_contaminated
from firmlake.llm.near_duplicates import drop_near_duplicates
from firmlake.llm.packing import pack_documents
from firmlake.llm.quality import filter_by_quality
from firmlake.llm.queries import read_corpus_table
from firmlake.llm.secrets import redact_secrets
from firmlake.llm.tokens import count_tokens
from firmlake.sources.tables import write_replace
from firmlake.workspace import discard, stage

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving all rows and leaving null text as null."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign tokens to training sequences. A document without text has only its end token."""
    return pack_documents(count_tokens(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the final output, freeing intermediate results once consumed."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    to_discard = []
    for name, transform in STAGES:
        staged = stage(transform(spark, docs, sf_dir))
        log.info("%s gave %d rows", name, staged.rows)
        discard(*to_discard)
        docs, to_discard = staged.frame, [staged]
    return docs


def publish(spark: SparkSession, data_dir: str, target_dir: str) -> dict[str, int]:
    """Write each stage's output to the table `target_dir/<stage>` and return the row counts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = {}
    for name, transform in STAGES:
        written = write_replace(
            transform(spark, docs, data_dir), f"{target_dir}/{name}"
        )
        docs, counts[name] = written.frame, written.rows
    return counts


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("target_dir")
    options = parser.parse_args()
    for stage_name, rows in publish(
        build_session(), options.data_dir, options.target_dir
    ).items():
        print(f"{stage_name}: {rows} rows")
