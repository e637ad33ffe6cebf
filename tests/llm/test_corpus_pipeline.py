"""End-to-end corpus pipeline tests. The documents, benchmark item and password are synthetic."""

import corpus_pipeline
from firmlake.sources.tables import read_table
from tests.llm.corpus import frame, prose, with_conflicting_columns, write_tables
from tests.llm.test_packing import (
    validate_packing_and_get_fill_rate,
    count_document_tokens,
)
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
ITEMS_SCHEMA = "item_id BIGINT, text STRING"
CONFLICTING_COLUMNS = "kept", "doc", "digest", "found", "secrets", "n_tokens"


def documents(rows):
    return [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]


def test_each_stage_writes_expected_rows_and_preserves_extra_columns(spark, tmp_path):
    benchmark_text = prose("item", 20)
    clean = [
        (1, prose(1, 200)),
        (2, prose(2, 20_000)),
        (3, prose(3, 60)),
        (None, prose(4, 60)),
    ]
    low_quality = [(10, None), (11, ""), (12, "too short"), (13, "again and " * 50)]
    duplicates = [(20, prose(1, 200)), (21, prose(1, 190)), clean[2]]
    contaminated = [(30, f"{prose(30, 60)} {benchmark_text}")]
    unredacted = [(40, f"{prose(40, 60)} password=made-up-password end")]
    redacted = [(40, f"{prose(40, 60)} [SECRET] end")]
    docs_df = frame(
        spark,
        documents(clean + low_quality + duplicates + contaminated + unredacted),
        DOCUMENTS_SCHEMA,
    )
    data_dir = write_tables(
        tmp_path,
        documents=with_conflicting_columns(docs_df, *CONFLICTING_COLUMNS),
        benchmark=frame(spark, [(1, benchmark_text)], ITEMS_SCHEMA),
    )

    corpus_pipeline.publish(spark, data_dir, f"{data_dir}/out")

    for stage, rows in {
        "quality_rules": clean + duplicates + contaminated + unredacted,
        "near_duplicates": clean + contaminated + unredacted,
        "decontamination": clean + unredacted,
        "secret_scans": clean + redacted,
    }.items():
        expected = [
            (*row, *["extra"] * (1 + len(CONFLICTING_COLUMNS)))
            for row in documents(rows)
        ]
        assert_same_rows(read_table(spark, f"{data_dir}/out/{stage}"), expected)
    placements = read_table(spark, f"{data_dir}/out/packing").collect()
    assert (
        validate_packing_and_get_fill_rate(
            placements, count_document_tokens(clean + redacted)
        )
        > 0.9
    )


def test_empty_tables(spark, tmp_path):
    tables = {
        "documents": frame(spark, [], DOCUMENTS_SCHEMA),
        "benchmark": frame(spark, [], ITEMS_SCHEMA),
    }
    assert corpus_pipeline.run(spark, write_tables(tmp_path, **tables)).collect() == []
