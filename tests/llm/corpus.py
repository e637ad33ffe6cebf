"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string

from tests.support import read_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
LAST = float("inf")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from pronounceable pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [a + b for a in "tnshrl" for b in "eaoi"]

    def make_word(word_id: int) -> str:
        return syllables[word_id % 24] + (
            make_word(word_id // 24) if word_id >= 24 else "n"
        )

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def frame(spark, rows, schema: str = DOCS_SCHEMA, num_partitions: int = 3):
    return spark.createDataFrame(list(rows), schema).coalesce(num_partitions)


def with_conflicting_columns(df, *names: str):
    """Add string columns to `df` whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", "'extra' AS `a.b`", *(f"'extra' AS `{name}`" for name in names)
    )


def sample_documents(data_dir) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def write_tables(data_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_native_plan(df, shuffles: bool = True) -> None:
    """Assert that the physical plan has no UDFs and, if `shuffles` is false, no exchanges."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|UDF", plan)
    assert shuffles or "Exchange" not in plan
