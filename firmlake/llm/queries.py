"""Predefined reports that take `(spark, data_dir)` and run one operator over a whole table.

Reports return counts and digests instead of full text, so two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    transform,
)

from firmlake.llm.chat import ChatTemplate, format_chats, merge_chat_parts
from firmlake.llm.decontamination import find_contamination
from firmlake.llm.expressions import sha256_of, split_words
from firmlake.llm.language_model import score_documents
from firmlake.llm.main_text import (
    extract_main_text,
    label_by_markup,
    sample_pages,
    train_page_model,
)
from firmlake.llm.near_duplicates import find_near_duplicate_groups
from firmlake.llm.packing import pack_documents
from firmlake.llm.quality import BASE_RULES, assess_quality
from firmlake.llm.secrets import SECRET_PATTERNS, find_secrets
from firmlake.llm.substrings import remove_repeated_passages
from firmlake.llm.tokens import count_tokens
from firmlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    classify_urls,
    train_url_model,
)
from firmlake.sizing import estimate_size_bytes
from firmlake.sources.landed import landed_path
from firmlake.workspace import stage

# Text processing is costly enough to justify one task per MiB, but a scan cannot split a row group.
MIN_TASK_BYTES = 1 << 20
ROW_GROUP_BYTES = 128 << 20

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning if too few row groups limit parallelism."""
    df = spark.read.parquet(landed_path(data_dir, table))
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    if (
        size_bytes // ROW_GROUP_BYTES < n_partitions
        and len(df.inputFiles()) < n_partitions
    ):
        return df.repartition(n_partitions)
    return df


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in earlier documents."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha256_of(split_words("text"), " ").alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by log10 probability under a trigram model trained on 6/7 of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores_df = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out
    )
    return scores_df.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id and the size of each document's near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known-pattern credentials per document and list all spans, including random tokens."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha256_of(format_spans(filter_spans(*known_kinds)), ",").alias("base_sha256"),
        array_join(format_spans("secrets"), ",").alias("spans"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with explicit article markup."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    staged_labels = stage(label_by_markup(sample_pages(pages_df.select("html"))))
    model = train_page_model(staged_labels.frame)
    staged_labels.discard()
    n_chars = length("text").cast("long").alias("n_chars")
    return extract_main_text(pages_df, model).select("page_id", "url", "text", n_chars)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document's tokens to packed sequences of 512 to 8,192 tokens."""
    return pack_documents(count_tokens(read_corpus_table(spark, data_dir, "documents")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and the items matched."""
    docs_df, items_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs_df, items_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha256_of(col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main signals, whether it fails a base rule, and whether it is kept."""
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed_df = assess_quality(
        read_corpus_table(spark, data_dir, "documents"), report=signals
    )
    base_failed = greatest(*(rule.rejects(col) for rule in BASE_RULES))
    return assessed_df.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by `URL_RULES`, falling back to a tree model trained on rule matches."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages_df, URL_RULES, train_url_model(apply_url_rules(pages_df, URL_RULES))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def chat_round_trip(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse them back, and hash the turns and the text used for the loss."""
    loss_texts = F.filter("segments", lambda segment: segment.loss).text
    chats_df = merge_chat_parts(format_chats(turns_df, template)).withColumns(
        {
            "formatted": array_join("segments.text", ""),
            "masked": template.unescape(array_join(loss_texts, "")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return chats_df.withColumn("turns", template.read_turns(col("formatted"))).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha256_of(lines, "").alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "problem",
    )
