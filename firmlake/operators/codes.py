"""Look up labels in code lists. Duplicate codes produce one output row per match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from firmlake.operators.joins import skew_join
from firmlake.sizing import estimate_size_bytes

# Code lists are typically a few kilobytes. Above this size, they are joined like any large table.
BROADCAST_THRESHOLD_BYTES = 8 << 20
MAX_CODES_IN_FILTER = 100


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Check if a code list is small enough to broadcast. It does not grow with company count."""
    return estimate_size_bytes(lookup_df) <= BROADCAST_THRESHOLD_BYTES


def join_code_list(
    facts: DataFrame, lookup_df: DataFrame, code_col: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a code list, or a lookup table derived from one, on `code_col`."""
    if is_broadcastable(lookup_df):
        return facts.join(broadcast(lookup_df), code_col, how)
    return skew_join(facts, lookup_df, code_col, how)


def labels(codes: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Rename a code list's columns to match the table it will be joined to."""
    return codes.selectExpr(f"codigo AS {code_col}", f"descricao AS {label_col}")


def get_valid_labels(codes: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Return the distinct (code, label) pairs where neither value is null."""
    return labels(codes, code_col, label_col).dropna().distinct()


def count_code_occurrences(
    codes: DataFrame, code_col: str, count_col: str
) -> DataFrame:
    """Count how many times each code appears in the code list."""
    return codes.groupBy("codigo").count().toDF(code_col, count_col)


def distinct_labels(codes: DataFrame) -> DataFrame:
    """Return the distinct `descricao` values, including null."""
    return codes.select("descricao").distinct()


def build_label_prefilter(codes: DataFrame, code_col: str, label: str) -> Column:
    """Build an IN predicate on the label's codes, or a true literal if there are too many."""
    matching_df = codes.filter(col("descricao") == label).select("codigo")
    label_codes = [row.codigo for row in matching_df.take(MAX_CODES_IN_FILTER + 1)]
    return (
        col(code_col).isin(label_codes)
        if len(label_codes) <= MAX_CODES_IN_FILTER
        else lit(True)
    )


def join_nature(companies: DataFrame, natures: DataFrame) -> DataFrame:
    """Add `natureza` with an inner join, dropping companies with an unmatched legal nature."""
    nature_labels = labels(natures, "natureza_juridica", "natureza")
    return join_code_list(companies, nature_labels, "natureza_juridica")


def enrich_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add `setor`, which is null for unmatched activity codes."""
    return join_code_list(
        df, labels(sectors, "cnae_fiscal", "setor"), "cnae_fiscal", "left"
    )


def enrich_city(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add `cidade`, which is null for unmatched municipality codes."""
    return join_code_list(
        df, labels(cities, "cod_municipio", "cidade"), "cod_municipio", "left"
    )
