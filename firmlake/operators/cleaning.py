"""Parse raw text into typed rows. Cleaning never drops a row."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from firmlake import functions as fn
from firmlake.functions.dates import BACKFILL_END, BACKFILL_START


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union all shards by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, shards)


def clean_companies(raw: DataFrame, *extra: str, strip_key: bool = True) -> DataFrame:
    """Clean the key, name, legal nature and capital, passing `extra` columns through."""
    return raw.select(
        (
            fn.normalize_key("cnpj_basico").alias("cnpj_basico")
            if strip_key
            else "cnpj_basico"
        ),
        fn.normalize_name("razao_social").alias("razao_social"),
        fn.parse_code("natureza_juridica").alias("natureza_juridica"),
        fn.parse_capital("capital_social").alias("capital_social"),
        *extra,
    )


def cast_company_sample(raw: DataFrame) -> DataFrame:
    """Apply minimal casts for a sample load: numeric key, raw name, null for an invalid nature."""
    return raw.select(
        fn.parse_digits("cnpj_basico").alias("cnpj_basico"),
        "razao_social",
        fn.parse_code_or_null("natureza_juridica").alias("natureza_juridica"),
        fn.parse_capital("capital_social").alias("capital_social"),
    )


def clean_establishments(raw: DataFrame, *extra: str) -> DataFrame:
    """Clean the key, opening date, activity and city codes, passing `extra` columns through."""
    return raw.select(
        fn.normalize_key("cnpj_basico").alias("cnpj_basico"),
        fn.parse_compact_date("data_abertura").alias("data_abertura"),
        fn.parse_code("cnae_fiscal").alias("cnae_fiscal"),
        fn.parse_code("cod_municipio").alias("cod_municipio"),
        *extra,
    )


def clean_codes(raw: DataFrame, trim_labels: bool = False) -> DataFrame:
    """Parse `codigo` as a number. Unparseable codes become null and never match in a join."""
    return raw.select(
        fn.parse_code_or_null("codigo").alias("codigo"),
        fn.strip_label("descricao").alias("descricao") if trim_labels else "descricao",
    )


def filter_positive_capital(df: DataFrame) -> DataFrame:
    """Keep the rows used for metrics, excluding zero, negative and unparseable capital."""
    return df.filter("capital_social > 0")


def with_placeholder_dates(
    companies: DataFrame,
    seed: int = 0,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Add a deterministic synthetic `data_abertura`, flagged by `data_simulada`."""
    keyed_df = companies.withColumn("_key", fn.normalize_key("cnpj_basico"))
    opening_date = fn.backfill_date("_key", start, end, seed)
    return keyed_df.withColumns(
        {"data_abertura": opening_date, "data_simulada": lit(True)}
    ).drop("_key")
