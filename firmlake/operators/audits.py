"""Audit the data that cleaning, joins and label lookups silently drop, duplicate or merge."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from firmlake import functions as fn
from firmlake.operators.board import MarketTables, weighted_aggregates
from firmlake.operators.codes import (
    join_code_list,
    count_code_occurrences,
    get_valid_labels,
)
from firmlake.operators.gold import KEY
from firmlake.operators.joins import skew_join

# The length of a company key, and the `matriz_filial` code of a head office.
KEY_LENGTH = 8
HEAD_OFFICE = 1

COVERAGE_CLASSES = ("matched", "company_only", "establishment_only", "null_key")
COVERAGE_METRICS = (
    "chaves",
    "linhas_empresas",
    "linhas_estabelecimentos",
    "linhas_gold",
)


def company_rules() -> dict[str, Column]:
    """Return the violation condition of each validation rule for raw companies."""
    is_invalid_nature = fn.strict_int_or_null("natureza_juridica").isNull()
    return {
        "key_null": expr(f"{KEY} IS NULL"),
        "key_too_long": expr(f"length({KEY}) > {KEY_LENGTH}"),
        "nature_not_integer": expr("natureza_juridica IS NOT NULL") & is_invalid_nature,
    }


def classify_keys(raw_companies: DataFrame, raw_establishments: DataFrame) -> DataFrame:
    """Return the match status (`situacao`) and counts per join key; matched keys share one row."""
    join_key = fn.normalize_key(KEY).alias("chave")
    keys = raw_companies.select(join_key, expr("true AS is_company")).union(
        raw_establishments.select(join_key, expr("false"))
    )
    status_sql = """CASE WHEN chave IS NULL THEN 'null_key' WHEN branches = 0 THEN 'company_only'
                        WHEN companies = 0 THEN 'establishment_only' ELSE 'matched' END"""
    return (
        keys.groupBy("chave")
        .agg(
            expr("count_if(is_company) AS companies"),
            expr("count_if(NOT is_company) AS branches"),
        )
        .selectExpr("*", f"{status_sql} AS situacao")
        .groupBy("situacao", expr("if(situacao = 'matched', NULL, chave) AS chave"))
        .agg(
            expr("count(chave) AS chaves"),
            expr("sum(companies) AS linhas_empresas"),
            expr("sum(branches) AS linhas_estabelecimentos"),
            expr(
                "sum(if(situacao = 'matched', companies * branches, 0)) AS linhas_gold"
            ),
        )
    )


def summarize_join_coverage(classified_keys: DataFrame) -> DataFrame:
    """Count the keys, source table rows and gold rows for each of the four match statuses."""
    aggregates = {
        status: [
            f"coalesce(sum({metric}) FILTER (WHERE situacao = '{status}'), 0) AS {metric}"
            for metric in COVERAGE_METRICS
        ]
        for status in COVERAGE_CLASSES
    }
    return _aggregate_named_rows(classified_keys, "situacao", aggregates)


def find_unmatched_rows(
    raw: DataFrame, classified_keys: DataFrame, status: str
) -> DataFrame:
    """Return the unmodified raw rows whose key is null or has the given match status."""
    unmatched_keys = classified_keys.filter(col("situacao") == status).select("chave")
    keyed_df = raw.withColumn("chave", fn.normalize_key(KEY))
    unmatched_df = skew_join(keyed_df, unmatched_keys, "chave", "left_semi").drop(
        "chave"
    )
    return unmatched_df.unionByName(raw.filter(f"{KEY} IS NULL"))


def find_branch_violations(raw_establishments: DataFrame) -> DataFrame:
    """Find companies with duplicate branch numbers or without exactly one head office.

    `linhas` counts a company's rows, `unidades` its distinct branch numbers, and `matrizes` the
    branches marked as head office. Rows without a branch number count as a single branch.
    """
    branches = (
        raw_establishments.groupBy(
            fn.normalize_key(KEY).alias(KEY),
            fn.normalize_key("cnpj_ordem").alias("branch"),
        )
        .agg(
            expr("count(*) AS listed"),
            bool_or(fn.parse_code("matriz_filial") == HEAD_OFFICE).alias("head"),
        )
        .filter(f"{KEY} IS NOT NULL")
    )
    return (
        branches.groupBy(KEY)
        .agg(
            expr("sum(listed) AS linhas"),
            expr("count(*) AS unidades"),
            expr("count_if(head) AS matrizes"),
        )
        .filter("linhas > unidades OR matrizes != 1")
    )


def find_code_violations(
    facts: DataFrame, code_col: str, codes: DataFrame
) -> DataFrame:
    """Find values of `code_col` that are missing, duplicated or unlabelled in the code list."""
    usage_counts = facts.groupBy(expr(f"{code_col} AS codigo")).agg(
        expr("count(*) AS qtd")
    )
    lookup_counts = codes.groupBy("codigo").agg(
        expr("count(*) AS listings"), expr("count(descricao) AS labels")
    )
    violation_sql = """CASE WHEN listings IS NULL THEN 'unknown' WHEN listings > 1 THEN 'repeated'
                      WHEN labels = 0 THEN 'unlabelled' END"""
    return (
        join_code_list(usage_counts, lookup_counts, "codigo", "left")
        .selectExpr(
            f"'{code_col}' AS campo", "codigo", f"{violation_sql} AS problema", "qtd"
        )
        .filter("problema IS NOT NULL")
    )


def count_nulls_and_parse_failures(
    raw: DataFrame, parsers: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Count null values and values that fail to parse, per field and shard."""
    checks = [
        struct(
            lit(field).alias("campo"),
            isnull(field).alias("missing"),
            when(parse(field).isNull(), col(field)).alias("lost"),
        )
        for field, parse in parsers.items()
    ]
    most_common_failure_sql = (
        "min_by(lost, struct(-count, lost)) FILTER (WHERE lost IS NOT NULL)"
    )
    return (
        raw.select("shard", inline(array(*checks)))
        .groupBy("campo", "shard", "missing", "lost")
        .count()
        .groupBy("campo", "shard")
        .agg(
            expr("sum(count) AS qtd"),
            expr("sum(if(missing, count, 0)) AS nulos"),
            expr("sum(if(lost IS NULL, 0, count)) AS ilegiveis"),
            expr(f"{most_common_failure_sql} AS exemplo"),
        )
    )


def find_shared_city_names(weighted_gold: DataFrame, cities: DataFrame) -> DataFrame:
    """Return row counts and capital per municipality code for names shared by multiple codes."""
    shared_names = (
        get_valid_labels(cities, "cod_municipio", "cidade")
        .selectExpr("*", "count(*) OVER (PARTITION BY cidade) AS codes")
        .filter("codes > 1")
    )
    totals = weighted_gold.groupBy("cod_municipio").agg(*weighted_aggregates())
    share_sql = "try_divide(CAST(held AS DOUBLE), sum(held) OVER (PARTITION BY cidade))"
    return (
        shared_names.join(totals, "cod_municipio", "left")
        .selectExpr("*", "coalesce(capital_total, 0) AS held")
        .selectExpr(
            "cidade",
            "cod_municipio",
            "coalesce(qtd, 0) AS qtd",
            "held AS capital_total",
            f"{share_sql} AS fatia",
        )
    )


def reconcile_stages(market: MarketTables, natures: DataFrame) -> DataFrame:
    """Compute row counts, company counts and capital at each stage from load to dashboard.

    Each join side is aggregated to one row per key and the totals are derived from the join
    fan-out, so no stage has to be materialized.
    """
    companies = _with_code_counts(
        market.companies, natures, "natureza_juridica", "natures"
    )
    nature_fanout_sql = "if(capital_social > 0, coalesce(natures, 0), 0)"
    company_totals = companies.groupBy(KEY).agg(
        expr("count(*) AS loaded"),
        fn.total_amount("capital_social").alias("loaded_capital"),
        expr("count_if(capital_social > 0) AS funded"),
        fn.total_amount("greatest(capital_social, 0)").alias("funded_capital"),
        expr(f"sum({nature_fanout_sql}) AS paired"),
        fn.total_amount(f"capital_social * {nature_fanout_sql}").alias(
            "paired_capital"
        ),
    )
    branches = _with_code_counts(
        market.establishments, market.sectors, "cnae_fiscal", "sectors"
    )
    branches = _with_code_counts(branches, market.cities, "cod_municipio", "cities")
    branch_totals = branches.groupBy(KEY).agg(
        expr("count(*) AS branches"),
        expr("sum(coalesce(sectors, 1) * coalesce(cities, 1)) AS labelled"),
    )
    # Stage name -> (base company row count, fan-out multiplier).
    stages = {
        "loaded": ("loaded", "1"),
        "report": ("funded", "1"),
        "profile": ("paired", "1"),
        "gold": ("loaded", "branches"),
        "gold_positive": ("funded", "branches"),
        "board": ("funded", "labelled"),
    }
    aggregates = {
        name: [
            f"coalesce(sum({base} * {fanout}), 0) AS qtd",
            f"count({KEY}) FILTER (WHERE {base} * {fanout} > 0) AS empresas",
            f"coalesce(sum({base}_capital * {fanout}), 0) AS capital_total",
        ]
        for name, (base, fanout) in stages.items()
    }
    return _aggregate_named_rows(
        company_totals.join(branch_totals, KEY, "left"), "etapa", aggregates
    )


def infer_field_types(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Infer the narrowest type per field position (`campo`), with non-null and distinct counts."""
    value_counts = (
        records.selectExpr(f"posexplode(array({', '.join(fields)})) AS (campo, text)")
        .filter("text IS NOT NULL")
        .groupBy("campo", "text")
        .count()
        .withColumn("real", fn.canonical_number("text"))
        .selectExpr(
            "campo",
            "count",
            "real",
            r"CASE WHEN text RLIKE r'^[+-]?\d+\z' THEN try_cast(text AS BIGINT) END AS whole",
        )
    )
    field_types = value_counts.groupBy("campo").agg(
        expr(
            """CASE count(*) WHEN count(whole) THEN 'integer' WHEN count(real) THEN 'number'
                             ELSE 'text' END AS tipo"""
        ),
        expr("sum(count) AS preenchidos"),
        expr("""CASE count(*) WHEN count(whole) THEN count(DISTINCT whole)
                             WHEN count(real) THEN count(DISTINCT real)
                             ELSE count(*) END AS distintos"""),
    )
    positions = records.sparkSession.range(0, len(fields), numPartitions=1)
    return (
        positions.selectExpr("CAST(id AS INT) AS campo")
        .join(field_types, "campo", "left")
        .fillna({"tipo": "text", "preenchidos": 0, "distintos": 0})
    )


def _with_code_counts(
    facts: DataFrame, codes: DataFrame, code_col: str, count_col: str
) -> DataFrame:
    return join_code_list(
        facts, count_code_occurrences(codes, code_col, count_col), code_col, "left"
    )


def _aggregate_named_rows(
    df: DataFrame, label_col: str, aggregates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute one row of aggregates per name in a single pass, even if `df` is empty."""
    structs = [
        f"struct('{name}' AS {label_col}, {', '.join(exprs)})"
        for name, exprs in aggregates.items()
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS rows").selectExpr(
        "inline(rows)"
    )
