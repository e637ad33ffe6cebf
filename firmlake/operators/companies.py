"""Company-level operators: deduplication, monthly snapshot comparison and branch aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    mode,
    nullif,
    nvl2,
    size,
    when,
)

from firmlake import functions as fn
from firmlake.operators.cleaning import clean_companies
from firmlake.operators.gold import KEY
from firmlake.schemas import COMPANY_VALUES

RECORD_ORDER = ("shard", "record_no")

# Band labels for keys missing from a snapshot and for companies without positive capital.
ABSENT, NO_CAPITAL = "Ausente", "Sem capital"


def keep_last_per_key(
    df: DataFrame,
    order_by: Sequence[str],
    value_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return `value_cols` from the last row per non-null key by `order_by`, plus `extra_aggs`.

    Uses an aggregate instead of a window so that duplicates are reduced before the shuffle.
    """
    last_record = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS _last"
    )
    aggregated = (
        df.filter(f"{KEY} IS NOT NULL").groupBy(KEY).agg(last_record, *extra_aggs)
    )
    return aggregated.selectExpr(KEY, "_last.*", *aggregated.columns[2:])


def get_latest_companies(
    raw: DataFrame, value_cols: Sequence[str] = COMPANY_VALUES
) -> DataFrame:
    """Clean raw companies and return `value_cols` from each key's last record in the delivery."""
    passthrough_cols = [
        name for name in value_cols if name not in (*COMPANY_VALUES, *RECORD_ORDER)
    ]
    return keep_last_per_key(
        clean_companies(raw, *RECORD_ORDER, *passthrough_cols), RECORD_ORDER, value_cols
    )


def deduplicate_companies(raw: DataFrame) -> DataFrame:
    """Deduplicate like `get_latest_companies`, adding a record count and conflict flag per key."""
    values_struct = f"struct({', '.join(COMPANY_VALUES)})"
    return keep_last_per_key(
        clean_companies(raw, *RECORD_ORDER),
        RECORD_ORDER,
        COMPANY_VALUES,
        expr("count(*) AS qtd"),
        expr(f"min({values_struct}) != max({values_struct}) AS conflito"),
    )


def diff_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between two deduplicated monthly snapshots."""
    return (
        _join_snapshots(prior, current, COMPANY_VALUES)
        .filter("NOT before <=> after")
        .selectExpr(
            KEY,
            """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                    ELSE 'changed' END AS mudanca""",
            "before.razao_social AS razao_antes",
            "after.razao_social AS razao_depois",
            "before.natureza_juridica AS natureza_antes",
            "after.natureza_juridica AS natureza_depois",
            "before.capital_social AS capital_antes",
            "after.capital_social AS capital_depois",
        )
    )


def band_migration(prior: DataFrame, current: DataFrame) -> DataFrame:
    """Count companies and sum their capital change for each (prior, current) capital band pair."""

    def get_band(side: str) -> Column:
        band = coalesce(fn.capital_band(f"{side}.capital_social"), lit(NO_CAPITAL))
        return when(col(side).isNull(), ABSENT).otherwise(band)

    capital_change = (
        "coalesce(after.capital_social, 0) - coalesce(before.capital_social, 0)"
    )
    return (
        _join_snapshots(prior, current, ["capital_social"])
        .groupBy(
            get_band("before").alias("faixa_antes"),
            get_band("after").alias("faixa_depois"),
        )
        .agg(
            expr("count(*) AS empresas"),
            fn.total_amount(capital_change).alias("variacao_capital"),
        )
    )


def merge_snapshot(existing: DataFrame, current: DataFrame, month: str) -> DataFrame:
    """Upsert a monthly snapshot into `existing`, soft-deleting missing keys (`presente` = false).

    Adds an `action` column: 'inserted', 'updated', 'missing', or null for unchanged rows.
    """
    joined = _join_snapshots(
        existing, current, COMPANY_VALUES, "presente", "alterado_em"
    )
    action = """CASE WHEN before IS NULL THEN 'inserted'
                     WHEN after IS NULL THEN if(presente, 'missing', NULL)
                     WHEN before != after OR NOT presente THEN 'updated' END"""
    return joined.selectExpr(
        "*", f"{action} AS action", "coalesce(after, before) AS kept"
    ).select(
        KEY,
        "kept.*",
        expr("after IS NOT NULL AS presente"),
        nvl2("action", lit(month), "alterado_em").alias("alterado_em"),
        "action",
    )


def summarize_branches(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return each company's branch, city and sector counts, opening date range and main city.

    Branches are partially aggregated before their only shuffle. The aggregation state per company
    grows with its distinct city and sector codes, not with its branch count.
    """
    city, sector = (nullif(code, lit(0)) for code in ("cod_municipio", "cnae_fiscal"))
    branch_stats = establishments.groupBy(KEY).agg(
        count("cod_municipio").alias("estabelecimentos"),
        size(collect_set(city)).cast("long").alias("cidades"),
        size(collect_set(sector)).cast("long").alias("setores"),
        F.min("data_abertura").alias("primeira_abertura"),
        F.max("data_abertura").alias("ultima_abertura"),
        # Deterministic mode breaks ties by choosing the smallest value.
        mode(city, deterministic=True).alias("municipio_principal"),
    )
    # Both sides grow with the registry, so prevent a broadcast based on size estimates.
    return (
        companies.select(KEY, "razao_social", "capital_social")
        .join(branch_stats.hint("merge"), KEY, "left")
        .fillna(0, ["estabelecimentos", "cidades", "setores"])
    )


def _join_snapshots(
    prior: DataFrame,
    current: DataFrame,
    value_cols: Sequence[str],
    *extra_prior_cols: str,
) -> DataFrame:
    """Full outer join snapshots into `before` and `after` structs, null where a key is missing."""
    values_struct = f"struct({', '.join(value_cols)})"
    return prior.selectExpr(KEY, f"{values_struct} AS before", *extra_prior_cols).join(
        current.selectExpr(KEY, f"{values_struct} AS after"), KEY, "full"
    )
