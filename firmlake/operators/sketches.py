"""Approximate aggregations using mergeable sketches, which shuffle summaries instead of rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    expr,
    kll_sketch_merge_bigint,
    lit,
    map_keys,
    sequence,
    try_element_at,
)

from firmlake.operators.board import ALL_SECTORS, MarketTables
from firmlake.operators.frequent import frequent_values
from firmlake.operators.gold import KEY
from firmlake.operators.joins import skew_join

# 2^14 HLL registers give a standard error of 0.8% and near-exact counts at low cardinality.
DISTINCT_SKETCH_BITS = 14
# KLL sketch size for a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_SHARE = 0.001


def estimate_companies_per_segment(weighted: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct companies overall, by sector and by city."""
    # Hash the key because the sketch ignores the empty string, which is a valid key.
    hll_expr = f"hll_sketch_agg(xxhash64({KEY}), {DISTINCT_SKETCH_BITS})"
    segments = (
        weighted.selectExpr(
            "*", "stack(2, 'sector', setor, 'city', cidade) AS (kind, label)"
        )
        .groupBy("kind", "label")
        .agg(expr("sum(qtd) AS qtd"), expr(f"{hll_expr} AS sketch"))
        # Add a zero-count row so that empty input still produces the market total row.
        .union(weighted.sparkSession.sql("VALUES ('sector', NULL, 0L, NULL)"))
    )
    # The market total is the union of all sectors, including the one with a null label.
    market_label = f"if(kind = 'sector', '{ALL_SECTORS}', NULL)"
    return (
        segments.selectExpr(
            "*", f"stack(2, kind, label, 'all', {market_label}) AS (nivel, rotulo)"
        )
        .filter("rotulo IS NOT NULL")
        .groupBy("nivel", "rotulo")
        .agg(
            expr("sum(qtd) AS qtd"),
            expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS empresas"),
        )
    )


def capital_quantiles_by_sector(market: MarketTables) -> DataFrame:
    """Return exact board row counts and approximate capital quantiles per sector.

    Each company amount is weighted by its row count in the sector to avoid materializing the rows.
    KLL sketches do not support weights, so one sketch is built per bit of the weight and they are
    merged by double-and-add. Amounts are stored as integer cents so large values stay exact.
    """
    amounts = (
        market.funded_companies()
        .groupBy(KEY, "capital_social")
        .agg(expr("count(*) AS n"))
    )
    branch_counts = market.labelled(market.establishments).groupBy(KEY, "setor").count()
    weight_bits = (
        skew_join(branch_counts.filter("setor IS NOT NULL"), amounts, KEY)
        .withColumn("digit", expr("explode(sequence(0, length(bin(n * count)) - 1))"))
        .filter("getbit(n * count, digit) = 1")
    )

    def double_and_add(acc: Column, bit_position: Column) -> Column:
        doubled = kll_sketch_merge_bigint(acc, acc)
        bit_sketch = try_element_at("by_digit", bit_position)
        return coalesce(
            kll_sketch_merge_bigint(doubled, bit_sketch), doubled, bit_sketch
        )

    bits_desc = sequence(array_max(map_keys("by_digit")), lit(0))
    kll_expr = f"kll_sketch_agg_bigint(CAST(capital_social * 100 AS BIGINT), {QUANTILE_SKETCH_SIZE})"
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS DECIMAL(18,2)) AS {name}"
        for name, rank in QUANTILES.items()
    ]
    return (
        weight_bits.groupBy("setor", "digit")
        .agg(expr("shiftleft(count(*), digit) AS qtd"), expr(f"{kll_expr} AS sketch"))
        .groupBy("setor")
        .agg(
            expr("sum(qtd) AS qtd"),
            expr("map_from_entries(collect_list(struct(digit, sketch))) AS by_digit"),
        )
        .withColumn(
            "sketch", aggregate(bits_desc, expr("binary(NULL)"), double_and_add)
        )
        .selectExpr("setor", "qtd", *quantile_exprs)
    )


def find_heavy_hitters(
    df: DataFrame, key: str = KEY, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return all keys with at least `share` of the non-null-key rows, and none below `share` / 2.

    A frequent-items sketch with 16 / `share` counters has an error below `share` / 4, so a
    threshold of 0.75 * `share` satisfies both bounds.
    """
    frequent = frequent_values(
        df, key, top=round(2 / share), counters=round(16 / share)
    )
    return frequent.filter(f"count >= {0.75 * share} * total").toDF(
        key, "qtd_estimada", "total"
    )
