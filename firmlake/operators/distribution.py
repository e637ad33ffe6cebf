"""Exact order statistics of share capital.

Statistics are computed from a histogram with one row per distinct amount, so round amounts declared
by millions of companies reduce to one row each. Running totals over the histogram give exact ranks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from firmlake import functions as fn
from firmlake.operators.cleaning import filter_positive_capital
from firmlake.operators.codes import join_code_list
from firmlake.operators.gold import KEY
from firmlake.operators.joins import skew_join
from firmlake.operators.ordering import add_running_totals
from firmlake.workspace import discard, run_concurrently, stage

PERCENTILES = (25, 50, 75, 99)
CLIP_DEVIATIONS = 3
CLIP_TOLERANCE = 1e-9


def quantiles_by_nature(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute nearest-rank capital quantiles per legal nature; each is an observed amount."""
    quantiles = [
        f"min(capital_social) FILTER (WHERE qtd_running * 100 >= qtd_group * {p:d}) AS p{p}"
        for p in percentiles
    ]
    cumulative = add_running_totals(
        _histogram(df), ["natureza"], ["capital_social"], ["qtd"]
    )
    return cumulative.groupBy("natureza").agg(
        expr("sum(qtd) AS qtd"), *map(expr, quantiles)
    )


def concentration_by_nature(df: DataFrame) -> DataFrame:
    """Compute company share, capital share, Gini index and top 1% share per legal nature."""
    # Gini weights 2i - n - 1, summed over all ranks with the same amount.
    gini_weight = "CAST(qtd AS DOUBLE) * (2 * qtd_running - qtd - qtd_group)"
    top_count = (
        "least(qtd, greatest(qtd_running - qtd_group + (qtd_group + 99) DIV 100, 0))"
    )
    cumulative = add_running_totals(
        _histogram(df), ["natureza"], ["capital_social"], ["qtd"]
    )
    by_nature = cumulative.groupBy("natureza").agg(
        expr("sum(qtd) AS pairs"),
        fn.total_amount("capital_social * qtd").alias("capital_total"),
        expr(f"sum({gini_weight} * capital_social) AS spread"),
        fn.total_amount(f"capital_social * {top_count}").alias("top"),
    )
    return by_nature.selectExpr(
        "natureza",
        "pairs AS qtd",
        "capital_total",
        "pairs / sum(pairs) OVER () AS fatia_empresas",
        "CAST(capital_total AS DOUBLE) / sum(capital_total) OVER () AS fatia_capital",
        "spread / pairs / capital_total AS gini",
        "CAST(top AS DOUBLE) / capital_total AS fatia_topo",
    )


def rank_companies(companies: DataFrame) -> DataFrame:
    """Rank deduplicated companies with positive capital, overall and per legal nature code."""
    key_cols = ["natureza_juridica", "capital_social"]
    funded = stage(filter_positive_capital(companies).select(KEY, *key_cols)).frame
    capital_desc = [desc("capital_social")]

    def rank_overall() -> DataFrame:
        histogram = funded.groupBy("capital_social").agg(
            expr("count(*) AS qtd"), fn.total_amount("capital_social").alias("held")
        )
        return add_running_totals(
            histogram, [], capital_desc, ["qtd", "held"]
        ).selectExpr(
            "capital_social",
            "qtd_running - qtd + 1 AS posicao",
            "CAST(held_running AS DOUBLE) / held_group AS fatia_acumulada",
        )

    def rank_within_nature() -> DataFrame:
        histogram = funded.groupBy(*key_cols).agg(expr("count(*) AS qtd"))
        return add_running_totals(
            histogram, ["natureza_juridica"], capital_desc, ["qtd"]
        ).selectExpr(*key_cols, "qtd_running - qtd + 1 AS posicao_natureza")

    ranks = stage(
        skew_join(
            *run_concurrently(companies.sparkSession, rank_within_nature, rank_overall),
            "capital_social",
        )
    )
    return skew_join(funded, ranks.frame, key_cols).select(
        KEY, *key_cols, "posicao", "posicao_natureza", "fatia_acumulada"
    )


def clipped_mean_by_nature(
    df: DataFrame, num_stddevs: float = CLIP_DEVIATIONS
) -> DataFrame:
    """Compute mean capital per legal nature after sigma clipping log capital until convergence.

    Retained amounts always form an interval, so the state is one row per legal nature. Each
    iteration aggregates the histogram only for the legal natures that have not converged.
    """
    histogram = stage(_histogram(df).selectExpr("*", "log10(capital_social) AS x"))
    prior_states = []
    state = histogram.frame.groupBy("natureza").agg(
        expr("sum(qtd) AS pairs"),
        expr("0 AS rodadas"),
        expr("(min(x) + max(x)) / 2 AS centre"),
        expr("min(x) AS low"),
        expr("max(x) AS high"),
        expr("true AS shrinking"),
    )
    while True:
        clipped = _clip_once(histogram.frame, state.filter("shrinking"), num_stddevs)
        staged = stage(
            clipped.unionByName(
                state.filter("NOT shrinking"), allowMissingColumns=True
            ),
            shrinking=expr("count_if(shrinking)"),
        )
        discard(*prior_states)
        state, prior_states = staged.frame, [staged]
        if not staged.metrics["shrinking"]:
            histogram.discard()
            return state.selectExpr(
                "natureza", "pairs AS qtd", "mantidas", "rodadas", "media", "maximo"
            )


def _clip_once(histogram: DataFrame, state: DataFrame, num_stddevs: float) -> DataFrame:
    state_cols = ["natureza", "pairs", "rodadas", "centre"]
    with_bounds = join_code_list(
        histogram, state.select(*state_cols, "low", "high"), "natureza"
    )
    # Compute moments about a nearby centre to avoid catastrophic cancellation in the variance.
    moments = (
        with_bounds.filter("x BETWEEN low AND high")
        .groupBy(*state_cols)
        .agg(
            expr("sum(qtd) AS mantidas"),
            expr("sum(qtd * (x - centre)) / sum(qtd) AS shift"),
            expr("sum(qtd * (x - centre) * (x - centre)) / sum(qtd) AS square"),
            expr("min(x) AS lowest"),
            expr("max(x) AS highest"),
            fn.total_amount("capital_social * qtd").alias("held"),
            expr("max(capital_social) AS maximo"),
        )
    )
    threshold = f"({num_stddevs} * sqrt(greatest(square - shift * shift, 0)) + {CLIP_TOLERANCE})"
    has_outliers = (
        f"greatest(highest - centre - shift, centre + shift - lowest) > {threshold}"
    )
    return moments.withColumn("media", fn.mean_amount("held", "mantidas")).selectExpr(
        "natureza",
        "pairs",
        f"greatest(lowest, centre + shift - {threshold}) AS low",
        f"least(highest, centre + shift + {threshold}) AS high",
        f"{has_outliers} AS shrinking",
        f"rodadas + CAST({has_outliers} AS INT) AS rodadas",
        "centre + shift AS centre",
        "mantidas",
        "media",
        "maximo",
    )


def _histogram(df: DataFrame) -> DataFrame:
    labelled = df.filter("natureza IS NOT NULL")
    return labelled.groupBy("natureza", "capital_social").agg(expr("count(*) AS qtd"))
