"""The first board rows of the whole market, without joining the whole market.

Both orders begin with columns of the company, so the first rows come from the first companies.
Only a shortlist of those is joined to the establishments. If that yields `k` rows, no company
further down can displace one; if not, the shortlist grows, in the end to every company.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from firmlake.operators.board import (
    PREVIEW_ROWS,
    TOP_COMPANIES,
    MarketTables,
    cap_rows,
    top_companies,
)
from firmlake.workspace import measured, stage

PROBE_ROWS = 64
GROWTH_FACTOR = 32


def get_top_market_rows(market: MarketTables, k: int = TOP_COMPANIES) -> DataFrame:
    """`top_companies` of the whole market."""
    company_order = (
        "-capital_social",
        "razao_social IS NULL",
        "coalesce(razao_social, '')",
    )
    return _get_top_k_rows(market, company_order, top_companies, k)


def get_preview_rows(market: MarketTables, k: int = PREVIEW_ROWS) -> DataFrame:
    """`cap_rows` of the whole market."""
    company_order = (
        "razao_social IS NULL",
        "coalesce(razao_social, '')",
        "capital_social",
    )
    return _get_top_k_rows(market, company_order, cap_rows, k)


def _get_top_k_rows(
    market: MarketTables,
    company_order: tuple[str, ...],
    take: Callable[[DataFrame, int], DataFrame],
    k: int,
) -> DataFrame:
    companies = market.funded_companies()
    place = struct(*map(expr, company_order))
    wanted = max(4 * k, PROBE_ROWS)
    while True:
        # The last of the probed rows lies about `wanted` places down the list of companies.
        sample = companies.select(place.alias("place")).sample(
            PROBE_ROWS / wanted, seed=0
        )
        probed = sample.orderBy("place").take(PROBE_ROWS)
        listed = lit(True)
        if more_remain := len(probed) == PROBE_ROWS:
            cut = struct(*map(lit, probed[-1].place))
            listed = place <= cut.cast(sample.schema[0].dataType)
        with measured(companies.filter(listed)) as shortlist:
            leading = stage(take(replace(market, companies=shortlist).rows(), k))
        if leading.rows == k or not more_remain:
            return leading.frame
        leading.discard()
        wanted *= GROWTH_FACTOR
