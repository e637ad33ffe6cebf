"""Sums, means and bands of share capital. Decimals keep results independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Upper bounds of the capital bands in R$, and their labels; the last band is unbounded.
BAND_EDGES = (10_000, 100_000, 1_000_000)
BAND_LABELS = ("Até 10k", "10k - 100k", "100k - 1M", "Acima de 1M")


def capital_band(
    amount: str,
    edges: Sequence[int] = BAND_EDGES,
    labels: Sequence[str | int] = BAND_LABELS,
) -> Column:
    """Return the band label, or null if the amount is not positive. Upper bounds are inclusive."""
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one label more than there are edges")
    band = when(expr(f"{amount} IS NULL OR {amount} <= 0"), None)
    for edge, label in zip(edges, labels):
        band = band.when(expr(f"{amount} <= {edge}"), label)
    return band.otherwise(labels[-1])


def total_amount(amount: str) -> Column:
    """Sum amounts as decimal(38,2) to avoid overflow."""
    return expr(f"sum(CAST({amount} AS DECIMAL(38,2)))")


def mean_amount(total: str, count: str) -> Column:
    """Return the unrounded mean. Dividing whole cents ensures that equal means compare equal."""
    return expr(f"try_divide(CAST({total} * 100 AS DOUBLE), {count} * 100D)")


def rounded_mean(total: str, count: str) -> Column:
    """Average positive amounts, rounding half to even to cents with no intermediate rounding."""
    cents = f"({total} * 100)"
    divisor = f"nullif({count}, 0)"
    quotient = f"({cents} DIV {divisor})"
    midpoint_diff = f"(2 * ({cents} % {divisor}) - {divisor})"
    carry = f"CASE WHEN {midpoint_diff} > 0 THEN 1 WHEN {midpoint_diff} = 0 THEN {quotient} % 2 ELSE 0 END"
    return expr(f"CAST(({quotient} + {carry}) * 0.01 AS DECIMAL(18,2))")
