"""Date and timestamp expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Inclusive range for placeholder opening dates.
BACKFILL_START = date(2018, 1, 1)
BACKFILL_END = date(2026, 1, 1)


def opening_year(opening_date: str) -> Column:
    """Extract the calendar year from a date."""
    return expr(f"year({opening_date})")


def backfill_date(
    key: str, start: date = BACKFILL_START, end: date = BACKFILL_END, seed: int = 0
) -> Column:
    """Hash key and seed to a uniformly distributed date in [start, end], stable across retries."""
    num_days = (end - start).days + 1
    if num_days < 1:
        raise ValueError("end lies before start")
    offset = f"CAST(pmod(xxhash64({seed:d}L, {key}), {num_days}) AS INT)"
    return expr(f"date_add(DATE '{start.isoformat()}', {offset})")


def clock_hour(moment: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour; `date_trunc` would apply the session time zone."""
    midnight = f"CAST(CAST({moment} AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"timestampadd(HOUR, hour({moment}), {midnight})")
