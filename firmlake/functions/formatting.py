"""Display formatting for the dashboard and the report. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_string, lit, translate, when

CURRENCY = "R$ "


def format_metric(
    number: str, places: int = 0, grouped: bool = True, prefix: str = ""
) -> Column:
    """Format a number like '1,234', 'R$ 1,234.50' or 'R$ 1234.50', rounding half to even."""
    formatted = f"format_number({number}, {places:d})"
    return concat(
        lit(prefix), expr(formatted if grouped else f"replace({formatted}, ',')")
    )


def format_brl(amount: str) -> Column:
    """The Brazilian form 'R$ 1.234.567,89'."""
    return translate(format_metric(amount, 2, prefix=CURRENCY), ",.", ".,")


def format_report_time(moment: str) -> Column:
    """Format a TIMESTAMP_NTZ as dd/MM/yyyy HH:mm; `date_format` would use the session time zone."""
    parts = [
        expr(f"{part}({moment})") for part in ("day", "month", "year", "hour", "minute")
    ]
    return when(parts[0].isNotNull(), format_string("%02d/%02d/%04d %02d:%02d", *parts))
