"""Column expressions. Each takes column names or SQL expressions and runs inside the JVM."""

from firmlake.functions.amounts import (
    capital_band,
    mean_amount,
    rounded_mean,
    total_amount,
)
from firmlake.functions.dates import backfill_date, clock_hour, opening_year
from firmlake.functions.formatting import (
    CURRENCY,
    format_brl,
    format_metric,
    format_report_time,
)
from firmlake.functions.parsing import (
    canonical_number,
    normalize_key,
    normalize_name,
    parse_capital,
    parse_capital_or_null,
    parse_code,
    parse_code_list,
    parse_code_or_null,
    parse_compact_date,
    parse_digits,
    strict_int_or_null,
    strip_label,
)

__all__ = [
    "CURRENCY",
    "backfill_date",
    "canonical_number",
    "capital_band",
    "clock_hour",
    "format_brl",
    "format_metric",
    "format_report_time",
    "mean_amount",
    "normalize_key",
    "normalize_name",
    "opening_year",
    "parse_capital",
    "parse_capital_or_null",
    "parse_code",
    "parse_code_list",
    "parse_code_or_null",
    "parse_compact_date",
    "parse_digits",
    "rounded_mean",
    "strict_int_or_null",
    "strip_label",
    "total_amount",
]
