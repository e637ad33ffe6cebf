"""Parse registry strings into keys, names, numbers and dates. Malformed input never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, upper

# Unicode whitespace. Spark's default trim removes only the ASCII space.
WHITESPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Accepted numeric formats. Spark's casts also accept 'inf', '1d' and non-ASCII digits.
DECIMAL_LITERAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
INTEGER_LITERAL = r"^\s*[+-]?\d+\s*\z"

# Match only valid yyyyMMdd dates. A cast rejects invalid ones via an exception, which is slow.
MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
COMPACT_DATE = rf"^(?!0000)(?:\d{{4}}(?:{MONTH_AND_DAY})|(?:{LEAP_YEAR})0229)\z"


def normalize_key(text: str) -> Column:
    """Strip leading zeros from a company key; an all-zero key becomes the empty string."""
    return expr(f"trim(LEADING '0' FROM {text})")


def strip_label(text: str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(expr(text), lit(WHITESPACE))


def normalize_name(text: str) -> Column:
    """Trim and uppercase a name, preserving accents and internal whitespace."""
    return upper(strip_label(text))


def parse_capital_or_null(text: str) -> Column:
    """Parse a decimal-comma amount, rounded to cents; return null if malformed or too large."""
    return expr(_capital(text))


def parse_capital(text: str) -> Column:
    """Parse like `parse_capital_or_null`, but return 0 for invalid input such as '1.000,00'."""
    return expr(f"coalesce({_capital(text)}, 0)")


def parse_code_or_null(text: str) -> Column:
    """Parse a 32-bit integer, truncating toward zero ('0033' and '33.0' are 33); else null."""
    return expr(_parse_code_sql(text))


def parse_code(text: str) -> Column:
    """Parse like `parse_code_or_null`, but return 0 for invalid input."""
    return expr(f"coalesce({_parse_code_sql(text)}, 0)")


def parse_code_list(text: str) -> Column:
    """Parse each comma-separated code like `parse_code`; return an empty array for null."""
    codes = f"transform(split({text}, ','), piece -> coalesce({_parse_code_sql('piece')}, 0))"
    return expr(f"coalesce({codes}, array())")


def parse_digits(text: str) -> Column:
    """Parse a digits-only string as a 64-bit integer; return null for anything else."""
    return expr(
        rf"CASE WHEN {text} RLIKE r'^\d+\z' THEN try_cast({text} AS BIGINT) END"
    )


def strict_int_or_null(text: str) -> Column:
    """Parse a 32-bit integer literal; return null for anything else, including '2603.0'."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{INTEGER_LITERAL}' THEN try_cast({text} AS INT) END"
    )


def canonical_number(text: str) -> Column:
    """Normalize a decimal literal of any length to a canonical string; return null if invalid."""
    pattern = r"r'^\s*(-?)\+?(\d*)\.?(\d*)[eE]?(\S*)'"
    sign, integer, fraction, raw_exp = (
        f"regexp_extract({text}, {pattern}, {n})" for n in range(1, 5)
    )
    digits = f"trim(LEADING '0' FROM {integer} || {fraction})"
    shift = f"length({digits}) - length({fraction})"
    shifted_exp = f"string(try_cast(if({raw_exp} = '', '0', {raw_exp}) AS DECIMAL(37,0)) + {shift})"
    exponent = f"coalesce({shifted_exp}, {raw_exp} || '+' || ({shift}))"
    canonical = f"{sign} || trim(TRAILING '0' FROM {digits}) || 'e' || {exponent}"
    return expr(f"""CASE WHEN {text} NOT RLIKE r'{DECIMAL_LITERAL}' THEN NULL
                           WHEN {digits} = '' THEN '0' ELSE {canonical} END""")


def parse_compact_date(text: str) -> Column:
    """Parse an eight-digit yyyyMMdd date from year 1 onward; return null if invalid."""
    date_int = f"CAST({text} AS INT)"
    date_sql = (
        f"make_date({date_int} DIV 10000, {date_int} DIV 100 % 100, {date_int} % 100)"
    )
    return expr(f"CASE WHEN {text} RLIKE r'{COMPACT_DATE}' THEN {date_sql} END")


def _parse_decimal_sql(text: str, decimal_type: str) -> str:
    # Check the magnitude as a double first: '1e-999999999' would stall a decimal cast.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return f"""CASE WHEN {text} NOT RLIKE r'{DECIMAL_LITERAL}' THEN NULL
                    WHEN {magnitude} < 1e-3 THEN 0
                    WHEN {magnitude} < 1e17 THEN try_cast({text} AS {decimal_type}) END"""


def _capital(text: str) -> str:
    normalized = f"replace({text}, ',', '.')"
    return rf"""CASE WHEN {text} RLIKE r'^\d+,\d\d\z' THEN try_cast({normalized} AS DECIMAL(18,2))
                     ELSE {_parse_decimal_sql(normalized, "DECIMAL(18,2)")} END"""


def _parse_code_sql(text: str) -> str:
    # The cast rounds the last decimal place; break up long runs of nines to prevent a carry.
    no_carry = f"replace({text}, '{'9' * 12}', '{'9' * 11}8')"
    return rf"""CASE WHEN {text} RLIKE r'^\d{{1,9}}\z' THEN try_cast({text} AS INT)
                     ELSE try_cast({_parse_decimal_sql(no_carry, "DECIMAL(38,28)")} DIV 1 AS INT) END"""
