"""Column expressions shared across operators. All of them run in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    call_function,
    ceil,
    coalesce,
    greatest,
    lit,
    log2,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\v\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z regardless of locale, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input yields an empty array."""
    # Literal replacements and a single-character split avoid the regex engine.
    normalized = null_to_empty(text)
    for char in WHITESPACE[1:]:
        normalized = replace(normalized, lit(char), lit(" "))
    return array_remove(split(normalized, " "), "")


def index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of `func` applied to each array element, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative `combine` function.

    Doubling the stride at each step takes O(n log n) work, versus O(n^2) for repeated appends.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        num_steps = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(index_range(num_steps), array, apply_scan_step)

    return let(values, scan)


def count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span (a struct of `start` and `end`)."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        newly_covered = max_end - greatest(acc.reach, span.start)
        return struct(max_end.alias("reach"), (acc.seen + newly_covered).alias("seen"))

    zero = lit(0).cast("long")
    initial = struct(zero.alias("reach"), zero.alias("seen"))
    return aggregate(sort_array(spans), initial, merge_span, lambda acc: acc.seen)


def sha256_of(parts: Column, separator: str) -> Column:
    """Return the lowercase SHA-256 hex digest of `parts` joined by `separator`."""
    return sha2(array_join(parts, separator), 256)
