"""Statistical randomness tests for a single token, implemented as column expressions.

A token's encoding is the smallest known alphabet containing all its characters. If they were drawn
uniformly from that alphabet, the squared test scores sum to a chi-squared variable. Words, paths
and identifiers add a noncentrality term that grows with their length. Passing is therefore weak
evidence of randomness for a short token and strong evidence for a long one.
"""

from collections import defaultdict
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    cbrt,
    concat_ws,
    floor,
    lit,
    log2,
    octet_length,
    position,
    replace,
    signum,
    split,
    sqrt,
    struct,
    when,
)

from firmlake.llm.expressions import index_range, let, total

# Character classes and their approximate frequencies in long words, paths and identifiers.
TEXT_PROFILE = {
    "etaoinsrhl": 0.52,
    "bcdfgjkmpquvwxyz": 0.23,
    "ETAOINSRHL": 0.08,
    "BCDFGJKMPQUVWXYZ": 0.04,
    digits: 0.08,
    "+/-_": 0.05,
}
# Z-score threshold for rejecting randomness, regardless of token length.
REJECT_AT = 4.5


@dataclass(frozen=True)
class TokenEncoding:
    name: str
    alphabet: str

    def literal(self) -> Column:
        """Return the encoding as a struct literal.

        It includes the alphabet's character classes (`kinds`) and the per-character noncentrality
        of plain text (`excess`).
        """
        class_weights = defaultdict(float)
        for chars, frequency in TEXT_PROFILE.items():
            # For a single-case alphabet, convert all letters to that case.
            cased_chars = chars if set(chars) & set(self.alphabet) else chars.swapcase()
            if valid_chars := "".join(
                symbol for symbol in cased_chars if symbol in self.alphabet
            ):
                class_weights[valid_chars] += frequency * len(valid_chars) / len(chars)
        p_text = {
            kind: weight / sum(class_weights.values())
            for kind, weight in class_weights.items()
        }
        p_uniform = {kind: len(kind) / len(self.alphabet) for kind in class_weights}
        noncentrality = sum(
            (p_text[kind] - p_uniform[kind]) ** 2 / p_uniform[kind]
            for kind in class_weights
        )
        fields = {**vars(self), "kinds": list(class_weights), "excess": noncentrality}
        return struct(*(lit(value).alias(field) for field, value in fields.items()))


ENCODINGS = (
    TokenEncoding("hex", digits + "abcdef"),
    TokenEncoding("upper hex", digits + "ABCDEF"),
    TokenEncoding("lower letters", ascii_lowercase),
    TokenEncoding("upper letters", ascii_uppercase),
    TokenEncoding("base32", ascii_uppercase + "234567"),
    TokenEncoding("base36", digits + ascii_lowercase),
    TokenEncoding("upper base36", digits + ascii_uppercase),
    TokenEncoding("letters", ascii_letters),
    TokenEncoding("base62", digits + ascii_uppercase + ascii_lowercase),
    TokenEncoding("base64", ascii_uppercase + ascii_lowercase + digits + "+/"),
    TokenEncoding("base64url", ascii_uppercase + ascii_lowercase + digits + "-_"),
    TokenEncoding("mixed", ascii_uppercase + ascii_lowercase + digits + "+/-_"),
)


def score_token(token: Column) -> Column:
    """Return a struct with the token's `stratum` (encoding and length bucket) and `score`.

    The score is approximately standard normal for plain text and far below zero for a random token.
    It is null if the tests reject randomness. The token must match one of `ENCODINGS`.
    """
    length = octet_length(token)

    def with_encoding(encoding: Column) -> Column:
        dof = F.size(encoding.kinds) + 2

        def compute_score(statistic: Column) -> Column:
            passes_tests = _standardize(statistic, dof) < REJECT_AT
            return when(
                passes_tests, _standardize(statistic, dof, encoding.excess * length)
            )

        stratum = concat_ws(" ", encoding["name"], floor(log2(length)).cast("string"))
        score = let(combined_randomness_statistic(token, encoding), compute_score)
        return struct(stratum.alias("stratum"), score.alias("score"))

    encodings = array(*(encoding.literal() for encoding in ENCODINGS))
    return let(
        F.filter(encodings, lambda enc: btrim(token, enc.alphabet) == "")[0],
        with_encoding,
    )


def combined_randomness_statistic(token: Column, encoding: Column) -> Column:
    """Combine class and symbol uniformity, runs and serial correlation into a chi-squared value."""
    size = F.length(encoding.alphabet)
    symbol_score = _standardize(
        chi_squared(token, split(encoding.alphabet, ""), size), size - 1
    )
    sequence_statistic = let(
        standardize_characters(token, encoding.alphabet),
        lambda values: runs_score(values) ** 2 + serial_correlation_score(values) ** 2,
    )
    return (
        chi_squared(token, encoding.kinds, size) + symbol_score**2 + sequence_statistic
    )


def chi_squared(token: Column, categories: Column, alphabet_size: Column) -> Column:
    """Compute Pearson's statistic over `categories`, strings that partition the alphabet."""
    length = octet_length(token)

    def compute_term(category: Column) -> Column:
        observed = total(
            split(category, ""),
            lambda symbol: length - octet_length(replace(token, symbol)),
        )
        expected = length / alphabet_size * F.length(category)
        return (observed - expected) ** 2 / expected

    return total(categories, compute_term)


def standardize_characters(token: Column, alphabet: Column) -> Column:
    """Scale each character's alphabet position to mean 0 and variance 1 under uniform sampling."""
    size = F.length(alphabet)
    mean = (size + 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return F.transform(
        split(token, ""), lambda c: (position(c, alphabet) - mean) / stddev
    )


def runs_score(values: Column) -> Column:
    """Return the z-score of the number of runs above and below the alphabet's midpoint."""
    return -serial_correlation_score(values, signum)


def serial_correlation_score(
    values: Column, transform=lambda product: product
) -> Column:
    """Return the z-score of the lag-1 serial correlation."""
    n_pairs = F.size(values) - 1
    return total(
        index_range(n_pairs), lambda i: transform(values[i] * values[i + 1])
    ) / sqrt(n_pairs)


def _standardize(
    statistic: Column, dof: Column, noncentrality: Column | float = 0.0
) -> Column:
    """Convert a (noncentral) chi-squared statistic to a z-score by the cube-root approximation."""
    mean = dof + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean * mean)
    return (cbrt(statistic / mean) - 1 + variance) / sqrt(variance)
