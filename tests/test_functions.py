from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from firmlake import functions as fn
from tests import by_hand
from tests.support import settings

few_large_examples = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

NUMERIC_EDGE_CASES = [
    *(
        None,
        "",
        " ",
        ".",
        "+",
        "1.",
        ".5",
        "-.5",
        "+7",
        "1e",
        "1e3",
        "1E+2",
        "15e-1",
        "0e999",
    ),
    *(
        "1e-999999999",
        "1e999999999",
        "inf",
        "NaN",
        "1d",
        "1f",
        "0x10",
        "1_0",
        "١٢",
        "1\xa0",
    ),
    *(
        "\t12\n",
        "12\n",
        "\x0112",
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "-2147483649",
    ),
    *(
        "0." + "9" * 60,
        "1" + "0" * 60 + "e-60",
        "0" * 60 + "5",
        "2147483647." + "9" * 40,
    ),
    *(
        "1000,00",
        "1.000,00",
        "0,004",
        "0,005",
        "-0,005",
        "0,00499999999999999999999999999999999",
    ),
    *(
        "9999999999999999,99",
        "9999999999999999,994",
        "9999999999999999,995",
        "1" * 50 + ",00",
    ),
]
NUMERIC_STRING_STRATEGY = st.text("0123456789.,+-e \t", max_size=7) | st.from_regex(
    r"-?[0-9]{1,18}[.,][0-9]{0,4}", fullmatch=True
)


def apply(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function("value")).collect()]


def test_numeric_parsers_match_reference_on_edge_cases(spark):
    assert apply(spark, fn.parse_capital, NUMERIC_EDGE_CASES) == list(
        map(by_hand.capital, NUMERIC_EDGE_CASES)
    )
    assert apply(spark, fn.parse_code_or_null, NUMERIC_EDGE_CASES) == list(
        map(by_hand.code, NUMERIC_EDGE_CASES)
    )


@few_large_examples
@given(st.lists(NUMERIC_STRING_STRATEGY, min_size=60, max_size=100))
def test_numeric_parsers_match_reference_on_generated_strings(spark, texts):
    assert apply(spark, fn.parse_capital, texts) == list(map(by_hand.capital, texts))
    assert apply(spark, fn.parse_code, texts) == [
        by_hand.code(text) or 0 for text in texts
    ]


def test_parse_capital(spark):
    texts = ["1000,00", "1e3", "-5,5", "1.000", "0,005", "1.000,00", "inf", None]
    expected = ["1000", "1000", "-5.5", "1", "0.01", "0", "0", "0"]
    assert apply(spark, fn.parse_capital, texts) == list(map(Decimal, expected))


def test_parse_code_list(spark):
    assert apply(spark, fn.parse_code_list, [None, "", "01, 2.0,x"]) == [
        [],
        [0],
        [1, 2, 0],
    ]


def test_parse_compact_date(spark):
    texts = [
        *(
            None,
            "",
            "0",
            "00000000",
            "00000101",
            "00010101",
            "15000229",
            "15821010",
            "20200229",
        ),
        *(
            "20210229",
            "20211301",
            "2020011",
            "202001011",
            "2020-1-1",
            " 20200101",
            "20200101\n",
        ),
    ]
    texts += [f"{year:04d}0229" for year in range(10_000)]
    texts += [
        f"{year}{month_day:04d}" for year in (2023, 2024) for month_day in range(1400)
    ]
    assert apply(spark, fn.parse_compact_date, texts) == list(map(by_hand.day, texts))


def test_normalize_name_trims_unicode_whitespace(spark):
    characters = [
        chr(codepoint)
        for codepoint in range(0x3100)
        if codepoint < 256 or chr(codepoint).isspace()
    ]
    names = [None, "", "straße", *[f"{c}a{c}ç{c}" for c in characters]]
    assert apply(spark, fn.normalize_name, names) == list(map(by_hand.name, names))


def test_key_normalization_and_parsing(spark):
    keys = ["00000191", "10000000", "00000000", " 01", None]
    assert apply(spark, fn.normalize_key, keys) == ["191", "10000000", "", " 01", None]
    assert apply(spark, fn.parse_digits, [*keys, "9" * 19]) == [
        191,
        10**7,
        0,
        None,
        None,
        None,
    ]


def test_strict_int_or_null(spark):
    texts = [" +12\t", "2603.0", "2147483648", "", None]
    assert apply(spark, fn.strict_int_or_null, texts) == [12, None, None, None, None]


def test_equal_numbers_share_one_canonical_form(spark):
    equal_groups = [
        ["1.50", " +15e-1\t", "001.5", ".15E1"],
        ["-1.5"],
        ["150", "1.5e2", "150."],
        ["0", "-0.0", "0e99"],
        ["9223372036854775808"],
        ["9223372036854775809", "9.223372036854775809e18"],
        ["1e400"],
        ["1e" + "9" * 50],
    ]
    results = iter(
        apply(
            spark,
            fn.canonical_number,
            [text for group in equal_groups for text in group],
        )
    )
    canonical_groups = [{next(results) for _ in group} for group in equal_groups]
    assert all(len(group) == 1 for group in canonical_groups)
    assert len(set().union(*canonical_groups) - {None}) == len(equal_groups)
    assert apply(spark, fn.canonical_number, ["1,5", "inf", None]) == [None] * 3


def test_capital_band_upper_bounds_are_inclusive(spark):
    amounts = [
        None,
        *map(Decimal, ("-1", "0", "0.01", "10000", "10000.01", "1e6", "1000000.01")),
    ]
    assert apply(spark, fn.capital_band, amounts, "DECIMAL(18,2)") == [
        *(
            None,
            None,
            None,
            "Até 10k",
            "Até 10k",
            "10k - 100k",
            "100k - 1M",
            "Acima de 1M",
        )
    ]


def test_rounded_mean_rounds_half_to_even_without_double_rounding(spark):
    cases = [(25, 2), (27, 2), (10**8 + 1, 2 * 10**8), (3 * 10**8 - 1, 2 * 10**8)]
    cases.append((10**26 + 1, 10**9))
    rows = [(Decimal(cents).scaleb(-2), count) for cents, count in cases] + [(None, 0)]
    df = spark.createDataFrame(rows, "total DECIMAL(38,2), n BIGINT")
    expected = [Decimal(round(Fraction(*case))).scaleb(-2) for case in cases] + [None]
    assert [
        row[0] for row in df.select(fn.rounded_mean("total", "n")).collect()
    ] == expected


def test_currency_and_metric_formatting(spark):
    amounts = [Decimal("1234567.891"), Decimal("0.125"), Decimal("0.135"), None]
    formatted = apply(spark, fn.format_brl, amounts, "DECIMAL(18,3)")
    assert formatted == ["R$ 1.234.567,89", "R$ 0,12", "R$ 0,14", None]
    assert apply(spark, fn.format_metric, [0, 1234], "BIGINT") == ["0", "1,234"]


def test_wall_clock_times_ignore_session_time_zone(spark):
    dst_gap_times = [datetime(2026, 3, 8, 2, 30)]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply(spark, fn.clock_hour, dst_gap_times, "TIMESTAMP_NTZ") == [
            datetime(2026, 3, 8, 2)
        ]
        formatted = apply(spark, fn.format_report_time, dst_gap_times, "TIMESTAMP_NTZ")
    assert formatted == ["08/03/2026 02:30"]


def test_backfill_dates_are_uniformly_distributed(spark):
    daily_counts = (
        spark.range(100_000).groupBy(fn.backfill_date("string(id)")).count().collect()
    )
    assert len(daily_counts) == 2923
    assert (min(daily_counts)[0], max(daily_counts)[0]) == (
        date(2018, 1, 1),
        date(2026, 1, 1),
    )
    yearly_counts = Counter()
    for day, count in daily_counts:
        yearly_counts[day.year] += count
    assert all(12_000 < yearly_counts[year] < 13_000 for year in range(2018, 2026))
