"""Tests for branch summary edge cases and shuffle size. All company data is synthetic."""

from datetime import date
from decimal import Decimal

from firmlake import schemas
from firmlake.operators.companies import summarize_branches
from tests.support import assert_same_rows, collect_shuffle_metrics

EARLY, LATE = date(1500, 1, 1), date(9999, 12, 31)
CAPITAL = Decimal("1.00")


def test_summary_handles_ties_zeros_nulls_and_duplicates(spark):
    keys = ["tie", "repeats", "zeros", "nulls", "alone", "", None]
    companies = spark.createDataFrame(
        [(key, None, 0, CAPITAL) for key in keys], schemas.COMPANIES_SCHEMA
    )
    branches = [
        *[("tie", None, 10, city) for city in (9, 9, -3, -3, 5, 5, -8, 0, 0, 0)],
        *[
            ("repeats", LATE, 10, 7),
            ("repeats", LATE, 10, 7),
            ("repeats", EARLY, 20, 2),
        ],
        ("zeros", None, 0, 0),
        *[("nulls", EARLY, 10, None), ("nulls", LATE, None, 4)],
        *[(key, EARLY, 10, 1) for key in ("", None, "no company")],
    ]
    establishments = spark.createDataFrame(branches, schemas.ESTABLISHMENTS_SCHEMA)
    empty_summary = (None, CAPITAL, 0, 0, 0, None, None, None)
    assert_same_rows(
        summarize_branches(companies, establishments),
        [
            ("tie", None, CAPITAL, 10, 4, 1, None, None, -3),
            ("repeats", None, CAPITAL, 3, 2, 2, EARLY, LATE, 7),
            ("zeros", None, CAPITAL, 1, 0, 0, None, None, None),
            ("nulls", None, CAPITAL, 1, 1, 1, EARLY, LATE, 4),
            ("", None, CAPITAL, 1, 1, 1, EARLY, EARLY, 1),
            ("alone", *empty_summary),
            (None, *empty_summary),
        ],
    )
    no_branches = summarize_branches(companies, establishments.limit(0))
    assert_same_rows(no_branches, [(key, *empty_summary) for key in keys])


def test_large_company_shuffles_one_row_per_task(spark):
    company = spark.range(1).selectExpr(
        "string(id) AS cnpj_basico", "'A' AS razao_social", "1.00 AS capital_social"
    )
    branches = spark.range(0, 20_000, 1, 4).selectExpr(
        "string(id DIV 20000) AS cnpj_basico",
        "DATE '9999-12-31' AS data_abertura",
        "int(id % 300) AS cnae_fiscal",
        "int(id % 1000) AS cod_municipio",
    )
    result = summarize_branches(company, branches)
    assert_same_rows(result, [("0", "A", CAPITAL, 20_000, 999, 299, LATE, LATE, 1)])
    assert max(collect_shuffle_metrics(result)) == 4
