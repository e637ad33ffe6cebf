"""The gold table: a many-to-many join of establishments and companies on the company key.

Rows are not deduplicated, so a company's capital appears once per establishment.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmlake import functions as fn
from firmlake.operators.joins import skew_join

KEY = "cnpj_basico"
COMPANY_COLUMNS = (KEY, "razao_social", "capital_social")


def join_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Join establishments to companies, with the company key, name and capital columns first."""
    joined = skew_join(establishments, companies.select(*COMPANY_COLUMNS), KEY)
    return joined.select(
        *COMPANY_COLUMNS, *[name for name in establishments.columns if name != KEY]
    )


def compute_company_weights(companies: DataFrame) -> DataFrame:
    """Compute the record count (`qtd`), `capital_total` and `capital_maximo` per company key."""
    return companies.groupBy(KEY).agg(
        expr("count(*) AS qtd"),
        fn.total_amount("capital_social").alias("capital_total"),
        expr("max(capital_social) AS capital_maximo"),
    )


def build_weighted_gold(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Build a gold table for counts and sums, where each establishment represents `qtd` gold rows.

    Companies are aggregated before the join, so a key duplicated on both sides costs the sum of
    its row counts instead of their product.
    """
    weights = compute_company_weights(companies).drop("capital_maximo")
    return skew_join(establishments, weights, KEY)


def with_unit_weights(df: DataFrame) -> DataFrame:
    """Convert unweighted gold or board rows to the weighted schema, each with a weight of 1."""
    return df.selectExpr(
        "*", "1L AS qtd", "capital_social::DECIMAL(38,2) AS capital_total"
    )
