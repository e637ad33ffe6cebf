"""Data quality checks on landed data and audits of the warehouse transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmlake import functions as fn
from firmlake.jobs.companies import audit_join, quarantine_companies
from firmlake.operators import audits
from firmlake.operators.cleaning import filter_positive_capital, union_shards
from firmlake.operators.gold import build_weighted_gold
from firmlake.operators.months import compute_field_drift
from firmlake.plans.inputs import LandedTables
from firmlake.schemas import LAYOUTS
from firmlake.workspace import new_staging_path

COMPANY_PARSERS = {
    "capital_social": fn.parse_capital_or_null,
    "natureza_juridica": fn.parse_code_or_null,
}
ESTABLISHMENT_PARSERS = {
    "data_abertura": fn.parse_compact_date,
    "cnae_fiscal": fn.parse_code_or_null,
    "cod_municipio": fn.parse_code_or_null,
}


def check_company_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Flag constraint violations on each raw company record and quarantine invalid records."""
    raw_df = LandedTables(spark, data_dir).raw("raw_companies")
    flagged_df = quarantine_companies(
        raw_df, output or new_staging_path(spark, "checked"), strict
    )
    return flagged_df.select(
        "shard", "record_no", "cnpj_basico", "natureza_juridica", "valido", "motivos"
    )


def join_coverage_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the rows that the gold join matches, fans out or drops."""
    landed = LandedTables(spark, data_dir)
    output_dir = output or new_staging_path(spark, "unmatched")
    return audit_join(
        landed.raw("raw_companies"), landed.raw("raw_establishments"), output_dir
    )


def branch_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with duplicate branches (which inflate gold) or not exactly one head office."""
    return audits.find_branch_violations(
        LandedTables(spark, data_dir).raw("raw_establishments")
    )


def unknown_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced codes that are missing, duplicated or unlabelled in their lookup table."""
    landed = LandedTables(spark, data_dir)
    establishments_df = landed.establishments()
    return union_shards(
        audits.find_code_violations(
            landed.companies(), "natureza_juridica", landed.codes("natures")
        ),
        audits.find_code_violations(
            establishments_df, "cnae_fiscal", landed.codes("sectors")
        ),
        audits.find_code_violations(
            establishments_df, "cod_municipio", landed.codes("cities")
        ),
    )


def parse_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning coerces to zero or null, per shard and field."""
    landed = LandedTables(spark, data_dir)
    return union_shards(
        audits.count_nulls_and_parse_failures(
            landed.raw("raw_companies"), COMPANY_PARSERS
        ),
        audits.count_nulls_and_parse_failures(
            landed.raw("raw_establishments"), ESTABLISHMENT_PARSERS
        ),
    )


def shared_city_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down totals by municipality code for cities that share a name."""
    landed = LandedTables(spark, data_dir)
    branches_df = landed.establishments().select("cnpj_basico", "cod_municipio")
    gold_df = build_weighted_gold(
        filter_positive_capital(landed.companies()), branches_df
    )
    return audits.find_shared_city_names(gold_df, landed.codes("cities"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and totals across the report, the capital band chart and the dashboard."""
    landed = LandedTables(spark, data_dir)
    return audits.reconcile_stages(landed.market(), landed.codes("natures"))


def snapshot_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift per raw field to detect missing data or shifted columns."""
    landed = LandedTables(spark, data_dir)

    def compute_table_drift(table: str) -> DataFrame:
        drift_df = compute_field_drift(*landed.both_months(table), LAYOUTS[table])
        return drift_df.select(lit(table).alias("tabela"), "*")

    return union_shards(
        compute_table_drift("companies"), compute_table_drift("establishments")
    )
