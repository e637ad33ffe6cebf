"""Streaming jobs that update the gold table and its aggregates from establishment records.

Companies are cleaned and staged once, at stream startup. They are joined per micro-batch because a
stream-static join would be skewed, sending all incoming branches of a large company to one task.
Only the companies referenced by the batch are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from firmlake.operators.board import weighted_aggregates, with_mean_capital
from firmlake.operators.cleaning import clean_establishments, filter_positive_capital
from firmlake.operators.codes import enrich_city
from firmlake.operators.companies import RECORD_ORDER
from firmlake.operators.gold import COMPANY_COLUMNS, KEY, compute_company_weights
from firmlake.operators.joins import skew_join
from firmlake.operators.keyed import lookup_by_key
from firmlake.schemas import ESTABLISHMENT_VALUES
from firmlake.sources.tables import write_partition
from firmlake.streaming.batches import (
    BATCH,
    merge_batch_totals,
    deduplicate_stream,
    start,
)
from firmlake.workspace import measured, run_concurrently, stage

CITY_FIGURES = (
    "cidade STRING, qtd BIGINT, capital_total DECIMAL(38,2), capital_medio DOUBLE, "
    "ultima_abertura DATE"
)
MONTHLY_OPENINGS = "ano INT, mes INT, qtd BIGINT"


def get_orphans_path(gold: str) -> str:
    """Return the path of the `gold` companion table for establishments with no matching company."""
    return f"{gold}_orphans"


def append_to_gold(
    raw_stream: DataFrame,
    companies: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append establishments to gold, routing those with no matching company to the orphans table."""
    staged_companies = stage(companies.select(*COMPANY_COLUMNS)).frame

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(df: DataFrame, table_path: str) -> None:
            write_partition(df, table_path, BATCH, batch_id, keep_if_empty=True)

        with measured(batch_df.select(KEY).distinct()) as keys:
            lookup_df = lookup_by_key(staged_companies, keys, KEY).withColumn(
                "found", lit(True)
            )
            joined = stage(skew_join(batch_df, lookup_df, KEY, "left"))
        matched_df = joined.frame.filter("found").select(
            *COMPANY_COLUMNS, *ESTABLISHMENT_VALUES
        )
        orphans_df = joined.frame.filter("found IS NULL").select(*batch_df.columns)
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_batch(matched_df, target),
            lambda: write_batch(orphans_df, get_orphans_path(target)),
        )
        joined.discard()

    return start(clean_establishments(raw_stream), process_batch, checkpoint, every)


def keep_city_figures(
    raw_stream: DataFrame,
    companies: DataFrame,
    cities: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each city's row count, capital aggregates and latest opening date in `target`."""
    weights = stage(compute_company_weights(filter_positive_capital(companies))).frame

    def aggregate_totals(df: DataFrame) -> DataFrame:
        latest_opening = expr("max(ultima_abertura) AS ultima_abertura")
        return with_mean_capital(
            df.groupBy("cidade").agg(*weighted_aggregates(), latest_opening)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with measured(batch_df.select(KEY).distinct()) as keys:
            enriched_df = enrich_city(
                skew_join(batch_df, lookup_by_key(weights, keys, KEY), KEY), cities
            )
            metrics_df = enriched_df.withColumnRenamed(
                "data_abertura", "ultima_abertura"
            )
            merge_batch_totals(
                aggregate_totals(metrics_df.filter("cidade IS NOT NULL")),
                batch_id,
                target,
                aggregate_totals,
            )

    return start(
        clean_establishments(raw_stream).drop("cnae_fiscal"),
        process_batch,
        checkpoint,
        every,
    )


def keep_monthly_openings(
    raw_stream: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly opening counts in `target`, deduplicating redelivered records."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("ano", "mes").agg(expr("sum(qtd) AS qtd"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        openings = batch_df.selectExpr(
            "year(data_abertura) AS ano", "month(data_abertura) AS mes", "1 AS qtd"
        )
        merge_batch_totals(
            aggregate_totals(openings), batch_id, target, aggregate_totals
        )

    valid_df = (
        clean_establishments(raw_stream, *RECORD_ORDER)
        .select(*RECORD_ORDER, "data_abertura")
        .dropna()
    )
    return start(
        deduplicate_stream(valid_df, RECORD_ORDER), process_batch, checkpoint, every
    )
