"""Run a snapshot through bronze (raw text), silver (typed) and gold (joined).

Bronze retains one partition per month. Silver and gold hold the most recently refreshed month.
Progress is checkpointed after each layer, so an interrupted run resumes at the next one.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from firmlake import functions as fn
from firmlake import schemas
from firmlake.errors import IncompleteLoadError
from firmlake.jobs.gold import publish_gold
from firmlake.operators.cleaning import (
    clean_codes,
    clean_companies,
    clean_establishments,
    union_shards,
)
from firmlake.sources import filesystem
from firmlake.sources.archives import validate_archives
from firmlake.sources.downloads import DownloadFolder
from firmlake.sources.tables import (
    ensure_table,
    read_table,
    write_partition,
    write_replace,
)
from firmlake.workspace import run_concurrently

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# Maps each table to its bronze-to-silver transformation and its silver schema.
SILVER_TABLES = {
    "companies": (clean_companies, schemas.COMPANIES_SCHEMA),
    "establishments": (clean_establishments, schemas.ESTABLISHMENTS_SCHEMA),
    "sectors": (clean_codes, schemas.CODES_SCHEMA),
    "cities": (clean_codes, schemas.CODES_SCHEMA),
    "natures": (clean_codes, schemas.CODES_SCHEMA),
}


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold tables under one root folder."""

    spark: SparkSession
    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def bronze(self, table: str, month: str) -> DataFrame:
        reader = self.spark.read.schema(
            schemas.build_string_schema(schemas.LAYOUTS[table])
        )
        return reader.parquet(f"{self.path('bronze', table)}/snapshot={month}")

    def silver(self, table: str) -> DataFrame:
        return read_table(
            self.spark, self.path("silver", table), SILVER_TABLES[table][1]
        )

    def gold(self) -> DataFrame:
        return read_table(self.spark, self.path("gold", "gold"), schemas.GOLD_SCHEMA)


def refresh_medallion(
    spark: SparkSession, snapshot: str | DownloadFolder, root: str
) -> DataFrame:
    """Refresh all layers under `root` from a monthly snapshot and return table statistics."""
    snapshot, lake = DownloadFolder.at(spark, snapshot), Lake(spark, root)
    writers = {"bronze": _write_bronze, "silver": _write_silver, "gold": _write_gold}
    progress_path = f"{root}/_progress"
    checkpoint = (
        filesystem.read_text(spark, progress_path)
        if filesystem.exists(spark, progress_path)
        else ""
    )
    resume_points = [f"{snapshot.name} {layer}" for layer in LAYERS[:-1]]
    start_index = (
        resume_points.index(checkpoint) + 1 if checkpoint in resume_points else 0
    )
    for layer in LAYERS[start_index:]:
        writers[layer](lake, snapshot)
        filesystem.write_text(spark, progress_path, f"{snapshot.name} {layer}")
        log.info("finished %s for %s", layer, snapshot.name)
    return describe_layers(lake, snapshot.name)


def describe_layers(lake: Lake, month: str) -> DataFrame:
    """Compute each table's row count, distinct key count and total capital from its files."""
    tables = {("bronze", table): lake.bronze(table, month) for table in SILVER_TABLES}
    tables |= {("silver", table): lake.silver(table) for table in SILVER_TABLES}
    tables["gold", "gold"] = lake.gold()

    def select_metric_columns(layer: str, table: str, df: DataFrame) -> DataFrame:
        columns = df.columns
        capital = (
            "capital_social"
            if layer != "bronze" and "capital_social" in columns
            else "NULL"
        )
        return df.selectExpr(
            f"'{layer}'", f"'{table}'", "1", f"string({columns[0]})", capital
        )

    # Add a zero-weight row per table so that empty tables still appear in the result.
    placeholders = ", ".join(
        f"('{layer}', '{table}', 0, NULL, NULL)" for layer, table in tables
    )
    dfs = [lake.spark.sql(f"VALUES {placeholders}")]
    dfs += [select_metric_columns(*table_key, df) for table_key, df in tables.items()]
    return (
        union_shards(
            *[df.toDF("camada", "tabela", "weight", "key", "capital") for df in dfs]
        )
        .groupBy("camada", "tabela")
        .agg(
            expr("sum(weight) AS qtd"),
            expr("count(DISTINCT key) AS chaves"),
            fn.total_amount("capital").alias("capital_total"),
        )
    )


def _write_bronze(lake: Lake, snapshot: DownloadFolder) -> None:
    archives = validate_archives(snapshot.archives(*schemas.LAYOUTS))
    for table in schemas.LAYOUTS.keys() - archives.sound_roles:
        log.warning("%s has no sound archive for %s", snapshot.name, table)

    def land_table(table: str, df: DataFrame) -> None:
        write_partition(df, lake.path("bronze", table), "snapshot", snapshot.name)

    write_tasks = [
        partial(land_table, table, archives.records(fields, table).drop("inner_path"))
        for table, fields in schemas.LAYOUTS.items()
    ]
    write_failures = partial(land_table, "failures", archives.failures())
    run_concurrently(lake.spark, *write_tasks, write_failures, archives.log_failures)


def _write_silver(lake: Lake, snapshot: DownloadFolder) -> None:
    def load_table(table: str) -> None:
        bronze = lake.bronze(table, snapshot.name)
        silver = write_replace(
            SILVER_TABLES[table][0](bronze), lake.path("silver", table)
        )
        if silver.rows != (bronze_count := bronze.count()):
            raise IncompleteLoadError(
                f"silver {table} has {silver.rows} rows but bronze has {bronze_count}"
            )

    run_concurrently(
        lake.spark, *[partial(load_table, table) for table in SILVER_TABLES]
    )


def _write_gold(lake: Lake, _: DownloadFolder) -> None:
    target = lake.path("gold", "gold")
    publish_gold(
        lake.silver("companies"), lake.silver("establishments"), target, clustered=True
    )
    ensure_table(lake.spark, target, schemas.GOLD_SCHEMA)
