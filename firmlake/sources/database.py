"""Read from and write to relational databases over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import IncompleteLoadError
from firmlake.session import is_single_jvm
from firmlake.sources.catalog import checked_name

log = logging.getLogger(__name__)

SETTING_PREFIX = "spark.firmlake.jdbc."
BATCH_ROWS = 50_000
LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL, its connection properties, and the maximum number of concurrent writers."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcConfig:
        """The database named by `spark.firmlake.jdbc.url`, with `.user`, `.password` and so on.

        A local session without these settings gets a database embedded in its own process,
        which no other process can see.
        """
        settings = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" in settings:
            connections = int(settings.pop("connections", cls.connections))
            return cls(settings.pop("url"), settings, connections)
        if not is_single_jvm(spark):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that executors can reach"
            )
        # Prevent embedded Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls("jdbc:derby:memory:firmlake;create=true")


def read_jdbc(spark: SparkSession, database: JdbcConfig, query: str) -> DataFrame:
    """Push a query down to the database. Intended for aggregates, as one task reads the result."""
    reader = spark.read.format("jdbc").options(**database.properties)
    return reader.options(url=database.url, query=query).load()


def write_jdbc(
    df: DataFrame,
    database: JdbcConfig,
    table: str,
    mode: str = "append",
    batch: int = BATCH_ROWS,
) -> None:
    """Insert rows in batches from parallel tasks."""
    writer = df.write.options(batchsize=batch, numPartitions=database.connections)
    writer.jdbc(database.url, checked_name(table), mode, dict(database.properties))


def replace_jdbc_table(
    df: DataFrame, rows: int, database: JdbcConfig, table: str
) -> None:
    """Atomically replace `table` with `df`, whose expected row count is `rows`.

    Data is loaded into a staging table first. A task retried after committing inserts duplicates,
    so the staging table's row count is checked, and the load retried if needed, before the swap.
    """
    spark = df.sparkSession
    staging_table = f"{checked_name(table)}_{uuid.uuid4().hex[:8]}"
    write_jdbc(df.limit(0), database, staging_table, "errorifexists")
    try:
        for _ in range(LOAD_ATTEMPTS):
            write_jdbc(df, database, staging_table, "overwrite")
            loaded_count = read_jdbc(
                spark, database, f"SELECT COUNT(*) AS n FROM {staging_table}"
            ).first()[0]
            if loaded_count == rows:
                break
            log.warning(
                "%s holds %d rows where %d were sent", staging_table, loaded_count, rows
            )
        else:
            raise IncompleteLoadError(f"could not load exactly {rows} rows for {table}")
        write_jdbc(df.limit(0), database, table, "ignore")
        _execute_transaction(
            spark,
            database,
            f"DROP TABLE {table}",
            _rename_table_sql(database, staging_table, table),
        )
    except Exception:
        _execute_transaction(spark, database, f"DROP TABLE {staging_table}")
        raise
    log.info("loaded %d rows into %s", rows, table)


def _rename_table_sql(database: JdbcConfig, table: str, new_name: str) -> str:
    unqualified_name = new_name.rsplit(".", 1)[-1]
    if database.url.startswith("jdbc:derby:"):
        return f"RENAME TABLE {table} TO {unqualified_name}"
    return f"ALTER TABLE {table} RENAME TO {unqualified_name}"


def _execute_transaction(
    spark: SparkSession, database: JdbcConfig, *statements: str
) -> None:
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
