"""CSV exports in a lossless UTF-8 dialect."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmlake.sources.tables import write_with_metrics
from firmlake.workspace import run_concurrently

log = logging.getLogger(__name__)

# Quotes are escaped by doubling and backslashes are literal. Without the last option, the parser
# treats NUL as an escape character and drops it.
QUOTE_ESCAPE_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
EXPORT_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **QUOTE_ESCAPE_OPTIONS,
}

# Multiline CSV files are not splittable, and spreadsheets are limited to about this many rows.
EXPORT_ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> int:
    """Write `df` as CSV with a header, overwriting any previous export. Return the row count."""

    def write_csv(observed_df: DataFrame) -> None:
        writer = observed_df.write.options(
            maxRecordsPerFile=EXPORT_ROWS_PER_FILE, **EXPORT_DIALECT
        )
        writer.mode("overwrite").csv(path)

    row_count, _ = write_with_metrics(df, write_csv)
    log.info("exported %d rows to %s", row_count, path)
    return row_count


def export_results(results: Mapping[str, DataFrame], output_dir: str) -> dict[str, int]:
    """Export each result to a subfolder named after it. Return the row counts by name."""
    spark = next(iter(results.values())).sparkSession
    exports = [
        partial(export_csv, df, f"{output_dir}/{name}") for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, *exports)))


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Empty fields become null if unquoted and empty strings if quoted."""
    # Use a null sentinel that matches no field, so the reader does not treat "" as null.
    reader = spark.read.schema(schema).options(**EXPORT_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=uuid.uuid4().hex)
