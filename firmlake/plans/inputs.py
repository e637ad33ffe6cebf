"""Cleaned inputs and defaults shared by the predefined queries."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import MissingInputError
from firmlake.operators.board import MarketTables
from firmlake.operators.capital import nature_pairs
from firmlake.operators.cleaning import (
    clean_codes,
    clean_companies,
    clean_establishments,
)
from firmlake.operators.companies import get_latest_companies
from firmlake.operators.gold import join_establishments
from firmlake.schemas import COMPANY_VALUES
from firmlake.sources.downloads import DownloadFolder
from firmlake.sources.landed import read_landed
from firmlake.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# Current and prior snapshot months.
MONTH, PRIOR_MONTH = "2026-02", "2026-01"

# Default labels for single-segment queries.
EXAMPLE_SECTOR = "Comércio de tralhas e miudezas"
EXAMPLE_CITY = "PORTO D'ALVURIM"


class LandedTables:
    """Reader for the landed tables in a data directory, in raw or cleaned form."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    def raw(self, table: str) -> DataFrame:
        return read_landed(self._spark, self._data_dir, table)

    def both_months(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return the prior and current raw snapshots of 'companies' or 'establishments'."""
        return self.raw(f"raw_{table}_prior"), self.raw(f"raw_{table}")

    def download(self) -> DownloadFolder:
        return DownloadFolder.from_table(self.raw("snapshot_files"))

    def snapshot(self, month: str) -> DownloadFolder:
        return self.download().subfolder(month)

    def companies(self) -> DataFrame:
        return clean_companies(self.raw("raw_companies"))

    def unique_companies(self, value_cols: Sequence[str] = COMPANY_VALUES) -> DataFrame:
        return get_latest_companies(self.raw("raw_companies"), value_cols)

    def prior_companies(self, value_cols: Sequence[str] = COMPANY_VALUES) -> DataFrame:
        return get_latest_companies(self.raw("raw_companies_prior"), value_cols)

    def establishments(self, *extra_cols: str) -> DataFrame:
        return clean_establishments(self.raw("raw_establishments"), *extra_cols)

    def codes(self, name: str) -> DataFrame:
        return clean_codes(self.raw(f"raw_{name}"))

    def gold(self) -> DataFrame:
        return join_establishments(self.companies(), self.establishments())

    def market(self, *extra_cols: str) -> MarketTables:
        """Return the board's input tables, passing establishment `extra_cols` through unchanged."""
        branches = self.establishments(*extra_cols)
        return MarketTables(
            self.companies(), branches, self.codes("sectors"), self.codes("cities")
        )

    def nature_pairs(self) -> DataFrame:
        return nature_pairs(self.companies(), self.codes("natures"))


def empty_if_missing(
    spark: SparkSession, schema: str, load: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result of `load`, or an empty DataFrame if its input is missing."""
    try:
        return load()
    except MissingInputError as exc:
        log.warning("nothing was loaded: %s", exc)
        return create_empty_df(spark, schema)
