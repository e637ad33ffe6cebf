"""Market dashboard metrics for establishments, by sector and city.

Dashboard rows are gold rows with positive capital, enriched with `setor` and `cidade`. Metrics
always cover all of them. Functions that only count and sum take weighted rows, each representing
`qtd` dashboard rows that sum to `capital_total`. Pass `by` to compute a panel for each group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, struct, xxhash64

from firmlake import functions as fn
from firmlake.operators.cleaning import filter_positive_capital
from firmlake.operators.codes import (
    distinct_labels,
    enrich_city,
    enrich_sector,
    build_label_prefilter,
)
from firmlake.operators.gold import KEY, join_establishments, build_weighted_gold
from firmlake.operators.joins import skew_join
from firmlake.operators.ordering import add_row_numbers, take_first, top_k

# The filter choices that mean "no filter".
ALL_SECTORS, ALL_CITIES = "Todos", "Todas"

# Row limits for the city ranking, the company ranking and the data extract.
TOP_CITIES = 10
TOP_COMPANIES = 20
PREVIEW_ROWS = 30_000
DASHBOARD_COLUMNS = (
    "razao_social",
    "capital_social",
    "data_abertura",
    "setor",
    "cidade",
)


@dataclass(frozen=True)
class MarketSegment:
    """A filter on sector and city labels."""

    sector: str | None = None
    city: str | None = None

    def condition(self) -> Column:
        """Return the segment's predicate. Labels are literals, never interpolated into SQL."""
        predicate = lit(True)
        if self.sector not in (None, ALL_SECTORS):
            predicate &= col("setor") == self.sector
        if self.city not in (None, ALL_CITIES):
            predicate &= col("cidade") == self.city
        return predicate

    def cube_cell(self) -> Column:
        """Return a predicate that selects this segment's row in the precomputed KPI cube."""
        sector = ALL_SECTORS if self.sector is None else self.sector
        city = ALL_CITIES if self.city is None else self.city
        level = [["all", "city"], ["sector", "both"]][sector != ALL_SECTORS][
            city != ALL_CITIES
        ]
        return (
            (col("nivel") == level) & (col("setor") == sector) & (col("cidade") == city)
        )

    def by_codes(self, sectors: DataFrame, cities: DataFrame) -> Column:
        """Return a pushdown predicate on codes to skip gold rows that cannot be in the segment."""
        predicate = lit(True)
        if self.sector not in (None, ALL_SECTORS):
            predicate &= build_label_prefilter(sectors, "cnae_fiscal", self.sector)
        if self.city not in (None, ALL_CITIES):
            predicate &= build_label_prefilter(cities, "cod_municipio", self.city)
        return predicate


@dataclass(frozen=True)
class MarketTables:
    """The cleaned source tables used to build dashboard rows."""

    companies: DataFrame
    establishments: DataFrame
    sectors: DataFrame
    cities: DataFrame

    def funded_companies(self) -> DataFrame:
        return filter_positive_capital(self.companies)

    def labelled(self, df: DataFrame) -> DataFrame:
        return enrich_city(enrich_sector(df, self.sectors), self.cities)

    def rows(self, label_filter: Column | None = None) -> DataFrame:
        """Build dashboard rows, applying the optional label filter before the large join."""
        companies = self.funded_companies()
        if label_filter is None:
            return select_dashboard_columns(
                self.labelled(join_establishments(companies, self.establishments))
            )
        filtered_df = self.labelled(self.establishments).filter(label_filter)
        return select_dashboard_columns(join_establishments(companies, filtered_df))

    def rows_with_origin(self) -> DataFrame:
        """Build dashboard rows with an `origin` column that distinguishes identical rows.

        It is derived from file names and row indexes, so all four tables must be read from Parquet.
        """
        row_id = xxhash64("_metadata.file_name", "_metadata.row_index").alias("place")
        sectors, cities = (
            codes.withColumn("descricao", struct("descricao", row_id))
            for codes in (self.sectors, self.cities)
        )
        companies = self.funded_companies().withColumn("company", row_id)
        joined_df = skew_join(
            self.establishments.withColumn("branch", row_id), companies, KEY
        )
        enriched_df = enrich_city(
            enrich_sector(joined_df, sectors), cities
        ).withColumns(
            {
                "origin": struct("company", "branch", "setor", "cidade"),
                "setor": col("setor.descricao"),
                "cidade": col("cidade.descricao"),
            }
        )
        return select_dashboard_columns(enriched_df, "origin")

    def weighted(self, *columns: str) -> DataFrame:
        """Build weighted dashboard rows with the key, labels and given establishment columns."""
        establishments = self.establishments.select(
            KEY, "cnae_fiscal", "cod_municipio", *columns
        )
        return self.labelled(
            build_weighted_gold(self.funded_companies(), establishments)
        )


def in_any_segment(segments: Iterable[MarketSegment]) -> Column:
    """Return a predicate that matches rows in at least one of the segments."""
    return reduce(or_, (segment.condition() for segment in segments), lit(False))


def label_gold(gold: DataFrame, sectors: DataFrame, cities: DataFrame) -> DataFrame:
    """Build dashboard rows from a stored gold table."""
    return select_dashboard_columns(
        enrich_city(enrich_sector(filter_positive_capital(gold), sectors), cities)
    )


def select_dashboard_columns(df: DataFrame, *extra: str) -> DataFrame:
    """Select the key, the five dashboard columns, the opening year and any `extra` columns."""
    return df.select(
        KEY, *DASHBOARD_COLUMNS, fn.opening_year("data_abertura").alias("ano"), *extra
    )


def weighted_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the counts and capital of weighted rows."""
    return [
        expr("coalesce(sum(qtd), 0) AS qtd"),
        expr("sum(capital_total) AS capital_total"),
    ]


def with_mean_capital(totals: DataFrame) -> DataFrame:
    return totals.withColumn("capital_medio", fn.mean_amount("capital_total", "qtd"))


def segment_kpis(weighted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `qtd`, `capital_total` and `capital_medio`, counting a company per establishment."""
    return with_mean_capital(weighted_df.groupBy(*by).agg(*weighted_aggregates()))


def with_formatted_kpis(kpis: DataFrame) -> DataFrame:
    """Add KPI columns formatted for display on the dashboard."""
    return kpis.withColumn("medio", fn.rounded_mean("capital_total", "qtd")).select(
        *kpis.columns,
        fn.format_metric("qtd").alias("qtd_texto"),
        fn.format_metric("capital_total", 2, prefix=fn.CURRENCY).alias("total_texto"),
        fn.format_metric("medio", 2, prefix=fn.CURRENCY).alias("medio_texto"),
    )


def openings_by_year(weighted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `qtd` per opening year (`ano`), excluding rows without a date."""
    year = fn.opening_year("data_abertura").alias("ano")
    return (
        weighted_df.groupBy(*by, year)
        .agg(expr("sum(qtd) AS qtd"))
        .filter("ano IS NOT NULL")
    )


def capital_by_city(weighted_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `capital_total` per city name. Cities that share a name are aggregated together."""
    valid_df = weighted_df.filter("cidade IS NOT NULL")
    return valid_df.groupBy(*by, "cidade").agg(
        expr("sum(capital_total) AS capital_total")
    )


def top_cities(
    weighted_df: DataFrame, k: int = TOP_CITIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` cities by capital, with each one's share (`fatia`) of the top-k total."""
    top_df = top_k(
        capital_by_city(weighted_df, by), k, [desc("capital_total"), "cidade"], by
    )
    top_total = F.sum("capital_total").over(Window.partitionBy(*by))
    share = col("capital_total").cast("double") / top_total
    return top_df.select(
        *by, "posicao", "cidade", "capital_total", share.alias("fatia")
    )


def top_companies(
    rows: DataFrame, k: int = TOP_COMPANIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` dashboard rows by capital; a company appears once per establishment."""
    tiebreakers = [
        asc_nulls_last(name) for name in DASHBOARD_COLUMNS if name != "capital_social"
    ]
    top_df = top_k(rows, k, [desc("capital_social"), *tiebreakers], by)
    return top_df.select(*by, "posicao", *DASHBOARD_COLUMNS, "ano")


def cap_rows(rows: DataFrame, k: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `k` rows, sorted by all dashboard columns for a deterministic result."""
    return take_first(
        rows.select(*DASHBOARD_COLUMNS), k, list(map(asc_nulls_last, DASHBOARD_COLUMNS))
    )


def with_formatted_amounts(rows: DataFrame) -> DataFrame:
    """Select the dashboard columns and add the capital in table and Brazilian currency formats."""
    capital_text = fn.format_metric(
        "capital_social", 2, grouped=False, prefix=fn.CURRENCY
    )
    return rows.select(
        *DASHBOARD_COLUMNS,
        capital_text.alias("capital_texto"),
        fn.format_brl("capital_social").alias("capital_brl"),
    )


def build_filter_options(sectors: DataFrame, cities: DataFrame) -> DataFrame:
    """Build both drop-down lists: 'no filter' at `posicao` 0, then sorted labels, null last."""
    spark = sectors.sparkSession
    options = spark.sql(
        "VALUES ('setor', false, :sectors), ('cidade', false, :cities)",
        args={"sectors": ALL_SECTORS, "cities": ALL_CITIES},
    ).toDF("filtro", "listed", "rotulo")
    for name, codes in (("setor", sectors), ("cidade", cities)):
        options = options.union(
            distinct_labels(codes).selectExpr(f"'{name}'", "true", "descricao")
        )
    numbered_df = add_row_numbers(
        options, ["filtro"], ["listed", asc_nulls_last("rotulo")]
    )
    return numbered_df.selectExpr(
        "filtro", "CAST(posicao - 1 AS INT) AS posicao", "rotulo"
    )
