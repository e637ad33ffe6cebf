"""Market dashboard queries and analytics by sector and city."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from firmlake.jobs import board as serving
from firmlake.operators import board, leaders, segments
from firmlake.operators.board import MarketSegment
from firmlake.plans.inputs import EXAMPLE_CITY, EXAMPLE_SECTOR, MONTH, LandedTables
from firmlake.sources.filesystem import get_modification_time
from firmlake.sources.landed import landed_path
from firmlake.sources.tables import write_replace
from firmlake.workspace import new_staging_path


def board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows with positive capital, enriched with sector, city and opening year."""
    return LandedTables(spark, data_dir).market().rows()


def market_board(
    spark: SparkSession,
    data_dir: str,
    sector: str = EXAMPLE_SECTOR,
    city: str = EXAMPLE_CITY,
) -> DataFrame:
    """Compute the four dashboard panels filtered by sector, by city and by both."""
    selections = _build_segments(sector, city)
    rows = (
        LandedTables(spark, data_dir)
        .market()
        .rows(board.in_any_segment(selections.values()))
    )
    return serving.serve_selections(rows, selections)


def serve_board_from_gold(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sector: str = EXAMPLE_SECTOR,
    city: str = EXAMPLE_CITY,
    month: str = MONTH,
) -> DataFrame:
    """Publish gold from the archives once, then query it for the full market and three segments."""
    output_dir = output or new_staging_path(spark, "board")
    serving.publish_board_tables(
        spark, LandedTables(spark, data_dir).snapshot(month), output_dir
    )
    selections = {"all": MarketSegment(), **_build_segments(sector, city)}
    return serving.serve_from_gold(
        *serving.read_board_tables(spark, output_dir), selections
    )


def board_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted sector and city options, cached for an hour or until a lookup is reloaded."""
    lookup_paths = [
        landed_path(data_dir, table) for table in ("raw_sectors", "raw_cities")
    ]
    return _get_cached_filter_options(
        spark, data_dir, *[get_modification_time(spark, path) for path in lookup_paths]
    ).get()


def board_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide KPIs as numeric values and formatted strings."""
    return board.with_formatted_kpis(
        board.segment_kpis(LandedTables(spark, data_dir).market().weighted())
    )


def board_openings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishment openings per year across the whole market."""
    return board.openings_by_year(
        LandedTables(spark, data_dir).market().weighted("data_abertura")
    )


def capital_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum share capital for every city, not just the top ten shown on the dashboard."""
    return board.capital_by_city(LandedTables(spark, data_dir).market().weighted())


def board_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by share capital, each with its fraction of the top-ten total."""
    return board.top_cities(LandedTables(spark, data_dir).market().weighted())


def board_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty dashboard rows by share capital."""
    return leaders.get_top_market_rows(LandedTables(spark, data_dir).market())


def board_preview(
    spark: SparkSession, data_dir: str, rows: int = board.PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of the first dashboard rows by company name."""
    return leaders.get_preview_rows(LandedTables(spark, data_dir).market(), rows)


def export_board_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sector: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Export the dashboard rows to CSV with formatted amounts, and read them back."""
    market = LandedTables(spark, data_dir).market()
    return serving.export_board(
        market, output or new_staging_path(spark, "export"), sector, city
    )


def segment_kpi_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a KPI cube covering every combination of sector and city filters."""
    cube_df = segments.kpi_cube(LandedTables(spark, data_dir).market())
    return write_replace(cube_df, output or new_staging_path(spark, "kpi-cube")).frame


def sector_opening_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings by sector and year, with running totals and year-over-year growth."""
    return segments.compute_opening_trend(
        LandedTables(spark, data_dir).market().weighted("data_abertura")
    )


def forecast_sector_openings(
    spark: SparkSession, data_dir: str, first_year: int = 2016, last_year: int = 2025
) -> DataFrame:
    """Forecast each sector's openings for the next year from a linear trend over complete years."""
    weighted_df = LandedTables(spark, data_dir).market().weighted("data_abertura")
    return segments.forecast_openings(weighted_df, first_year, last_year)


def opening_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the establishments still active in each opening-year cohort on the dashboard."""
    market = LandedTables(spark, data_dir).market("situacao_cadastral")
    return segments.compute_cohort_survival(
        market.weighted("data_abertura", "situacao_cadastral")
    )


def top_cities_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by share capital for each sector."""
    weighted_df = LandedTables(spark, data_dir).market().weighted()
    return board.top_cities(weighted_df.filter("setor IS NOT NULL"), by=["setor"])


def top_companies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty distinct companies by share capital for each city."""
    return segments.top_companies_per_city(LandedTables(spark, data_dir).market())


def city_capital_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dashboard city totals with totals that deduplicate or prorate company capital."""
    return segments.compute_capital_allocation(LandedTables(spark, data_dir).market())


def sector_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients: each sector's share of a city relative to its overall share."""
    return segments.compute_location_quotients(
        LandedTables(spark, data_dir).market().weighted()
    )


def sector_reach_with_secondary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count establishments per sector by primary and secondary-only activity.

    The dashboard's sector filter misses the secondary-only matches.
    """
    landed = LandedTables(spark, data_dir)
    return segments.compute_sector_reach(
        landed.raw("raw_establishments"), landed.codes("sectors")
    )


def _build_segments(sector: str, city: str) -> dict[str, MarketSegment]:
    return {
        "sector": MarketSegment(sector),
        "city": MarketSegment(city=city),
        "both": MarketSegment(sector, city),
    }


@lru_cache(maxsize=8)
def _get_cached_filter_options(
    spark: SparkSession, data_dir: str, *_loaded_at: int
) -> serving.FilterOptions:
    landed = LandedTables(spark, data_dir)
    return serving.FilterOptions(
        lambda: (landed.codes("sectors"), landed.codes("cities"))
    )
