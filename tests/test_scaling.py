"""Tests for skew handling (one key holds a third of the rows) and query plan efficiency."""

from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id

from firmlake.operators import board, joins, leaders, ordering
from firmlake.plans import capital, market
from firmlake.sources.tables import create_empty_df
from firmlake.workspace import measured
from tests.support import assert_same_rows, settings

ROWS = 60_000
# Lower the AQE size thresholds so Spark splits skewed partitions on these small inputs.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture
def small_partitions(spark, as_if_large):
    with settings(spark, SMALL_PARTITIONS_CONF):
        yield


def create_skewed_df(spark, hot_key: str = "7"):
    return spark.range(0, ROWS, 1, 32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "sin(id)"
    )


def get_largest_partition_share(df) -> float:
    partition_stats = df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    counts = [count for _, count, _ in partition_stats.collect()]
    return max(counts) / sum(counts)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "8", "NULL"])
def test_skew_join_matches_plain_join_and_balances_partitions(
    spark, small_partitions, how, hot
):
    facts = create_skewed_df(spark, hot)
    lookup = (
        spark.range(1, ROWS, 2)
        .union(spark.range(7, 8))
        .selectExpr("id AS key", "id AS value")
    )
    joined = joins.skew_join(facts, lookup, "key", how)
    assert_same_rows(joined, facts.join(lookup, "key", how).collect())
    assert get_largest_partition_share(joined) < 0.25


def test_skew_join_distributes_hot_keys_from_either_side(spark, small_partitions):
    left = create_skewed_df(spark, "7")
    right = create_skewed_df(spark, "8").toDF("key", "other")
    joined = joins.skew_join(left, right, "key")
    assert_same_rows(joined, left.join(right, "key").collect())
    assert get_largest_partition_share(joined) < 0.2


def test_skew_join_with_aggregate_balances_partitions(spark, small_partitions):
    facts = create_skewed_df(spark)
    totals = create_skewed_df(spark).groupBy("key").count().filter("count > 0")
    joined = joins.skew_join(facts, totals, "key")
    baseline = facts.join(totals, "key")
    assert (
        get_largest_partition_share(joined)
        < 0.2
        < get_largest_partition_share(baseline)
    )


def test_skew_join_splits_shared_hot_key_on_both_sides(spark, small_partitions):
    df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 2 = 0, 0, id)", "sha2(string(id), 512)"
    )
    joined = joins.skew_join(df.toDF("key", "a"), df.toDF("key", "b"), "key")
    assert joined.count() == 1500**2 + 1500
    # Splitting only one side would yield at most four tasks, one per input partition.
    assert get_largest_partition_share(joined) < 0.1


def test_small_file_with_many_rows_is_not_broadcast(spark, tmp_path, capsys):
    df = spark.range(300_000).selectExpr("7L AS key", "repeat('x', 100) AS name")
    df.write.parquet(path := str(tmp_path / "repetitive"))
    compressible_df = spark.read.parquet(path)
    assert "Broadcast" in get_query_plan(
        create_skewed_df(spark).join(compressible_df, "key", "left"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        joins.skew_join(create_skewed_df(spark), compressible_df, "key"), capsys
    )
    for right, is_small in (
        (compressible_df, False),
        (compressible_df.limit(10), True),
    ):
        with measured(right) as measured_df:
            plan = get_query_plan(
                joins.skew_join(create_skewed_df(spark), measured_df, "key"), capsys
            )
        assert ("Broadcast" in plan) == is_small


def test_kpis_avoid_join_explosion_on_duplicate_keys(spark, as_if_large):
    duplicates = spark.range(1_000_000).selectExpr("'7' AS cnpj_basico")
    codes = create_empty_df(spark, "codigo INT, descricao STRING")
    skewed_tables = board.MarketTables(
        duplicates.selectExpr("*", "9999999999999999.99 AS capital_social"),
        duplicates.selectExpr("*", "1 AS cnae_fiscal", "1 AS cod_municipio"),
        codes,
        codes,
    )
    kpis = board.segment_kpis(skewed_tables.weighted()).first()
    assert (kpis.qtd, kpis.capital_total) == (10**12, Decimal(10**28 - 10**10))


def test_running_totals_split_large_group_across_partitions(spark, as_if_large):
    df = spark.range(5000).selectExpr("if(id % 10 = 0, 'small', NULL) AS kind", "id")
    totals = ordering.add_running_totals(df, ["kind"], [desc("id")], ["id"])
    expected = []
    for kind in ("small", None):
        ids = [n for n in reversed(range(5000)) if (n % 10 == 0) == bool(kind)]
        expected += [
            (kind, n, running, sum(ids)) for n, running in zip(ids, accumulate(ids))
        ]
    assert_same_rows(totals.select("kind", "id", "id_running", "id_group"), expected)
    assert get_largest_partition_share(totals) < 0.4


def test_take_first_handles_duplicates_at_limit(spark, as_if_large):
    result = ordering.take_first(create_skewed_df(spark).select("key"), 100, ["key"])
    assert_same_rows(result, [(1,), (2,), (4,), (5,)] + [(7,)] * 96)


def test_previous_non_null_propagates_across_all_null_partitions(spark, as_if_large):
    sparse_value_expr = "if(id IN (5, 3000), id, NULL) AS v"
    df = spark.range(4000).selectExpr("id DIV 3500 AS key", "id", sparse_value_expr)
    result = ordering.add_previous_non_null(df, "key", ["id"], "v", into="last")
    expected = [
        (n, 5 if 5 < n <= 3000 else 3000 if 3000 < n < 3500 else None)
        for n in range(4000)
    ]
    assert_same_rows(result.select("id", "last"), expected)
    assert get_largest_partition_share(result) < 0.25


@pytest.mark.parametrize(
    "branches", ["id % 3 = 0", "id BETWEEN 1000 AND 19000", "id = 9000"]
)
def test_candidate_set_expands_until_top_n_is_exact(spark, as_if_large, branches):
    companies = spark.range(20_000).selectExpr(
        "string(id) AS cnpj_basico",
        "if(id % 7 = 0, NULL, lpad(id DIV 4, 5, '0')) AS razao_social",
        "CAST(id DIV 50 + 1 AS DECIMAL(18,2)) AS capital_social",
    )
    establishments = (
        spark.range(20_000)
        .filter(branches)
        .selectExpr("string(id)", "DATE '2020-01-01'", "1", "1")
        .toDF("cnpj_basico", "data_abertura", "cnae_fiscal", "cod_municipio")
    )
    codes = create_empty_df(spark, "codigo INT, descricao STRING")
    inputs = board.MarketTables(companies, establishments, codes, codes)
    assert_same_rows(
        leaders.get_top_market_rows(inputs),
        board.top_companies(inputs.rows()).collect(),
    )
    sort_order = map(asc_nulls_last, board.DASHBOARD_COLUMNS)
    expected_df = (
        inputs.rows().select(*board.DASHBOARD_COLUMNS).orderBy(*sort_order).limit(30)
    )
    assert_same_rows(leaders.get_preview_rows(inputs, 30), expected_df.collect())


def test_only_lookup_tables_are_broadcast(spark, sample_dir, capsys):
    plan_tree = get_query_plan(market.board_rows(spark, sample_dir), capsys).split(
        "\n\n"
    )[0]
    assert plan_tree.count("BroadcastHashJoin") == 2
    assert plan_tree.count("SortMergeJoin") + plan_tree.count("ShuffledHashJoin") == 1


def test_scans_prune_unused_columns(spark, sample_dir, capsys):
    plan = get_query_plan(capital.top_natures(spark, sample_dir), capsys)
    assert "ReadSchema: struct<natureza_juridica:string,capital_social:string>" in plan
    plan = get_query_plan(market.board_kpis(spark, sample_dir), capsys)
    assert "ReadSchema: struct<cnpj_basico:string,capital_social:string>" in plan
    assert "Python" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(market.top_companies_per_city(spark, sample_dir), capsys)
    assert "row_number(), 20, Partial" in plan
