"""Test the query plans, skew handling and executor loss recovery that jobs rely on at scale."""

import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import absent_from, fan_out, lookup
from pubworks.operators.ordering import scan_groups, sum_before
from pubworks.queries.catalog import QUERIES
from tests.building import session_settings
from tests.comparison import assert_same_rows, run_sql

SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, 'hot', string(id)) AS key",
        "sha2(string(id), 256) AS text",
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("join", [lookup, absent_from])
def test_join_with_own_aggregate_splits_skewed_partition(spark, capsys, hot_rows, join):
    with session_settings(spark, SMALL_CLUSTER_CONF):
        joined_df = join(
            hot_rows, hot_rows.where("row_id > 9").groupBy("key").count(), ["key"]
        )
        joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_fan_out_distributes_hot_key_across_partitions(spark, hot_rows):
    items_df = spark.range(0, 50, 1, 1).selectExpr("id AS item", "'hot' AS key")
    joined_df = fan_out(items_df, hot_rows.coalesce(1), "key")
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 50 * 20_000 and max(sizes) < sum(sizes) / 4


def test_first_per_key_limits_rows_before_shuffle(capsys, hot_rows):
    pre_shuffle_plan = get_query_plan(
        first_per_key(hot_rows, ["key"]), capsys
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_scan_groups_distributes_hot_key_across_partitions(hot_rows, many_partitions):
    hot_key_df = hot_rows.where("key = 'hot'")
    ranked_df = scan_groups(hot_key_df, ["key"], ["row_id"], rank=sum_before(lit(1)))
    partition_stats = (
        ranked_df.groupBy(spark_partition_id()).agg(count("*"), F.max("rank")).collect()
    )
    assert max(size for _, size, _ in partition_stats) < 10_000
    assert max(rank for _, _, rank in partition_stats) == 19_999


@pytest.mark.parametrize(
    "name",
    [
        *(
            "author_scorecard",
            "attention_unmatched",
            "coauthor_pairs",
            "enrichment_progress",
        ),
        *(
            "keyword_cooccurrence",
            "scopus_search_flatten",
            "source_coverage",
            "titles_repair",
        ),
    ],
)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, tables, capsys, name):
    plan = get_query_plan(QUERIES[name].run(spark, tables("sf0.001")), capsys)
    assert not any(
        node in plan for node in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tables, capsys):
    experts_df = QUERIES["keyword_experts"].run(spark, tables("sf0.001"))
    assert "abstract" not in get_query_plan(experts_df, capsys)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(
            QUERIES["author_search_hits"].run(spark, tables("sf0.001")), capsys
        )
    assert (
        "EqualTo(endpoint,author_search)" in plan and "EqualTo(http_status,200)" in plan
    )


@pytest.mark.parametrize(
    "name", ["master_merge", "attention_history", "article_clusters"]
)
def test_queries_recover_from_lost_shuffle_output(
    spark, odd_tables, many_partitions, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    query_finished = threading.Event()

    def drop_shuffle_output():
        for _ in range(12):
            if not query_finished.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    try:
        actual = QUERIES[name].run(spark, odd_tables).toArrow()
    finally:
        query_finished.set()
        fault_injector.join()
    assert_same_rows(actual, run_sql(QUERIES[name].sql, odd_tables))
