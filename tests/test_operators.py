"""Test the general-purpose column, deduplication, join and ordering operators."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, last, zeroifnull

from pubworks.operators import columns, dedupe, joins, ordering
from pubworks.workspace import get_checkpoint_dir
from tests.building import make_df, values
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

KEY_VALUE_SCHEMA = "row_id bigint, key string, value string"


def test_only_exact_markers_become_null(spark):
    rows = [("N/A", float("nan")), (" N/A", 0.0), ("na", None), ("", 1.0)]
    cleaned_df = columns.markers_to_null(
        make_df(spark, "`a.b` string, `c d` double", rows)
    )
    assert cleaned_df.collect() == [
        (None, None),
        (" N/A", 0.0),
        ("na", None),
        (None, 1.0),
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(columns.MissingColumnsError, match="The sheet lacks .*: a, b"):
        columns.require_columns(spark.range(1), ["a", "id", "b"], "The sheet")


def test_union_casts_mixed_numeric_and_string_column_to_string(spark):
    tables = {
        "a": make_df(spark, "code int", [(7,)]),
        "b": make_df(spark, "code string", [("x7",)]),
    }
    assert columns.union_with_label(tables).collect() == [("7", "a"), ("x7", "b")]


def test_deduplication_uses_row_id_not_physical_order(spark):
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(9, "a", "x"), (1, "a", None), (5, "a", "x"), (7, None, None)],
    )
    assert values(dedupe.first_per_key(df, ["key"]), "row_id") == [1, 7]
    assert values(dedupe.first_filled_per_key(df, ["key"], ["value"]), "row_id") == [
        5,
        7,
    ]
    assert values(dedupe.distinct_rows(df), "row_id") == [1, 5, 7]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["new", None, None]),
        ({"nulls_match": True}, ["new", None, "for null"]),
        ({"keep_existing": True}, ["new", "old", "old"]),
    ],
)
def test_refresh_columns(spark, options, expected):
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, "a", "old"), (2, "", "old"), (3, None, "old")]
    )
    updates_df = make_df(
        spark, "key string, value string", [("a", "new"), (None, "for null")]
    )
    assert (
        values(joins.refresh_columns(df, updates_df, ["key"], **options), "value")
        == expected
    )


def test_tiled_join_matches_inner_join(spark):
    group_sizes = {"large": 30, "small": 2}
    rows = [(key, size, n) for key, size in group_sizes.items() for n in range(size)]
    left_df = make_df(spark, "key string, size int, a int", rows)
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.tiled_join(left_df, right_df, "key", "size", tile_rows=4)
    assert_same_rows(joined_df, left_df.join(right_df, ["key", "size"]).toArrow())


def test_positions_are_consecutive_and_sorted(spark):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 500)
    df = make_df(spark, "id bigint", [(n,) for n in ids])
    numbered_df = ordering.with_position(df, ["id"], "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [
        (n, position) for position, n in enumerate(sorted(ids))
    ]
    assert ordering.with_position(df.limit(0), ["id"], "position").collect() == []


def test_scan_groups_matches_window_functions_across_partitions(spark):
    rng = random.Random(2)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [
        (n, rng.choice(keys), n if rng.random() < 0.03 else None) for n in range(400)
    ]
    df = make_df(spark, "n int, key string, value bigint", rows)
    value_col = col("value")

    window = Window.partitionBy("key").orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.withColumns(
        {
            "total": zeroifnull(F.sum(value_col).over(preceding_window)),
            "previous": last(value_col, ignorenulls=True).over(preceding_window),
            "following": first(value_col, ignorenulls=True).over(following_window),
        }
    )
    result_df = ordering.scan_groups(
        df,
        ["key"],
        ["n"],
        total=ordering.sum_before(value_col),
        previous=ordering.last_before(value_col),
        following=ordering.first_after(value_col),
    )
    assert_same_rows(result_df, expected_df.toArrow())


def test_forward_fill_then_backfill_skips_null_keys(spark):
    keyed_rows = [
        (n, "ann", value) for n, value in enumerate([None, "A", None, "B", None])
    ]
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [*keyed_rows, (5, None, "C"), (6, None, None)]
    )
    filled_df = ordering.fill_from_neighbours(df, "key", ["row_id"], ["value"])
    assert values(filled_df, "value") == ["A", "A", "A", "B", "B", "C", None]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
