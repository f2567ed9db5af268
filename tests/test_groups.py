"""Tests for splitting skewed groups, and for the running aggregates and searches that rely on it."""

from __future__ import annotations

import random
from bisect import bisect_right

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit

from passbook.operators.groups import (
    OrderedGroups,
    number_rows,
    running_count,
    running_max,
    running_sum,
)
from passbook.operators.ranks import count_dominating
from passbook.operators.search import count_at_most
from passbook.session import changed_settings
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    get_max_task_rows,
    get_physical_plan,
    rows,
    create_dataframe,
)


def create_skewed_dataframe(spark, num_rows):
    """Create a DataFrame with a null key on a third of the rows, many small groups and highly non-uniform sort values."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, NULL, string(id % 101)) AS key",
        "id * id * id AS place",
        "nullif(id % 7, 0) - 3 AS value",
    )


def test_skewed_group_is_split_into_slices_much_smaller_than_a_partition(spark):
    df = create_skewed_dataframe(spark, 600_000)
    groups = OrderedGroups.profile(df, ["key"], ["place"])
    max_slice_rows = (
        groups.tag(df)
        .groupBy(*groups.partitioning)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert groups.cuts.count() == 1
    assert max_slice_rows < 600_000 / 8 / 4


def test_plan_has_one_shuffle_and_no_join_without_hot_keys(spark):
    df = create_skewed_dataframe(spark, 3000)
    groups = OrderedGroups.profile(df, ["key"], ["place"])
    plan = get_physical_plan(groups.scan(groups.distinct(df), seen=running_count()))
    assert (
        plan.count("Exchange") == 1 and plan.count("Sort ") == 1 and "Join" not in plan
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_scan_matches_window_functions(sliced, keys, descending):
    df = create_skewed_dataframe(sliced, 3000)
    value_col = col("value")
    groups = OrderedGroups.profile(df, keys, ["place"])
    sparse_col = expr("if(place % 401 = 5, struct(place, value), NULL)")
    scanned_df = groups.scan(
        df,
        descending,
        total=running_sum(value_col),
        earlier=running_max(sparse_col).before(),
    )
    window = Window.partitionBy(*keys).orderBy(desc("place") if descending else "place")
    expected_df = df.select(
        "place",
        F.sum(value_col).over(window).alias("total"),
        F.max(sparse_col)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))["place"]
        .alias("earlier"),
    )
    assert groups.is_split
    assert rows(
        scanned_df.selectExpr("place", "total", "earlier.place AS earlier")
    ) == rows(expected_df)


def test_lookup_matches_left_join(sliced):
    df = create_skewed_dataframe(sliced, 3000).fillna("hot", ["key"])
    lookup_df = create_dataframe(
        sliced,
        "key string, name string",
        [("hot", "busy"), ("1", "quiet"), ("absent", "none")],
    )
    joined_df = OrderedGroups.profile(df, ["key"], ["place"]).lookup(df, lookup_df)
    assert rows(joined_df, "place", "name") == rows(
        df.join(lookup_df, "key", "left"), "place", "name"
    )


def test_skewed_group_is_split_despite_upstream_shuffle_on_same_keys(sliced):
    df = sliced.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "id AS place"
    )
    with changed_settings(sliced, NO_BROADCAST_OR_COALESCE_SETTINGS):
        joined_df = df.join(
            sliced.range(500).selectExpr("id AS key"), "key", "left_semi"
        )
        assert get_max_task_rows(joined_df) > 10_000
        assert (
            get_max_task_rows(number_rows(joined_df, ["key"], ["place"], "number"))
            < 5000
        )


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(sliced):
    df = sliced.range(3000).selectExpr("'a' AS key", "if(id % 3 = 0, 3, id) AS place")
    groups = OrderedGroups.profile(df, ["key"], ["place"])
    assert groups.piled_copies
    assert groups.tag(df).count() == groups.distinct(df).count() == 2001


def test_number_rows_handles_empty_input(spark):
    assert (
        number_rows(create_skewed_dataframe(spark, 0), [], ["place"], "number").count()
        == 0
    )


@pytest.mark.parametrize("length", [0, 1, 7, 8, 100])
def test_search_matches_bisect(spark, length):
    sorted_values = [2 * n for n in range(length)]
    df = spark.range(-2, 2 * length + 2).withColumn(
        "marks", lit(sorted_values).cast("array<bigint>")
    )
    actual = rows(count_at_most(df, "marks", col("id"), length, "found"), "id", "found")
    assert actual == [
        (value, bisect_right(sorted_values, value))
        for value in range(-2, 2 * length + 2)
    ]


def test_filter_on_deep_search_keeps_plan_size_bounded(spark):
    df = spark.range(10).withColumn("marks", array("id"))
    assert (
        len(
            get_physical_plan(
                count_at_most(df, "marks", col("id"), 10**6, "found").filter(
                    "found > 0"
                )
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_count_dominating_matches_brute_force(sliced, broadcast_limit):
    rng = random.Random(3)
    points = [
        (rng.choice("aab"), rng.randrange(-20, 20), rng.randrange(40))
        for _ in range(900)
    ]
    query_points = [
        (rng.choice("abc"), rng.randrange(-22, 22), rng.randrange(-2, 42), n)
        for n in range(64)
    ]
    counts_df = count_dominating(
        create_dataframe(sliced, "key string, x bigint, y bigint", points),
        create_dataframe(
            sliced, "key string, x bigint, y bigint, corner_id bigint", query_points
        ),
        ["key"],
        broadcast_limit,
    )
    assert rows(counts_df) == [
        (
            n,
            sum(
                point_key == key and px >= x and py >= y for point_key, px, py in points
            ),
        )
        for key, x, y, n in query_points
    ]
