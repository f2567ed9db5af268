"""Tests for size-limited broadcasts, key pruning and salted joins."""

from __future__ import annotations

import pytest

from passbook.operators import joins
from passbook.session import changed_settings
from passbook.sources.store import Store, Table
from tests.support import (
    NO_BROADCAST_OR_COALESCE_SETTINGS,
    get_max_task_rows,
    get_physical_plan,
    get_pushed_filters,
    rows,
)

STATES = Table("states", "id bigint, version int", key=("id",))


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_table_over_size_limit_is_not_broadcast(spark, monkeypatch, limit):
    df = spark.range(10)
    assert joins.broadcast_if_small(df) is not df
    monkeypatch.setattr(joins, limit, 9)
    assert joins.broadcast_if_small(df) is df


def test_keyed_table_is_pruned_before_merging_versions(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    for version in (1, 2):
        with store.commit("next") as commit:
            commit.write(
                STATES, spark.range(100).selectExpr("id", f"{version} AS version")
            )
    assert store.read_for(STATES, spark.range(2), "id").count() == 100

    monkeypatch.setattr(joins, "WORTH_NARROWING_BYTES", 1)
    pruned_by_pushdown = store.read_for(STATES, spark.range(2), "id")
    assert rows(pruned_by_pushdown) == [
        (0, 2),
        (1, 2),
    ] and "In(id" in get_pushed_filters(pruned_by_pushdown)

    monkeypatch.setattr(joins, "LOOKUP_KEYS", 1)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned_by_join = store.read_for(STATES, spark.range(2), "id")
        plan = get_physical_plan(pruned_by_join)
    assert rows(pruned_by_join) == [(0, 2), (1, 2)]
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, how):
    skewed_df = spark.range(20_000).selectExpr(
        f"if(id % 2 = 0, {int(how == 'left_anti')}, id % 500) AS key", "id"
    )
    lookup_df = spark.range(0, 500, 3).selectExpr("id AS key", "-id AS value")
    with changed_settings(spark, NO_BROADCAST_OR_COALESCE_SETTINGS):
        joined = joins.join_skewed(skewed_df, lookup_df, "key", "id", how)
        assert get_max_task_rows(joined) < 5000
        assert rows(joined) == rows(skewed_df.join(lookup_df, "key", how))
