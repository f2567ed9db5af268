"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col

from passbook import schemas
from passbook.defaults import TOPIC
from passbook.functions.clock import timestamp_literal, to_micros
from passbook.models import anomalies, decline_risk, forecast, segments
from passbook.queries import estimates, inputs
from tests import plain
from tests.support import at, load, append_parquet_file, rows, create_dataframe

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(values, count, pct, estimate, tolerance):
    values = sorted(values)
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert count == len(values) and lower_rank < upper_rank
    assert (
        lower_rank / count <= pct / 100 + tolerance
        and upper_rank / count >= pct / 100 - tolerance
    )


def load_distinct_events(data_dir):
    return list(
        {
            (row["account_no"], row["journal_seq"]): row
            for row in load(data_dir, "journal")
        }.values()
    )


def test_active_accounts(spark, data_dir):
    commands_by_day = plain.grouped(
        inputs.commands(spark, data_dir).toArrow().to_pylist(),
        lambda row: row["ts"].date(),
    )
    actual = rows(estimates.approx_active_accounts(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (day, len({row["seq"] for row in commands}))
        for day, commands in commands_by_day.items()
    )
    for day, _, *approx_counts in actual:
        for window_days, approx_count in zip((1, 7), approx_counts):
            exact_count = len(
                {
                    row["account_no"]
                    for days_ago in range(window_days)
                    for row in commands_by_day.get(day - timedelta(days_ago), [])
                }
            )
            assert abs(approx_count - exact_count) <= 0.05 * exact_count


def test_amount_quantiles(spark, data_dir):
    valid_events = [
        row
        for row in load_distinct_events(data_dir)
        if row["amount"] is not None and math.isfinite(row["amount"])
    ]
    events_by_kind = plain.grouped(valid_events, itemgetter("kind"))
    actual = rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == 18
    for kind, pct, count, amount in actual:
        assert_is_quantile(
            [row["amount"] for row in events_by_kind[kind]], count, pct, amount, 0.002
        )


def test_publish_latency(spark, data_dir):
    acks_by_record = plain.grouped(load(data_dir, "publish_acks"), plain.coordinates)
    records = plain.deduplicate_records(load(data_dir, "command_log"))
    published_records = [
        row for row in records if plain.coordinates(row) in acks_by_record
    ]
    records_by_partition_day = plain.grouped(
        published_records,
        lambda row: (row["topic"], row["log_partition"], row["record_ts"].date()),
    )

    def compute_latency_ms(row):
        acked_at = min(
            ack["acked_at"] for ack in acks_by_record[plain.coordinates(row)]
        )
        return to_micros(acked_at) // 1000 - to_micros(row["record_ts"]) // 1000

    actual = rows(estimates.approx_publish_latency(spark, data_dir))
    assert len(actual) == 3 * len(records_by_partition_day)
    for *group_key, pct, count, latency_ms in actual:
        assert_is_quantile(
            map(compute_latency_ms, records_by_partition_day[tuple(group_key)]),
            count,
            pct,
            latency_ms,
            0.005,
        )


def test_hot_keys(spark, data_dir):
    keyed_records = [
        row for row in load(data_dir, "command_log") if row["record_key"] is not None
    ]
    hot_keys = {
        row[:3]: row[3:] for row in rows(estimates.approx_hot_keys(spark, data_dir))
    }
    for partition, records in plain.grouped(
        keyed_records, itemgetter("topic", "log_partition")
    ).items():
        for key, count in Counter(row["record_key"].hex() for row in records).items():
            if reported := hot_keys.get((*partition, key)):
                assert (
                    reported[0] == len(records)
                    and abs(reported[1] - count) <= 0.01 * len(records) <= count
                )
            else:
                assert count < 0.02 * len(records)


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, large_dir, tmp_path
):
    segments_df = segments.run_segmentation(
        spark, *inputs.table_paths(large_dir, "journal"), str(tmp_path)
    )
    segment_rows = rows(segments_df)
    events_by_account = plain.grouped(
        load_distinct_events(large_dir), itemgetter("account_no")
    )
    assert {row[0] for row in segment_rows} == {
        account for account, events in events_by_account.items() if len(events) >= 5
    }
    for account, *features, _ in segment_rows:
        events = events_by_account[account]
        abs_amounts = [
            abs(row["amount"])
            for row in events
            if row["amount"] is not None and math.isfinite(row["amount"])
        ]
        kind_ratios = [
            sum(row["kind"] == kind for row in events) / len(events)
            for kind in ("credited", "declined", "balance")
        ]
        assert features == pytest.approx(
            [*kind_ratios, math.log1p(np.mean(abs_amounts or [0]))]
        )

    points, labels = np.array([row[1:5] for row in segment_rows]), np.array(
        [row[5] for row in segment_rows]
    )
    points = (points - points.mean(0)) / points.std(0)
    squared_distances = (
        (points[:, None] - np.array([points[labels == k].mean(0) for k in range(4)]))
        ** 2
    ).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (points**2).sum()
    )
    assigned_df = segments.assign_segments(
        *inputs.read_tables(spark, large_dir, "journal"), str(tmp_path)
    )
    assert rows(assigned_df, "account_no", "segment") == rows(
        segments_df, "account_no", "segment"
    )


def test_identical_accounts_share_a_segment(spark, tmp_path):
    events = [
        (account, n, at(0), "credited", 1.7e308, None)
        for account in "ab"
        for n in range(5)
    ]
    segments_df = segments.run_segmentation(
        spark,
        append_parquet_file(tmp_path / "in", schemas.JOURNAL, events),
        str(tmp_path / "out"),
    )
    assert rows(segments_df, "account_no", "segment") == [("a", 0), ("b", 0)]
    assigned_df = segments.assign_segments(
        create_dataframe(spark, schemas.JOURNAL, events[:5]), str(tmp_path / "out")
    )
    assert rows(assigned_df, "account_no", "segment") == [("a", 0)]


def test_decline_risk_ranks_held_out_week_without_data_leakage(
    spark, large_dir, tmp_path
):
    (journal_path,), cutoff = (
        inputs.table_paths(large_dir, "journal"),
        estimates.RISK_CUTOFF,
    )
    risks = rows(
        decline_risk.run_decline_risk(
            spark, journal_path, str(tmp_path / "whole"), cutoff
        )
    )
    expected = [
        (
            account,
            prior_event_count,
            any(
                row["kind"] == "declined" and 0 <= (row["ts"] - cutoff).days < 7
                for row in events
            ),
        )
        for account, events in plain.grouped(
            load_distinct_events(large_dir), itemgetter("account_no")
        ).items()
        if (prior_event_count := sum(row["ts"] < cutoff for row in events))
    ]
    assert {row[:3] for row in risks} == set(expected)
    positive_scores, negative_scores = (
        np.array([row[3] for row in risks if row[2] == label])
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.65
    assert spark.read.parquet(
        str(tmp_path / "whole/quality")
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)

    pre_cutoff_df = spark.read.parquet(journal_path).filter(
        col("ts") < timestamp_literal(cutoff)
    )
    pre_cutoff_df.repartition(3).write.parquet(str(tmp_path / "past"))
    pre_cutoff_risks_df = decline_risk.run_decline_risk(
        spark, str(tmp_path / "past"), str(tmp_path / "blind"), cutoff
    )
    assert rows(pre_cutoff_risks_df, "account_no", "risk") == [
        (row[0], row[3]) for row in risks
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_dir, tmp_path):
    (log_path,), cutoff = (
        inputs.table_paths(large_dir, "command_log"),
        estimates.FORECAST_CUTOFF,
    )
    forecasts = rows(
        forecast.run_forecast(spark, log_path, str(tmp_path / "whole"), cutoff)
    )
    records = [
        row
        for row in plain.deduplicate_records(load(large_dir, "command_log"))
        if row["topic"] == TOPIC
    ]
    hourly_counts = Counter(
        (row["log_partition"], (row["record_ts"] - cutoff) // timedelta(hours=1))
        for row in records
    )
    observed = [
        (p, cutoff + timedelta(hours=hour), hourly_counts[p, hour])
        for p in range(5)
        for hour in range(168)
    ]
    assert [row[:3] for row in forecasts] == observed
    baseline_means = [
        sum(hourly_counts[partition, hour] for hour in range(-504, 0)) / 504
        for partition in range(5)
    ]
    error_ratio = sum(abs(row[2] - row[3]) for row in forecasts) / sum(
        abs(row[2] - baseline_means[row[0]]) for row in forecasts
    )
    assert error_ratio <= 0.7
    assert spark.read.parquet(
        str(tmp_path / "whole/quality")
    ).first().error_ratio == pytest.approx(error_ratio)

    spark.read.parquet(log_path).filter(
        col("record_ts") < timestamp_literal(cutoff)
    ).write.parquet(str(tmp_path / "past"))
    pre_cutoff_forecasts = rows(
        forecast.run_forecast(
            spark, str(tmp_path / "past"), str(tmp_path / "blind"), cutoff
        )
    )
    assert [row[3] for row in pre_cutoff_forecasts] == [row[3] for row in forecasts]


def compute_forecasts(spark, hourly_counts: dict[int, int]) -> list[float]:
    hourly_df = create_dataframe(
        spark,
        "log_partition int, hour bigint, records bigint",
        [(0, *item) for item in hourly_counts.items()],
    )
    return [
        value
        for _, value in rows(forecast.forecast_week(hourly_df), "hour", "forecast")
    ]


@pytest.mark.parametrize("days", [3, 10, 13])
def test_forecast_does_not_underestimate_new_topic_even_with_isolated_old_record(
    spark, days
):
    constant_counts = dict.fromkeys(range(-24 * days, 0), 10)
    assert set(compute_forecasts(spark, constant_counts)) == {10.0}
    assert compute_forecasts(spark, constant_counts | {-24 * 32: 1}) == pytest.approx(
        [10] * 168, rel=0.03
    )


def test_forecast_uses_full_history(spark):
    constant_counts = dict.fromkeys(range(-24 * 60, 0), 10)
    assert (
        max(
            compute_forecasts(
                spark, constant_counts | dict.fromkeys(range(-24 * 60, -24 * 59), 1000)
            )
        )
        > 20
    )


def test_day_with_amount_overflow_ranks_most_anomalous(spark):
    events = [
        (
            "a",
            n,
            at(n // 2 * SECONDS_PER_DAY),
            "credited",
            1.7e308 if n < 2 else 5.0,
            None,
        )
        for n in range(8)
    ]
    ranked_df = anomalies.rank_anomalous_days(
        create_dataframe(spark, schemas.JOURNAL, events)
    )
    top_row, *other_rows = rows(ranked_df, "place", "score", "reason")
    assert top_row == (1, math.inf, "money_in") and all(
        math.isfinite(score) for _, score, _ in other_rows
    )


def test_anomaly_score_is_relative_to_account_baseline(spark):
    def get_amount(account, day):
        return (
            9000.0
            if account == "large" or (account, day) == ("small-3", 11)
            else 10.0 + day % 3
        )

    accounts = ["large", *[f"small-{n}" for n in range(20)]]
    events = [
        (
            account,
            day,
            at(day * SECONDS_PER_DAY),
            "debited",
            get_amount(account, day),
            None,
        )
        for account in accounts
        for day in range(20)
    ]
    ranked_rows = rows(
        anomalies.rank_anomalous_days(create_dataframe(spark, schemas.JOURNAL, events))
    )
    assert [row[0] for row in ranked_rows] == list(range(1, len(events) + 1))
    assert (ranked_rows[0][1], ranked_rows[0][2], ranked_rows[0][4]) == (
        "small-3",
        date(2025, 3, 12),
        "money_out",
    )
    assert ranked_rows[0][3] > 5 * ranked_rows[1][3]


def test_anomaly_scores_match_reference_implementation(spark, awkward_dir):
    def compute_features(events):
        kinds = [row["kind"] for row in events]
        abs_amounts = [
            (row["kind"], abs(row["amount"] or 0))
            for row in events
            if math.isfinite(row["amount"] or 0)
        ]
        totals = [
            sum(amount for kind, amount in abs_amounts if kind == target_kind)
            for target_kind in ("credited", "debited")
        ]
        return np.log1p([len(events), kinds.count("declined"), *totals])

    account_days = plain.grouped(
        load_distinct_events(awkward_dir),
        lambda row: (row["account_no"], row["ts"].date()),
    )
    account_days = {
        key: compute_features(events) for key, events in account_days.items()
    }
    expected = {}
    for key, features in account_days.items():
        weights = [
            2 / len(account_days) + (other_key[0] == key[0] and other_key != key)
            for other_key in account_days
        ]
        mean = np.average(list(account_days.values()), 0, weights)
        variance = np.average((list(account_days.values()) - mean) ** 2, 0, weights)
        expected[key] = np.linalg.norm(
            np.maximum(features - mean, 0) / np.sqrt(np.maximum(variance, 0.05))
        )
    ranked_rows = rows(estimates.unusual_account_activity(spark, awkward_dir))
    assert {row[1:3]: row[3] for row in ranked_rows} == pytest.approx(
        expected, abs=1e-5
    )
    assert [row[3] for row in ranked_rows] == sorted(
        (row[3] for row in ranked_rows), reverse=True
    )


def test_models_handle_edge_case_data(spark, awkward_dir):
    risks = rows(estimates.decline_risk_model(spark, awkward_dir), "risk")
    assert len(risks) == len(
        {row["account_no"] for row in load(awkward_dir, "journal")}
    )
    assert all(0 <= risk <= 1 for (risk,) in risks)
    assert set(rows(estimates.account_segments(spark, awkward_dir), "segment")) == {
        (0,),
        (1,),
        (2,),
        (3,),
    }
    forecasts = rows(estimates.command_volume_forecast(spark, awkward_dir), "forecast")
    assert len(forecasts) == 5 * 168 and all(
        0 <= value < math.inf for (value,) in forecasts
    )
