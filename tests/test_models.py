"""Tests for model quality on held-out data, temporal leakage, and edge-case or empty input."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlake import defaults, read_tables
from peerlake.models import queries
from peerlake.models.campus import attendance_segments, forecast_campus_entries
from peerlake.models.checks import predict_check_outcome, predict_xp_share
from peerlake.models.dropout import predict_dropout
from tests.comparing import collect_rows, query_duckdb
from tests.datasets import EDGE_CASE_NAMES, to_seconds, march, with_ids

CUTOFF = defaults.TRAINING_CUTOFF
AS_OF = defaults.DROPOUT_AS_OF
START = defaults.FORECAST_START


@pytest.fixture
def medium(spark, medium_dir):
    return read_tables(spark, medium_dir)


def exact_area_under_roc(labels_and_scores: list[tuple[bool, float]]) -> float:
    positives = np.array([score for label, score in labels_and_scores if label])
    negatives = np.array([score for label, score in labels_and_scores if not label])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_check_outcome_auc_exceeds_threshold(medium):
    predictions, metrics = predict_check_outcome(medium, CUTOFF)
    rows = collect_rows(predictions)
    assert len(rows) == medium.checks.where(F.col("check_date") >= CUTOFF).count()
    finished = [
        (outcome == "success", score)
        for _, outcome, score in rows
        if outcome != "pending"
    ]
    assert exact_area_under_roc(finished) > 0.72
    assert metrics["area_under_roc"] == pytest.approx(
        exact_area_under_roc(finished), abs=0.002
    )


def test_xp_share_rmse_beats_training_mean_baseline(medium):
    predictions, metrics = predict_xp_share(medium, CUTOFF)
    _, actual, predicted = np.array(collect_rows(predictions)).T
    rmse = np.sqrt(np.mean((actual - predicted) ** 2))
    assert rmse == pytest.approx(metrics["rms_error"])
    assert rmse < 0.9 * actual.std() <= 0.9 * metrics["rms_error_of_training_mean"]


@pytest.mark.parametrize("predict", [predict_check_outcome, predict_xp_share])
def test_predictions_do_not_leak_same_day_or_later_results(
    awkward_rows, tables_of, predict
):
    check_dates = {check[0]: check[3] for check in awkward_rows["checks"]}
    holdout_ids = {check_id for check_id, day in check_dates.items() if day >= CUTOFF}
    masked_rows = awkward_rows | {
        "p2p": [
            row
            for row in awkward_rows["p2p"]
            if row[1] not in holdout_ids or row[3] == "Start"
        ],
        "autograder": [
            row for row in awkward_rows["autograder"] if row[1] not in holdout_ids
        ],
        "xp": [
            (*row[:2], 1) if row[1] in holdout_ids else row
            for row in awkward_rows["xp"]
        ],
    }

    def get_cutoff_day_scores(rows) -> dict[int, float]:
        predictions = collect_rows(predict(tables_of(**rows), CUTOFF).predictions)
        assert all(0 <= score <= 1 for _, _, score in predictions)
        return {
            check_id: score
            for check_id, _, score in predictions
            if check_dates[check_id] == CUTOFF
        }

    scores = get_cutoff_day_scores(awkward_rows)
    assert len(set(scores.values())) > 1
    assert get_cutoff_day_scores(masked_rows) == pytest.approx(scores)


def test_models_learn_skill_and_score_new_peers_between_weak_and_strong(tables_of):
    skill = {name: i % 2 for i, name in enumerate(EDGE_CASE_NAMES)}
    days = [CUTOFF - timedelta(days_ago) for days_ago in range(12)]
    checks = with_ids((name, "A1", day) for name in skill for day in days)
    tables = tables_of(
        tasks=[("A1", None, 100), ("A2", "A1", 100)],
        checks=[*checks, (0, "newcomer", "A2", CUTOFF)],
        p2p=[
            (n, n, "", ("Failure", "Success")[skill[name]], 0)
            for n, name, _, _ in checks
        ],
        xp=[(0, 0, 999), *((n, n, (-5, 90)[skill[name]]) for n, name, _, _ in checks)],
    )
    for predict in (predict_check_outcome, predict_xp_share):
        scores = {
            row[0]: row[2] for row in collect_rows(predict(tables, CUTOFF).predictions)
        }
        weak, strong = (
            [
                scores[n]
                for n, name, _, day in checks
                if day == CUTOFF and skill[name] == level
            ]
            for level in (0, 1)
        )
        assert 0 <= min(weak) <= max(weak) < scores[0] < min(strong) <= max(strong) <= 1


def test_inactive_peers_have_highest_dropout_risk(tables_of):
    # Each leaver visits every third day until dropping out, with one dropout every five days.
    last_seen = {
        f"leaver{days_ago}": days_ago for days_ago in range(10, 300, 5)
    } | dict.fromkeys(EDGE_CASE_NAMES, -9)
    swipes = [
        (name, AS_OF - timedelta(days_ago), 0, 1)
        for name, days_inactive in last_seen.items()
        for days_ago in range(days_inactive, 330, 3)
    ]
    swipes += [("unregistered", AS_OF, 0, 1), ("leaver10", AS_OF + timedelta(1), 0, 2)]
    peers = [(name, march(1)) for name in last_seen]
    tables = tables_of(peers=peers, time_tracking=with_ids(swipes))
    predictions, metrics = predict_dropout(tables, AS_OF)
    assert dict(collect_rows(predictions.drop("risk"))) == {
        name: days_ago > 0 for name, days_ago in last_seen.items() if days_ago < 60
    }
    assert metrics == {"area_under_roc": 1.0}


def test_dropout_auc_exceeds_threshold_without_temporal_leakage(
    medium, medium_dir, tables_of
):
    rows = collect_rows(predict_dropout(medium, AS_OF).predictions)
    active_peers_sql = """
        SELECT peer, count_if(visit_date > DATE '2024-10-31') = 0 FROM time_tracking
        WHERE state = 1 AND visit_date BETWEEN DATE '2024-09-02' AND DATE '2024-12-30'
          AND peer IN (SELECT nickname FROM peers)
        GROUP BY peer HAVING min(visit_date) <= DATE '2024-10-31'"""
    assert sorted(row[:2] for row in rows) == sorted(
        query_duckdb(medium_dir, active_peers_sql)
    )
    assert exact_area_under_roc([row[1:] for row in rows]) > 0.72

    as_of_tables = tables_of(
        peers=collect_rows(medium.peers),
        xp=collect_rows(medium.xp),
        checks=collect_rows(medium.checks.where(F.col("check_date") <= AS_OF)),
        time_tracking=collect_rows(
            medium.time_tracking.where(F.col("visit_date") <= AS_OF)
        ),
    )
    risks = dict(
        collect_rows(
            predict_dropout(as_of_tables, AS_OF).predictions.select("peer", "risk")
        )
    )
    assert risks == pytest.approx({peer: risk for peer, _, risk in rows})


def test_segments_have_low_variance_and_are_ordered_by_arrival(medium):
    rows = np.array(collect_rows(attendance_segments(medium).drop("peer")))
    times = rows[:, :2]
    segments = rows[:, 2].astype(int)
    centroids = np.array(
        [times[segments == segment].mean(axis=0) for segment in range(3)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    total_sum_of_squares = ((times - times.mean(axis=0)) ** 2).sum()
    assert ((times - centroids[segments]) ** 2).sum() < 0.2 * total_sum_of_squares


def test_all_day_outlier_does_not_get_its_own_segment(tables_of):
    expected = {
        f"{name}{segment}": segment for name in EDGE_CASE_NAMES for segment in range(3)
    }
    swipes = [("guest", march(1), 0, 1), ("guest", march(1), 86_399, 2)]
    for minutes, (name, segment) in enumerate(expected.items()):
        arrival = to_seconds(7 + 4 * segment, minutes)
        swipes += [
            (name, march(1), arrival, 1),
            (name, march(1), arrival + to_seconds(5), 2),
        ]
    segments = attendance_segments(tables_of(time_tracking=with_ids(swipes)))
    assert (
        dict(collect_rows(segments.where("peer <> 'guest'").select("peer", "segment")))
        == expected
    )


def test_segments_skip_days_without_exit_after_entry(tables_of):
    swipes = [("a", march(1), 10, 1), ("a", march(1), 20, 2), ("a", march(1), 50, 2)]
    swipes += [("a", march(2), 5, 1), ("b", march(1), 7, 2), ("b", march(1), 7, 1)]
    segments = attendance_segments(tables_of(time_tracking=with_ids(swipes)))
    assert collect_rows(segments) == [("a", 10.0, 50.0, 0)]


def test_forecast_beats_seasonal_naive_baseline(medium, medium_dir):
    entry_hours_sql = (
        "SELECT visit_date, time_s // 3600 FROM time_tracking WHERE state = 1"
    )
    entry_counts = Counter(query_duckdb(medium_dir, entry_hours_sql))
    predictions, metrics = forecast_campus_entries(medium, START)
    rows = collect_rows(predictions)
    assert len({row[:2] for row in rows}) == len(rows) == 336
    errors = []
    for day, hour, actual, forecast in rows:
        assert actual == entry_counts[day, hour] and forecast >= 0
        baseline = entry_counts[START + timedelta((day - START).days % 7 - 7), hour]
        errors.append((abs(forecast - actual), abs(baseline - actual)))
    mae, baseline_mae = np.mean(errors, axis=0)
    assert metrics == pytest.approx(
        {"mean_error": mae, "mean_error_of_last_week": baseline_mae}
    )
    assert mae < 0.8 * baseline_mae


@pytest.mark.parametrize("freak_day", [START, START - timedelta(9)])
def test_forecast_matches_weekly_pattern_despite_outlier_day(tables_of, freak_day):
    swipes = [
        ("a", START - timedelta(7 * weeks), to_seconds(9, 59), 1) for weeks in (1, 2, 3)
    ] * 2
    swipes += [("a", freak_day, to_seconds(5), 1)] * 40
    predictions, _ = forecast_campus_entries(
        tables_of(time_tracking=with_ids(swipes)), START
    )
    assert sorted(collect_rows(predictions.where("forecast > 0"))) == [
        (START + timedelta(days), 9, 0, pytest.approx(2)) for days in (0, 7)
    ]


def test_forecast_adapts_to_sustained_new_peak(tables_of):
    swipes = [
        ("a", START - timedelta(7 * weeks), to_seconds(9), 1) for weeks in range(1, 61)
    ] * 10
    swipes += [
        ("a", START - timedelta(7 * weeks), to_seconds(18), 1) for weeks in range(1, 9)
    ] * 20
    tables = tables_of(time_tracking=with_ids(swipes))

    def forecast(**options) -> dict[int, float]:
        predictions, _ = forecast_campus_entries(tables, START, days=7, **options)
        return dict(
            collect_rows(
                predictions.where("forecast > 0").select("hour_of_day", "forecast")
            )
        )

    assert forecast() == pytest.approx({9: 10, 18: 20})
    assert 18 not in forecast(half_life_weeks=1000)


@pytest.mark.parametrize(
    ("query", "row_count"),
    [
        (queries.attendance_segments, 0),
    ],
)
def test_handles_empty_training_data(spark, empty_dir, query, row_count):
    assert len(collect_rows(query(spark, empty_dir))) == row_count
