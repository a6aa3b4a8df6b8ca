"""Predict which active peers are about to stop attending the campus."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.attendance import days_present
from peerlake.derived.checks import max_xp_per_check, checks_with_check_id
from peerlake.functions.sql import exprs
from peerlake.models.learning import Evaluated, area_under_roc, fit_probability
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables

# A peer is active if they visited within this many days, and a dropout if absent for that long.
HORIZON_DAYS = 60

# Training snapshots are taken this many days before ``as_of``, so their labels are already known.
_TRAINING_OFFSETS_DAYS = range(HORIZON_DAYS, HORIZON_DAYS + 180, 30)

_FEATURES = (
    "log1p(days_away)",
    "log1p(least(days_away, days_since_check))",
    # Current absence relative to the peer's average gap between visits.
    "log1p(days_away * visits / (days_known - days_away + 7))",
    "log1p(days_known)",
    "log1p(visits)",
    "log1p(recent_visits)",
    "log1p(recent_checks)",
    "(awards + 2) / (checks + 3)",
)


def predict_dropout(tables: Tables, as_of: date) -> Evaluated:
    """Predict the probability of no entry in the next 60 days for each peer active on ``as_of``.

    Data after ``as_of`` does not affect the prediction. It only provides the evaluation labels.
    """
    snapshots = materialize(_build_feature_snapshots(tables, as_of))
    risk = fit_probability(
        snapshots.where("snapshot_age > 0"), _FEATURES, "dropped_out"
    )
    predictions = snapshots.where("snapshot_age = 0").selectExpr(
        "peer", "dropped_out", f"{risk} AS risk"
    )
    auc = area_under_roc(predictions, "risk", "dropped_out")
    return Evaluated(predictions, {"area_under_roc": auc})


def _build_feature_snapshots(tables: Tables, as_of: date) -> DataFrame:
    """Build point-in-time features and labels per active peer for ``as_of`` and training dates."""
    check_days = (
        checks_with_check_id(tables)
        .where(F.col("check_date") <= as_of)
        .join(max_xp_per_check(tables), "check_id", "left")
        .groupBy("peer", F.expr("check_date AS day"))
        .agg(*exprs("count(*) AS checks", "count(xp_amount) AS awards"))
    )
    visit_days = days_present(tables).selectExpr(
        "peer", "visit_date AS day", "true AS came"
    )
    snapshot_ages = ", ".join(map(str, [0, *_TRAINING_OFFSETS_DAYS]))
    return (
        visit_days.unionByName(check_days, allowMissingColumns=True)
        # A peer has at most two rows a day. Repartition first to build their snapshots in one task.
        .repartition("peer")
        .withColumn("days_ago", F.datediff(F.lit(as_of), "day"))
        .selectExpr("*", f"explode(array({snapshot_ages})) AS snapshot_age")
        .selectExpr("*", "days_ago - snapshot_age AS age")
        .where(f"age >= -{HORIZON_DAYS}")
        .groupBy("peer", "snapshot_age")
        .agg(
            *exprs(
                "count_if(came AND age < 0) = 0 AS dropped_out",
                "min(if(came AND age >= 0, age, NULL)) AS days_away",
                "max(if(came AND age >= 0, age, NULL)) AS days_known",
                "count_if(came AND age >= 0) AS visits",
                f"count_if(came AND age BETWEEN 0 AND {HORIZON_DAYS - 1}) AS recent_visits",
                "min(if(checks > 0 AND age >= 0, age, NULL)) AS days_since_check",
                "sum(if(checks > 0 AND age BETWEEN 0 AND 29, checks, 0)) AS recent_checks",
                "sum(if(checks > 0 AND age >= 0, checks, 0)) AS checks",
                "sum(if(checks > 0 AND age >= 0, awards, 0)) AS awards",
            )
        )
        .where("recent_visits > 0")
        .join(tables.peers.selectExpr("nickname AS peer"), "peer", "left_semi")
    )
