"""Predict check results from peer, task and reviewer history."""

from datetime import date

from pyspark.sql import functions as F

from peerlake.derived.checks import (
    max_xp_per_check,
    check_outcomes,
    checks_with_check_id,
)
from peerlake.derived.reviews import aggregate_reviews
from peerlake.models.learning import (
    Evaluated,
    area_under_roc,
    fit_probability,
    fit_value,
    with_history,
)
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables

# Pseudo-counts for additive smoothing, which shrinks short histories towards the prior.
_PRIOR_PASSES = 3
_PRIOR_FAILURES = 1.5
_PRIOR_AWARDS = 3


def predict_check_outcome(tables: Tables, cutoff: date) -> Evaluated:
    """Predict the success probability of each check on or after ``cutoff``, as of its start.

    Features are the pass/fail history of the peer, the task and the checking peer on earlier days.
    """
    reviews = aggregate_reviews(tables.p2p).select("check_id", "checking_peer")
    checks = materialize(check_outcomes(tables).join(reviews, "check_id", "left"))

    features_df = checks
    features = ["log1p(peer_passes + peer_failures)"]
    for key in ("peer", "task", "checking_peer"):
        passes = f"{key}_passes"
        failures = f"{key}_failures"
        history_exprs = {
            passes: "int(outcome = 'success')",
            failures: "int(outcome = 'failure')",
        }
        features_df = with_history(
            features_df, checks, key, "check_date", **history_exprs
        )
        features.append(
            f"ln(({passes} + {_PRIOR_PASSES}D) / ({failures} + {_PRIOR_FAILURES}D))"
        )
    features_df = materialize(
        features_df.drop("peer", "task", "checking_peer", "start_time_s")
    )

    is_train = F.col("check_date") < cutoff
    is_finished = "outcome <> 'pending'"
    is_success = "outcome = 'success'"
    probability = fit_probability(
        features_df.where(is_train).where(is_finished), features, is_success
    )
    predictions = features_df.where(~is_train).selectExpr(
        "check_id", "outcome", f"{probability} AS p_success"
    )
    auc = area_under_roc(predictions.where(is_finished), "p_success", is_success)
    return Evaluated(predictions, {"area_under_roc": auc})


def predict_xp_share(tables: Tables, cutoff: date) -> Evaluated:
    """Predict the share of the task's max XP earned by each awarded check on or after ``cutoff``.

    Features are the XP shares earned on earlier days, aggregated by peer and by task.
    """
    tasks = tables.tasks.where("max_xp > 0").selectExpr("title AS task", "max_xp")
    xp_shares = materialize(
        checks_with_check_id(tables)
        .join(max_xp_per_check(tables), "check_id")
        .join(tasks, "task")
        .selectExpr(
            "check_id",
            "peer",
            "task",
            "check_date",
            f"{_clamp_probability('xp_amount / max_xp')} AS share",
        )
    )
    is_train = F.col("check_date") < cutoff
    (train_mean,) = (
        xp_shares.where(is_train).selectExpr("coalesce(avg(share), 0.5D)").first()
    )

    features_df, features = xp_shares, []
    for key in ("peer", "task"):
        history_exprs = {
            f"{key}_surplus": f"share - {train_mean}D",
            f"{key}_awards": "1",
        }
        features_df = with_history(
            features_df, xp_shares, key, "check_date", **history_exprs
        )
        features.append(f"{key}_surplus / ({key}_awards + {_PRIOR_AWARDS})")
    features_df = materialize(features_df.drop("peer", "task"))

    estimate = fit_value(
        features_df.where(is_train), features, "share", fallback=train_mean
    )
    predictions = features_df.where(~is_train).selectExpr(
        "check_id",
        "share AS actual_share",
        f"{_clamp_probability(estimate)} AS predicted_share",
    )
    errors = predictions.selectExpr(
        "sqrt(avg(pow(predicted_share - actual_share, 2))) AS rms_error",
        f"sqrt(avg(pow({train_mean}D - actual_share, 2))) AS rms_error_of_training_mean",
    )
    return Evaluated(predictions, errors.first().asDict())


def _clamp_probability(expr: str) -> str:
    return f"least(1D, greatest(0D, {expr}))"
