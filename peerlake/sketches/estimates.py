"""Approximate distinct counts, quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.checks import checks_with_check_id
from peerlake.derived.curriculum import task_blocks
from peerlake.derived.reviews import aggregate_reviews
from peerlake.functions.events import IS_ENTRY, IS_START
from peerlake.functions.sql import exprs
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables

# With 2^14 buckets, a distinct count has a standard error of 0.8%.
_SKETCH_BITS = 14

# Sketches ignore empty strings, which are valid nicknames, so hash the nickname first.
_PEER_HASH = "xxhash64(peer)"

ACTIVITY_WINDOWS = (1, 7, 30)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# With this many counters, the count error is below 0.025% of the total row count.
_COUNTERS = 10_000


def approx_active_peers(tables: Tables) -> DataFrame:
    """Estimate distinct peers on campus over trailing 1, 7 and 30-day windows.

    Returns one row per day with an entry. Swipes are pre-aggregated into daily HLL sketches, so
    only the sketches are exploded across the windows.
    """
    daily_sketches_df = (
        tables.time_tracking.where(IS_ENTRY)
        .groupBy("visit_date")
        .agg(F.expr(f"hll_sketch_agg({_PEER_HASH}, {_SKETCH_BITS}) AS peers"))
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg(if(age < {days}, peers, NULL), true)) AS peers_{days}d"
        for days in ACTIVITY_WINDOWS
    )
    return (
        daily_sketches_df.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVITY_WINDOWS) - 1})) AS age"
        )
        .selectExpr("date_add(visit_date, age) AS visit_date", "age", "peers")
        # Colocate each date's sketches, because an empty partial union would reduce precision.
        .repartition("visit_date")
        .groupBy("visit_date")
        .agg(*exprs("min(age) AS nearest", *estimate_exprs))
        .where("nearest = 0")
        .drop("nearest")
    )


def approx_review_durations(tables: Tables) -> DataFrame:
    """Estimate the p50, p90 and p99 review duration in seconds for each task."""
    quantiles_expr = (
        f"approx_percentile(duration_s, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        aggregate_reviews(tables.p2p)
        .where("duration_s IS NOT NULL")
        .join(checks_with_check_id(tables), "check_id")
        .groupBy("task")
        .agg(*exprs("count(*) AS reviews", f"{quantiles_expr} AS q"))
        .selectExpr(
            "task", "reviews", "q[0] AS p50_s", "q[1] AS p90_s", "q[2] AS p99_s"
        )
    )


def approx_busiest_reviewers(tables: Tables, share: float = 0.005) -> DataFrame:
    """Return reviewers who started at least ``share`` of all reviews, with estimated counts.

    The threshold is lowered by twice the sketch's error bound to avoid false negatives.
    """
    if not 0.001 <= share <= 1:
        raise ValueError("share must lie between 0.001 and 1")
    threshold = share - 0.0005
    top_k_expr = f"approx_top_k(checking_peer, {int(2 / threshold)}, {_COUNTERS})"
    return (
        tables.p2p.where(IS_START)
        .selectExpr(f"{top_k_expr} AS leaders", "count(*) AS all_reviews")
        .selectExpr("inline(leaders) AS (checking_peer, reviews)", "all_reviews")
        .where(f"reviews >= all_reviews * {threshold}D")
        .drop("all_reviews")
    )


def approx_block_overlap(tables: Tables) -> DataFrame:
    """For each pair of started blocks, estimate how many peers started either and both.

    Only the aggregated sketches are paired, and their number is bounded by the curriculum size.
    """
    block_sketches_df = materialize(
        tables.checks.join(task_blocks(tables), "task")
        .groupBy("block")
        .agg(F.expr(f"theta_sketch_agg({_PEER_HASH}, {_SKETCH_BITS}) AS peers"))
    )
    later_blocks = F.expr("explode(filter(blocks, other -> other > block1))")
    return (
        block_sketches_df.toDF("block1", "peers1")
        .withColumn(
            "blocks", block_sketches_df.selectExpr("collect_list(block)").scalar()
        )
        .withColumn("block2", later_blocks)
        .join(block_sketches_df.toDF("block2", "peers2"), "block2")
        .selectExpr(
            "block1",
            "block2",
            f"theta_sketch_estimate(theta_union(peers1, peers2, {_SKETCH_BITS})) AS either_peers",
            "theta_sketch_estimate(theta_intersection(peers1, peers2)) AS both_peers",
        )
    )
