"""Jointly estimate peer, task and reviewer ratings, so that each controls for the other two.

The log-odds of passing a review are peer skill minus task difficulty and reviewer strictness, and
every rating has a standard normal prior. The ratings are fitted by preconditioned conjugate
gradients. Reviews are partitioned into blocks and ratings into shards once. Each iteration shuffles
only numeric arrays between the two, and only a few aggregates are collected to the driver.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import log1p

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.checks import checks_with_check_id
from peerlake.derived.reviews import aggregate_reviews
from peerlake.functions.events import IS_VERDICT
from peerlake.functions.sql import exprs
from peerlake.models import rating_blocks as arrays
from peerlake.models.rating_blocks import ROLE_SIGNS
from peerlake.runtime.scratch import WorkingTable, materialize, scratch_scope
from peerlake.sources.tables import Tables

# Use one block per core, as long as block sizes stay within these bounds.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1 << 15, 1 << 20

# A Newton step increases the objective as long as no log-odds changes by more than 1.79.
_MAX_SAFE_SHIFT = 1.5

_STEP_AGGREGATES = (
    "coalesce(sqrt(sum(slope_slope)), 0) AS steepness",
    *(
        f"sum({name}) AS {name}"
        for name in ("gain", "resistance", "slope_bend", "bend_bend")
    ),
    "max(drift) AS drift",
)


def skill_ratings(tables: Tables, tolerance: float = 0.015) -> DataFrame:
    """Fit ratings to each check's first verdict, excluding self-reviews.

    Returns ``(role, name, reviews, passes, rating)``. The prior makes the objective 1-strongly
    concave, so the gradient norm bounds every rating's distance from the optimum. Fitting stops
    once that norm is at most ``tolerance``.
    """
    spark = tables.p2p.sparkSession
    ratings = WorkingTable(spark)
    with scratch_scope():
        reviews = WorkingTable(spark)
        row_count = reviews.write(
            aggregate_reviews(tables.p2p.where(IS_VERDICT))
            .selectExpr("check_id", "judged_by AS reviewer", "passed")
            .join(checks_with_check_id(tables), "check_id")
            .where("reviewer <> peer AND task IS NOT NULL")
            .groupBy(*ROLE_SIGNS)
            .agg(*exprs("count(*) AS reviews", "count_if(passed) AS passes")),
            "count(*) AS size",
        )["size"]
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // MIN_BLOCK_ROWS
        )
        parts = max(parallelism, row_count // MAX_BLOCK_ROWS + 1)
        packed = materialize(_assign_blocks(reviews.rows, parts))
        key_lists = packed.drop("places", "verdicts").repartitionById(parts, "shard")
        shards = materialize(
            key_lists.groupBy("shard").applyInArrow(arrays.route, arrays.SHARD_SCHEMA)
        )
        shard_keys = shards.select(
            "shard", "keys", "reviews", "passes"
        ).repartitionById(parts, "shard")
        ratings.write(
            _join_ratings(
                shard_keys,
                _fit(packed, shards, parts, tolerance).select("shard", "rating"),
                parts,
            )
            .groupBy("shard")
            .applyInArrow(
                arrays.unpack,
                "key string, reviews bigint, passes bigint, rating double",
            )
            .selectExpr("split(key, ':', 2) AS key", "reviews", "passes", "rating")
            .selectExpr(
                "key[0] AS role", "key[1] AS name", "reviews", "passes", "rating"
            )
        )
    return ratings.rows


def _assign_blocks(reviews: DataFrame, parts: int) -> DataFrame:
    """Hash-partition reviews into blocks by peer, salting peers with many reviews to limit skew."""
    salt_buckets = F.expr(f"count(*) DIV {MIN_BLOCK_ROWS} + 1 AS spread")
    skewed_peers = materialize(
        reviews.groupBy("peer").agg(salt_buckets).where("spread > 1")
    )
    salt = "pmod(xxhash64(reviewer, task), coalesce(spread, 1))"
    return (
        reviews.join(skewed_peers, "peer", "left")
        .selectExpr(
            *reviews.columns, f"int(pmod(xxhash64(peer, {salt}), {parts})) AS block"
        )
        .repartitionById(parts, "block")
        .selectExpr(
            "*",
            *(
                f"int(pmod(xxhash64({role}), {parts})) {role}_shard"
                for role in ROLE_SIGNS
            ),
        )
        .groupBy("block")
        .applyInArrow(arrays.pack, arrays.PACKED_SCHEMA)
    )


def _fit(
    packed: DataFrame, shards: DataFrame, parts: int, tolerance: float
) -> DataFrame:
    blocks = packed.where("places IS NOT NULL").select("block", "places", "verdicts")
    routes = shards.select("shard", "blocks", "starts", "slots")
    state = WorkingTable(packed.sparkSession)
    ratings = shards.selectExpr("shard", "guess AS rating")
    coefficients = (0.0, 0.0)
    with _cache_partitioned(blocks, "block", parts) as blocks, _cache_partitioned(
        routes, "shard", parts
    ) as routes:
        while True:
            updated = _compute_derivatives(
                blocks, _join_ratings(routes, ratings, parts), parts, *coefficients
            )
            if (metrics := state.write(updated, *_STEP_AGGREGATES))[
                "steepness"
            ] <= tolerance:
                return state.rows
            ratings, coefficients = state.rows.select(
                "shard", "rating", "vectors"
            ), _compute_step_coefficients(metrics)


@contextmanager
def _cache_partitioned(df: DataFrame, key: str, parts: int) -> Iterator[DataFrame]:
    """Cache ``df`` partitioned by ``key`` to avoid reshuffling it on every iteration."""
    df = df.repartitionById(parts, key).sortWithinPartitions(key).persist()
    try:
        df.count()
        yield df
    finally:
        df.unpersist()


def _join_ratings(shards: DataFrame, ratings: DataFrame, parts: int) -> DataFrame:
    return shards.join(ratings.repartitionById(parts, "shard").hint("merge"), "shard")


def _compute_derivatives(
    blocks: DataFrame, shards: DataFrame, parts: int, step_size: float, beta: float
) -> DataFrame:
    """Apply a step to the shards, then compute the gradient and Hessian-vector product.

    The product (``bend``) is the rate at which the gradient decreases along the search direction.
    """
    by_shard = shards.groupBy("shard")
    messages = by_shard.applyInArrow(
        lambda shard: arrays.scatter_ratings(shard, step_size, beta),
        arrays.MESSAGE_SCHEMA,
    )
    partials = (
        blocks.groupBy("block")
        .cogroup(messages.repartitionById(parts, "block").groupBy("block"))
        .applyInArrow(arrays.differentiate, arrays.PARTIALS_SCHEMA)
    )
    return by_shard.cogroup(
        partials.repartitionById(parts, "shard").groupBy("shard")
    ).applyInArrow(
        lambda shard, shard_partials: arrays.gather_partials(
            shard, shard_partials, step_size, beta
        ),
        arrays.FIT_SCHEMA,
    )


def _compute_step_coefficients(metrics: Mapping[str, float]) -> tuple[float, float]:
    """Return the step size and the beta that keeps the next search direction conjugate."""
    if not metrics["gain"]:
        return 0.0, 0.0
    step_size = metrics["gain"] / metrics["resistance"]
    max_shift = abs(step_size) * metrics["drift"]
    if max_shift > _MAX_SAFE_SHIFT:
        # Damp the step so it still increases the objective, and restart the search direction.
        return step_size * max(_MAX_SAFE_SHIFT, log1p(max_shift)) / max_shift, 0.0
    return (
        step_size,
        (step_size * metrics["bend_bend"] - metrics["slope_bend"])
        / metrics["resistance"],
    )
