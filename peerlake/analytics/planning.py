"""Programme planning: reviewer assignment and frequent study path mining."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.checks import filter_awarded_checks, checks_with_check_id
from peerlake.derived.curriculum import task_blocks
from peerlake.derived.friendships import both_directions, friend_pairs
from peerlake.functions.events import IS_ENTRY, IS_VERDICT
from peerlake.operators.combine import lookup_join
from peerlake.operators.matching import match_by_priority
from peerlake.operators.sequences import frequent_sequences
from peerlake.runtime.scratch import WorkingTable, materialize
from peerlake.sources.tables import Tables


def assign_reviewers(tables: Tables, capacity: int, on_campus_since: date) -> DataFrame:
    """Assign a ``reviewer``, where available, to each check without a review verdict, oldest first.

    An eligible reviewer is a registered peer who has earned XP for the same task, entered the
    campus on or after ``on_campus_since``, and is neither the checked peer nor their friend. Each
    reviewer gets at most ``capacity`` checks. A check stays unassigned only if all eligible
    reviewers are at capacity with checks from the same or an earlier day. The result is
    deterministic regardless of input row order.
    """
    reviewed_ids = tables.p2p.where(IS_VERDICT).select("check_id").distinct()
    pending_checks = materialize(
        checks_with_check_id(tables).join(reviewed_ids, "check_id", "left_anti")
    )
    requests = pending_checks.selectExpr(
        "check_id AS request",
        "peer AS party",
        "task AS pool",
        "unix_date(check_date) AS priority",
    )

    entries = tables.time_tracking.where(IS_ENTRY).where(
        F.col("visit_date") >= on_campus_since
    )
    active_peers = (
        entries.select("peer").distinct().intersect(tables.peers.select("nickname"))
    )
    awarded_checks = filter_awarded_checks(
        tables, tables.checks.join(active_peers, "peer", "left_semi")
    )
    candidates = materialize(
        awarded_checks.selectExpr("task AS pool", "peer AS member").distinct()
    )

    requesters = requests.select("party", "pool").distinct()
    friends = both_directions(friend_pairs(tables)).toDF("party", "member")
    conflicts = lookup_join(friends, requesters, ["party"], "inner").unionByName(
        requesters.selectExpr("*", "party AS member")
    )
    exclusions = materialize(
        conflicts.join(candidates, ["pool", "member"], "left_semi")
    )
    matches = match_by_priority(requests, candidates, exclusions, capacity)
    return pending_checks.join(matches.toDF("check_id", "reviewer"), "check_id", "left")


def common_study_paths(
    tables: Tables, min_peers: int = 5, min_percent: int = 1
) -> DataFrame:
    """Mine frequent sequences of two or more blocks started on strictly increasing dates.

    Sequences may have gaps. A path's support must reach both ``min_peers`` and ``min_percent``
    percent of the peers who started any block. ``continued_share`` is the path's support divided
    by the support of its prefix (the path without its last block).
    """
    blocks_by_day_sql = "transform(array_distinct(starts.day), day -> filter(starts, s -> s.day = day).block)"
    sequences = WorkingTable(tables.checks.sparkSession)
    total_peers = sequences.write(
        tables.checks.join(task_blocks(tables), "task")
        .groupBy("peer", "block")
        .agg(F.min("check_date").alias("day"))
        .groupBy("peer")
        .agg(F.expr("sort_array(collect_list((day, block))) AS starts"))
        .groupBy(F.expr(f"{blocks_by_day_sql} AS steps"))
        .agg(F.count("*").alias("weight")),
        "coalesce(sum(weight), 0) AS peers",
    )["peers"]
    paths = frequent_sequences(
        sequences.rows, max(min_peers, -(-total_peers * min_percent // 100))
    )
    return paths.where("size(path) > 1").selectExpr(
        "array_join(path, '>') AS path",
        "size(path) AS block_count",
        "support AS peer_count",
        "support / prefix_support AS continued_share",
    )
