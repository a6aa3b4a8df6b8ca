"""Priority-based matching of requests to pool members, without a cross join.

This is deferred acceptance in rounds. Each pending request proposes to one member who would accept
it, and each member keeps the most urgent requests up to its capacity. A member's priority cutoff
(``bar``), which a new request must beat, only ever tightens. A request that no member would accept
can therefore be dropped permanently.

A pool's members are ranked by descending cutoff, so those who would accept a request form a prefix
of the ranking. Each request samples a few of its eligible members from successively shorter
prefixes (``front``), down to length 1, and proposes to one who would accept it. Its cost is thus
logarithmic, regardless of the pool size or the number of exclusions. Prefix lengths scale with a
pool's pending requests, and only members within them are ranked, so later rounds are cheaper.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.sql import exprs
from peerlake.operators.combine import lookup_join
from peerlake.operators.ordered import SampledGroups, total
from peerlake.runtime.scratch import WorkingTable

_REQUESTER_KEY = ["party", "pool"]
_REQUEST_COLUMNS = ["priority", "request", *_REQUESTER_KEY]
_NO_PRIORITY_CUTOFF = 2**63 - 1

# Ranking this many members is cheap, so a pool's prefix is never cut below it just to save work.
CHEAP_FRONT = 2048


def match_by_priority(
    requests: DataFrame, members: DataFrame, exclusions: DataFrame, capacity: int
) -> DataFrame:
    """Match ``requests`` ``(request, party, pool, priority)`` and return ``(request, member)``.

    ``members`` ``(pool, member)`` each accept up to ``capacity`` requests across all their pools,
    except for the pairings in ``exclusions`` ``(party, pool, member)``. A request is unmatched, and
    omitted, only if all its eligible members are full with requests of an equal or lower priority
    number. All three inputs must have distinct rows and should be cheap to rescan, and priorities
    should have low cardinality, such as days. Sampling is hash-based, so the result does not depend
    on row order.
    """
    if capacity < 1:
        raise ValueError("a member must have room for at least one request")
    member_state, proposals, prefix_bounds, shortlist, ranking = (
        WorkingTable(requests.sparkSession) for _ in range(5)
    )
    pending = requests.select(_REQUEST_COLUMNS)
    empty_array = F.array().cast(f"array<{pending.schema.simpleString()}>")
    member_state.write(
        members.groupBy("member")
        .agg(F.collect_list("pool").alias("pools"))
        .withColumns({"held": empty_array, "bar": F.lit(_NO_PRIORITY_CUTOFF)})
    )
    num_pending = pending.count()
    pool_groups = SampledGroups(members, ["pool"])
    worst_case_samples = _sample_candidates(
        pending.withColumn("longest", F.lit(2 * num_pending + 1)), num_pending, 0
    )
    requester_groups = SampledGroups(
        worst_case_samples.select(_REQUESTER_KEY).union(
            exclusions.select(_REQUESTER_KEY)
        ),
        _REQUESTER_KEY,
    )

    for round_num in count():
        if not num_pending:
            for table in (proposals, prefix_bounds, shortlist, ranking):
                table.release()
            return member_state.rows.selectExpr(
                "explode(held.request) AS request", "member"
            )
        active_exclusions = exclusions.join(
            pending.select(_REQUESTER_KEY), _REQUESTER_KEY, "left_semi"
        )
        prefix_bounds.write(
            _compute_prefix_bounds(pending, active_exclusions, num_pending)
        )
        shortlist.write(
            _shortlist_members(member_state.rows, prefix_bounds.rows, round_num)
        )
        ranking.write(_rank_members(pool_groups, shortlist.rows, round_num))
        with_bounds = pending.join(prefix_bounds.rows.select("pool", "longest"), "pool")
        new_proposals = _build_proposals(
            requester_groups,
            _sample_candidates(with_bounds, num_pending, round_num),
            active_exclusions,
            ranking.rows,
        )
        proposals.write(new_proposals)
        member_state.write(_most_urgent(member_state.rows, proposals.rows, capacity))
        num_pending = proposals.write(
            _find_rejected_requests(member_state.rows, proposals.rows), "count(*) AS n"
        )["n"]
        pending = proposals.rows


def _compute_prefix_bounds(
    requests: DataFrame, exclusions: DataFrame, num_pending: int
) -> DataFrame:
    """Return each requested pool's ``longest`` prefix and its maximum ``depth`` with exclusions."""
    max_exclusions = (
        exclusions.groupBy(_REQUESTER_KEY)
        .count()
        .groupBy("pool")
        .agg(F.max("count").alias("skips"))
    )
    max_prefix_sql = f"least(greatest(2 * count(*) + 1, {CHEAP_FRONT}), {2 * num_pending + 1}) AS longest"
    return (
        requests.groupBy("pool")
        .agg(*exprs(max_prefix_sql, "min(priority) AS most_urgent"))
        .join(max_exclusions, "pool", "left")
        .selectExpr(
            "pool", "longest", "most_urgent", "longest + coalesce(skips, 0) AS depth"
        )
    )


def _tiebreaker_sql(round_num: int) -> str:
    """Return a hash that breaks ties, so that pools do not all propose to the same members."""
    return f"xxhash64(member, pool, {round_num})"


def _shortlist_members(
    member_state: DataFrame, prefix_bounds: DataFrame, round_num: int
) -> DataFrame:
    """Return ``(pool, member, bar)`` for all members who could be sampled and accept a request.

    To avoid sorting members, each pool's ranking is bucketed into tiers: one per cutoff and, for
    members with spare capacity, one per power of two of the tiebreaker hash. Cumulative tier counts
    identify the last tier that starts within ``depth``.
    """
    bucket_sql = f"if(bar = {_NO_PRIORITY_CUTOFF}L, floor(log2(({_tiebreaker_sql(round_num)} >> 32) + {2**31 + 1})), 0) AS grade"
    candidates = (
        member_state.selectExpr("explode(pools) AS pool", "member", "bar")
        .join(prefix_bounds, "pool")
        .where("bar > most_urgent")
        .selectExpr("*", "-bar AS strictness", bucket_sql)
    )
    offset_sql = "sum(count) OVER (PARTITION BY pool ORDER BY strictness, grade) - count AS ahead"
    last_tiers = (
        candidates.groupBy("pool", "depth", "strictness", "grade")
        .count()
        .selectExpr("*", offset_sql)
        .where("ahead < depth")
        .groupBy("pool")
        .agg(F.expr("max((strictness, grade)) AS last_tier"))
    )
    return (
        candidates.join(F.broadcast(last_tiers), "pool")
        .where("(strictness, grade) <= last_tier")
        .select("pool", "member", "bar")
    )


def _rank_members(
    pool_groups: SampledGroups, members: DataFrame, round_num: int
) -> DataFrame:
    """Return ``(pool, member, bar, place)``, ranking each pool's members by descending cutoff."""
    members = members.selectExpr(
        "*", "-bar AS strictness", f"{_tiebreaker_sql(round_num)} AS lot"
    )
    ranked = pool_groups.look_back(
        members, ["strictness", "lot", "member"], place=total("1")
    )
    return ranked.select("pool", "member", "bar", "place")


def _sample_candidates(
    requests: DataFrame, num_pending: int, round_num: int
) -> DataFrame:
    """Sample an eligible-member index ``nth`` per request and prefix length, ``longest`` to 1."""
    divisors = [1]
    while divisors[-1] <= 2 * num_pending:
        divisors.append(3 * divisors[-1])
    return (
        requests.select("*", F.explode(F.lit(divisors)).alias("divisor"))
        .where("divisor < 3L * longest")
        .selectExpr(*_REQUEST_COLUMNS, "(longest - 1L + divisor) DIV divisor AS front")
        .selectExpr(
            "*",
            f"pmod(xxhash64(request, int(front % {2**31}), {round_num}), front) AS nth",
        )
    )


def _build_proposals(
    requester_groups: SampledGroups,
    samples: DataFrame,
    exclusions: DataFrame,
    ranked: DataFrame,
) -> DataFrame:
    """Pair each request with one sampled ``member`` who would accept it, or drop it if none would."""
    # The nth eligible member ranks after all excluded ones with at most n eligible ones before them.
    gaps = exclusions.join(ranked, ["pool", "member"]).select(*_REQUESTER_KEY, "place")
    gaps = requester_groups.look_back(
        gaps, ["place"], barred_before=total("1")
    ).selectExpr(*_REQUESTER_KEY, "place - barred_before AS nth", "place AS gap")
    combined = samples.unionByName(gaps, allowMissingColumns=True).selectExpr(
        "*", "gap IS NULL is_draw"
    )
    order = ["nth", "is_draw", "gap", "request", "front"]
    sampled_ranks = (
        requester_groups.look_back(combined, order, skipped=total("int(NOT is_draw)"))
        .where("is_draw")
        .selectExpr(*_REQUEST_COLUMNS, "front", "nth + skipped AS place")
    )
    # Prefer spare capacity, which evicts no request, then the longest prefix, for least contention.
    best_member = F.expr(
        f"max_by(member, (bar = {_NO_PRIORITY_CUTOFF}L, front)) AS member"
    )
    candidates = lookup_join(sampled_ranks, ranked, ["pool", "place"], "inner").where(
        "priority < bar"
    )
    return candidates.groupBy(_REQUEST_COLUMNS).agg(best_member)


def _most_urgent(
    member_state: DataFrame, proposals: DataFrame, capacity: int
) -> DataFrame:
    """Apply ``proposals`` to the member state, keeping each member's most urgent requests.

    ``heard`` lists the proposals a member considered and ``let_go`` the requests over capacity.
    """
    # Spark pushes the rank limit below the shuffle, so a popular member does not become a hot key.
    rank_sql = (
        "row_number() OVER (PARTITION BY member ORDER BY priority, request) AS rank"
    )
    top_proposals = (
        proposals.selectExpr("*", rank_sql)
        .where(F.col("rank") <= capacity)
        .groupBy("member")
        .agg(F.collect_list(F.struct(*_REQUEST_COLUMNS)).alias("heard"))
    )
    queue_sql = "if(heard IS NULL, held, sort_array(concat(held, heard))) AS line"
    return (
        member_state.select("member", "pools", "held")
        .join(top_proposals.hint("shuffle_hash"), "member", "left")
        .selectExpr("*", queue_sql)
        .selectExpr(
            "member",
            "pools",
            f"filter(line, (it, n) -> n < {capacity}) AS held",
            f"if(size(line) < {capacity}, {_NO_PRIORITY_CUTOFF}L, line[{capacity - 1}].priority) AS bar",
            "heard.request AS heard",
            f"filter(line, (it, n) -> n >= {capacity}) AS let_go",
        )
    )


def _find_rejected_requests(member_state: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the rejected or evicted requests, which must propose again in the next round."""
    considered = member_state.selectExpr("explode(heard) AS request").hint(
        "shuffle_hash"
    )
    not_considered = proposals.join(considered, "request", "left_anti").select(
        _REQUEST_COLUMNS
    )
    return not_considered.unionByName(member_state.selectExpr("inline(let_go)"))
