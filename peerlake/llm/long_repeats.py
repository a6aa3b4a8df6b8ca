"""Suffix-array deduplication: removing every long byte string that occurs more than once.

A corpus is too large for a single index, so it is sharded in a way that preserves all matches.
Every window of ``min_bytes`` has an *anchor* (a minimizer: its substring with the smallest hash),
and equal windows have equal anchors. Consecutive windows with the same anchor form a *phrase*, and
phrases are partitioned by anchor. Each shard builds a run-length index of its phrases and streams
them through it.

Hashes are used only for partitioning. Repeats are detected from the matching statistics.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import (
    changes,
    merge_spans,
    mix64,
    rabin_karp,
    concat_ranges,
    to_span_lists,
    span_mask,
    true_runs,
)
from peerlake.llm.blocks import (
    aggregate_by_key,
    bucket_count,
    map_blocks_with_results,
    stage_blocks,
)
from peerlake.llm.documents import sanitize_text
from peerlake.llm.run_index import TERMINATOR, RunLengthIndex
from peerlake.llm.staging import StagedTable
from peerlake.llm.texts import flatten_bytes, filter_bytes
from peerlake.operators.combine import lookup_join

BLOCK_BYTES = 1 << 20
BUCKET_ANCHORS = 1 << 20
SHARD_BYTES = 1 << 19
# An anchor with more distinct phrases than this would overload its shard, so it is split.
SKEW_THRESHOLD_PHRASES = 2000

_CACHED_WINDOWS = 1 << 14
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_long_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same
    document. Matches never cross document boundaries and are all computed on the original input.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as half-open offsets into the
    UTF-8 text, and the ``kept`` bytes, which are binary because a span may split a character.
    Nothing is removed from null, empty or short texts. Matching ignores ids, so duplicate rows also
    count as repeats. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        sanitize_text().cast("binary").alias("text"),
    )
    anchor_bytes = -(-min_bytes // 4)
    return _remove_repeated_spans(texts, min_bytes, anchor_bytes).withColumnRenamed(
        "id", "doc_id"
    )


def _remove_repeated_spans(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Remove repeated spans from ``(id, text)`` rows, returning ``(id, n_bytes, removed, kept)``."""
    blocks = stage_blocks(texts, BLOCK_BYTES)
    bytes_per_anchor = (min_bytes - anchor_bytes + 2) // 2
    candidates = aggregate_by_key(
        blocks,
        read=lambda block: _Phrases(block, min_bytes, anchor_bytes),
        combine=np.add,
        finish=_Phrases.with_shared_anchors,
        schema="block long, start long, anchor long, text binary",
        bucket_bytes=BUCKET_ANCHORS * bytes_per_anchor,
    )
    phrases = StagedTable(
        candidates.withColumn("id", F.expr("unhex(left(sha2(text, 256), 32))"))
    )
    matches = _find_long_matches(
        phrases.rows, min_bytes, can_split=anchor_bytes < min_bytes
    )
    marked_spans = StagedTable(
        lookup_join(
            phrases.rows.select("id", "block", "start"), matches, ["id"], "inner"
        )
        .select("block", "start", F.explode("removed").alias("span"))
        .selectExpr("block", "start + span.start AS start", "start + span.end AS end")
    )
    phrases.release()
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_bytes long, removed {_SPANS_TYPE}, kept binary"
    return map_blocks_with_results(
        blocks.rows, marked_spans.rows, _remove_marked_spans, schema
    )


def _find_long_matches(
    phrases: DataFrame, min_bytes: int, can_split: bool
) -> DataFrame:
    """Return ``(id, removed)`` per distinct phrase. Two copies suffice to find every match."""
    phrase_counts = phrases.groupBy("id", "anchor", "text").agg(
        F.expr("least(count(*), 2) AS copies")
    )
    staged = StagedTable(phrase_counts, "coalesce(sum(length(text)), 0) AS bytes")
    distinct_phrases = staged.rows

    def search_shards(rows: DataFrame) -> DataFrame:
        n_shards = bucket_count(
            rows.sparkSession, staged.measured["bytes"], SHARD_BYTES
        )
        return (
            rows.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _search_shard(shard, min_bytes),
                f"id binary, removed {_SPANS_TYPE}",
            )
        )

    if not can_split:
        return search_shards(distinct_phrases)
    anchor_counts = distinct_phrases.groupBy("anchor").count()
    skewed_anchors = StagedTable(
        anchor_counts.where(F.col("count") > SKEW_THRESHOLD_PHRASES).select("anchor")
    ).rows
    if skewed_anchors.isEmpty():
        return search_shards(distinct_phrases)

    # Boilerplate causes skew by putting one anchor in many phrases. Reprocess those as a separate
    # corpus with the whole window as the anchor, so that each anchor has just one phrase.
    skewed_phrases = distinct_phrases.join(
        skewed_anchors, "anchor", "left_semi"
    ).select(
        "id",
        F.explode(F.array_repeat("text", F.col("copies").cast("int"))).alias("text"),
    )
    skewed_matches = (
        _remove_repeated_spans(skewed_phrases, min_bytes, min_bytes)
        .select("id", "removed")
        .distinct()
    )
    return search_shards(
        distinct_phrases.join(skewed_anchors, "anchor", "left_anti")
    ).unionByName(skewed_matches)


def _search_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    phrases = flatten_bytes(shard["text"].combine_chunks(), TERMINATOR)
    index = RunLengthIndex(phrases, shard["copies"].to_numpy().astype(np.int8))
    starts, stops = true_runs(index.matching_statistics() >= min_bytes)
    removed = to_span_lists(
        *merge_spans(starts, stops - 1 + min_bytes), phrases.offsets
    )
    return pa.table({"id": shard["id"], "removed": removed})


def _remove_marked_spans(rows: pa.RecordBatch, marks: pa.Table) -> pa.Table:
    flat = flatten_bytes(rows["text"])
    starts, ends = merge_spans(marks["start"].to_numpy(), marks["end"].to_numpy())
    keep_mask = ~span_mask(starts, ends, len(flat.units))
    keep_mask[flat.offsets[1:] - 1] = False
    return pa.table(
        {
            "id": rows["id"],
            "n_bytes": np.diff(flat.offsets) - 1,
            "removed": to_span_lists(starts, ends, flat.offsets),
            "kept": filter_bytes(flat, keep_mask),
        }
    )


class _Phrases:
    """The phrases of a block, keyed by anchor for counting anchor occurrences."""

    def __init__(self, rows: pa.RecordBatch, min_bytes: int, anchor_bytes: int):
        self._block = rows["block"][0]
        hashes_per_window = min_bytes - anchor_bytes + 1
        self._data, offsets = flatten_bytes(rows["text"])
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - min_bytes, 0)
        )
        hashes, anchor_offsets = _compute_anchors(self._data, min_bytes, anchor_bytes)
        anchors = anchor_offsets[window_starts]
        run_starts = np.flatnonzero(changes(anchors))
        keys = hashes[anchors[run_starts]]
        starts = window_starts[run_starts]

        # In periodic text, an anchor recurs every few bytes. Merge these runs into one phrase.
        is_new_text = changes(starts - run_starts)
        boundaries = np.flatnonzero(
            changes(keys) | changes(starts // hashes_per_window) | is_new_text
        )
        self._starts = starts[boundaries]
        self._lengths = (
            np.diff(run_starts[boundaries], append=len(window_starts)) + min_bytes - 1
        )

        self.keys = keys[boundaries]
        self.routes = mix64(self.keys)
        self.values = np.diff(boundaries, append=len(run_starts))

    def with_shared_anchors(self, counts: np.ndarray) -> pa.Table:
        """Return phrases whose anchor repeats. The rest cannot match, so they are not shuffled."""
        is_shared = counts > 1
        starts = self._starts[is_shared]
        lengths = self._lengths[is_shared]
        return pa.table(
            {
                "block": pa.repeat(self._block, len(starts)),
                "start": starts,
                "anchor": self.keys[is_shared].view(np.int64),
                "text": _substrings(self._data, starts, starts + lengths),
            }
        )


def _compute_anchors(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate anchor hash at each position and the anchor offset of each window."""
    n_windows = len(data) - min_bytes + 1
    hashes_per_window = min_bytes - anchor_bytes + 1
    hashes = np.empty(len(data), np.uint64)
    anchor_offsets = np.empty(len(data), np.uint32)
    byte_hashes = mix64(np.arange(256))
    for start in range(0, n_windows, _CACHED_WINDOWS):
        chunk = byte_hashes.take(data[start : start + _CACHED_WINDOWS + min_bytes - 1])
        chunk_hashes = rabin_karp(
            chunk, slice(len(chunk) - anchor_bytes + 1), slice(anchor_bytes, None)
        )
        hashes[start : start + len(chunk_hashes)] = chunk_hashes
        # Pack the position into the low bits so that ties go to the leftmost hash.
        packed = chunk_hashes << 32 | np.arange(
            start, start + len(chunk_hashes), dtype=np.uint64
        )
        minima = _sliding_minimum(packed, hashes_per_window)
        anchor_offsets[start : start + len(minima)] = minima & 0xFFFFFFFF
    return hashes, anchor_offsets


def _substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    buffer = data.tobytes()
    slices = (buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return pa.array(slices, pa.binary(), size=len(starts))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
