"""Group spelling variants: words one insertion, deletion or substitution apart (edit distance 1).

Such *neighbours* share the prefix before their first mismatch and the suffix after the edit. The
vocabulary is therefore split into *cells*: words of two consecutive lengths that match outside a
window of positions. A cell handles the pairs whose first mismatch falls in its window, so each
pair belongs to exactly one cell. An oversized cell's window is bisected until the cell is small.

Within a task, a bit-sliced index stores the set of words with each letter at each position, packed
64 words to a machine word. A single pass over a word's positions tracks both exact matches and
matches with one edit. Word pairs are never materialized as rows.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.sql import exprs
from peerlake.llm.arrays import (
    changes,
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from peerlake.llm.blocks import bucket_count
from peerlake.llm.documents import ascii_lower, sanitize_text
from peerlake.llm.staging import StagedTable
from peerlake.llm.texts import flatten_characters
from peerlake.operators.combine import lookup_join, union_all

LATIN_LETTERS = "A-Za-zÀ-ÿ"

# Cells with more words than this are split, until each word has at most two letters in the window.
CELL_WORDS = 4096
SHARD_BYTES = 2 << 20

# Target number of 64-bit lanes, across all bitsets, that a task processes per batch.
_STEP_LANES = 1 << 16
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

# ``size`` is the length of a cell's shorter words; ``frame`` is the shared text outside the window.
_CELL_KEY = ["size", "low", "high", "frame"]
_SUFFIX_LENGTH = "greatest(size - high, 0)"
_NEIGHBOURS_SCHEMA = "word string, n_near long, best string, best_n long"


def word_occurrences(
    docs: DataFrame, min_length: int = 5, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``(doc_id, word)`` for each maximal run of at least ``min_length`` ``letters``.

    ``letters`` is the body of a regex character class. Only A to Z are lowercased. Null and empty
    texts produce no words, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{min_length:d},}}"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", ascii_lower(F.col("run")).alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the vocabulary ``(word, n)`` of words that meet the length and count thresholds."""
    # A length filter would be pushed down below the aggregate and evaluate every word twice.
    return (
        occurrences.groupBy("word")
        .agg(F.count_if(F.length("word") >= min_length).alias("n"))
        .where(F.col("n") >= max(min_count, 1))
    )


def group_spellings(vocabulary: DataFrame, dominance: float = 2) -> DataFrame:
    """Map each word in a ``(word, n)`` ``vocabulary`` to its canonical spelling.

    A word's ``form`` is its most frequent neighbour, with ties broken by code-point order, provided
    that the neighbour is at least ``dominance`` times as frequent as the word itself. Its ``root``
    is the last word in the chain of forms.

    Returns ``word``, ``form``, ``root``, ``n``, the neighbour count ``n_near``, and the form's
    count ``form_n``. A word without a form has a null ``form_n`` and is its own root. Counts of
    duplicate words are summed. Null and empty words, rows without a positive count and other
    columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants: expected dominance > 1"
        )
    words = StagedTable(
        vocabulary.select(sanitize_text("word").alias("word"), F.col("n").cast("long"))
        .where("n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    ).rows.where("word <> ''")
    cells, cell_bytes = _assign_cells(words)
    num_shards = bucket_count(words.sparkSession, cell_bytes, SHARD_BYTES)
    neighbours = (
        cells.withColumn("shard", F.pmod(F.xxhash64(*_CELL_KEY), F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(_search_shard, _NEIGHBOURS_SCHEMA)
        .groupBy("word")
        .agg(
            *exprs(
                "sum(n_near) AS n_near", "min((-best_n AS rank, best AS word)) AS best"
            )
        )
    )
    is_dominant = -F.col("best.rank") >= F.col("n") * dominance
    forms = words.join(neighbours, "word", "left").select(
        "word",
        F.when(is_dominant, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, -F.col("best.rank")).alias("form_n"),
    )
    return _with_roots(StagedTable(forms).rows)


def _assign_cells(words: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per word and cell, and the total size of those words in bytes.

    The ``rest`` column holds the part of the word inside the cell's window.
    """
    pending = words.selectExpr(
        "word", "n", "explode(array(length(word) - 1, length(word))) AS size"
    ).selectExpr("*", "0 AS low", "size + 1 AS high")
    finalized, total_bytes = [], 0
    while True:
        bisected = _bisect_cells(pending)
        cell_sizes = bisected.groupBy(F.xxhash64(*_CELL_KEY).alias("cell")).agg(
            *exprs(
                "count(*) AS words",
                "sum(octet_length(word)) AS bytes",
                "max(high - low) span",
            )
        )
        is_oversized = f"words > {CELL_WORDS} AND span > 1"
        stats = StagedTable(
            cell_sizes.groupBy(F.expr(f"if({is_oversized}, cell, NULL) AS cell")).agg(
                F.sum("bytes").alias("bytes")
            ),
            "count(cell) AS crowded",
            "coalesce(sum(if(cell IS NULL, bytes, 0)), 0) AS settled_bytes",
        )
        total_bytes += stats.measured["settled_bytes"]
        if not stats.measured["crowded"]:
            infix_sql = f"substring(word, low + 1, length(word) - low - {_SUFFIX_LENGTH}) AS rest"
            return (
                union_all([*finalized, bisected]).selectExpr("*", infix_sql),
                total_bytes,
            )
        bisected = bisected.withColumn("cell", F.xxhash64(*_CELL_KEY))
        finalized.append(
            lookup_join(bisected, stats.rows, ["cell"], "left_anti").drop("cell")
        )
        pending = StagedTable(
            lookup_join(bisected, stats.rows, ["cell"], "left_semi")
        ).rows


def _bisect_cells(cells: DataFrame) -> DataFrame:
    midpoint = "shiftright(low + high, 1)"
    return (
        cells.selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
        )
        .where("low < high")
        .selectExpr("*", f"left(word, low) || right(word, {_SUFFIX_LENGTH}) AS frame")
    )


def _search_shard(entries: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour for each matched word and cell."""
    sort_keys = [
        *((name, "ascending") for name in _CELL_KEY),
        ("n", "descending"),
        ("word", "ascending"),
    ]
    entries = entries.sort_by(sort_keys)
    size, low, high = (entries[name].to_numpy() for name in ("size", "low", "high"))
    is_new_window = changes(size) | changes(low) | changes(high)
    frame_ids = entries["frame"].combine_chunks().dictionary_encode().indices.to_numpy()
    cell_ids = np.cumsum(is_new_window | changes(frame_ids))
    candidate_rows = np.flatnonzero(np.bincount(cell_ids)[cell_ids] > 1)

    counts, best_rows = np.zeros((2, len(entries)), np.int64)
    infixes = entries["rest"].combine_chunks()
    window_ids = np.cumsum(is_new_window)[candidate_rows]
    for rows in np.split(candidate_rows, np.flatnonzero(changes(window_ids)))[1:]:
        first = rows[0]
        span = high[first] - low[first]
        width = min(high[first], size[first]) - low[first]
        index = PositionIndex(infixes.take(rows), width)
        for queries, match_counts, first_matches in index.search(cell_ids[rows], span):
            counts[rows[queries]], best_rows[rows[queries]] = (
                match_counts,
                rows[first_matches],
            )

    matched_rows = np.flatnonzero(counts)
    return pa.table(
        {
            "word": entries["word"].take(matched_rows),
            "n_near": counts[matched_rows],
            "best": entries["word"].take(best_rows[matched_rows]),
            "best_n": entries["n"].take(best_rows[matched_rows]),
        }
    )


class PositionIndex:
    """Index of words of length ``width`` or ``width + 1``, with a bitset per position and letter.

    Words are padded with letter code 0, so matching letters also imply matching lengths.
    """

    def __init__(self, words: pa.Array, width: int):
        code_points, offsets = flatten_characters(words)
        lengths = np.diff(offsets) - 1
        alphabet, codes = distinct(code_points[concat_ranges(offsets[:-1], lengths)])
        self._alphabet_size = len(alphabet) + 1
        self._letters = np.zeros((width + 2, len(words)), np.int32)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        self._letters[
            positions, offsets_to_segment_ids(lengths_to_offsets(lengths))
        ] = (codes + 1)

    def search(
        self, cell_ids: np.ndarray, span: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matched word indices, neighbour counts and first-neighbour indices.

        ``cell_ids`` must be sorted. Two neighbours in a cell match only if their first mismatch is
        before position ``span`` and at least one of them has the shorter length.
        """
        bounds = np.append(np.flatnonzero(changes(cell_ids)), len(cell_ids))
        sizes = np.diff(bounds)
        batch_ids = lengths_to_offsets(sizes * (sizes // 64 + 2))[:-1] // _STEP_LANES
        for first, stop in pairwise([*np.flatnonzero(changes(batch_ids)), len(sizes)]):
            start = bounds[first]
            letters = self._letters[:, start : bounds[stop]]
            queries, lanes, hits = self._one_error(
                letters, bounds[first : stop + 1] - start, span
            )
            queries = queries[hits > 0]
            lanes = lanes[hits > 0]
            hits = hits[hits > 0]
            query_starts = np.flatnonzero(changes(queries))
            lsb = np.bitwise_count(~hits[query_starts] & (hits[query_starts] - 1))
            counts = np.add.reduceat(
                np.bitwise_count(hits), query_starts, dtype=np.int64
            )
            yield start + queries[query_starts], counts, start + 64 * lanes[
                query_starts
            ] + lsb

    def _one_error(
        self, letters: np.ndarray, bounds: np.ndarray, span: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a bitset of one-edit matches for each query word and 64-word lane in its cell."""
        cell_ids = offsets_to_segment_ids(bounds)
        starts = bounds[cell_ids]
        ends = bounds[cell_ids + 1]
        lane_counts = (ends - 1) // 64 - starts // 64 + 1
        queries = offsets_to_segment_ids(lengths_to_offsets(lane_counts))
        lanes = concat_ranges(starts // 64, lane_counts)

        exact = _LOW_BIT_MASKS[np.minimum(ends[queries] - 64 * lanes, 64)]
        exact &= ~_LOW_BIT_MASKS[np.maximum(starts[queries] - 64 * lanes, 0)]
        is_long = letters[-2][queries] > 0
        exact[is_long] &= self._bitsets(letters[-2])[0, lanes[is_long]]

        substituted, inserted, deleted = np.zeros((3, len(exact)), np.uint64)
        slices = ((self._bitsets(row), row[queries]) for row in letters)
        for position, ((bits, letter), (next_bits, next_letter)) in enumerate(
            pairwise(slices)
        ):
            matches = bits[letter, lanes]
            first_mismatch = exact & ~matches if position < span else np.uint64(0)
            substituted = substituted & matches | first_mismatch
            inserted = (inserted | first_mismatch) & next_bits[letter, lanes]
            deleted = (deleted | first_mismatch) & bits[next_letter, lanes]
            exact &= matches
        return queries, lanes, substituted | inserted | deleted

    def _bitsets(self, letters: np.ndarray) -> np.ndarray:
        """Build the index slice for one position: a bitset of matching words for each letter."""
        word_idx = np.arange(len(letters), dtype=np.uint64)
        bitsets = np.zeros((self._alphabet_size, len(letters) // 64 + 1), np.uint64)
        np.add.at(bitsets, (letters, word_idx // 64), np.uint64(1) << word_idx % 64)
        return bitsets


def _with_roots(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow along a chain, so it is short and acyclic."""
    pointers = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = lookup_join(pointers, pointers.toDF("root", "further"), ["root"])
        staged = StagedTable(next_hops, "count(further) AS moved")
        pointers = staged.rows.selectExpr("word", "coalesce(further, root) AS root")
        if not staged.measured["moved"]:
            return forms.join(pointers, "word", "left").selectExpr(
                "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
            )
