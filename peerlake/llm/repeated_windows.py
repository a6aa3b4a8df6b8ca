"""Substring deduplication: remove passages that already occur in an earlier document."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import (
    merge_spans,
    rabin_karp,
    concat_ranges,
    to_span_lists,
    span_mask,
)
from peerlake.llm.blocks import aggregate_by_key, stage_blocks
from peerlake.llm.documents import id_sort_key, sanitize_text
from peerlake.llm.texts import (
    FlatTexts,
    flatten_bytes,
    is_whitespace,
    filter_bytes,
    split_words,
)

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20

# Odd 64-bit base for the second hash, which assigns each window to a bucket.
_ROUTING_BASE = 0xD6E8FEB86659FD93

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_text string"
)


def remove_repeated_windows(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    Each sliding window of ``window_words`` whitespace-separated words gets a Rabin-Karp hash.
    Hashes are grouped across the corpus to find the first document containing each one, and a
    document's duplicate windows are merged into maximal intervals. Windows are always matched
    against the original input, not the deduplicated text.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` intervals as half-open word
    positions, and ``kept_text``, the remaining words joined by single spaces. Null, empty and short
    texts have no windows, so no words are removed. Repeats within a document, or across rows with
    the same id, are also kept. Null ids sort last. Other columns are ignored.

    Windows are treated as equal when two independent hashes match: all 64 bits of one, and the
    bucket assigned by the other. Bucket size is constant, so the false positive rate is about one
    window in 10**13 at any scale.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    ranked_docs = docs.select(
        F.col("doc_id").cast("long"),
        id_sort_key().alias("rank"),
        sanitize_text().alias("text"),
    )
    return aggregate_by_key(
        stage_blocks(ranked_docs, BLOCK_BYTES),
        read=lambda block: _Windows(block, window_words),
        combine=np.minimum,
        finish=_Windows.without_repeats,
        schema=_RESULT_SCHEMA,
        bucket_bytes=BUCKET_BYTES,
    )


class _Windows:
    """A block's sliding windows as key-value pairs of window hash and document rank."""

    def __init__(self, block: pa.RecordBatch, width: int):
        self._ids, self._width = block["doc_id"], width
        self._flat = flatten_bytes(block["text"])
        self._words = words = split_words(self._flat)
        window_counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
        self._starts = starts = concat_ranges(words.offsets[:-1], window_counts)
        self._owners = np.repeat(np.arange(len(block)), window_counts)

        self.keys = rabin_karp(words.hashes, starts, starts + width)
        self.routes = rabin_karp(words.hashes, starts, starts + width, _ROUTING_BASE)
        self.values = block["rank"].to_numpy()[self._owners]

    def without_repeats(self, min_ranks: np.ndarray) -> pa.Table:
        words, (data, text_offsets) = self._words, self._flat
        is_duplicate = min_ranks < self.values

        # Pad each document by one position so that intervals do not merge across documents.
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        padded_starts = self._starts[is_duplicate] + self._owners[is_duplicate]
        starts, ends = merge_spans(padded_starts, padded_starts + self._width)
        doc_idx = np.searchsorted(padded_offsets, starts, "right") - 1

        keep_mask = ~is_whitespace(data)
        data = np.where(keep_mask, data, ord(" "))
        keep_mask[words.ends] = True
        byte_starts = words.starts[starts - doc_idx]
        byte_ends = words.ends[ends - doc_idx - 1]
        keep_mask &= ~span_mask(byte_starts, byte_ends + 1, len(data))
        kept_text = filter_bytes(FlatTexts(data, text_offsets), keep_mask).cast(
            pa.string()
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_words": np.diff(words.offsets),
                "n_removed": np.bincount(doc_idx, ends - starts, len(self._ids)).astype(
                    np.int64
                ),
                "removed": to_span_lists(starts, ends, padded_offsets),
                "kept_text": pc.ascii_rtrim(kept_text, " "),
            }
        )
