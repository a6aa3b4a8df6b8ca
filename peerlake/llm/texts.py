"""Batches of texts stored in contiguous buffers for vectorized processing within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerlake.llm.arrays import hash_spans, lengths_to_offsets, true_runs

# Bytes of text per batch: large enough to amortize call overhead, small enough to fit in CPU cache.
STEP_BYTES = 1 << 19

# All Unicode letters are in the first four planes. The last entry is not a letter, so higher code
# points can safely be clipped to it.
_IS_LETTER = np.strings.isalpha(np.arange(0x40000, dtype=np.uint32).view("U1"))


class FlatTexts(NamedTuple):
    """Bytes or code points. Text ``i`` and its terminator span ``offsets[i]:offsets[i + 1]``."""

    units: np.ndarray
    offsets: np.ndarray


class WordSpans(NamedTuple):
    """Word byte spans and hashes. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def steps(texts: pa.Array, batch_bytes: int = STEP_BYTES) -> Iterator[slice]:
    """Return evenly sized slices of whole texts, each at most ``batch_bytes`` plus one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    num_batches = -(-offsets[-1] // batch_bytes)
    bounds = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_batches + 1))
    )
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a data buffer and offsets. Inverse of ``raw_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array, terminator: bytes = b"\n") -> FlatTexts:
    return FlatTexts(
        *raw_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", terminator)
        )
    )


def flatten_characters(texts: pa.Array) -> FlatTexts:
    joined = str(flatten_bytes(texts).units, "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    return FlatTexts(
        code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    )


def filter_bytes(flat: FlatTexts, keep_mask: np.ndarray) -> pa.BinaryArray:
    """Return the bytes of each text selected by ``keep_mask``."""
    counts = np.add.reduceat(keep_mask, flat.offsets[:-1], dtype=np.int32)
    return from_bytes(flat.units[keep_mask], lengths_to_offsets(counts))


def is_letter(code_points: np.ndarray) -> np.ndarray:
    return _IS_LETTER.take(code_points, mode="clip")


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(flat: FlatTexts) -> WordSpans:
    """Split texts on ASCII whitespace and return the span and hash of each word."""
    starts, ends = true_runs(~is_whitespace(flat.units))
    hashes = hash_spans(flat.units, starts, ends)
    return WordSpans(starts, ends, hashes, np.searchsorted(starts, flat.offsets))
