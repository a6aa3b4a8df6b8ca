"""Vectorised building blocks for the work inside a task. Spans are half-open."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of integers into 64 evenly spread bits."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the piece that ``offsets`` puts it in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans covered by spans that overlap or touch, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans, which are in order and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values in each span. Unsigned 64-bit sums wrap around."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=totals.dtype, out=totals[1:])
    return totals[ends] - totals[starts]


def rabin_karp(
    values: np.ndarray,
    starts: np.ndarray | slice,
    ends: np.ndarray | slice,
    base: int = GOLDEN_RATIO_64,
) -> np.ndarray:
    """The polynomial hash, modulo 2**64, of each span of well-mixed values. ``base`` is odd.

    Rolling a window is the same as subtracting two prefix sums and dividing by a power of the
    base, which gives all windows at once and costs the same for any width.
    """
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverses = np.cumprod(np.full(len(values), pow(base, -1, 2**64), np.uint64))
    return mix64(span_sums(values * powers, starts, ends) * inverses[starts])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as little-endian numbers padded with zeros."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the content of each span, read eight bytes at a time."""
    words = sliding_uint64(data)
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    within = 8 * concat_ranges(np.ones_like(long), counts)
    left = np.minimum(np.repeat(lengths[long], counts) - within, 8)
    tails = words[np.repeat(starts[long], counts) + within] & _LOW_BYTE_MASKS[left]
    offsets = lengths_to_offsets(counts)
    hashes[long] += span_sums(mix64(tails ^ mix64(within)), offsets[:-1], offsets[1:])
    return mix64(hashes + lengths.astype(np.uint64))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """``values`` cut at ``offsets`` into an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Ordered spans as one list per piece of ``offsets``, counted from the start of that piece."""
    bounds = np.searchsorted(starts, offsets)
    origins = offsets[offsets_to_segment_ids(bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins], ["start", "end"]
    )
    return to_list_array(bounds, spans)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
