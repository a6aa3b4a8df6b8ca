"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of phrases."""

import numpy as np

from peerlake.llm.arrays import changes, sliding_uint64, lengths_to_offsets
from peerlake.llm.texts import FlatTexts

# Terminates every phrase. This byte never occurs in valid UTF-8.
TERMINATOR = b"\xff"


class RunLengthIndex:
    """The BWT of a multiset of phrases, stored as a few integers per run of equal symbols.

    Phrase ``i`` occurs ``counts[i]`` times. Suffixes of duplicate phrases sort next to each other
    and have the same preceding symbol, so duplicates lengthen runs without adding new ones.
    """

    def __init__(self, phrases: FlatTexts, counts: np.ndarray):
        text, self._offsets = phrases
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        row_offsets = lengths_to_offsets(
            np.repeat(counts, np.diff(self._offsets))[suffixes]
        )
        run_bounds = np.append(np.flatnonzero(changes(bwt)), len(text))
        self._run_rows = row_offsets[run_bounds]

        # The LF mapping (one backward step) maps whole runs to consecutive rows, in symbol order.
        by_symbol = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        self._run_targets = np.empty(len(by_symbol), np.int64)
        self._run_targets[by_symbol] = lengths_to_offsets(
            np.diff(self._run_rows)[by_symbol]
        )[:-1]

        # Sample the suffix array at both ends of each run. Only these suffixes get a new neighbour
        # in an LF step, so only their longest common prefixes (LCP) are computed from the text.
        first_samples = suffixes[run_bounds[:-1]]
        last_samples = suffixes[run_bounds[1:] - 1]
        upper, lower = by_symbol[:-1], by_symbol[1:]
        lcp = _common_prefix_lengths(
            text, last_samples[upper] - 1, first_samples[lower] - 1
        )
        self._match_above, self._match_below = np.zeros((2, len(by_symbol)), np.int32)
        self._match_above[lower] = self._match_below[upper] = lcp

        terminators = slice(len(text) - len(counts), len(text))
        self._terminator_rows = row_offsets[terminators][
            np.argsort(suffixes[terminators])
        ]

    @property
    def runs(self) -> int:
        return len(self._run_targets)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each text position.

        All phrases are traversed in lockstep, from their last byte to their first. The longest
        match is always with the row above or below. Within a run it grows by one byte per LF step,
        and at a run boundary it is reset to the sampled LCP.
        """
        lengths = np.diff(self._offsets) - 1
        longest_first = np.argsort(-lengths)
        ends = self._offsets[1:][longest_first] - 1
        row = self._terminator_rows[longest_first]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

        # Mark run starts in a bit vector, so finding a row's run is a rank query (popcount).
        is_run_start = np.zeros(self._run_rows[-1] // 64 * 64 + 64, bool)
        is_run_start[self._run_rows] = True
        bit_vector = np.packbits(is_run_start, bitorder="little").view(np.uint64)
        last_run_before = lengths_to_offsets(np.bitwise_count(bit_vector)) - 1

        match_lengths = np.zeros(self._offsets[-1], np.int32)
        lcp_above = lcp_below = np.zeros(len(lengths), np.int32)
        for step, count in enumerate(active_counts.tolist(), 1):
            row = row[:count]
            word_idx = row >> 6
            shift = (~row & 63).view(np.uint64)
            run = last_run_before[word_idx] + np.bitwise_count(
                bit_vector[word_idx] << shift
            )
            offset_in_run = row - self._run_rows[run]
            is_last = row + 1 == self._run_rows[run + 1]
            lcp_above = np.where(
                offset_in_run == 0, self._match_above[run], lcp_above[:count] + 1
            )
            lcp_below = np.where(is_last, self._match_below[run], lcp_below[:count] + 1)
            row = self._run_targets[run] + offset_in_run
            match_lengths[ends[:count] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
        return match_lengths


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass re-sorts only the tied suffixes."""
    size = len(text)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    positions = np.arange(size)
    suffixes = np.arange(size)
    keys = sliding_uint64(text)[:size].byteswap()
    prefix_length = 8
    while len(positions):
        by_key = np.argsort(keys)
        order[positions] = suffixes = suffixes[by_key]
        is_group_start = changes(keys[by_key])
        ranks[suffixes] = np.maximum.accumulate(positions * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + prefix_length, size)]
        prefix_length *= 2
    return order


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions. Position -1 is the last byte."""
    words, size = sliding_uint64(text), len(text)
    left, right = left % size, right % size
    lengths = np.zeros(len(left), np.int32)
    pairs = np.arange(len(left))
    while len(pairs):
        diff_bits = words[left] ^ words[right]
        lengths[pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active = np.flatnonzero((diff_bits == 0) & (np.maximum(left, right) + 8 < size))
        pairs = pairs[active]
        left = left[active] + 8
        right = right[active] + 8
    return lengths
