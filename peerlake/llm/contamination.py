"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Texts are tokenized into case-folded words and numbers, or into characters for scripts without
spaces, and punctuation is dropped. A text's *template* replaces each number, name and unit with one
typed slot, even if it spans several words. Template windows are hash-joined with those of the
benchmark, and aligned windows count as a match as long as their slots are filled consistently.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.sql import exprs
from peerlake.llm.arrays import (
    changes,
    hash_spans,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    rabin_karp,
    span_sums,
)
from peerlake.llm.documents import (
    pack_source_row,
    text_key,
    unpack_source_row,
    sanitize_text,
)
from peerlake.llm.staging import StagedTable
from peerlake.llm.texts import flatten_characters, is_letter, steps
from peerlake.operators.combine import lookup_join

WORD, NUMBER, NAME, UNIT = range(4)

# Numbers that are commonly spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money and proportion. Unit names also match in the plural.
UNIT_SYMBOLS = (
    "mm cm km ft feet inches mg kg lb lbs oz ml mph kph percent usd eur gbp yen".split()
)
UNIT_NAMES = """
    millimeter centimeter meter kilometer metre kilometre inch foot yard mile gram kilogram ton
    ounce pound milliliter liter litre cup pint gallon second minute hour day week month year
    cent dollar euro degree
""".split()

# Code point ranges of scripts without spaces between words: Thai to Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFD),
)

# Shorter templates produce too many false positives, so shorter items only match verbatim.
MIN_TEMPLATE_TOKENS = 5

_FILTER_BITS_PER_WINDOW = 256
_MAX_FILTER_BITS = 1 << 28
_WINDOW_SCHEMA = (
    "templated boolean, window long, start long, kinds array<byte>, fills array<long>"
)

# A batch of equal-width windows: (width, start positions, hashes).
_Windows = tuple[int, np.ndarray, np.ndarray]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_match: int = 13
) -> DataFrame:
    """Annotate ``docs`` with the ``benchmark`` items ``(item_id, text)`` leaked in each text.

    Windows of ``window`` tokens that match the same item at the same offset form a leak if they
    cover ``min_match`` of its tokens, or all of a shorter item, however short. Windows match either
    verbatim, which handles formulas and case changes, or as templates in which at most half of the
    tokens are slots. A template match is scored by its longest span in which each of the item's
    values is substituted consistently and distinct names stay distinct, so surrounding text never
    hides a leak.

    Adds a ``contaminated`` flag and ``leaks``, a sorted array with the best
    ``(item_id, matched_tokens, item_tokens, reparameterised)`` per item. Null and empty texts are
    never flagged, and an empty benchmark flags nothing. Items without a word or number never match.
    Duplicate items count once, and duplicate texts get the same result.
    """
    if not 0 < window <= min_match:
        raise ValueError("expected 0 < window <= min_match")
    items = benchmark.select(
        F.struct("item_id", text_key().alias("text_key")).alias("key"),
        sanitize_text().alias("text"),
    )

    def select_item_windows(tokens: _Tokens) -> Iterator[_Windows]:
        widths = np.minimum(np.diff(tokens.offsets), window)[tokens.owners]
        for width in np.unique(widths).tolist():
            starts, hashes = tokens.windows(width)
            matches_width = widths[starts] == width
            yield width, starts[matches_width], hashes[matches_width]

    benchmark_windows = StagedTable(
        _extract_windows(items.distinct(), select_item_windows),
        "count(*) AS windows",
        "collect_set(size(kinds)) AS widths",
    )
    candidate_windows = _bloom_filter_windows(
        docs, benchmark_windows.rows, **benchmark_windows.measured
    )
    leaks = _find_leaks(candidate_windows, benchmark_windows.rows, min_match)
    keyed_docs = docs.select(pack_source_row(docs.columns), text_key().alias("key"))
    return unpack_source_row(
        lookup_join(keyed_docs, StagedTable(leaks).rows, ["key"]),
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", F.array()),
    )


def _bloom_filter_windows(
    docs: DataFrame, benchmark_windows: DataFrame, windows: int, widths: Sequence[int]
) -> DataFrame:
    """Return the windows of ``docs`` that pass a Bloom filter built from ``benchmark_windows``.

    The filter is capped at 32 MB, so a very large benchmark sends more false positives to the join.
    """
    num_bits = min(
        1 << max(windows * _FILTER_BITS_PER_WINDOW, 64).bit_length(), _MAX_FILTER_BITS
    )
    bit_indices_expr = (
        f"array(window & {num_bits - 1}, shiftright(window, 32) & {num_bits - 1})"
    )
    nonzero_words = (
        benchmark_windows.selectExpr(f"explode({bit_indices_expr}) AS place")
        .groupBy(F.expr("place div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom = docs.sparkSession.sparkContext.broadcast(bitset)
    widths = sorted(widths)

    def select_candidate_windows(tokens: _Tokens) -> Iterator[_Windows]:
        for width in widths:
            starts, hashes = tokens.windows(width)
            for shift in (0, 32):
                bit_indices = hashes >> shift & num_bits - 1
                hits = np.flatnonzero(
                    bloom.value[bit_indices >> 6] >> (bit_indices & 63) & 1
                )
                starts, hashes = starts[hits], hashes[hits]
            yield width, starts, hashes

    return _extract_windows(
        docs.select(text_key().alias("key"), sanitize_text().alias("text")),
        select_candidate_windows,
    )


def _extract_windows(
    texts: DataFrame, select_windows: Callable[["_Tokens"], Iterator[_Windows]]
) -> DataFrame:
    """Expand ``(key, text)`` into a row per verbatim or templated window from ``select_windows``."""

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in steps(batch["text"]):
                for tokens in _token_variants(batch["text"][chunk]):
                    yield from (
                        tokens.rows(batch["key"][chunk], *windows)
                        for windows in select_windows(tokens)
                    )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        emit_windows, f"key {key_type}, tokens long, {_WINDOW_SCHEMA}"
    )


def _find_leaks(
    candidate_windows: DataFrame, benchmark_windows: DataFrame, min_match: int
) -> DataFrame:
    """Return ``(key, leaks)`` per contaminated text. Item length bounds each alignment's group size."""

    @F.arrow_udf("int")
    def count_consistent_tokens(places: pa.Array, slots: pa.Array) -> pa.Array:
        match_lengths = map(
            _longest_consistent_match, places.to_pylist(), slots.to_pylist()
        )
        return pa.array(match_lengths, pa.int32())

    item_windows = benchmark_windows.toDF(
        "item", "item_tokens", "templated", "window", "place", "kind", "original"
    )
    slots_expr = (
        f"filter(arrays_zip(place, kind, original, fills), slot -> slot.kind <> {WORD})"
    )
    required_tokens = F.least(F.lit(min_match), "item_tokens")
    # Only the few alignments with a changed slot pass non-null inputs to the Python UDF.
    udf_inputs = (
        F.when(~F.col("verbatim"), F.col(name)) for name in ("places", "slots")
    )
    alignments = (
        candidate_windows.select("key", "templated", "window", "start", "fills")
        .join(item_windows, ["templated", "window"])
        .withColumn("offset", F.col("start") - F.col("place"))
        .withColumn("place", F.expr("sequence(place, place + size(kind) - 1)"))
        .groupBy("key", "item", "item_tokens", "templated", "offset")
        .agg(
            *exprs(
                "sort_array(array_distinct(flatten(collect_set(place)))) AS places",
                f"sort_array(array_distinct(flatten(collect_set({slots_expr})))) AS slots",
            )
        )
        .where(F.size("places") >= required_tokens)
        .withColumn("verbatim", F.expr("slots.original = slots.fills"))
        .withColumn(
            "matched_tokens",
            F.coalesce(count_consistent_tokens(*udf_inputs), F.size("places")),
        )
    )
    is_leak = (F.col("matched_tokens") >= required_tokens).alias("is_leak")
    return (
        alignments.groupBy("key", "item.item_id")
        .agg(
            F.max(F.struct(is_leak, "matched_tokens", "verbatim", "item_tokens")).alias(
                "best"
            )
        )
        .where("best.is_leak")
        .selectExpr("key", "item_id", "best.*", "NOT best.verbatim AS reparameterised")
        .groupBy("key")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        "item_id", "matched_tokens", "item_tokens", "reparameterised"
                    )
                )
            ).alias("leaks")
        )
    )


def _longest_consistent_match(
    places: list[int] | None, slots: list[dict] | None
) -> int | None:
    """Return the largest number of matched positions in a span with no conflicting inner ``slots``.

    The slots at either end are not checked, as they may have merged with the surrounding text.
    """
    if places is None:
        return None
    last_replacement, last_name = {}, {}
    span_start, longest = places[0], 0
    for position, kind, original, replacement in map(dict.values, slots):
        longest = max(
            longest, bisect_right(places, position) - bisect_left(places, span_start)
        )
        constraints = [(last_replacement, original, replacement)] + [
            (last_name, replacement, original)
        ] * (kind == NAME)
        for last_seen, key, value in constraints:
            prev_position, prev_value = last_seen.get(key, (span_start, value))
            if prev_value != value:
                span_start = max(span_start, prev_position)
            last_seen[key] = position, value
    return max(longest, len(places) - bisect_left(places, span_start))


class _Tokens(NamedTuple):
    """One tokenization of a batch of texts, with each token's hash, kind and source text index."""

    templated: bool
    values: np.ndarray
    kinds: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and hashes of windows that lie within one text and are distinctive."""
        count = max(len(self.values) - width + 1, 0)
        starts, ends = slice(count), slice(width, None)
        is_valid = self.owners[starts] == self.owners[width - 1 :]
        symbols = self.values
        if self.templated:
            is_slot = self.kinds != WORD
            is_valid &= 2 * span_sums(is_slot, starts, ends) <= width
            is_valid &= (np.diff(self.offsets) >= MIN_TEMPLATE_TOKENS)[
                self.owners[starts]
            ]
            symbols = np.where(is_slot, mix64(np.arange(4))[self.kinds], self.values)
        return np.flatnonzero(is_valid), rabin_karp(symbols, starts, ends)[
            is_valid
        ].view(np.int64)

    def rows(
        self, keys: pa.Array, width: int, starts: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        text_indices = self.owners[starts]
        token_indices = np.add.outer(starts, np.arange(width)).ravel()
        offsets = width * np.arange(len(starts) + 1)
        return pa.record_batch(
            {
                "key": keys.take(text_indices),
                "tokens": np.diff(self.offsets)[text_indices],
                "templated": np.full(len(starts), self.templated),
                "window": hashes,
                "start": starts - self.offsets[text_indices],
                "kinds": to_list_array(offsets, self.kinds[token_indices]),
                "fills": to_list_array(
                    offsets, self.values[token_indices].view(np.int64)
                ),
            }
        )


_IS_UNSPACED = np.zeros(0x40000, bool)
_IS_UNSPACED[
    np.concatenate([np.arange(low, high + 1) for low, high in UNSPACED_SCRIPTS])
] = True


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, kinds, adjacency flags and the token offsets of each text.

    A token's kind is inferred from its surface form. It is flagged as adjacent if only a space or
    hyphen separates it from the previous token.
    """
    raw_characters, _ = flatten_characters(texts)
    characters, offsets = flatten_characters(pc.utf8_lower(texts))
    is_numeric = (characters >= ord("0")) & (characters <= ord("9"))
    is_separator = (characters == ord(".")) | (characters == ord(","))
    is_numeric[1:-1] |= is_separator[1:-1] & is_numeric[:-2] & is_numeric[2:]

    char_classes = is_letter(characters).view(np.int8) + 2 * is_numeric.view(np.int8)
    is_unspaced = _IS_UNSPACED.take(characters, mode="clip")
    boundaries = np.flatnonzero(
        changes(char_classes) | changes(is_unspaced) | is_unspaced
    )
    token_runs = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    is_capitalised = (raw_characters[starts] != characters[starts]) & (
        raw_characters[ends - 1] == characters[ends - 1]
    )
    kinds = np.select(
        [is_numeric[starts], is_capitalised], [NUMBER, NAME], WORD
    ).astype(np.int8)
    preceding = characters[starts - 1]
    is_adjacent = (starts == np.roll(ends, 1) + 1) & (
        (preceding == ord(" ")) | (preceding == ord("-"))
    )
    folded_codes = (characters ^ characters >> 16).astype(np.uint16)
    return (
        hash_spans(folded_codes, starts, ends),
        kinds,
        is_adjacent,
        np.searchsorted(starts, offsets),
    )


_TOKEN_HASHES_BY_KIND = {
    NUMBER: _tokenize(pa.array(NUMBER_WORDS))[0],
    UNIT: _tokenize(
        pa.array([*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)])
    )[0],
}


def _token_variants(texts: pa.Array) -> Iterator[_Tokens]:
    """Yield the verbatim tokens, then the template tokens with adjacent same-kind slots merged."""
    hashes, kinds, is_adjacent, offsets = _tokenize(texts)
    text_indices = offsets_to_segment_ids(offsets)
    yield _Tokens(False, hashes, np.full_like(kinds, WORD), text_indices, offsets)

    for kind, vocab_hashes in _TOKEN_HASHES_BY_KIND.items():
        kinds[
            pc.is_in(hashes, pa.array(vocab_hashes)).to_numpy(zero_copy_only=False)
        ] = kind
    starts = np.flatnonzero((kinds == WORD) | changes(kinds) | ~is_adjacent)
    merged_hashes = span_sums(hashes, starts, np.append(starts, len(hashes))[1:])
    yield _Tokens(
        True,
        merged_hashes,
        kinds[starts],
        text_indices[starts],
        np.searchsorted(starts, offsets),
    )
