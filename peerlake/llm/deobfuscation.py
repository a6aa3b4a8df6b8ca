"""Normalize leetspeak, s p a c i n g and repetiiition with a noisy-channel model.

The channel model gives the candidate letters for each observed character and their costs, and a
character 4-gram model of the corpus scores each candidate sequence. The Viterbi algorithm finds the
best path through that lattice. A plain word has a single path, so only obfuscated spans are decoded.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import merge_spans, span_mask, span_sums, true_runs
from peerlake.llm.documents import sanitize_text
from peerlake.llm.texts import flatten_characters, is_letter, steps

# The letters that each digit or special character commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}
# Separators used between the letters of a spaced-out word.
SPACERS = " .-_"

# Channel costs as negative natural logarithms of probabilities.
_LOOKALIKE_AS_LETTER_COST = 1.0
_LOOKALIKE_AS_LITERAL_COST = 9.0
_DOUBLE_AS_SINGLE_COST = 4.5
_REPEAT_AS_DOUBLE_COST = 1.0
_SPACER_AS_BREAK_COST = 2.5

# The model's symbols are 0 for a word break, 1 to 26 for a to z, and five classes of other letters.
_SYMBOL_BITS, _ORDER = 5, 4
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _NUM_SYMBOLS ** (_ORDER - 1)
_REMEMBERED_SPANS = 100_000
_REMEMBERED_LENGTH = 64

_IS_LOOKALIKE = np.isin(np.arange(128), list(map(ord, LOOKALIKES)))
_IS_SPACER = np.isin(np.arange(128), list(map(ord, SPACERS)))

# The (candidate, channel cost) pairs at one lattice position.
Choices = list[tuple[str, float]]


class Deobfuscator:
    """Deobfuscates texts using a language model stored as one cost per (context, symbol) pair."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._decoded: dict[str, str] = {}

    def restore(self, texts: pa.Array) -> pa.StringArray:
        """Lowercase the texts and replace each obfuscated span with its most likely decoding."""
        characters, offsets = flatten_characters(pc.utf8_lower(texts))
        flat_text = str(characters, "utf-32-le")
        starts, ends = _find_obfuscated_spans(characters)
        spans = list(zip(starts.tolist(), ends.tolist()))

        restored = []
        span_ranges = pairwise(np.searchsorted(starts, offsets).tolist())
        for (cursor, text_end), (first, last) in zip(
            pairwise(offsets.tolist()), span_ranges
        ):
            pieces = []
            for start, end in spans[first:last]:
                pieces += [flat_text[cursor:start], self._decode(flat_text[start:end])]
                cursor = end
            restored.append("".join([*pieces, flat_text[cursor : text_end - 1]]))
        return pa.array(restored, pa.string())

    def best_path(self, lattice: list[Choices]) -> str:
        """Return the lowest-cost decoding of a lattice, assuming a word break on either side."""
        costs = memoryview(self._costs)
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for choices in [*lattice, [(" ", 0.0)]]:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_cost in choices:
                symbols = [_encode_symbol(character) for character in candidate]
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        if symbol or context:
                            cost += costs[context * _NUM_SYMBOLS + symbol]
                        context = (
                            (context * _NUM_SYMBOLS + symbol) % _NUM_CONTEXTS
                            if symbol
                            else 0
                        )
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (candidate, backpointer)
            paths = next_paths

        pieces, (_, backpointer) = [], paths[0][1]
        while backpointer:
            candidate, backpointer = backpointer
            pieces.append(candidate)
        return "".join(reversed(pieces))

    def _decode(self, span: str) -> str:
        if len(span) > _REMEMBERED_LENGTH:
            return self.best_path(build_lattice(span))
        if span not in self._decoded:
            if len(self._decoded) >= _REMEMBERED_SPANS:
                self._decoded.clear()
            self._decoded[span] = self.best_path(build_lattice(span))
        return self._decoded[span]


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the language model on the unobfuscated words of all ``docs``.

    The alphabet is fixed, so the driver collects at most 32**4 counts regardless of corpus size.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
        for batch in batches:
            for chunk in steps(batch["text"]):
                np.add.at(counts, _unobfuscated_ngrams(batch["text"][chunk]), 1)
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    totals = (
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_ngrams, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return Deobfuscator(-np.log(_witten_bell_smooth(counts)).astype(np.float32).ravel())


def build_lattice(span: str) -> list[Choices]:
    """Build the lattice of candidate decodings for an obfuscated span.

    If the separators are mostly punctuation, a.s i.n t.h.e.s.e w.o.r.d.s, a space is a word break.
    """
    lattice = []
    space_is_break = 3 * span.count(" ") < sum(map(span.count, SPACERS))
    for character, run in groupby(span):
        run_length = len(list(run))
        choices = (
            [(" ", 0.0)]
            if character == " " and space_is_break
            else _character_choices(character)
        )
        lattice.append(choices)
        if run_length == 2:
            lattice.append([*choices, ("", _DOUBLE_AS_SINGLE_COST)])
        elif run_length > 2:
            lattice.append(
                [
                    ("", 0.0),
                    *(
                        (candidate, cost + _REPEAT_AS_DOUBLE_COST)
                        for candidate, cost in choices
                    ),
                ]
            )
    return lattice


def _character_choices(character: str) -> Choices:
    if character in SPACERS:
        return [("", 0.0), (" ", _SPACER_AS_BREAK_COST)]
    if character in LOOKALIKES:
        letters = [
            (letter, _LOOKALIKE_AS_LETTER_COST) for letter in LOOKALIKES[character]
        ]
        return [*letters, (character, _LOOKALIKE_AS_LITERAL_COST)]
    return [(character, 0.0)]


def _find_obfuscated_spans(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find words that mix letters with lookalikes, contain a tripled letter, or are spaced out."""
    is_alpha = is_letter(characters)
    is_tripled = np.zeros(len(characters), bool)
    triple_starts = np.flatnonzero(
        (characters[:-2] == characters[1:-1]) & (characters[:-2] == characters[2:])
    )
    is_tripled[np.add.outer(triple_starts, [0, 1, 2])] = True

    # At the end of a word, treat exclamation marks and runs of a special character as punctuation.
    in_word = is_alpha | _IS_LOOKALIKE.take(characters, mode="clip")
    is_digit = (characters >= ord("0")) & (characters <= ord("9"))
    starts, ends = true_runs(
        in_word & ~is_alpha & ~is_digit & (is_tripled | (characters == ord("!")))
    )
    is_trailing = ~in_word[ends]
    in_word &= ~span_mask(starts[is_trailing], ends[is_trailing], len(characters))

    starts, ends = true_runs(in_word)
    obfuscated_words = np.unique(
        np.searchsorted(
            ends, np.flatnonzero(in_word & (is_tripled | ~is_alpha)), "right"
        )
    )
    is_single_char = ends - starts == 1
    is_spaced_pair = (
        is_single_char[:-1] & is_single_char[1:] & (starts[1:] == ends[:-1] + 1)
    )
    first, last = true_runs(
        is_spaced_pair & _IS_SPACER.take(characters[ends[:-1]], mode="clip")
    )
    is_spaced_word = last - first >= 2
    starts, ends = merge_spans(
        np.append(starts[obfuscated_words], starts[first[is_spaced_word]]),
        np.append(ends[obfuscated_words], ends[last[is_spaced_word]]),
    )
    has_letter = span_sums(is_alpha, starts, ends) > 0
    return starts[has_letter], ends[has_letter]


def _encode_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return 27 + ord(character) % 5 if character.isalpha() else 0


_SYMBOL_LOOKUP = np.array(
    [_encode_symbol(chr(code)) for code in range(0x10000)], np.uint8
)


def _unobfuscated_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the within-word n-gram ending at each letter and word end outside obfuscated spans."""
    characters, _ = flatten_characters(pc.utf8_lower(texts))
    symbols = _SYMBOL_LOOKUP.take(characters, mode="clip")
    symbols *= ~span_mask(*_find_obfuscated_spans(characters), len(characters))

    ngrams = symbols.astype(np.int32)
    in_same_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_same_word &= prev_symbols > 0
        ngrams |= (prev_symbols * in_same_word).astype(np.int32) << lag * _SYMBOL_BITS
    return ngrams[ngrams > 0]


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Convert n-gram counts to probabilities using interpolated Witten-Bell smoothing."""
    counts = counts.reshape((_NUM_SYMBOLS,) * _ORDER)
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for num_dropped in reversed(range(_ORDER)):
        ngram_counts = counts.sum(axis=tuple(range(num_dropped)))
        num_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probabilities = (ngram_counts + num_distinct * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    return probabilities
