"""Language identification with hyperdimensional profiles.

Every letter has a fixed random bipolar vector. An n-gram's vector is the elementwise product of its
letter vectors, each rotated by its position, and a profile is the weighted sum of n-gram vectors.
Summation is order-independent, so a language's prototype is an ordinary aggregation, and its size
depends on neither the corpus nor the alphabet.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import distinct, mix64, offsets_to_segment_ids
from peerlake.llm.documents import pack_source_row, unpack_source_row, sanitize_text
from peerlake.llm.texts import flatten_characters, is_letter, steps

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Three code points fit into a 64-bit trigram id.
_GRAM_LETTERS, _LETTER_BITS = 3, 21
_PANEL_NGRAMS = 1024
_MAX_CELLS = 1 << 22


class LanguageProfiles(NamedTuple):
    """Sorted language labels, with one row of ``prototypes`` per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    labelled_docs: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the trigrams in ``text``, ignoring null labels."""
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in steps(texts):
                    ngrams, counts = pc.value_counts(
                        _extract_trigrams(texts[chunk])[0]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], lang))
                (partial_profile,) = _build_profiles(
                    rows["gram"].to_numpy(), rows["count"].to_numpy()[None], dimensions
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, dimensions),
                        "place": np.arange(dimensions),
                        "value": partial_profile,
                    }
                )

    profiles = (
        labelled_docs.where("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .mapInArrow(count_trigrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(build_partial_profiles, "lang string, place long, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.expr("array_sort(collect_list((place, value))).value AS prototype"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it is no language label"
        )
    prototypes = np.array([row.prototype for row in profiles]).reshape(-1, dimensions)
    return LanguageProfiles([row.lang for row in profiles], prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the nearest prototype's language as ``lang_pred`` and its cosine similarity as ``score``.

    Predictions use only the text, and scores are clipped to [0, 1]. Ties go to the first language
    by name. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    ``profiles`` has no languages.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(profiles.languages))
        scores = np.zeros(len(texts))
        for chunk in steps(texts) if profiles.languages else []:
            for indices, cosines in _cosine_similarities(
                texts[chunk], profiles.prototypes, chunk.start
            ):
                label_ids[indices], scores[indices] = cosines.argmax(1), cosines.max(
                    1
                ).clip(0, 1)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores], ["lang", "score"]
        )

    rows = docs.select(
        pack_source_row(docs.columns),
        predict_language(sanitize_text()).alias("nearest"),
    )
    return unpack_source_row(
        rows, lang_pred=F.col("nearest.lang"), score=F.col("nearest.score")
    )


def _cosine_similarities(
    texts: pa.Array, prototypes: np.ndarray, offset: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices (plus ``offset``) and prototype similarities for texts with letters."""
    occurrences, row_indices = _extract_trigrams(texts)
    ngrams, col_indices = distinct(occurrences)
    if (mid := len(texts) // 2) and len(texts) * (
        len(ngrams) + prototypes.shape[1]
    ) > _MAX_CELLS:
        yield from _cosine_similarities(texts[:mid], prototypes, offset)
        yield from _cosine_similarities(texts[mid:], prototypes, offset + mid)
        return
    counts = np.bincount(
        row_indices * len(ngrams) + col_indices, minlength=len(texts) * len(ngrams)
    )
    vectors = _build_profiles(
        ngrams, counts.reshape(len(texts), len(ngrams)), prototypes.shape[1]
    )
    nonzero_rows = np.flatnonzero(vectors.any(axis=1))
    vectors = vectors[nonzero_rows]
    norm_products = np.outer(
        np.linalg.norm(vectors, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    yield offset + nonzero_rows, vectors @ prototypes.T / norm_products


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase trigram around each letter (non-letters as spaces) and its row index."""
    characters, offsets = flatten_characters(pc.utf8_lower(texts))
    letter_mask = is_letter(characters)
    padded = np.full(len(characters) + 2, ord(" "), np.int64)
    np.copyto(padded[1:-1], characters, where=letter_mask)
    ngrams = padded[:-2] << 2 * _LETTER_BITS | padded[1:-1] << _LETTER_BITS | padded[2:]
    return ngrams[letter_mask], offsets_to_segment_ids(offsets)[letter_mask]


def _build_profiles(
    ngrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build one profile per row of ``counts``, which has a column per n-gram.

    Weights scale with the square root of the counts, so frequent n-grams do not dominate. They are
    rounded to integers, so the sums do not depend on how rows were batched.
    """
    letters = np.stack([ngrams >> pos * _LETTER_BITS for pos in range(_GRAM_LETTERS)])
    alphabet, letter_ids = distinct(letters.ravel() & (1 << _LETTER_BITS) - 1)
    letter_ids = letter_ids.reshape(letters.shape)
    seeds = alphabet[:, None] << 32 | np.arange(dimensions // 64)
    bits = np.unpackbits(mix64(seeds).view(np.uint8), axis=1)
    rotated = [
        np.packbits(np.roll(bits, pos, axis=1), axis=1) for pos in range(_GRAM_LETTERS)
    ]

    # Single precision is exact while the sums of a panel stay below 2**24.
    dtype = np.float32 if counts.max(initial=0) < 1 << 22 else np.float64
    profiles = np.zeros((len(counts), dimensions))
    for start in range(0, len(ngrams), _PANEL_NGRAMS):
        panel = slice(start, start + _PANEL_NGRAMS)
        # A set bit represents -1, so multiplying signs is an XOR.
        ngram_bits = np.bitwise_xor.reduce(
            [vectors[ids] for vectors, ids in zip(rotated, letter_ids[:, panel])]
        )
        weights = np.rint(4 * np.sqrt(counts[:, panel])).astype(dtype)
        negative_weights = weights @ np.unpackbits(ngram_bits, axis=1).astype(dtype)
        profiles += weights.sum(axis=1, keepdims=True) - 2 * negative_weights
    return profiles
