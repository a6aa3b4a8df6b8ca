"""Toxicity scoring on deobfuscated text.

There is no built-in word list. Each text is represented by its hashed word unigrams and bigrams.
Document frequencies in the labelled data give the probability that an n-gram is a toxic term, i.e.
one that rarely occurs in clean text. Summing these probabilities gives a text's expected number of
toxic unigrams and bigrams, which a regularised logistic regression maps to a score. Its two weights
are shared by all n-grams, so a few examples are enough to learn a rare toxic term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import (
    changes,
    distinct,
    hash_spans,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    true_runs,
)
from peerlake.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from peerlake.llm.documents import pack_source_row, unpack_source_row, sanitize_text
from peerlake.llm.staging import StagedTable
from peerlake.llm.texts import flatten_characters, is_letter, steps

TOXICITY_THRESHOLD = 0.5

# Priors: the odds that an n-gram is a toxic term, and the share of texts using one that are clean.
_INSULT_ODDS = 1e-3
_CLEAN_SHARE = 0.02
_RIDGE = 0.01
# Keeps texts without toxic terms below the threshold even if most training examples are toxic.
_MAX_INTERCEPT = -1.0

# MinHash LSH: texts share a band about 95% of the time at similarity 0.8, and 2% at 0.3.
_BANDS, _BAND_HASHES = 8, 5

_FILTER_BITS = 20
_COUNTING_BYTES = 1 << 20


class Lexicon(NamedTuple):
    """Sorted n-gram hashes with their document frequencies in toxic and clean examples.

    ``toxic_share`` is the base rate of toxic examples among those containing an ordinary n-gram.
    """

    grams: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def evidence(
        self, texts: pa.Array, held_out_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return ``log(1 + expected count)`` of toxic unigrams and bigrams per deobfuscated text.

        For training examples, pass their labels as ``held_out_labels`` to use leave-one-out counts.
        """
        expected_counts = (
            self._insults(*ngrams, len(texts), held_out_labels)
            for ngrams in _hash_ngrams(texts)
        )
        return np.log1p(np.column_stack(list(expected_counts)))

    def _insults(
        self,
        hashes: np.ndarray,
        text_ids: np.ndarray,
        num_texts: int,
        held_out_labels: np.ndarray | None,
    ) -> np.ndarray:
        hash_mask = (1 << _FILTER_BITS) - 1
        prefilter = np.zeros(hash_mask + 1, bool)
        prefilter[self.grams & hash_mask] = True
        candidates = np.flatnonzero(prefilter[hashes & hash_mask])
        indices = np.searchsorted(self.grams, hashes[candidates]).clip(
            max=len(self.grams) - 1
        )
        in_lexicon = self.grams[indices] == hashes[candidates]
        text_ids = text_ids[candidates[in_lexicon]]
        indices = indices[in_lexicon]

        toxic = self.toxic[indices]
        clean = self.clean[indices]
        if held_out_labels is not None:
            toxic = toxic - held_out_labels[text_ids]
            clean = clean - ~held_out_labels[text_ids]
        log_odds = (
            np.log(_INSULT_ODDS)
            + toxic * np.log((1 - _CLEAN_SHARE) / self.toxic_share)
            + clean * np.log(_CLEAN_SHARE / (1 - self.toxic_share))
        )
        return np.bincount(text_ids, _sigmoid(log_odds) * (log_odds > 0), num_texts)


class ToxicityModel(NamedTuple):
    deobfuscator: Deobfuscator
    lexicon: Lexicon
    intercept: float
    slopes: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the language model on all ``docs``, and the classifier on their ``labels``.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a text
    with conflicting labels is treated as toxic. The classifier trains on the deduplicated texts of
    at most ``max_examples`` ids, sampled by hash. That is the only limit: the vocabulary size is
    not capped. Without toxic examples, nothing is classified as toxic.
    """
    deobfuscator = fit_deobfuscator(docs)
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = StagedTable(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
        .withColumn("text", deobfuscate_text(F.col("text"), deobfuscator))
    )
    deduplicated = _drop_near_duplicates(examples.rows)
    lexicon = _fit_lexicon(deduplicated)

    @F.arrow_udf("words double, pairs double")
    def compute_leave_one_out_features(texts: pa.Array, toxic: pa.Array) -> pa.Array:
        is_toxic = toxic.to_numpy(zero_copy_only=False)
        feature_matrix = np.concatenate(
            [lexicon.evidence(texts[chunk], is_toxic[chunk]) for chunk in steps(texts)]
        )
        return pa.StructArray.from_arrays(
            list(feature_matrix.round(2).T), ["words", "pairs"]
        )

    # The features are rounded, so the examples aggregate into a histogram small enough to collect.
    features = deduplicated.select(
        compute_leave_one_out_features("text", "toxic").alias("evidence"), "toxic"
    )
    histogram = features.groupBy("evidence.words", "evidence.pairs", "toxic").count()
    bins = np.array(sorted(histogram.collect()), float).reshape(-1, 4)
    examples.release()
    intercept, *slopes = _fit_logistic(bins[:, :2], bins[:, 2], bins[:, 3])
    return ToxicityModel(
        deobfuscator, lexicon, min(intercept, _MAX_INTERCEPT), np.array(slopes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column to ``docs``: the probability that the deobfuscated text is toxic.

    The score depends only on the text. Null and empty texts score below 0.5, like any other text
    without toxic terms.
    """
    deobfuscator, lexicon, intercept, slopes = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [
            lexicon.evidence(deobfuscator.restore(texts[chunk]))
            for chunk in steps(texts)
        ]
        return pa.array(_sigmoid(intercept + np.concatenate(features) @ slopes))

    scored = docs.select(
        pack_source_row(docs.columns), score(sanitize_text()).alias("score")
    )
    return unpack_source_row(scored, score=F.col("score"))


def deobfuscate_text(text: Column, deobfuscator: Deobfuscator) -> Column:
    """Lowercase and deobfuscate a text column. Nulls become empty strings."""

    @F.arrow_udf("string")
    def restore(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [deobfuscator.restore(texts[chunk]) for chunk in steps(texts)]
        )

    return restore(F.coalesce(text, F.lit("")))


def _hash_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(hashes, text_ids)`` for the unigrams (runs of letters), then for the bigrams.

    Repeated letters are collapsed, since an elongated letter could have been single or double.
    """
    characters, offsets = flatten_characters(texts)
    is_run_start = changes(characters)
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_run_start), offsets)
    characters = characters[is_run_start]
    starts, ends = true_runs(is_letter(characters))
    unigrams = hash_spans(characters, starts, ends).view(np.int64)
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    in_same_text = text_ids[:-1] == text_ids[1:]
    bigrams = mix64(unigrams[:-1]).view(np.int64) + unigrams[1:]
    return [(unigrams, text_ids), (bigrams[in_same_text], text_ids[1:][in_same_text])]


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop each toxic example that shares a MinHash band with a toxic example of lower id.

    Otherwise, near-duplicates of one toxic text would make all its rare words look toxic.
    """

    def hash_bands(texts: pa.Array) -> np.ndarray:
        hashes, text_ids = map(np.concatenate, zip(*_hash_ngrams(texts)))
        signatures = np.full((_BANDS * _BAND_HASHES, len(texts)), 2**64 - 1, np.uint64)
        for seed, min_hashes in enumerate(signatures):
            np.minimum.at(min_hashes, text_ids, mix64(hashes + seed))
        return (
            signatures.reshape(_BANDS, _BAND_HASHES, -1)
            .sum(axis=1)
            .T.ravel()
            .view(np.int64)
        )

    @F.arrow_udf("array<long>")
    def hash_bands_udf(texts: pa.Array) -> pa.Array:
        band_hashes = np.concatenate(
            [hash_bands(texts[chunk]) for chunk in steps(texts)]
        )
        return to_list_array(_BANDS * np.arange(len(texts) + 1), band_hashes)

    bands = StagedTable(
        examples.where("toxic").select(
            "example", F.explode(hash_bands_udf("text")).alias("band")
        )
    ).rows
    first_per_band = bands.groupBy("band").agg(F.min("example").alias("earliest"))
    duplicates = StagedTable(
        bands.join(first_per_band, "band").where("example > earliest").select("example")
    )
    return examples.join(duplicates.rows, "example", "left_anti")


def _fit_lexicon(examples: DataFrame) -> Lexicon:
    """Compute each n-gram's document frequency by label, and keep all candidate toxic terms."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in steps(batch["text"], _COUNTING_BYTES):
                is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)
                for hashes, text_ids in _hash_ngrams(batch["text"][chunk]):
                    _, first_indices = np.unique(
                        hashes + mix64(text_ids).view(np.int64), return_index=True
                    )
                    ngrams, ngram_indices = distinct(hashes[first_indices])
                    bin_ids = 2 * ngram_indices + is_toxic[text_ids[first_indices]]
                    counts = np.bincount(bin_ids, minlength=2 * len(ngrams))
                    yield pa.record_batch(
                        {"gram": ngrams, "toxic": counts[1::2], "clean": counts[::2]}
                    )

    ngram_counts = StagedTable(
        examples.mapInArrow(count_ngrams, "gram long, toxic long, clean long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D) AS share",
    )
    toxic_share = ngram_counts.measured["share"]
    # Discount one clean text, since leave-one-out may remove it from the n-gram's count.
    log_likelihood_ratio = F.expr(
        f"toxic * ln({(1 - _CLEAN_SHARE) / toxic_share}D)"
        f" + greatest(clean - 1, 0) * ln({_CLEAN_SHARE / (1 - toxic_share)}D)"
    )
    candidates = (
        ngram_counts.rows.where(log_likelihood_ratio > -np.log(_INSULT_ODDS))
        .toArrow()
        .sort_by("gram")
    )
    ngram_counts.release()
    return Lexicon(*(column.to_numpy() for column in candidates.columns), toxic_share)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the logistic regression intercept and slopes using Newton's method.

    One clean pseudo-example with all-zero features acts as the prior. Features with a negative
    slope are zeroed and the model is refitted, so that a toxic term never lowers a score.
    """
    design_matrix = np.pad(features, ((0, 1), (1, 0)))
    design_matrix[:, 0] = 1
    targets = np.append(labels, 0)
    sample_weights = np.append(counts, 1)
    coefficients = np.zeros(design_matrix.shape[1])
    while True:
        predicted = _sigmoid(design_matrix @ coefficients)
        gradient = (
            design_matrix.T @ (sample_weights * (targets - predicted))
            - _RIDGE * coefficients
        )
        hessian = (
            design_matrix.T * sample_weights * predicted * (1 - predicted)
        ) @ design_matrix
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(coefficients)), gradient)
        if np.abs(step).max() < 1e-6:
            is_negative = coefficients[1:] < 0
            return (
                _fit_logistic(features * ~is_negative, labels, counts)
                if is_negative.any()
                else coefficients
            )
        # Damp the step to avoid overshooting when the classes are well separated.
        coefficients += step / (1 + np.abs(design_matrix @ step).max())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
