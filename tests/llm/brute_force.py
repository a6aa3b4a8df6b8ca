"""Brute-force reference implementations of the deduplication operators."""

import math
import re
import string
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def _remove_repeated_spans(
    sequence, duplicate_mask: list[bool], width: int
) -> tuple[list, tuple]:
    """Drop duplicate windows and return the remaining tokens and the maximal removed spans."""
    drop_mask = [False] * len(sequence)
    for start in (start for start, flag in enumerate(duplicate_mask) if flag):
        drop_mask[start : start + width] = [True] * width
    runs = [
        list(run)
        for flag, run in groupby(range(len(drop_mask)), drop_mask.__getitem__)
        if flag
    ]
    remaining = [token for token, flag in zip(sequence, drop_mask) if not flag]
    return remaining, tuple((run[0], run[-1] + 1) for run in runs)


def remove_repeated_windows(rows: list[tuple], width: int):
    min_rank = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for window in sliding_windows(split_words(text), width):
            min_rank.setdefault(window, rank(doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_mask = [
            min_rank[window] < rank(doc_id) for window in sliding_windows(words, width)
        ]
        remaining, spans = _remove_repeated_spans(words, duplicate_mask, width)
        yield doc_id, len(words), len(words) - len(remaining), spans, " ".join(
            remaining
        )


def remove_long_repeats(rows: list[tuple], width: int):
    contents = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(window)
        for content in contents
        for window in sliding_windows(content, width)
    )
    for (doc_id, _), content in zip(rows, contents):
        duplicate_mask = [
            hash_counts[hash(window)] > 1 for window in sliding_windows(content, width)
        ]
        remaining, spans = _remove_repeated_spans(content, duplicate_mask, width)
        yield doc_id, len(content), spans, bytes(remaining)


def jaccard_components(rows: list[tuple], width: int, threshold: str):
    shingle_sets = []
    for _, text in rows:
        words = split_words((text or "").translate(_ASCII_LOWER))
        shingle_sets.append(
            set(map(hash, sliding_windows(words, min(width, len(words)))))
            if words
            else set()
        )
    min_jaccard = Fraction(threshold)
    degrees, labels = Counter(), list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if 2 * min_size > max_size * min_jaccard and len(
            left & right
        ) >= min_jaccard * len(left | right):
            degrees.update([i, j])
            old_label, new_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
    for index, (doc_id, _) in enumerate(rows):
        members = (row[0] for row, label in zip(rows, labels) if label == labels[index])
        yield doc_id, len(shingle_sets[index]), min(members, key=rank), degrees[index]


def is_rewrite(item: list[tuple], text: list[tuple], min_match: int = 13) -> bool:
    """Check whether two instances of a template, as ``(kind, value)`` tokens, share a long match."""
    if len(item) < 5:
        return item == text

    def is_consistent(window: list[tuple]) -> bool:
        return all(
            (a != b or mapped_a == mapped_b)
            and (a == b or mapped_a != mapped_b or a[0] != "name")
            for (a, mapped_a), (b, mapped_b) in combinations(window[1:-1], 2)
        )

    def to_word_ngrams(tokens: list[tuple]) -> list:
        words = re.findall(r"[^ -]+", " ".join(value for _, value in tokens))
        return sliding_windows(words, min_match)

    aligned_windows = sliding_windows(list(zip(item, text)), min(min_match, len(item)))
    is_verbatim = any(ngram in to_word_ngrams(text) for ngram in to_word_ngrams(item))
    return is_verbatim or any(map(is_consistent, aligned_windows))
