"""Test spelling variant grouping against a brute-force pairwise comparison on synthetic words."""

import random
from collections import Counter

import pytest

from peerlake.llm import spelling
from peerlake.llm.queries import read_table
from peerlake.llm.spelling import count_words, group_spellings, word_occurrences
from tests.datasets import frame
from tests.llm.corpora import to_multiset

VOCABULARY_SCHEMA = "word string, n bigint"


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(counts: dict[str, int]):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= 2 * counts[word]:
            corrections[word] = best
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbors[word]), counts.get(
            corrections.get(word)
        )


@pytest.mark.parametrize(
    ("alphabet", "longest", "cell_words"),
    [("ab", 11, 4096), ("abé𝔞ｚ", 5, 6), ("ab", 9, 1)],
)
def test_dense_vocabularies_match_brute_force(
    spark, monkeypatch, alphabet, longest, cell_words
):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "_STEP_LANES", 300)
    rng = random.Random(longest)
    counts = {
        "".join(rng.choices(alphabet, k=rng.randint(1, longest))): 2
        ** rng.randrange(12)
        for _ in range(2500)
    }
    result = group_spellings(frame(spark, VOCABULARY_SCHEMA, list(counts.items())))
    assert to_multiset(result) == to_multiset(brute_force_corrections(counts))


def test_common_prefix_cells_are_split_to_alphabet_size_squared(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 1)
    words = spark.range(1000, 4000).selectExpr(
        "'samebeginning' || id AS word", "1L AS n"
    )
    cells, _ = spelling._assign_cells(words)
    assert (
        cells.groupBy(spelling._CELL_KEY).count().agg({"count": "max"}).first()[0]
        == 10**2
    )


def test_handles_ties_correction_chains_and_edge_case_rows(spark):
    long_word = "x" * 3000
    rows = [("colour", 3), ("colour", 2), ("color", 10), ("colon", 20), ("dolor", 20)]
    rows += [
        (long_word, 1),
        (long_word + "x", 2),
        ("", 9),
        (None, 9),
        ("colors", None),
        ("colo", 0),
    ]
    vocabulary = frame(spark, VOCABULARY_SCHEMA, rows).selectExpr(
        "*", "'other' AS root", "1 AS size"
    )
    assert to_multiset(group_spellings(vocabulary)) == to_multiset(
        [
            ("colour", "color", "colon", 5, 1, 10),
            ("color", "colon", "colon", 10, 3, 20),
            ("colon", None, "colon", 20, 1, None),
            ("dolor", None, "dolor", 20, 1, None),
            (long_word, long_word + "x", long_word + "x", 1, 1, 2),
            (long_word + "x", None, long_word + "x", 2, 1, None),
        ]
    )


def test_extracts_latin_words_and_lowercases_only_ascii(documents):
    texts = [
        (1, "ÉCOLE école-Words words9four"),
        (1, "WORDS漢Église"),
        (None, "École"),
        (2, None),
    ]
    assert dict(
        count_words(word_occurrences(documents(texts)), min_count=1).collect()
    ) == Counter(["École", "École", "école", "words", "words", "words", "Église"])


@pytest.mark.parametrize("folder", ["awkward_corpus_dir", "empty_corpus_dir"])
def test_edge_case_and_empty_corpora_match_brute_force(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "documents")
    vocabulary = count_words(word_occurrences(docs), min_count=30)
    assert to_multiset(group_spellings(vocabulary)) == to_multiset(
        brute_force_corrections(dict(vocabulary.collect()))
    )
