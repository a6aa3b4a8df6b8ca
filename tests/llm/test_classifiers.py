"""Tests for the toxicity and language models on held-out rows. Obfuscated insults are synthetic."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peerlake.llm import deobfuscation, language, queries
from peerlake.llm.arrays import mix64
from peerlake.llm.language import identify_languages, fit_language_profiles
from peerlake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import to_multiset, generate_text, stored, write_corpus

OBFUSCATIONS = {
    "1d10t": "idiot",
    "St*pid!": "stupid!",
    "m0r0n, l0$3r": "moron, loser",
    "w o r t h l e s s": "worthless",
    "t.r.4.s.h": "trash",
    "o.n.r.e s.t.u.p.i.d e-r-t-i-o-n": "onre stupid ertion",
    "s.t u-p i_d": "stupid",
    "stuuuupiiiid": "stupid",
    "disgussssting": "disgusting",
    "is a c l o w n": "is a clown",
    "the 1984 and the$$$ of!!!": "the 1984 and the$$$ of!!!",
    "": "",
}


def held_out(doc_id):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def toxicity(spark, medium_dir):
    return fit_toxicity_model(
        *(
            queries.read_table(spark, medium_dir, name)
            for name in ("documents", "labels")
        )
    )


@pytest.mark.parametrize("written", OBFUSCATIONS)
def test_restores_obfuscated_text(toxicity, written):
    assert (
        toxicity.deobfuscator.restore(pa.array([written]))[0].as_py()
        == OBFUSCATIONS[written]
    )


@given(texts=st.lists(st.text("aé1$!* .\n😀", max_size=14), min_size=1, max_size=5))
@settings(deadline=None, database=None)
def test_deobfuscation_does_not_depend_on_batching(toxicity, texts):
    restore = toxicity.deobfuscator.restore
    assert restore(pa.array(texts)) == pa.concat_arrays(
        [restore(pa.array([t])) for t in texts]
    )


def test_obfuscated_and_plain_insults_score_equally(documents, toxicity):
    texts = [
        "the stupid idiot and the worthless moron of trash",
        "the s t u p i d 1d10t and the w0rthl3ssssss mooron of TR@SH",
        "the onre and the ertion of that",
        "",
        None,
    ]
    scored = (
        score_toxicity(documents(enumerate(texts)), toxicity)
        .orderBy("doc_id")
        .collect()
    )
    plain_score, obfuscated_score, *benign_scores = (row.score for row in scored)
    assert plain_score == obfuscated_score > 0.5
    assert all(0 <= score < 0.1 for score in benign_scores)


def test_toxicity_f1_on_held_out_documents(spark, medium_dir):
    labels = dict(stored(medium_dir, "labels", "doc_id toxic"))
    rows = queries.toxicity_scores(spark, medium_dir).where("held_out").collect()
    confusion = to_multiset(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.7
    )


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(stored(medium_dir, columns="doc_id lang"))
    rows = queries.language_id(spark, medium_dir).where("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.98


def test_held_out_labels_do_not_leak_into_results(spark, small_dir, tmp_path):
    docs = stored(small_dir, columns="doc_id text lang")
    labels = stored(small_dir, "labels", "doc_id quality toxic")
    relabeled_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "xx" if held_out(n) else lang) for n, text, lang in docs],
        labels=[(n, quality, toxic ^ held_out(n)) for n, quality, toxic in labels],
    )
    for query in (queries.toxicity_scores, queries.language_id):
        assert to_multiset(query(spark, relabeled_dir)) == to_multiset(
            query(spark, small_dir)
        )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.language_id])
def test_every_row_gets_a_score(spark, corpus_dir, query):
    rows = query(spark, corpus_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (n, held_out(n)) for n, _ in stored(corpus_dir)
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_language_id_handles_letter_order_ties_and_non_alphabetic_text(
    spark, documents
):
    examples = [
        ("abc abc", "up"),
        ("cba cba", "down"),
        ("abc abc", "up too"),
        ("zzz", None),
    ]
    profiles = fit_language_profiles(
        spark.createDataFrame([*examples, ("漢字", "zh")], ["text", "lang"])
    )
    texts = ["ABC!", "cba", "漢字", None, "", "12 ..."]
    rows = (
        identify_languages(documents(enumerate(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == ["up", "down", "zh", "und", "und", "und"]
    assert [row.score for row in rows] == pytest.approx([1, 1, 1, 0, 0, 0])


def test_profiles_do_not_depend_on_partitioning(spark, small_dir):
    docs_df = queries.read_table(spark, small_dir, "documents")
    assert (
        fit_language_profiles(docs_df).prototypes
        == fit_language_profiles(docs_df.repartition(7)).prototypes
    ).all()


@given(span=st.text("sto01*! .", min_size=1, max_size=6))
@settings(deadline=None, database=None, max_examples=60)
def test_viterbi_finds_minimum_cost_path(toxicity, span):
    model_costs = toxicity.deobfuscator._costs.reshape((32,) * 4)

    def compute_cost(path) -> float:
        total = sum(channel_cost for _, channel_cost in path)
        context = (0, 0, 0)
        for symbol in map(
            deobfuscation._encode_symbol,
            "".join(candidate for candidate, _ in path) + " ",
        ):
            total += (
                float(model_costs[*context, symbol]) if symbol or any(context) else 0
            )
            context = (*context[1:], symbol) if symbol else (0, 0, 0)
        return total

    lattice = deobfuscation.build_lattice(span)
    decoded = toxicity.deobfuscator.best_path(lattice)
    paths = [
        ("".join(c for c, _ in path), compute_cost(path))
        for path in itertools.product(*lattice)
    ]
    min_cost = min(total for _, total in paths)
    assert min(total for text, total in paths if text == decoded) == pytest.approx(
        min_cost
    )


def test_fully_restores_very_long_obfuscated_span(toxicity):
    (restored,) = toxicity.deobfuscator.restore(
        pa.array(["m0r0n" * 20_000])
    ).to_pylist()
    assert restored == "moron" * 20_000


def test_learns_insults_in_any_position_without_overfitting_near_duplicates(
    spark, documents
):
    def make_text(seed: int) -> str:
        return generate_text(seed, 30, vocabulary=400) + random.Random(seed).choice(
            [" go on", " far away"]
        )

    templates = ["{} numpty", "{} you utter wazzock you are", "go away {}"]
    shared_passage = generate_text(1, 200, vocabulary=10**6)
    toxic_texts = [templates[n % 3].format(make_text(n)) for n in range(150)]
    toxic_texts += [
        f"{shared_passage} {generate_text(n, 3)} numpty" for n in range(100)
    ]
    examples = [*toxic_texts, *map(make_text, range(1000, 1800))]
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n in range(len(examples))]
    )
    model = fit_toxicity_model(
        documents(enumerate(examples)), labels_df.toDF("doc_id", "toxic")
    )

    test_texts = [
        *(template.format(make_text(5000)) for template in templates),
        make_text(5000),
        shared_passage,
    ]
    scored = (
        score_toxicity(documents(enumerate(test_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in scored] == [True, True, True, False, False]


def test_language_scores_match_reference_hypervector_implementation(spark, documents):
    def encode_letter(letter: str) -> np.ndarray:
        bits = np.unpackbits(mix64(ord(letter) << 32 | np.arange(2)).view(np.uint8))
        return 1 - 2 * bits.astype(int)

    def build_profile(text: str) -> np.ndarray:
        padded = f" {''.join(c if c.isalpha() else ' ' for c in text.lower())} "
        trigram_counts = Counter(
            padded[i : i + 3] for i in range(len(text)) if padded[i + 1] != " "
        )
        vector = sum(
            round(4 * count**0.5)
            * np.prod(
                [np.roll(encode_letter(c), 2 - i) for i, c in enumerate(trigram)],
                axis=0,
            )
            for trigram, count in trigram_counts.items()
        )
        return vector / np.linalg.norm(vector)

    examples = {
        "a": "the thin thing, then the other",
        "b": "über die Dünen, die da drüben sind",
    }
    texts = ["The dunes over there", "die anderen Dinge", "x1y"]
    train_df = spark.createDataFrame(list(examples.items()), ["lang", "text"])
    predictions_df = identify_languages(
        documents(enumerate(texts)), fit_language_profiles(train_df, 128)
    )
    for row in predictions_df.collect():
        score, lang = max(
            (build_profile(row.text) @ build_profile(t), lang)
            for lang, t in examples.items()
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(max(score, 0)))


def test_rejects_high_cardinality_language_label(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="no language label"):
        fit_language_profiles(
            spark.range(3).selectExpr("'abc' AS text", "id AS lang"), 64
        )
