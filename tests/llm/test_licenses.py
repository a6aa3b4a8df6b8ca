"""Test license detection against SQL and edit-distance references. Edited notices are synthetic."""

import random
import re

import duckdb
import pytest

from peerlake.definitions import definition
from peerlake.llm import licenses, queries
from peerlake.llm.license_notices import COMMON_LICENSES, NOTICES
from peerlake.llm.licenses import scan_licenses, create_template_table
from tests.llm.corpora import to_multiset, generate_text, write_corpus

MIT, LGPL = (
    re.findall(r"\w+", dict(NOTICES)[label].lower()) for label in ("mit", "lgpl")
)


def edit_distance(source: list[str], target: list[str]) -> int:
    row = list(range(len(target) + 1))
    for word in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != target_word),
                )
            )
    return row[-1]


def collect_notices(spark, documents, texts, templates=COMMON_LICENSES) -> list[list]:
    result = scan_licenses(
        documents(enumerate(texts)), create_template_table(spark, templates)
    )
    return [row.notices for row in result.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def phrases_dir(tmp_path_factory):
    rng = random.Random(3)
    words = (
        "cc CC by BY general Public license all rights RESERVED é K licensé 4".split()
    )
    separators = [" ", " ", " ", "-", "\n", "_", " ", "\x00"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(400))
        )
        for _ in range(60)
    ]
    texts += [
        "cc by " * 5000,
        "cc by",
        "cc",
        "All Rights Reserved",
        "GENERAL PUBLIC LICENSE",
    ] * 2
    rows = [(i % 64, text) for i, text in enumerate(texts)]
    return write_corpus(tmp_path_factory.mktemp("phrases"), documents=rows)


@pytest.mark.parametrize(
    "folder", ["medium_dir", "phrases_dir", "awkward_corpus_dir", "empty_corpus_dir"]
)
def test_key_phrases_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(definition("license_phrases"))
    rows = queries.license_scan(spark, data_dir).collect()
    assert to_multiset(row[: len(expected.columns)] for row in rows) == to_multiset(
        expected.fetchall()
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)


@pytest.mark.parametrize("broadcast_words", [licenses.BROADCAST_WORDS, 0])
def test_edited_notices_are_scored_by_edit_distance(
    spark, documents, configure, monkeypatch, broadcast_words
):
    monkeypatch.setattr(licenses, "BROADCAST_WORDS", broadcast_words)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng, texts, expected = random.Random(0), [], []
    for i in range(60):
        edited = list(MIT)
        for pos in sorted(rng.sample(range(3, len(MIT) - 3, 4), i % 7), reverse=True):
            edited[pos : pos + 1] = rng.choice([[], ["zz"], ["zz", edited[pos]]])
        texts.append(f"{generate_text(i, i)} {' '.join(edited)}. {generate_text(i, 9)}")
        similarity = (len(MIT) - edit_distance(edited, MIT)) / len(MIT)
        notice = (i, i + len(edited), "mit", " ".join(MIT), similarity)
        expected.append([notice] if similarity >= 0.8 else [])
    assert [
        list(map(tuple, notices))
        for notices in collect_notices(spark, documents, texts)
    ] == expected


def test_rejects_scrambled_or_partial_notices_and_selects_best_match(spark, documents):
    cases = {
        " ".join([*MIT[:8], *MIT[12:16], *MIT[8:12], *MIT[16:]]): [],
        " ".join(MIT[:20]): [],
        " ".join(MIT * 2): ["mit", "mit"],
        " ".join(LGPL): ["lgpl"],
        " ".join(LGPL).replace("version 3", "version 2.1"): ["lgpl"],
    }
    actual = collect_notices(spark, documents, cases, NOTICES)
    assert [[notice.label for notice in notices] for notices in actual] == list(
        cases.values()
    )


def test_handles_duplicate_null_and_empty_templates(spark, documents):
    templates = [
        ("one", "Word"),
        ("one", "word!"),
        (None, "a"),
        ("none", None),
        ("none", "..."),
    ]
    texts = ["a word", None]
    assert collect_notices(spark, documents, texts, templates) == [
        [(1, 2, "one", "word", 1.0)],
        [],
    ]
    assert collect_notices(spark, documents, texts, []) == [[], []]


def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, monkeypatch):
    plans = []
    original_write = licenses.StagedTable.write

    def write_spy(table, df, *metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(table, df, *metrics)

    monkeypatch.setattr(licenses.StagedTable, "write", write_spy)
    licenses.StagedTable(queries.license_scan(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", "".join(plans)
    )
