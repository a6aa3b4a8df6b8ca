"""Tests for credential scanning. All credentials in this file are fake."""

import random
import re

import pytest

from peerlake.llm import queries
from peerlake.llm.credentials import scan_credentials
from tests.llm.brute_force import digest
from tests.llm.corpora import to_multiset, stored, write_corpus

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
BARE_KEY = "Made/Up+Key0" * 3 + "Test"

_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_STRONG_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def expected_strong_findings(doc_id, text):
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, group, min_length)) in enumerate(
            _STRONG_PATTERNS.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    counts = (sum(span[2] == kind for span in spans) for kind in _STRONG_PATTERNS)
    return (
        doc_id,
        *counts,
        digest(",".join(f"{k}:{start}:{end}" for start, _, k, end in sorted(spans))),
    )


def assert_strong_findings_match(spark, data_dir):
    result = queries.secret_scan(spark, data_dir)
    assert to_multiset(result.select(result.columns[:5])) == to_multiset(
        expected_strong_findings(*row) for row in stored(data_dir)
    )


def test_strong_findings_match_regex_reference(spark, corpus_dir):
    assert_strong_findings_match(spark, corpus_dir)


def test_adjacent_nested_and_partial_matches(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "abc",
        "0f" * 8,
        "AKIA",
        "Q1" * 4,
    ]
    fragments += ["😀", "\n", "passwd="]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(600)]
    rows.append((600, f"token=12345678 {ACCESS_KEY_ID} " * 3000))
    assert_strong_findings_match(spark, write_corpus(tmp_path, documents=rows))


CASES = {
    "weak parts alone": ("user=bob host=db.test", []),
    "a weak secret alone": (f"pwd=abc {BARE_KEY}", []),
    "identifier and bare key": (
        f"{ACCESS_KEY_ID} {BARE_KEY}",
        [("access", ACCESS_KEY_ID, True), ("bare_key", BARE_KEY, True)],
    ),
    "three weak parts": (
        "é host: db.test:5432\nuser=bob\npassword = abc",
        [
            ("endpoint", "host: db.test:5432", True),
            ("account", "user=bob", True),
            ("weak_password", "password = abc", True),
        ],
    ),
    "a connection string": (
        "see pg://bob:abc@db.test/x",
        [("url_login", "://bob:abc@", True), ("endpoint", "db.test", True)],
    ),
    "a strong secret and an address": (
        "10.0.0.1 token=12345678",
        [("endpoint", "10.0.0.1", True), ("assign", "token=12345678", True)],
    ),
    "another paragraph": (
        f"{ACCESS_KEY_ID}\n\n{BARE_KEY}",
        [("access", ACCESS_KEY_ID, False)],
    ),
    "another section": ("user=bob\n[other]\npwd=abc", []),
    "just in reach": (
        "user=bob" + " " * 200 + "pwd=abc",
        [("account", "user=bob", True), ("weak_password", "pwd=abc", True)],
    ),
    "just out of reach": ("pwd=abc" + " " * 201 + "user=bob", []),
    "part of another word": ("user=bob compass=north", []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = spark.createDataFrame(
        [(name, text) for name, (text, _) in CASES.items()], ["name", "text"]
    )
    return {row.name: row for row in scan_credentials(docs).collect()}


@pytest.mark.parametrize("name", CASES)
def test_weak_findings_are_reported_only_when_linked(scanned, name):
    row = scanned[name]
    actual = [(f.kind, row.text[f.start : f.end], f.linked) for f in row.findings]
    assert actual == CASES[name][1]


def test_linked_findings_match_brute_force(documents):
    snippets = {
        "secret": "pwd=abc",
        "identifier": "user=joe",
        "endpoint": "host=db.test",
    }
    rng, texts, expected = random.Random(4), [], []
    for _ in range(150):
        text, spans = "", []
        for role in rng.choices(list(snippets), k=rng.randrange(9)):
            text += rng.choice([" ", " ", " ", "\n\n"]) + " " * rng.randrange(25)
            spans.append(
                (len(text), len(text + snippets[role]), text.count("\n\n"), role)
            )
            text += snippets[role]
        texts.append(text)
        expected.append(
            {
                (start, end, role)
                for start, end, scope, role in spans
                for other_start, other_end, other_scope, other_role in spans
                if scope == other_scope
                and (role == "secret") != (other_role == "secret")
                and max(start - other_end, other_start - end) <= 16
            }
        )
    rows = (
        scan_credentials(documents(enumerate(texts)), reach=16)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {(f.start, f.end, f.role) for f in row.findings} for row in rows
    ] == expected
