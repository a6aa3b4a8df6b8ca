"""Small corpus fixtures for the corpus operator tests. All text is synthetic."""

import pyarrow as pa
import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_documents, write_corpus


@pytest.fixture
def documents(spark):
    """Return a factory that builds a multi-partition DataFrame from ``(doc_id, text)`` rows."""

    def make_documents(rows):
        table = pa.Table.from_pylist(
            [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
        )
        return spark.createDataFrame(table).select("doc_id", "text").repartition(3)

    return make_documents


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"),
        documents=edge_case_documents(),
        labels=[
            (1, 1, 0),
            (1, 1, 1),
            (2, None, None),
            (None, 1, 1),
            (3, 0, 0),
            (10**9, 0, 1),
        ],
        benchmark=[
            (1, None),
            (None, "a b"),
            (2, "one made up item of just nine short words"),
        ]
        * 2,
        pages=[
            (1, "HTTP://Blog.Example.ORG/es/x?y#z", None),
            (1, "HTTP://Blog.Example.ORG/es/x?y#z", None),
            (None, "https://example.org/en/12", ""),
            (2, "https://example.org/en/2", "<p>" * 50_000),
            (3, "https://example.org", "<link rel=canonical>"),
            (4, "https://notexample.org/es/", "<!--"),
            (5, "ftp://com/de/\n", "<script"),
            (6, "https://É.com:80/de/", None),
            (7, "a?b://x.com/fr/?://y.com/de/", None),
            (8, "example.org/es/", '<link rel="canonical" href="http://x.com/de/">'),
            (9, "://", None),
            (10, "", None),
            (11, None, None),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["medium_dir", "awkward_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
