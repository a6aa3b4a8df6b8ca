"""Test whitening against an eigendecomposition of the covariance matrix on synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from peerlake.llm import queries, whitening
from peerlake.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import stored, write_corpus

RNG = np.random.default_rng(7)


def make_matrix_with_spectrum(std_devs, num_rows: int = 200) -> np.ndarray:
    """Return a centred matrix whose principal components have the given standard deviations."""
    noise = RNG.normal(size=(num_rows, len(std_devs)))
    left, _ = np.linalg.qr(noise - noise.mean(axis=0))
    right, _ = np.linalg.qr(RNG.normal(size=(len(std_devs),) * 2))
    return math.sqrt(num_rows) * left * std_devs @ right


SPECTRA = {
    "flat": np.linspace(1.1, 1, 40),
    "steep": 0.5 ** np.arange(90),
    "tied": [5, 5, 5, 5, *np.linspace(1, 0.5, 60)],
    "all equal": np.ones(12),
    "low rank": [4, 3, 2, 1, 0.5, *np.zeros(50)],
    "narrow": [3, 2],
}


def make_bidiagonalisation(matrix: np.ndarray) -> whitening._Bidiagonalisation:
    dimension = matrix.shape[1]
    damping = np.square(matrix).sum() / dimension
    return whitening._Bidiagonalisation(
        lambda v: matrix.T @ (matrix @ v), dimension, damping
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_lanczos_finds_eigenvectors_to_double_precision(name):
    matrix = make_matrix_with_spectrum(np.array(SPECTRA[name]))
    num_components = min(4, matrix.shape[1])
    eigenvalues, vectors = make_bidiagonalisation(matrix).run(num_components, block=4)
    gram = matrix.T @ matrix
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(gram)[::-1][:num_components], rel=1e-12
    )
    assert (
        np.abs(vectors @ gram - eigenvalues[:, None] * vectors).max()
        < 1e-13 * eigenvalues[0]
    )
    assert vectors @ vectors.T == pytest.approx(np.eye(num_components), abs=1e-13)


def test_block_size_one_yields_bidiagonal_matrix_and_converges_early():
    lanczos = make_bidiagonalisation(make_matrix_with_spectrum(SPECTRA["steep"]))
    eigenvalues, _ = lanczos.run(4, block=1)
    assert np.sqrt(eigenvalues / 200) == pytest.approx(SPECTRA["steep"][:4], rel=1e-12)
    assert (lanczos.bidiagonal == np.triu(np.tril(lanczos.bidiagonal, 1))).all()
    assert lanczos.steps < 20


def make_vectors_df(spark, vectors):
    table = pa.table({"embedding": pa.array(vectors, pa.list_(pa.float64()))})
    return spark.createDataFrame(table).repartition(3)


def test_full_whitening_yields_identity_covariance_with_large_mean(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 1000)
    df = make_vectors_df(
        spark, list(make_matrix_with_spectrum(np.array([9, 4, 4, 1, 0.1])) + 1e7)
    )
    model = fit_whitening(df, components=9)
    whitened = np.array([row.whitened for row in whiten(df, model).collect()])
    assert model.deviations == pytest.approx([9, 4, 4, 1, 0.1], rel=1e-7)
    assert model.explained.sum() == pytest.approx(1)
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-9)


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_vectors_df(spark, vectors)
    whitened = [row.whitened for row in whiten(df, fit_whitening(df, 2)).collect()]
    assert whitened == [vector and [] for vector in vectors]


@pytest.fixture(scope="module")
def odd_vectors_dir(tmp_path_factory):
    """Write embeddings with rank-3 covariance, plus duplicate, invalid and wrong-length vectors."""
    valid = [[1, 0, 0, 2, 0], [0, -3, 0, 2, 0], [0, 0, 0.5, 2, 0], [-0.0, 0, 0, 2, 0]]
    invalid = [None, [], [1, 2], [None] * 5, [math.nan] * 5, [0, 0, 0, 0, -math.inf]]
    rows = [
        *enumerate([*valid, [1.001, 0, 0, 2, 0], *invalid]),
        (0, valid[0]),
        (None, valid[1]),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd_vectors"), embeddings=rows)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_vectors_dir"])
def test_query_matches_eigendecomposition(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    embeddings = stored(data_dir, "embeddings", "vec_id embedding")
    quantized = [
        (vec_id, [math.floor(256 * entry) for entry in vector])
        for vec_id, vector in embeddings
        if len(vector or ()) == len(embeddings[0][1])
        and np.isfinite(np.array(vector, float)).all()
    ]
    distinct = np.unique([x for _, x in quantized], axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    count = len(distinct)
    totals = distinct.sum(axis=0)
    num_components = min(4, count - 1)

    rows = queries.whitened_embeddings(spark, data_dir).collect()
    assert len(rows) == num_components * len(quantized)
    for row in rows:
        x = np.array(dict(quantized)[row.vec_id])
        variance = variances[-row.component]
        eigenvector = eigenvectors[:, -row.component]
        eigenvector = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        assert (row.n, row.deviation) == (count, np.square(count * x - totals).sum())
        expected = (x - totals / count) @ eigenvector / math.sqrt(variance)
        assert row.whitened == pytest.approx(expected, abs=1e-10)
        assert row.explained == pytest.approx(variance / variances.sum(), rel=1e-12)
        assert row.identity_error < 1e-12


def test_empty_table_returns_no_rows(spark, empty_corpus_dir):
    assert queries.whitened_embeddings(spark, empty_corpus_dir).collect() == []
