"""Tests for jointly fitted ratings against a reference Newton solver using the full Hessian."""

import numpy as np
import pytest

from peerlake.definitions import definition
from peerlake.models import ratings as fitting
from peerlake.models.queries import skill_ratings
from tests.comparing import query_duckdb
from tests.datasets import march, with_ids
from tests.measuring import rows_shuffled

ROLES = ("peer", "task", "reviewer")
SIGNS = np.array([1, -1, -1])
REVIEWS_SQL = f"""
    SELECT peer, task, judged_by, verdict = 'Success'
    FROM ({definition("first_review_events")}) JOIN checks ON id = check_id
    WHERE judged_by <> peer"""


def fit_reference_ratings(
    indices: np.ndarray, passed: np.ndarray, num_ratings: int
) -> np.ndarray:
    ratings = np.zeros(num_ratings)
    for _ in range(10):
        pass_prob = 1 / (1 + np.exp(-ratings[indices] @ SIGNS))
        gradient, hessian = -ratings, np.eye(num_ratings)
        np.add.at(gradient, indices, np.outer(passed - pass_prob, SIGNS))
        hessian_terms = np.multiply.outer(
            pass_prob * (1 - pass_prob), np.outer(SIGNS, SIGNS)
        )
        np.add.at(hessian, (indices[:, :, None], indices[:, None]), hessian_terms)
        ratings = ratings + np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-6
    return ratings


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_ratings_match_reference_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratings = skill_ratings(spark, data_dir).collect()
    reviews = query_duckdb(data_dir, REVIEWS_SQL)
    index_by_key = {(row.role, row.name): i for i, row in enumerate(ratings)}
    indices = np.array(
        [[index_by_key[key] for key in zip(ROLES, review)] for review in reviews]
    )
    passed = np.array([review[-1] for review in reviews])

    assert [row.reviews for row in ratings] == np.bincount(indices.ravel()).tolist()
    assert [row.passes for row in ratings] == np.bincount(
        indices.ravel(), passed.repeat(3)
    ).tolist()
    expected = fit_reference_ratings(indices, passed, len(ratings))
    assert [row.rating for row in ratings] == pytest.approx(expected, abs=0.015)


def test_ratings_are_empty_without_reviews(spark, empty_dir):
    assert skill_ratings(spark, empty_dir).isEmpty()


def test_multi_block_iterations_do_not_reshuffle_reviews(spark, tables_of, monkeypatch):
    monkeypatch.setattr(fitting, "MIN_BLOCK_ROWS", 600, raising=False)
    rng, num_reviews = np.random.default_rng(0), 2000
    peers = np.where(
        rng.random(num_reviews) < 0.5, 0, rng.integers(300, size=num_reviews)
    )
    entity_ids = zip(
        peers, rng.integers(5, size=num_reviews), rng.integers(300, size=num_reviews)
    )
    names = [
        (f"p:{peer}", f"t{task}", f"r{reviewer}") for peer, task, reviewer in entity_ids
    ]
    passed = rng.random(num_reviews) < 0.8
    tables = tables_of(
        checks=with_ids((peer, task, march(1)) for peer, task, _ in names),
        p2p=with_ids(
            (n + 1, names[n][2], "Success" if passed[n] else "Failure", 1)
            for n in range(num_reviews)
        ),
    )
    ratings = []
    shuffled_row_count = rows_shuffled(
        spark, lambda: ratings.extend(fitting.skill_ratings(tables).collect())
    )
    assert shuffled_row_count < 5 * num_reviews
    index_by_key = {(row.role, row.name): i for i, row in enumerate(ratings)}
    indices = np.array(
        [[index_by_key[key] for key in zip(ROLES, review)] for review in names]
    )
    expected = fit_reference_ratings(indices, passed, len(ratings))
    assert [row.rating for row in ratings] == pytest.approx(expected, abs=0.015)
