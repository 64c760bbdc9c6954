"""Tests for Hilbert curve encoding and approximate nearest neighbour recall."""

from itertools import product
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import table, collect_sorted_tuples
from tickloom.llm import neighbours
from tickloom.llm.hilbert import hilbert_keys
from tickloom.session import materialize


def _make_embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<float>"
    return table(
        spark, schema, [dict(vec_id=i, embedding=v) for i, v in rows]
    ).repartition(3)


def _generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8000, 24))
    if kind == "clustered":
        vectors = rng.normal(size=(200, 24)).repeat(40, axis=0) + 0.1 * vectors
    norms = rng.lognormal(0, 0.5, (8000, 1)) if kind == "uneven" else 1
    return (norms * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_use_narrow_search_window(spark):
    embeddings = _make_embeddings(
        spark, enumerate(_generate_vectors("clustered").tolist())
    )
    with mock.patch.object(neighbours, "_meetings", wraps=neighbours._meetings) as spy:
        neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 10 == 0)
    _, _, num_rows, window, _ = spy.call_args.args
    assert window <= num_rows / 100


@pytest.mark.side_by_side
@pytest.mark.parametrize("kind", ["clustered", "even", "uneven"])
def test_recall_against_brute_force(spark, kind):
    vectors = _generate_vectors(kind)
    embeddings = _make_embeddings(spark, enumerate(vectors.tolist()))
    result = neighbours.nearest_neighbours(
        embeddings, F.col("vec_id") % 10 == 0, cell_rows=64
    )
    result = materialize(result)
    actual = np.array(collect_sorted_tuples(result)).reshape(800, 20, 4)
    exact_scores = vectors[::10].astype(float) @ vectors.T.astype(float)
    exact_scores[np.arange(800), np.arange(0, 8000, 10)] = -np.inf
    scores = np.take_along_axis(exact_scores, actual[:, :, 2].astype(int), axis=1)
    assert (actual[:, :, 1] == np.arange(1, 21)).all() and (np.diff(scores) < 0).all()
    assert np.allclose(actual[:, :, 3], scores, rtol=1e-12, atol=0)
    recall = (scores >= np.sort(exact_scores)[:, [-20]]).mean()
    assert recall >= 0.9
    assert neighbours.measure_recall(embeddings, result) == pytest.approx(
        recall, abs=0.02
    )


@pytest.mark.side_by_side
def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0]), (2, [2.0]), (2, [1.0])]
    rows += [(-20, [-1.0, 1.0]), (None, [9.0, 9.0]), *zip(range(20, 999, 20), invalid)]
    embeddings = with_conflicting_columns(_make_embeddings(spark, rows))
    assert collect_sorted_tuples(
        neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0)
    ) == [
        (-20, 1, 3, 3.0),
        (-20, 2, 0, -1.0),
        (-20, 3, 2, -2.0),
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, -20, -1.0),
    ]


def test_tree_merge_returns_full_top_k_for_heavily_duplicated_vector(spark):
    rows = enumerate([[0.5, 0.25]] * 400 + [[-1.0, 0.0]] * 100)
    with mock.patch.object(neighbours, "_LISTS_PER_MERGE", 16):
        result = neighbours.nearest_neighbours(
            _make_embeddings(spark, rows),
            F.col("vec_id").between(100, 399),
            count=3,
            cell_rows=32,
        )
    assert collect_sorted_tuples(result, "rank", "score") == [
        (rank, 0.3125) for rank in (1, 2, 3) for _ in range(300)
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("vec_id", [0, 1], ids=["no_candidate", "no_query"])
def test_single_vector_returns_no_rows(spark, vec_id):
    embeddings = _make_embeddings(spark, [(vec_id, [1.0])])
    assert neighbours.nearest_neighbours(embeddings, F.col("vec_id") == 0).isEmpty()
