"""Tests that the language models are valid distributions and detect toxicity in held-out text."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import records, table, collect_sorted_tuples
from tickloom.llm import queries
from tickloom.llm.kneser_ney import KneserNey
from tickloom.llm.toxicity import (
    DistributedToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

# Synthetic insults for testing. The last three share a stem.
INSULTS = ["zug", "snurflish", "snurfler", "snurfling"]


def _make_labels(spark, rows):
    return table(
        spark,
        "doc_id bigint, toxic int",
        [dict(doc_id=doc_id, toxic=toxic) for doc_id, toxic in rows],
    )


def _generate_text(rng: random.Random, num_words: int, insults: list[str]) -> str:
    words = random_words(rng, num_words) + insults
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    label_by_id = {doc_id: int(doc_id % 6 == 0) for doc_id in range(600)}
    rows = [
        (doc_id, _generate_text(rng, 100, rng.sample(INSULTS, 2 * label_by_id[doc_id])))
        for doc_id in label_by_id
    ]
    rows += [rows[0], (None, "zug"), (600, None), (601, "zug")]
    labels_df = _make_labels(
        spark, [*label_by_id.items(), (0, 0), (600, 1), (601, None), (None, 0)]
    )
    return with_conflicting_columns(make_documents(spark, rows)), labels_df


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


@given(
    st.dictionaries(st.integers(0, 63), st.tuples(st.integers(0, 4), st.integers(0, 4)))
)
def test_conditional_probabilities_are_positive_and_sum_to_one(ngram_counts):
    counts = np.array(list(ngram_counts.values()), np.int64).reshape(-1, 2)
    models = KneserNey(
        np.array(list(ngram_counts), np.int64), counts, symbols=4, order=3
    )
    probabilities = models.probabilities(np.arange(64)).reshape(16, 4, 2)
    assert (probabilities > 0).all()
    assert np.allclose(probabilities.sum(axis=1), 1)


def test_bigram_probability_matches_manual_calculation():
    # The first class has bigram (0, 0) three times and (0, 1) once. The second has only (1, 1), twice.
    models = KneserNey(
        np.array([0, 1, 3]), np.array([[3, 0], [1, 0], [0, 2]]), symbols=2, order=2
    )
    shared_base_prob = (2 + 1) / (3 + 2)
    first_class_prob = 0.25 / 4 + 0.75 * 2 / 4 * (
        0.25 / 2 + 0.75 * 2 / 2 * shared_base_prob
    )
    assert np.allclose(
        models.probabilities(np.array([1])),
        [[first_class_prob, 0.25 + 0.75 * shared_base_prob]],
    )


@pytest.mark.side_by_side
def test_scores_reflect_insult_density_across_full_text(spark, model):
    rng = random.Random(1)
    toxic = [
        _generate_text(rng, 100, insults)
        for insults in (["ZUG!!"] * 2, ["snurflaxed"] * 2)
    ]
    toxic += ["zug", _generate_text(rng, 150_000, []) + " zug and so on" * 3000]
    non_toxic = [
        _generate_text(rng, 100, []),
        _generate_text(rng, 5000, ["zug"]),
        "1",
        "?!",
        *BLANK_TEXTS,
    ]
    scored_rows = records(
        score_toxicity(make_documents(spark, enumerate(toxic + non_toxic)), model),
        "doc_id",
    )
    assert [row["predicted"] for row in scored_rows] == [1] * len(toxic) + [0] * len(
        non_toxic
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored_rows
    )


@pytest.mark.side_by_side
def test_learns_inflected_stem_but_not_repeated_word_from_two_examples(spark):
    rng = random.Random(2)
    # Synthetic data: a rare insult with several inflections, and an equally frequent harmless name.
    rare_terms = [f"wibbok{suffix}" for suffix in ("a", "en", "ish", "ery")] + [
        "quorvel"
    ] * 4
    injected_terms = [rare_terms] * 2 + [["zug"] * 2] * 28 + [[]] * 270
    rows = [
        (doc_id, _generate_text(rng, 100, terms))
        for doc_id, terms in enumerate(injected_terms)
    ]
    labels_df = _make_labels(
        spark,
        [(doc_id, int(bool(terms))) for doc_id, terms in enumerate(injected_terms)],
    )
    fitted_model = fit_toxicity(make_documents(spark, rows), labels_df)
    unseen_texts = [
        _generate_text(rng, 100, [word] * 3).encode()
        for word in ("wibbokest", "quorvel")
    ]
    assert (fitted_model.scores(unseen_texts) >= 0.5).tolist() == [True, False]


@pytest.mark.side_by_side
def test_vocabulary_retains_rare_insult_despite_many_higher_confidence_terms(spark):
    # Synthetic data: duplicates of a toxic text with 21,000 distinct words, plus a rarer insult.
    high_cardinality_text = " ".join(f"w{i}" for i in range(21_000))
    texts = (
        [high_cardinality_text] * 8
        + ["zug"] * 5
        + [high_cardinality_text.replace("w", "v")] * 40
    )
    labels_df = _make_labels(
        spark, [(doc_id, int(doc_id < 13)) for doc_id in range(len(texts))]
    )
    fitted_model = fit_toxicity(make_documents(spark, enumerate(texts)), labels_df)
    insult_margin, unknown_margin = fitted_model.margins([b"zug", b"quorvel"])
    assert insult_margin > 0 > unknown_margin


@pytest.mark.side_by_side
def test_distributed_model_matches_broadcast_model(spark, labelled, model):
    distributed_model = fit_toxicity(*labelled, broadcast_rows=len(model.terms))
    rng = random.Random(3)
    assert isinstance(distributed_model, DistributedToxicityModel)
    texts = [_generate_text(rng, 150, rng.choices(INSULTS, k=i % 5)) for i in range(20)]
    rows = [
        *enumerate([*texts, "snurflaxed zug zug", *BLANK_TEXTS]),
        *[(None, "bake")] * 2,
    ]
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    actual, expected = (
        collect_sorted_tuples(score_toxicity(documents_df, m))
        for m in (distributed_model, model)
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected]
    filtered_df = drop_toxic(documents_df, distributed_model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, toxic in expected if not toxic
    ]


@pytest.mark.side_by_side
def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    rows = [(1, "zug"), (None, "zug"), (2, "bake"), (2, "bake"), (None, None)]
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == [
        (None, None),
        (2, "bake"),
        (2, "bake"),
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "labels", [[], [(1, 1)], [(1, 1), (2, 0)]], ids=["none", "one", "few"]
)
def test_drops_no_rows_with_insufficient_training_data(spark, labels):
    documents_df = make_documents(spark, [(1, "zug"), (2, "bake"), (3, None)])
    assert (
        drop_toxic(
            documents_df, fit_toxicity(documents_df, _make_labels(spark, labels))
        ).count()
        == 3
    )


@pytest.mark.side_by_side
def test_recall_and_precision_on_held_out_sample_data(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    predictions_df = queries.toxicity_scores(spark, larger_sample_dir).filter(
        "held_out"
    )
    predictions_df = predictions_df.join(
        queries.read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    outcomes = collect_sorted_tuples(predictions_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0))) > 0
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))
