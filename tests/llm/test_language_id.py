"""Tests for GRU gradient correctness and language identification on unseen text."""

import random

import numpy as np
import pytest

from tests.llm.support import BLANK_TEXTS, make_documents, with_conflicting_columns
from tests.support import records, collect_sorted_tuples
from tickloom.llm import gru, queries
from tickloom.llm.language_id import fit_languages, identify_languages

# Synthetic test languages. The first two differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "wide": ["日本", "語"]}


def _generate_text(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    rows = [
        (i, _generate_text(rng, lang, i), lang)
        for i, lang in enumerate([*SYLLABLES] * 15)
    ]
    rows += [rows[5], (None, "abcdef", "up")]
    rows += [(90, None, "mute"), (91, "12", "mute"), (92, "x", None)]
    return with_conflicting_columns(make_documents(spark, rows))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGru(
        *(param.astype(float) for param in gru.ByteGru.untrained(3, 2, rng))
    )
    windows = rng.integers(4, size=(3, 6))
    labels = np.array([0, 1, 1])
    windows[0, 4:] = gru.PADDING

    def loss(model: gru.ByteGru) -> float:
        true_class_probs = model.label(windows)[:, labels, np.arange(3)]
        return -np.log(true_class_probs[windows.T != gru.PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta, weights = 1e-6 * rng.normal(size=gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + d})) for d in (delta, -delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_network_uses_bidirectional_context():
    network = gru.ByteGru.untrained(4, 2, np.random.default_rng(0))
    baseline, new_start, new_end = network.label(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]])
    )[1, 0]
    assert baseline != new_start and baseline != new_end


@pytest.mark.side_by_side
def test_pools_over_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, training
):
    model = fit_languages(training)
    rng = random.Random(1)
    assert model.languages == sorted(SYLLABLES)
    mixed_text = _generate_text(rng, "up", 30_000) + _generate_text(rng, "down", 70_000)
    texts = [
        *(_generate_text(rng, lang, 3) for lang in SYLLABLES),
        mixed_text,
        "12 + 3!",
        *BLANK_TEXTS,
    ]
    documents = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    actual = records(identify_languages(documents, model), "doc_id")
    assert [row["lang_pred"] for row in actual] == [*SYLLABLES, "down"] + ["und"] * 4
    assert dict(actual[3]["probabilities"])["up"] == pytest.approx(0.3, abs=0.02)
    assert [row["score"] for row in actual] == pytest.approx(
        [1, 1, 1, 0.7, 0, 0, 0, 0], abs=0.05
    )


@pytest.mark.side_by_side
def test_learns_minority_language_among_many_classes(spark):
    # Synthetic data: 200 labels with nearly the same long text, and a short text in another script.
    rows = [(i, f"{i} " + "abc " * 30, f"l{i}") for i in range(200)] + [
        (200, "語" * 32, "wide")
    ]
    model = fit_languages(make_documents(spark, rows))
    assert len(model.languages) == 201
    assert (
        model.languages[model.probabilities([("語" * 20).encode()]).argmax()] == "wide"
    )


@pytest.mark.side_by_side
def test_small_sample_covers_every_language_with_duplicate_texts(spark):
    texts = {
        lang: _generate_text(random.Random(2), lang, 6) for lang in sorted(SYLLABLES)
    }
    rows = [(None, text, lang) for lang, text in texts.items()] * 50
    model = fit_languages(make_documents(spark, rows), max_windows=3, steps=60)
    probabilities = model.probabilities([text.encode() for text in texts.values()])
    assert model.languages == list(texts)
    assert probabilities.argmax(axis=1).tolist() == [0, 1, 2]


@pytest.mark.side_by_side
def test_raises_when_language_count_exceeds_max_windows(training):
    with pytest.raises(ValueError, match="more languages than max_windows=2"):
        fit_languages(training, max_windows=2, steps=1)


@pytest.mark.side_by_side
def test_model_is_independent_of_partitioning(training):
    model_a, model_b = (
        fit_languages(training.repartition(n), 20, steps=3) for n in (1, 5)
    )
    assert all(map(np.array_equal, model_a.network, model_b.network))


@pytest.mark.side_by_side
def test_predicts_undetermined_without_labelled_text(spark):
    documents = make_documents(spark, [(1, "abc"), (1, "abc"), (None, None)])
    predictions = identify_languages(documents, fit_languages(documents))
    assert (
        collect_sorted_tuples(predictions, "lang_pred", "score") == [("und", 0.0)] * 3
    )


@pytest.mark.side_by_side
def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    predictions = predictions.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        np.mean(
            [
                pred == label
                for pred, label in collect_sorted_tuples(
                    predictions, "lang_pred", "lang"
                )
            ]
        )
        >= 0.97
    )
