"""Check that the q-gram filter misses no brute-force match. All benchmark items are synthetic."""

import random
import re
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    BLANK_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import physical_plan, table, collect_sorted_tuples
from tickloom.llm import qgram_filter, queries
from tickloom.llm.decontamination import drop_contaminated, find_leaks
from tickloom.llm.qgram_filter import EditBudget, PassageIndex

QUESTION = "Which river flows through the capital of Zembla, and in which century was it bridged?"
ESSAY = " ".join(random_words(random.Random(1), 120))


def _items(spark, rows):
    return table(
        spark, "item_id bigint, text string", [dict(item_id=i, text=t) for i, t in rows]
    )


def _min_edit_distance(passages: set[str], text: str) -> int:
    """Return the minimum edit distance from any passage to any substring, using full alignment."""
    text_chars = np.array(list(text), "U1")[:, None]
    offsets = np.arange(len(text) + 1)[:, None]
    row = np.zeros((len(text) + 1, len(passages)), int)
    for passage_chars in map(np.array, zip(*passages)):
        row = np.r_[
            row[:1] + 1,
            np.minimum(row[:-1] + (text_chars != passage_chars), row[1:] + 1),
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def _brute_force_matches(
    texts: list[str], items: list[str], budget: EditBudget
) -> dict:
    matches, length = {}, budget.passage_length
    for item_idx, item in enumerate(re.sub(" +", " ", raw).strip() for raw in items):
        last_start = max(len(item) - length, 0)
        passages = {item[start : start + length] for start in range(last_start + 1)}
        for text_idx, text in enumerate(
            re.sub(" +", " ", raw).lstrip() for raw in texts
        ):
            edits = _min_edit_distance(passages, text)
            if len(item) >= budget.min_length and edits <= budget.edits(
                min(len(item), length)
            ):
                matches[text_idx, item_idx] = edits
    return matches


@pytest.mark.parametrize("hits_at_once", [40, 1 << 20])
@pytest.mark.parametrize(
    "budget",
    [EditBudget(), EditBudget(30, 8, 0.2, 3), EditBudget(40, 12, 0.0, 12)],
    ids=str,
)
def test_qgram_filter_with_banded_alignment_matches_brute_force(budget, hits_at_once):
    rng = random.Random(hits_at_once)

    def random_text(count: int) -> str:
        return "".join(rng.choices("abcé ", k=count))

    items = [random_text(length) for length in (0, 9, 35, 60, 104, 180)] + ["ab" * 30]
    texts = ["", "ab" * 100]
    for item in items * 10:
        for _ in range(rng.randrange(14)):
            pos = rng.randrange(len(item) + 1)
            item = (
                item[:pos]
                + random_text(rng.randrange(2))
                + item[pos + rng.randrange(2) :]
            )
        texts.append(
            random_text(rng.choice([0, 30])) + item + random_text(rng.choice([0, 30]))
        )
    with mock.patch.object(qgram_filter, "_HITS_AT_ONCE", hits_at_once):
        index = PassageIndex([item.encode() for item in items], budget)
        matches = index.search([text.encode() for text in texts])
    min_edits = {
        (text, item): edits
        for text, item, edits in sorted(matches[:3].T.tolist())[::-1]
    }
    assert min_edits == _brute_force_matches(texts, items, budget)
    assert min_edits


@pytest.mark.parametrize("length", [100, 115, 130])
def test_finds_verbatim_excerpt_at_any_offset(length):
    texts = [
        f"x{ESSAY[pos : pos + length]}x".encode()
        for pos in range(len(ESSAY) - length + 1)
    ]
    text_indices, _, edits, _, _ = PassageIndex([ESSAY.encode()], EditBudget()).search(
        texts
    )
    assert set(text_indices[edits == 0]) == set(range(len(texts)))


def test_edited_excerpt_search_matches_brute_force():
    rng = random.Random(2)
    items = [ESSAY[:190], ESSAY[300:470]]
    texts = []
    for item in items * 25:
        start = rng.randrange(len(item) - 100)
        text = item[start : start + rng.randrange(88, 125)]
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(text))
            text = text[:pos] + "z" * rng.randrange(2) + text[pos + rng.randrange(2) :]
        texts.append(text)
    index = PassageIndex([item.encode() for item in items], EditBudget())
    matches = index.search([text.encode() for text in texts])
    min_edits = {(text, item): edits for text, item, edits in matches[:3].T.tolist()}
    assert min_edits == _brute_force_matches(texts, items, EditBudget())
    assert 0 < len(min_edits) < len(texts)


@pytest.mark.side_by_side
def test_find_leaks_handles_case_punctuation_edits_and_excerpts(spark):
    padding = "ünrelated words " * 50_000
    rows = [
        (1, f"Intro: {QUESTION} Outro"),
        (2, QUESTION.upper().replace(" ", "!!\n")),
        (3, QUESTION.replace("Zembla", "Zenda")),
        (4, padding + ESSAY[200:360]),
        (5, QUESTION[:50]),
        (6, "yes"),
        *enumerate(BLANK_TEXTS, 7),
        *[(None, QUESTION)] * 2,
    ]
    items = [(1, QUESTION), (1, QUESTION), (None, ESSAY), (3, "yes"), (4, None)]
    leaks = find_leaks(make_documents(spark, rows), _items(spark, items))
    assert physical_plan(leaks).count(") ArrowEvalPython") == 1
    actual = collect_sorted_tuples(leaks)
    assert [row[:3] for row in actual] == [
        *[(None, 1, 0)] * 2,
        (1, 1, 0),
        (2, 1, 0),
        (3, 1, 3),
        (4, None, 0),
    ]
    assert rows[0][1][slice(*actual[2][3:])] == QUESTION.rstrip("?")
    assert actual[-1][3] >= len(padding) - 8


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [10, 1 << 20])
def test_preserves_clean_rows_for_any_benchmark_block_size(spark, block_bytes):
    rows = [(1, QUESTION), (None, ESSAY), (2, "clean"), (2, "clean"), (None, None)]
    documents = with_conflicting_columns(make_documents(spark, rows))
    items = _items(spark, [(1, QUESTION), (2, ESSAY)])
    clean_docs = drop_contaminated(documents, items, block_bytes=block_bytes)
    assert clean_docs.dtypes == documents.dtypes
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == [
        (None, None),
        (2, "clean"),
        (2, "clean"),
    ]
    leaks = find_leaks(documents, items, block_bytes=block_bytes)
    assert collect_sorted_tuples(leaks, "doc_id", "item_id") == [(None, 2), (1, 1)]


@pytest.mark.side_by_side
def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, QUESTION)]), _items(spark, [])
        ).count()
        == 1
    )


@pytest.mark.side_by_side
def test_finds_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, sample_dir):
    texts = collect_sorted_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_tuples(queries.read_table(spark, sample_dir, "benchmark"))
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    }
    actual = set(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        )
    )
    assert verbatim and verbatim <= actual
    assert len(actual) <= 1.1 * len(verbatim)
