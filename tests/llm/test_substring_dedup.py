"""Tests that seed-and-extend deduplication matches a brute-force sliding-window reference."""

import random
from itertools import groupby

import pytest

from tests.llm.support import (
    BLANK_TEXTS,
    assert_matches_duckdb,
    by_id,
    make_documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples
from tickloom.llm import queries, queries_sql
from tickloom.llm.substring_dedup import (
    remove_repeats,
    find_repeats,
    remove_repeats_with_stats,
)


def _brute_force_repeats(texts: dict, width: int) -> list[tuple]:
    """Return the maximal repeated spans by checking against every window of all earlier documents."""
    seen, repeats = set(), []
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        starts = [i for i, window in enumerate(windows) if window in seen]
        covered = sorted(
            {start + offset for start in starts for offset in range(width)}
        )
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0]):
            positions = [position for _, position in run]
            repeats.append((doc_id, positions[0], positions[-1] + 1))
        seen.update(windows)
    return repeats


def _generate_overlapping_texts(width: int) -> dict[int, str | None]:
    """Generate texts that share spans ranging from just under the window width to twice that width."""
    rng = random.Random(width)
    word_lists = [
        random_words(rng, 3 * width + 20, vocab_size)
        for vocab_size in (1, 2, 2, 3, 500, 500)
    ]
    for _ in range(150):
        words = []
        for source in rng.choices(word_lists, k=rng.randrange(1, 5)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(width - 1, 2 * width + 1)]
            words += random_words(rng, rng.randrange(3), 500)
        word_lists.append(words)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + BLANK_TEXTS
    return dict(zip(rng.sample(range(-200, 200), len(texts)), texts))


@pytest.mark.side_by_side
@pytest.mark.parametrize("width", [2, 5, 13, 50])
def test_find_repeats_matches_brute_force(spark, width):
    texts = _generate_overlapping_texts(width)
    repeats_df = find_repeats(make_documents(spark, texts.items()), width)
    assert collect_sorted_tuples(repeats_df) == _brute_force_repeats(texts, width)


@pytest.mark.side_by_side
def test_removes_repeats_of_earlier_documents_and_preserves_other_text(spark):
    long_text = " ".join(f"w{i}" for i in range(120_000))
    texts = {
        1: "a b c x a b c",
        2: " p\n\nq a\tb c  r ",
        3: "A b c",
        4: f"{long_text}\na b c\n",
    }
    rows_by_id = by_id(
        remove_repeats_with_stats(
            make_documents(spark, [*texts.items(), (5, None), (6, "a b c")]), 3
        )
    )
    actual = {
        doc_id: (row["n_words"], row["n_removed"], row["text"])
        for doc_id, row in rows_by_id.items()
    }
    assert actual == {
        1: (7, 0, texts[1]),
        2: (6, 3, " p\n\nq r "),
        3: (3, 0, "A b c"),
        4: (120_003, 3, long_text),
        5: (0, 0, None),
        6: (3, 3, ""),
    }


@pytest.mark.side_by_side
def test_remove_repeats_preserves_schema_and_drops_only_fully_duplicated_documents(
    spark,
):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "a b c é"),
        (3, "a b c"),
        (None, "a b c"),
        (4, None),
    ]
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = remove_repeats(documents_df, min_words=3)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "n_chars", "spans"
    ) == [
        (None, "a b c", 5, "extra"),
        (1, "a b c", 5, "extra"),
        (2, "é", 1, "extra"),
        (4, None, None, "extra"),
    ]


@pytest.mark.side_by_side
def test_repeat_removal_matches_duckdb_on_sample_data(spark, sample_dir):
    result_df = queries.repeat_removal(spark, sample_dir)
    assert_matches_duckdb(result_df, sample_dir, queries_sql.REPEAT_REMOVAL)
