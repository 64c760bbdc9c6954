"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    assert_matches_duckdb,
    make_documents,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples
from tickloom.llm import jaccard_join, queries, queries_sql
from tickloom.llm.jaccard_join import (
    drop_near_duplicates,
    shingle_sets,
    similarity_classes,
)
from tickloom.llm.set_packs import Pack


def _shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def _brute_force_components(texts: dict, width: int, threshold: float) -> list[tuple]:
    shingles = {doc_id: _shingles(text, width) for doc_id, text in texts.items()}
    degrees, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        union_size = len(shingles[left_id]) + len(shingles[right_id]) - overlap
        if overlap and Fraction(overlap, union_size) >= Fraction(str(threshold)):
            degrees[left_id] += 1
            degrees[right_id] += 1
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (i, len(shingles[i]), min(components[i]), degrees[i]) for i in shingles
    )


def _generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate texts by lightly editing earlier ones so similarities cluster near the threshold."""
    rng = random.Random(seed)
    base_texts = [
        random_words(rng, length) for length in (1, 2, 4, 12, 30, 60, 120, 400)
    ]
    texts = base_texts + [random_words(rng, 25, vocabulary=2) for _ in range(25)]
    for _ in range(260):
        words = list(rng.choice(rng.choice([texts, base_texts])))
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(3)] = random_words(rng, rng.randrange(4))
        texts.append(words)
    formatted = [
        rng.choice([str, str.upper])(rng.choice(" \n").join(tokens)) for tokens in texts
    ]
    formatted += [*BLANK_TEXTS, *BLANK_TEXTS, "É a b", "é a b", "a\u00a0b", "a b"]
    return dict(zip(rng.sample(range(-500, 500), len(formatted)), formatted))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("width", "threshold", "pack_sets"),
    [(3, 0.9, 512), (5, 0.8, 3), (1, 0.5, 1), (2, 1.0, 8)],
)
def test_components_and_link_counts_match_brute_force(
    spark, width, threshold, pack_sets
):
    texts = _generate_near_duplicates(seed=width)
    result = similarity_classes(
        make_documents(spark, texts.items()), width, threshold, pack_sets
    )
    assert collect_sorted_tuples(result) == _brute_force_components(
        texts, width, threshold
    )


@pytest.mark.side_by_side
def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    base = [f"w{i}" for i in range(150_000)]
    texts = {
        1: base,
        2: base[:135_000],
        3: [*base[:120_000], *(f"x{w}" for w in base[:30_000])],
    }
    texts |= {4: "abcdefghij", 5: "abcdefghi", 6: "klmnopqrs", 7: "klmnopqr"}
    documents = make_documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    result = similarity_classes(documents, shingle_words=1, threshold=0.9)
    assert [
        row[1] for row in collect_sorted_tuples(result, "doc_id", "component_id")
    ] == [1, 1, 3, 4, 4, 6, 7]


def test_skips_comparisons_within_dense_near_duplicate_cluster(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {
        i: " ".join([*words[: i % 400], f"x{i}", *words[i % 400 :]])
        for i in range(3000)
    }
    texts[-1] = " ".join(words[:345])
    with mock.patch.object(
        jaccard_join, "map_batches", wraps=jaccard_join.map_batches
    ) as spy:
        result = similarity_classes(make_documents(spark, texts.items()), pack_sets=100)
    assert set(collect_sorted_tuples(result, "component_id", "n_links")) == {(-1, 3000)}
    tiles = spy.call_args.args[0]
    assert tiles.count() <= 32


@pytest.mark.side_by_side
def test_keeps_one_document_per_component_and_preserves_schema(spark):
    text = " ".join(random_words(random.Random(0), 80))
    rows = [
        (5, text),
        (5, text),
        (5, "a"),
        (7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    documents = with_conflicting_columns(make_documents(spark, rows))
    deduped = drop_near_duplicates(documents)
    assert deduped.dtypes == documents.dtypes
    assert collect_sorted_tuples(deduped, "doc_id", "text") == [
        (None, text),
        (5, text),
        (8, None),
        (9, None),
    ]


@pytest.mark.side_by_side
def test_sample_matches_reference_sql(spark, sample_dir):
    result = queries.shingle_classes(spark, sample_dir)
    assert_matches_duckdb(result, sample_dir, queries_sql.SHINGLE_CLASSES)


@given(st.lists(st.text("aAbé\0 \n\x1c", max_size=40), min_size=1), st.integers(1, 5))
def test_shingles_map_one_to_one_to_hashes(texts, width):
    hashes, sizes = shingle_sets([text.encode() for text in texts], width)
    expected = [_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


@given(*[st.lists(st.sets(st.integers(-6, 6)), min_size=1, max_size=6)] * 2)
def test_pack_overlaps_match_set_intersection_sizes(left, right):
    def make_pack(sets: list[set]) -> Pack:
        columns = [[1] * len(sets)] * 3 + [[[99, *shingles] for shingles in sets]]
        members = pa.StructArray.from_arrays(
            columns, ["id", "size", "copies", "shared"]
        )
        return Pack.from_bytes(Pack.of(members).to_bytes())

    expected = [
        [len(left_set & right_set) + 1 for right_set in right] for left_set in left
    ]
    assert make_pack(left).overlaps(make_pack(right)).tolist() == expected
