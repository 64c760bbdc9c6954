"""Tests that token counts are exact and that packing preserves all tokens with minimal padding."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    BLANK_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import records, collect_sorted_tuples
from tickloom.llm import packing, token_counts
from tickloom.llm.tokenizer import SPLIT_PATTERN, Tokenizer


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    random_texts = [
        " ".join(random_words(rng, int(rng.expovariate(1 / 15)))) for _ in range(300)
    ]
    return [*random_texts, *BLANK_TEXTS, "<|endoftext|>", "日本語 🙂", "ab " * 9000]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("  \n\t\u00a0\u2003ast'1.é日🙂\0", max_size=90), min_size=1))
def test_per_word_token_counts_match_full_text_encoding(tokenizer, samples):
    encoded_texts = [text.encode() for text in samples]
    assert tokenizer.lengths(encoded_texts).tolist() == [
        len(tokenizer.encode(text)) for text in encoded_texts
    ]


def test_long_whitespace_runs_match_reference_split_pattern(tokenizer):
    samples = [
        b"a" + b"\n" * size + suffix
        for size in range(250, 520)
        for suffix in (b"", b"b", b" b")
    ]
    with mock.patch("tickloom.llm.tokenizer._STRIDING_PATTERN", SPLIT_PATTERN):
        expected = list(map(Tokenizer().encode, samples))
    assert list(map(tokenizer.encode, samples)) == expected
    assert tokenizer.lengths([b"\n" * 2_000_000, b"a" * 400_000]).tolist() == [
        10**6,
        10**5,
    ]


@pytest.mark.side_by_side
def test_length_histogram_gives_exact_totals_quantiles_and_truncation_stats(
    spark, tokenizer, texts
):
    rows = [*enumerate(texts), (0, texts[0]), (None, "word " * 150_000)]
    lengths = sorted(len(tokenizer.encode((text or "").encode())) for _, text in rows)
    histogram_df = token_counts.length_histogram(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer
    )
    assert collect_sorted_tuples(histogram_df) == [
        (
            limit,
            count,
            sum(length >= limit for length in lengths),
            sum(length for length in lengths if length >= limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit, count in Counter(lengths).items()
    ]
    limits = [0, 7, 1000, 10**12]
    assert collect_sorted_tuples(
        token_counts.truncation_report(histogram_df, limits)
    ) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
            sum(max(length - limit, 0) for length in lengths),
        )
        for limit in limits
    ]
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert dict(
        collect_sorted_tuples(token_counts.length_quantiles(histogram_df, quantiles))
    ) == {
        quantile: lengths[max(math.ceil(quantile * len(lengths)) - 1, 0)]
        for quantile in quantiles
    }


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=9),
    st.data(),
)
def test_optimal_bucket_lengths_minimize_padding(histogram, data):
    num_buckets = data.draw(st.integers(1, 5))
    lengths = sorted(histogram)

    def total_padded_size(bucket_lengths) -> int:
        return sum(
            min(bound for bound in bucket_lengths if bound >= size) * histogram[size]
            for size in lengths
        )

    counts = np.array([histogram[length] for length in lengths])
    optimal = packing.optimal_bucket_lengths(np.array(lengths), counts, num_buckets)
    candidates = combinations(lengths[:-1], min(num_buckets, len(lengths)) - 1)
    assert len(optimal) <= num_buckets
    assert total_padded_size(optimal) == min(
        total_padded_size([*bounds, lengths[-1]]) for bounds in candidates
    )


@pytest.mark.side_by_side
def test_batches_respect_token_budget_and_preserve_all_tokens(spark, tokenizer, texts):
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    documents_df = with_conflicting_columns(make_documents(spark, rows))
    plan_df = packing.plan_batches(
        documents_df, tokenizer, max_length=64, buckets=4, batch_tokens=200
    )
    batches = records(
        packing.fill_batches(documents_df, plan_df, tokenizer, pad_id=-1), "batch_id"
    )
    assert [batch["batch_id"] for batch in batches] == list(range(len(batches)))

    partial_batches_by_length = Counter()
    for batch in batches:
        batch_size, seq_length = np.array(batch["input_ids"]).shape
        assert batch_size * seq_length <= 200
        partial_batches_by_length[seq_length] += (batch_size + 1) * seq_length <= 200
    assert (
        len(partial_batches_by_length) == 4
        and max(partial_batches_by_length.values()) <= 1
    )

    tokens_by_doc = defaultdict(list)
    for chunk in records(plan_df, "doc_id", "piece"):
        assert chunk["bucket_length"] == min(
            length
            for length in partial_batches_by_length
            if length >= chunk["n_tokens"]
        )
        input_ids = batches[chunk["batch_id"]]["input_ids"][chunk["slot"]]
        assert input_ids.count(-1) == chunk["padding"]
        tokens_by_doc[chunk["doc_id"]] += input_ids[: chunk["n_tokens"]]
    assert tokens_by_doc == {
        doc_id: tokenizer.encode(text.encode())
        for doc_id, text in enumerate(texts)
        if text
    }


@pytest.mark.side_by_side
def test_plan_batches_rejects_max_length_above_batch_tokens(spark, tokenizer):
    with pytest.raises(ValueError, match="batch_tokens"):
        packing.plan_batches(
            make_documents(spark, []), tokenizer, max_length=9, batch_tokens=8
        )
