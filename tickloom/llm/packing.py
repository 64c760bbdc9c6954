"""Build training batches from optimal length buckets.

Sequences are padded to the length of their bucket. Dynamic programming over the corpus-wide
length histogram finds the bucket lengths that minimize padding, and each bucket is then split
into batches that stay within a token budget.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.execution import deduplicate_by_id, store
from tickloom.llm.ordering import with_exclusive_prefix_sums
from tickloom.llm.tokenizer import Tokenizer, token_count, token_ids


def optimal_bucket_lengths(
    lengths: np.ndarray, counts: np.ndarray, buckets: int
) -> list[int]:
    """Choose at most ``buckets`` of the ascending ``lengths`` to minimize total padding.

    ``counts`` is the number of sequences of each length. Ties go to shorter buckets.
    """
    size = len(lengths)
    buckets = min(buckets, size)
    cum_counts = np.concatenate([[0.0], np.cumsum(counts)])
    # cost[b, n]: minimum tokens, including padding, to fit the n shortest lengths in b buckets.
    cost = np.full((buckets + 1, size + 1), np.inf)
    cost[0, 0] = 0
    backpointers = np.zeros(cost.shape, np.int64)
    for end in range(1, size + 1):
        split_costs = cost[:-1, :end] + lengths[end - 1] * (
            cum_counts[end] - cum_counts[:end]
        )
        backpointers[1:, end], cost[1:, end] = split_costs.argmin(
            axis=1
        ), split_costs.min(axis=1)
    bucket_lengths, end = [], size
    for bucket in range(buckets, 0, -1):
        bucket_lengths.append(int(lengths[end - 1]))
        end = backpointers[bucket, end]
    return bucket_lengths[::-1]


def plan_batches(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign all document tokens to batches, returning one row per sequence.

    Each document is split into sequences (``piece`` 0, 1, ...) of at most ``max_length`` tokens,
    covering ``n_tokens`` from ``token_start``. A sequence goes to the shortest ``bucket`` it fits,
    gets ``padding`` up to ``bucket_length`` and is assigned a ``batch_id`` and ``slot``, both
    contiguous from 0. A batch contains sequences from one bucket and at most ``batch_tokens``
    tokens, including padding; only a bucket's last batch can be partial. Sequences are ordered by
    a hash of their id, which gives a deterministic shuffle.

    Null or empty texts have no tokens and produce no rows; empty input returns no rows. Rows with
    a null id are dropped, and the rest are deduplicated by id, keeping the maximum text. No other
    column is read.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError("need 0 < max_length <= batch_tokens and at least one bucket")
    sequences = _split_into_sequences(documents, tokenizer, max_length)
    histogram = np.array(
        sorted(sequences.groupBy("n_tokens").count().collect()), np.int64
    )
    lengths, counts = histogram.reshape(-1, 2).T
    bucket_lengths = np.array(
        optimal_bucket_lengths(lengths, counts, buckets), np.int64
    )
    batch_sizes = batch_tokens // bucket_lengths
    bucket_counts = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, bucket_lengths)], prepend=0
    )
    num_batches = -(-bucket_counts // batch_sizes)

    def lookup_by_bucket(values: np.ndarray):
        return F.get(F.lit(values.tolist()).cast("array<bigint>"), "bucket")

    exceeds_bucket = [
        (F.col("n_tokens") > int(length)).cast("int") for length in bucket_lengths
    ]
    ranked = with_exclusive_prefix_sums(
        sequences.withColumn("bucket", sum(exceeds_bucket, F.lit(0))),
        ["bucket"],
        [F.xxhash64("doc_id", "piece"), "doc_id", "piece"],
        place=F.lit(1),
    )
    batch_in_bucket = F.call_function(
        "div", F.col("place"), lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(bucket_lengths).cast("int").alias("bucket_length"),
        (lookup_by_bucket(bucket_lengths) - F.col("n_tokens"))
        .cast("int")
        .alias("padding"),
        (
            lookup_by_bucket(np.cumsum(num_batches) - num_batches) + batch_in_bucket
        ).alias("batch_id"),
        (F.col("place") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
    )


def fill_batches(
    documents: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Build planned batches: ``batch_id``, with ``lengths`` and padded ``input_ids`` by slot."""
    plan_by_doc = plan.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    encoded = _deduplicate_texts(documents).join(plan_by_doc, "doc_id")
    encoded = encoded.select(
        "pieces", token_ids(documents.sparkSession, tokenizer).alias("ids")
    )
    padded = F.concat(
        F.slice("ids", F.col("token_start").cast("int") + 1, F.col("n_tokens")),
        F.array_repeat(F.lit(pad_id), F.col("padding")),
    )
    sequence = F.struct("slot", "n_tokens", padded.alias("ids"))
    return (
        encoded.select("ids", F.inline("pieces"))
        .select("batch_id", sequence.alias("sequence"))
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list("sequence")).alias("rows"))
        .select("batch_id", "rows.n_tokens", "rows.ids")
        .toDF("batch_id", "lengths", "input_ids")
    )


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    return deduplicate_by_id(documents.select("doc_id", "text").dropna(subset="doc_id"))


def _split_into_sequences(
    documents: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    total = F.col("total")
    start = F.col("token_start")
    num_tokens = token_count(documents.sparkSession, tokenizer).alias("total")
    starts = F.posexplode(F.sequence(F.lit(0), total - 1, F.lit(max_length)))
    return (
        store(_deduplicate_texts(documents).select("doc_id", num_tokens))
        .filter(total > 0)
        .select("doc_id", total, starts.alias("piece", "token_start"))
        .withColumn("n_tokens", F.least(total - start, F.lit(max_length)).cast("int"))
        .drop("total")
    )
