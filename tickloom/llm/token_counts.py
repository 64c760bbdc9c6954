"""An exact histogram of document token counts, and statistics derived from its suffix sums.

The corpus is tokenized once. Totals, quantiles and the effect of any context limit are then
computed from the histogram, which has fewer than ``sqrt(2 * tokens) + 1`` rows.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.execution import store
from tickloom.llm.ordering import with_exclusive_prefix_sums
from tickloom.llm.tokenizer import Tokenizer, token_count


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with its count of ``documents``.

    ``documents_at_least`` and ``tokens_at_least`` sum over this length and all greater ones.
    ``truncated_tokens`` is the corpus token count after truncating to this length, and
    ``quantile`` is the fraction of documents that fit without truncation. ``total_documents`` and
    ``total_tokens`` are the same in every row.

    All rows are counted, including duplicates, regardless of their other columns. Null and empty
    texts have length 0, and long texts are encoded in full. Empty input returns no rows.
    """
    length = F.col("n_tokens")
    doc_count = F.col("documents")
    lengths = documents.select(
        token_count(documents.sparkSession, tokenizer).alias("n_tokens")
    )
    histogram = store(lengths.groupBy(length).agg(F.count("*").alias("documents")))
    total_documents, total_tokens = (
        F.lit(total).cast("bigint")
        for total in histogram.agg(F.sum(doc_count), F.sum(doc_count * length)).first()
    )
    longer_docs = F.col("longer")
    longer_tokens = F.col("longer_tokens")
    cumulative = with_exclusive_prefix_sums(
        histogram,
        [],
        [length.desc()],
        longer=doc_count,
        longer_tokens=doc_count * length,
    )
    return cumulative.select(
        length,
        doc_count,
        (longer_docs + doc_count).alias("documents_at_least"),
        (longer_tokens + doc_count * length).alias("tokens_at_least"),
        (total_tokens - longer_tokens + longer_docs * length).alias("truncated_tokens"),
        ((total_documents - longer_docs) / total_documents).alias("quantile"),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    An empty histogram returns no rows.
    """
    limit = F.col("context_limit")
    longer_docs, longer_tokens = (
        F.zeroifnull(F.max(F.when(F.col("n_tokens") > limit, F.col(suffix_sum))))
        for suffix_sum in ("documents_at_least", "tokens_at_least")
    )
    tokens_lost = longer_tokens - longer_docs * limit
    requested_limits = F.explode(F.lit(list(limits)).cast("array<bigint>"))
    return (
        histogram.withColumn("context_limit", requested_limits)
        .groupBy(limit)
        .agg(
            longer_docs.alias("documents_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents.

    An empty histogram returns no rows.
    """
    total_documents = F.col("total_documents")
    cumulative_count = (
        total_documents - F.col("documents_at_least") + F.col("documents")
    )
    probability_array = F.lit([Decimal(str(p)) for p in probabilities]).cast(
        "array<decimal(13,12)>"
    )
    return (
        histogram.withColumn("share", F.explode(probability_array))
        .filter(cumulative_count >= F.col("share") * total_documents)
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
