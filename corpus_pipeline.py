"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
but the last preserve the input columns, regardless of their names. Every stage processes texts of
any length without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import (
    decontamination,
    jaccard_join,
    packing,
    substring_dedup,
    toxicity,
)
from tickloom.llm.queries import read_table
from tickloom.llm.tokenizer import Tokenizer
from tickloom.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row, including duplicates, is classified on its text alone. Null and empty texts are kept.
    """
    training_dfs = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicate documents.

    Documents are linked if their 5-word shingles have a Jaccard similarity of at least 0.8. Rows
    with no words or a null id are kept. For duplicate ids, the maximum text value is used.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id.

    Documents emptied by the removal are dropped. Input rows with no words or a null id are kept.
    For duplicate ids, the maximum text value is used.
    """
    return substring_dedup.remove_repeats(docs, min_words=50)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a benchmark passage from ``sf_dir``.

    Each row, including duplicates, is checked on its text alone. Null and empty texts are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches and return one row per sequence.

    Rows with no text or a null id produce no output. For duplicate ids, the maximum text value
    is used.
    """
    return packing.plan_batches(docs, Tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, writing each result to the shared work directory."""
    work_dir = new_work_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{work_dir}/{name}")
    return docs
