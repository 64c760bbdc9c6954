"""Jobs that apply the corpus operators to a directory of tables. Each takes (spark, data_dir).

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    jaccard_join,
    language_id,
    neighbours,
    packing,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from tickloom.llm.tokenizer import Tokenizer
from tickloom.llm.url_filter import ALLOW, BLOCK, Rule
from tickloom.sources.inputs import table_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate adult content, gambling, drug spam or advertising.
UNWANTED_HOST_WORDS = tuple(
    "ads adult bet bets casino pills poker porn spam tracker viagra xxx".split()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Flag rows whose ``doc_id`` is in the 20% holdout set excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )


def length_bucket_batches(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Assign each document's sequences a batch and slot, using buckets that minimize padding."""
    return packing.plan_batches(
        read_table(spark, data_dir, "documents"), Tokenizer(ranks_path)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark passage, with the matched item and its position."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(*tables)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to trees trained on weak labels."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.fit_url_filter(
        url_filter.label_by_host_words(pages, UNWANTED_HOST_WORDS)
    )
    return url_filter.classify_urls(pages, model, URL_RULES)


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of their 3-word shingle sets, at threshold 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard_join.similarity_classes(documents, shingle_words=3, threshold=0.9)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word spans; return removed word counts and hashes of the remaining text."""
    documents = read_table(spark, data_dir, "documents")
    deduped = substring_dedup.remove_repeats_with_stats(
        documents, min_words=13, single_spaced=True
    )
    return deduped.withColumn(
        "kept_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    ).drop("text")


def metadata_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of similar byte size, split by language, source and length."""
    documents = read_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(
        documents, ["lang", "source", F.log1p("n_chars")], shards
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, labels)
    )
    return scored.select("doc_id", held_out(), "score", "predicted")


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.length_histogram(documents, Tokenizer(ranks_path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = language_id.fit_languages(documents.filter(~held_out()))
    predictions = language_id.identify_languages(documents, model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate top-20 inner product neighbours for vectors with ids divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, F.col("vec_id") % 20 == 0, count=20
    )
