"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

A text is scored by the difference between its per-word log-likelihoods. The vocabulary is limited
to words and stems that are far more frequent in toxic documents than in non-toxic ones. All other
words map to a single out-of-vocabulary token, so that incidental differences in language and topic
among the labelled documents do not outweigh the few informative words.

Spark computes counts over all labelled documents, without pruning terms or n-grams. Small models
are broadcast. Larger ones remain DataFrames and are joined to the words, giving the same scores.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    run_offsets,
    find_sorted_indices,
    run_ids,
    concat_ranges,
    run_starts,
)
from tickloom.llm.execution import (
    Columns,
    join_on_id,
    map_texts,
    store,
    apply_text_udf,
    unique_column_name,
)
from tickloom.llm.kneser_ney import KneserNey, DistributedKneserNey
from tickloom.llm.words import SPACE, NormalizedTexts, span_hashes

LONG_STEM, SHORT_STEM = 6, 4

# A vocabulary term must be at least this many times as frequent in toxic documents, and
# significant under a G-test at a p-value of about 0.0001.
MIN_RATE_RATIO = 10
SIGNIFICANCE = 15.0

BROADCAST_ROWS = 500_000

_TERM_FORMS = ("long_stem", "word", "short_stem")
_START, _OTHER, _FIRST_TERM = 0, 1, 2
_NON_TOXIC_LOG_ODDS = -4.0


@dataclass(frozen=True)
class ToxicityModel:
    """In-memory toxic and non-toxic language models, with a decision threshold on the margin."""

    terms: np.ndarray
    order: int
    models: KneserNey
    threshold: float = 0.0
    slope: float = 1.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood per word, or NaN if no words."""
        ngrams, word_counts = _extract_ngrams(texts, self.terms, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        non_toxic, toxic = np.log(
            self.models.probabilities(encoded.dictionary.to_numpy())
        ).T
        log_ratios = np.bincount(
            run_ids(word_counts), (toxic - non_toxic)[encoded.indices], len(texts)
        )
        return log_ratios / np.where(word_counts > 0, word_counts, np.nan)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Map margins to scores from 0 to 1 with a sigmoid that equals 0.5 at the threshold."""
        log_odds = self.slope * (self.margins(texts) - self.threshold)
        return 0.5 + 0.5 * np.tanh(np.nan_to_num(log_odds, nan=_NON_TOXIC_LOG_ODDS) / 2)


@dataclass(frozen=True)
class DistributedToxicityModel:
    """A ``ToxicityModel`` too large to broadcast. Each term's hash, ``key``, is its token id."""

    terms: DataFrame
    order: int
    models: DistributedKneserNey
    threshold: float = 0.0
    slope: float = 1.0

    def with_margins(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add a margin column, which is null for texts with no words."""
        row_id_col = unique_column_name(documents, "row")
        # Document ids may be null or duplicated, so add row ids and materialize to keep them stable.
        indexed = store(
            documents.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        texts = indexed.select(F.col(row_id_col).alias("row"), "text")
        ngram_counts = store(_count_ngrams_with_joins(texts, self.terms, self.order))
        log_ratios = self.models.probabilities(ngram_counts.select("gram").distinct())
        log_ratios = log_ratios.select(
            "gram", (F.log("toxic") - F.log("ordinary")).alias("gain")
        )
        margin = F.sum(F.col("count") * F.col("gain")) / F.sum("count")
        margins = (
            ngram_counts.join(log_ratios, "gram")
            .groupBy(F.col("row").alias(row_id_col))
            .agg(margin.alias(output_col))
        )
        return indexed.join(margins, row_id_col, "left").drop(row_id_col)

    def with_scores(self, documents: DataFrame, output_col: str) -> DataFrame:
        """Add a score column by applying the calibrated sigmoid to each row's margin."""
        log_odds = F.nvl(
            self.slope * (F.col(output_col) - self.threshold),
            F.lit(_NON_TOXIC_LOG_ODDS),
        )
        return self.with_margins(documents, output_col).withColumn(
            output_col, 0.5 + 0.5 * F.tanh(log_odds / 2)
        )


Model = ToxicityModel | DistributedToxicityModel


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    order: int = 3,
    broadcast_rows: int = BROADCAST_ROWS,
) -> Model:
    """Fit a model on the full text of every document with a ``toxic`` value in ``labels``.

    Models with more than ``broadcast_rows`` terms or n-grams stay distributed, which adds shuffles
    but does not affect scores. The threshold is a third of the way from the median non-toxic margin
    to the median toxic margin, because toxic margins have higher variance.

    Null labels and null ids are ignored, and a document with multiple labels is toxic if any label
    is toxic. Documents are not deduplicated. If no term distinguishes the toxic documents, the
    model classifies everything as non-toxic.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    doc_labels = store(doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    examples = join_on_id(documents.select("doc_id", "text"), doc_labels, "inner")
    terms = _build_vocabulary(examples)
    model = _fit_in_memory_model(examples, terms, order, broadcast_rows)
    model = model or _fit_distributed_model(examples, terms, order)
    return (
        replace(model, threshold=np.inf)
        if terms.isEmpty()
        else _calibrate(model, examples)
    )


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5).

    Scores depend only on the full text, ignoring case and punctuation, so identical texts get the
    same score and null or duplicate ids are safe. A text that is null or has no words gets a
    typical non-toxic score, about 0.02. Empty input returns an empty DataFrame.
    """
    if isinstance(model, DistributedToxicityModel):
        scored = model.with_scores(documents.select("doc_id", "text"), "score").drop(
            "text"
        )
    else:
        scored = documents.select(
            "doc_id", _score(documents.sparkSession, model).alias("score")
        )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """Filter out rows that ``score_toxicity`` classifies as toxic, leaving all columns unchanged."""
    if isinstance(model, DistributedToxicityModel):
        score_col = unique_column_name(documents, "score")
        return (
            model.with_scores(documents, score_col)
            .filter(F.col(score_col) < 0.5)
            .drop(score_col)
        )
    return documents.filter(_score(documents.sparkSession, model) < 0.5)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), "double"
    )


def _extract_word_forms(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words' terms, each word's index into them, and per-text word counts.

    The terms are hashes, in three rows: long stems, whole words and short stems.
    """
    normalized = NormalizedTexts(texts, gap=2)
    in_word = normalized.codes > SPACE
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, normalized.begins))

    def hash_spans(span_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        return span_hashes(
            normalized.codes.view(np.uint8), 4 * span_starts, 4 * span_ends
        ).view(np.int64)

    encoded = pa.array(hash_spans(starts, ends)).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    occurrence_indices = np.empty(len(encoded.dictionary), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts, ends = starts[occurrence_indices], ends[occurrence_indices]
    long_stems, short_stems = (
        hash_spans(starts, np.minimum(ends, starts + size)) + size
        for size in (LONG_STEM, SHORT_STEM)
    )
    return (
        np.array([long_stems, encoded.dictionary.to_numpy(), short_stems]),
        word_ids,
        word_counts,
    )


def _extract_ngrams(
    texts: list[bytes], terms: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each word, and per-text word counts.

    Each word maps to its first form found in the vocabulary, so that inflections share counts.
    """
    forms, word_ids, word_counts = _extract_word_forms(texts)
    token_ids = np.full(forms.shape[1], _OTHER)
    for form in forms[::-1]:
        term_indices = find_sorted_indices(terms, form)
        token_ids = np.where(
            term_indices < len(terms), term_indices + _FIRST_TERM, token_ids
        )
    offsets = run_offsets(word_counts + order)
    positions = concat_ranges(offsets[:-1] + order, word_counts)
    sequence = np.full(offsets[-1], _START)
    sequence[positions] = token_ids[word_ids]
    base = len(terms) + _FIRST_TERM
    return (
        sum(sequence[positions - lag] * base**lag for lag in range(order)),
        word_counts,
    )


def _explode_words(texts: list[bytes], rows: pa.Array) -> Columns:
    """Return one record per word: its source row id, position in the text and term hashes."""
    forms, word_ids, word_counts = _extract_word_forms(texts)
    return (
        rows.take(run_ids(word_counts)),
        concat_ranges(0, word_counts),
        *(form[word_ids] for form in forms),
    )


def _count_ngrams_with_joins(
    texts: DataFrame, terms: DataFrame, order: int
) -> DataFrame:
    """Count each ``gram`` per ``row``, using joins to build the n-grams of ``_extract_ngrams``."""
    schema = ", ".join(f"{name} bigint" for name in ("row", "place", *_TERM_FORMS))
    words = map_texts(texts, _explode_words, schema, "row")
    term_lookup = words.select(*_TERM_FORMS).distinct()
    for form in _TERM_FORMS:
        term_lookup = term_lookup.join(
            terms.selectExpr(f"key AS {form}", f"key AS {form}_term"), form, "left"
        )
    term_lookup = term_lookup.select(
        "word", F.coalesce(*(f"{name}_term" for name in _TERM_FORMS)).alias("term")
    )
    token_id = F.nvl("term", F.lit(_OTHER))
    text_window = Window.partitionBy("row").orderBy("place")
    ngram = F.array(
        *(
            F.lag(token_id, lag, _START).over(text_window)
            for lag in reversed(range(order))
        )
    )
    ngrams = words.join(term_lookup.dropna(), "word", "left").select(
        "row", ngram.alias("gram")
    )
    return ngrams.groupBy("row", "gram").count()


def _count_keys_by_class(
    keys: np.ndarray, keys_per_text: np.ndarray, toxic: pa.Array
) -> Columns:
    """Return the distinct keys with their counts in non-toxic and toxic texts."""
    encoded = pa.array(keys).dictionary_encode()
    bin_indices = 2 * encoded.indices.to_numpy() + np.repeat(
        toxic.to_numpy(zero_copy_only=False), keys_per_text
    )
    non_toxic, toxic = (
        np.bincount(bin_indices, minlength=2 * len(encoded.dictionary)).reshape(-1, 2).T
    )
    return encoded.dictionary, non_toxic, toxic


def _count_terms_by_class(texts: list[bytes], toxic: pa.Array) -> Columns:
    """Return the distinct terms with their counts in non-toxic and toxic texts.

    Words are deduplicated within each text, so repetition adds no evidence. Each distinct
    inflection still counts towards its stem, so a stem can be learned from a few examples.
    """
    forms, word_ids, word_counts = _extract_word_forms(texts)
    text_word_pairs = np.sort((run_ids(word_counts) << 32) + word_ids)
    text_word_pairs = text_word_pairs[run_starts(text_word_pairs)]
    terms = forms.T[text_word_pairs & 0xFFFFFFFF].ravel()
    return _count_keys_by_class(
        terms, len(forms) * np.bincount(text_word_pairs >> 32, None, len(texts)), toxic
    )


def _aggregate_class_counts(examples: DataFrame, count_fn) -> DataFrame:
    partial_counts = map_texts(
        examples, count_fn, "key bigint, ordinary bigint, toxic bigint", "toxic"
    )
    sums = (F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    return store(partial_counts.groupBy("key").agg(*sums))


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return the hash (``key``) of each term significantly overrepresented in toxic documents."""
    non_toxic = F.col("ordinary")
    toxic = F.col("toxic")
    term_counts = _aggregate_class_counts(examples, _count_terms_by_class)
    totals = term_counts.agg(F.sum(non_toxic), F.sum(toxic)).first()
    if not all(totals):
        return term_counts.filter(F.lit(False)).select("key")
    g_statistic = 2 * sum(
        F.zeroifnull(
            observed * F.log(observed / ((non_toxic + toxic) * (total / sum(totals))))
        )
        for observed, total in zip((non_toxic, toxic), totals)
    )
    is_overrepresented = toxic / totals[1] >= MIN_RATE_RATIO * non_toxic / totals[0]
    return term_counts.filter(
        is_overrepresented & (g_statistic >= SIGNIFICANCE)
    ).select("key")


def _collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if there are more than ``max_rows``."""
    return rows.toArrow() if rows.count() <= max_rows else None


def _fit_in_memory_model(
    examples: DataFrame, vocabulary: DataFrame, order: int, max_rows: int
) -> ToxicityModel | None:
    """Fit in memory, or return None if a table exceeds ``max_rows`` or n-grams exceed 63 bits."""
    vocab_table = _collect_if_small(vocabulary, max_rows)
    if vocab_table is None or (len(vocab_table) + _FIRST_TERM) ** order >= 2**63:
        return None
    terms = np.sort(vocab_table["key"].to_numpy())

    def count_ngrams(texts: list[bytes], toxic: pa.Array) -> Columns:
        return _count_keys_by_class(*_extract_ngrams(texts, terms, order), toxic)

    ngram_table = _collect_if_small(
        _aggregate_class_counts(examples, count_ngrams), max_rows
    )
    if ngram_table is None:
        return None
    ngrams, *class_counts = (column.to_numpy() for column in ngram_table.columns)
    models = KneserNey(
        ngrams, np.column_stack(class_counts), len(terms) + _FIRST_TERM, order
    )
    return ToxicityModel(terms, order, models)


def _fit_distributed_model(
    examples: DataFrame, terms: DataFrame, order: int
) -> DistributedToxicityModel:
    indexed = store(examples.withColumn("row", F.monotonically_increasing_id()))
    ngram_counts = _count_ngrams_with_joins(indexed, terms, order).join(
        indexed.select("row", "toxic"), "row"
    )
    toxic_count = F.col("count") * F.col("toxic").cast("int")
    class_counts = ngram_counts.select(
        "gram",
        (F.col("count") - toxic_count).alias("ordinary"),
        toxic_count.alias("toxic"),
    )
    models = DistributedKneserNey(class_counts, terms.count() + _FIRST_TERM, order)
    return DistributedToxicityModel(terms, order, models)


def _calibrate(model: Model, examples: DataFrame) -> Model:
    if isinstance(model, DistributedToxicityModel):
        margins = model.with_margins(examples, "margin")
    else:
        spark = examples.sparkSession
        broadcast_model = spark.sparkContext.broadcast(model)
        margin = apply_text_udf(
            spark, lambda texts: broadcast_model.value.margins(texts), "double"
        )
        margins = examples.withColumn("margin", margin)
    # Round to limit the number of distinct values the exact median must hold in memory.
    rounded = F.round(F.nanvl("margin", F.lit(None).cast("double")), 3)
    margins = margins.select("toxic", rounded.alias("margin"))
    medians = dict(margins.groupBy("toxic").agg(F.median("margin")).collect())
    non_toxic_median = medians.get(False)
    toxic_median = medians.get(True)
    if toxic_median <= non_toxic_median:
        return replace(model, threshold=np.inf)
    offset = (toxic_median - non_toxic_median) / 3
    return replace(
        model, threshold=non_toxic_median + offset, slope=-_NON_TOXIC_LOG_ODDS / offset
    )
