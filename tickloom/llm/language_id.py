"""Language identification with a byte-level bidirectional GRU.

Each text is split into windows, the network predicts language probabilities for every byte, and
these are mean-pooled per document. The network is trained on a bounded sample of windows, which
Spark draws from the full length of all labelled texts.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import gru
from tickloom.llm.arrays import to_list_array, run_ids, concat_ranges
from tickloom.llm.execution import apply_text_udf, utf8

UNDETERMINED = "und"
WINDOW_BYTES = 96

_WINDOWS_PER_BATCH = 768
_PROBABILITIES_PER_BATCH = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """A network and its sorted language labels. ``network`` is None if there are no languages."""

    languages: list[str]
    network: gru.ByteGru | None

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the mean per-byte probability for each text and language (0 for empty texts)."""
        pooled = np.zeros((len(texts), len(self.languages)))
        if self.network is None:
            return pooled
        windows, text_ids = _split_into_windows(texts)
        capacity = _PROBABILITIES_PER_BATCH // (WINDOW_BYTES * len(self.languages))
        batch_size = min(max(capacity, 1), _WINDOWS_PER_BATCH)
        for start in range(0, len(windows), batch_size):
            batch = slice(start, start + batch_size)
            mask = np.ascontiguousarray(windows[batch].T != gru.PADDING)[:, None]
            np.add.at(
                pooled,
                text_ids[batch],
                (self.network.label(windows[batch]) * mask).sum(0).T,
            )
        return pooled / np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)


def fit_languages(
    documents: DataFrame,
    max_windows: int = 20_000,
    units: int = 16,
    steps: int = 400,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    The training sample has at most ``max_windows`` windows, stratified equally by language with at
    least one each. Raises ``ValueError`` if there are more languages than ``max_windows``. Sampling
    uses content hashes, so it is deterministic. ``units`` is the hidden size per direction and
    ``steps`` the number of training updates. Rows with a null language or no letters in their text
    are ignored.
    """
    size = F.octet_length("text")
    start = F.col("start")
    labelled = documents.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string"),
        utf8().alias("text"),
        F.xxhash64("text").alias("content"),
    )
    window_counts_df = labelled.groupBy("lang").agg(F.sum(F.ceil(size / WINDOW_BYTES)))
    window_counts = dict(window_counts_df.limit(max_windows + 1).collect())
    if len(window_counts) > max_windows:
        raise ValueError(
            f"the documents have more languages than max_windows={max_windows}, and each needs a "
            "window: raise max_windows or check the lang column"
        )
    if not window_counts:
        return LanguageModel([], None)
    languages = sorted(window_counts)
    fractions = [
        max_windows / len(languages) / window_counts[lang] for lang in languages
    ]
    fraction_by_lang = F.map_from_arrays(
        F.lit(languages).cast("array<string>"), F.lit(fractions).cast("array<double>")
    )
    sample = (
        labelled.withColumn("share", F.try_element_at(fraction_by_lang, "lang"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), size, F.lit(WINDOW_BYTES))))
        .withColumn("draw", F.xxhash64("content", start) / 2.0**64 + 0.5)
        .filter(F.col("draw") <= F.col("share"))
        .select(
            (F.col("draw") / F.col("share")).alias("turn"),
            "lang",
            F.substring("text", start, WINDOW_BYTES).alias("window"),
        )
        .orderBy("turn", "lang", "window")
        .limit(max_windows)
        .toArrow()
    )
    examples = list(zip(sample["lang"].to_pylist(), sample["window"].to_pylist()))
    sample_langs, texts = zip(
        *_ensure_language_coverage(examples, labelled, languages, max_windows)
    )
    windows, _ = _split_into_windows(list(texts))
    labels = np.array([languages.index(lang) for lang in sample_langs])
    return LanguageModel(
        languages, gru.train(windows, labels, len(languages), units, steps)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its ``score`` and a ``probabilities`` map for each row.

    Predictions use only the full text, so null or duplicate ids are safe. Ties go to the language
    that sorts first. Null texts and texts without letters get ``und``, score 0 and a null map, as
    do all texts if the model has no languages. Empty input returns no rows.
    """
    spark = documents.sparkSession
    num_langs = len(model.languages)
    model_bc = spark.sparkContext.broadcast(model)

    def predict_batch(texts: list[bytes]) -> pa.ListArray:
        return to_list_array(
            model_bc.value.probabilities(texts).ravel(), np.full(len(texts), num_langs)
        )

    languages = F.lit(model.languages).cast("array<string>")
    pooled = F.when(
        _has_letter() & F.lit(num_langs > 0),
        apply_text_udf(spark, predict_batch, "array<double>"),
    )
    best_score = F.array_max("pooled")
    best_index = F.array_position("pooled", best_score).cast("int") - 1
    return documents.select(
        "doc_id", F.explode(F.array(pooled)).alias("pooled")
    ).select(
        "doc_id",
        F.coalesce(F.get(languages, best_index), F.lit(UNDETERMINED)).alias(
            "lang_pred"
        ),
        F.coalesce(best_score, F.lit(0.0)).alias("score"),
        F.map_from_arrays(languages, "pooled").alias("probabilities"),
    )


def _ensure_language_coverage(
    examples: list[tuple[str, bytes]],
    labelled: DataFrame,
    languages: list[str],
    max_windows: int,
) -> list[tuple[str, bytes]]:
    """Add a window for each language missing from the sample, staying within ``max_windows``.

    Duplicate texts are sampled together or not at all, so even a common language can be missing.
    """
    counts = Counter(lang for lang, _ in examples)
    missing = [lang for lang in languages if lang not in counts]
    if not missing:
        return examples
    first_window = F.min_by(F.substring("text", 1, WINDOW_BYTES), "content")
    added = (
        labelled.filter(F.col("lang").isin(missing))
        .groupBy("lang")
        .agg(first_window)
        .collect()
    )
    retained = []
    excess = len(examples) + len(added) - max_windows
    for lang, window in reversed(examples):
        if excess > 0 and counts[lang] > 1:
            counts[lang] -= 1
            excess -= 1
        else:
            retained.append((lang, window))
    return retained + sorted((lang, bytes(window)) for lang, window in added)


def _has_letter():
    return F.col("text").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return windows of ``WINDOW_BYTES`` symbols, padded as needed, and each one's text index."""
    sizes = np.array([len(text) for text in texts])
    counts = -(-sizes // WINDOW_BYTES)
    text_ids = run_ids(counts)
    remaining = sizes[text_ids] - concat_ranges(0, counts) * WINDOW_BYTES
    windows = np.full((len(text_ids), WINDOW_BYTES), gru.PADDING, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining[:, None]] = np.frombuffer(
        b"".join(texts), np.uint8
    )
    return windows, text_ids
