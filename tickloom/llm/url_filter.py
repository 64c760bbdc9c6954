"""URL allow/block classification using gradient-boosted trees on lexical features.

Matching hand-written rules take precedence over model predictions. Features are column
expressions and the classifier is from Spark ML, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.execution import store
from tickloom.operators.lookup import LookupTable

ALLOW, BLOCK = "allow", "block"

# Suffixes to compute statistics for, each mapped to its source URL component and regex.
SUFFIXES = {
    "top_level": ("host", r"\.([^.]*+)\z"),
    "extension": ("path", r"\.([^./]{1,8})\z"),
}

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
SUFFIX_SMOOTHING = 20


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and GBT model. ``trees`` is None if the training data lacks a class."""

    block_rate: float
    suffixes: dict[str, LookupTable]
    trees: GBTClassificationModel | None


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL, lower-casing ASCII letters in the host.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, and the path continues up to
    ``?`` or ``#``. Both are empty strings if the URL is null or has no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def label_by_host_words(urls: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Generate weak labels for unlabelled URLs: ``blocked`` if a word in the host is a keyword."""
    host, _ = host_and_path(F.col("url"))
    blocklist = F.lit(list(keywords)).cast("array<string>")
    return urls.select(
        "url", F.arrays_overlap(F.split(host, "[^a-z]+"), blocklist).alias("blocked")
    )


def fit_url_filter(
    labelled_urls: DataFrame,
    max_examples: int = 50_000,
    trees: int = 15,
    max_depth: int = 4,
) -> UrlModel:
    """Fit a model on a ``url`` column and a boolean ``blocked`` label.

    Suffix statistics use all rows. The trees are fitted on a stratified sample of at most
    ``max_examples`` distinct rows, up to half per class, selected by URL hash and weighted to
    balance the classes. Rows with a null in either column are ignored. With only one class, the
    model always predicts that class; with no labelled rows, it allows every URL.
    """
    blocked = F.col("blocked")
    parsed = _parse_urls(
        labelled_urls.select("url", blocked.cast("boolean").cast("int")).dropna()
    )
    class_counts = dict(parsed.groupBy(blocked).count().collect())
    block_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    if len(class_counts) < 2:
        return UrlModel(block_rate, {}, None)

    smoothed_rate = (F.sum(blocked) + SUFFIX_SMOOTHING * block_rate) / (
        F.count("*") + SUFFIX_SMOOTHING
    )
    suffixes = {}
    for name in SUFFIXES:
        aggs = smoothed_rate.alias(f"{name}_rate"), F.count("*").alias(f"{name}_urls")
        suffixes[name] = LookupTable(store(parsed.groupBy(name).agg(*aggs)), [name])
    model = UrlModel(block_rate, suffixes, None)

    class_count = F.when(blocked == 1, class_counts[1]).otherwise(class_counts[0])
    sample_rank = (F.xxhash64("url") / 2.0**64 + 0.5) * class_count
    sample = parsed.filter(sample_rank <= max_examples / 2).distinct()
    sample = (
        _with_features(sample, model)
        .orderBy(sample_rank, "url", blocked)
        .limit(max_examples)
    )
    weight = max_examples / F.least(class_count, F.lit(max_examples / 2))
    classifier = GBTClassifier(
        labelCol="blocked",
        weightCol="weight",
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=0,
    )
    examples = store(sample.select("features", blocked, weight.alias("weight")))
    return UrlModel(
        block_rate, suffixes, None if examples.isEmpty() else classifier.fit(examples)
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    key_col: str = "page_id",
) -> DataFrame:
    """Return each row's key, ``host``, ``path``, ``rule``, ``verdict`` and model ``score``.

    ``rule`` is the host and path of the longest matching rule, or null. Ties prefer the longer
    host, then ``block``. If no rule matches, URLs scoring 0.5 or more are blocked.

    Classification depends only on the URL, so duplicate rows and null keys are safe. A null or
    malformed URL gets an empty host and path and is scored normally. Only the key and URL columns
    are read. Empty input returns an empty DataFrame.
    """
    parsed = _parse_urls(pages.select(F.col(key_col).alias("key"), "url"))
    if model.trees is None:
        scored = parsed.withColumn("score", F.lit(model.block_rate))
    else:
        scored = model.trees.transform(_with_features(parsed, model))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    matched_rule = _match_longest_rule(rules)
    prediction = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        F.col("key").alias(key_col),
        "host",
        "path",
        matched_rule[0].alias("rule"),
        F.coalesce(matched_rule[1], prediction).alias("verdict"),
        "score",
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return the classifier's lexical feature expressions, keyed by name."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "[%@]"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, in one pass over the sorted characters."""

    def n_log2_n(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def make_state(last_char: Column, run_length: Column, total: Column) -> Column:
        return F.struct(
            last_char.alias("last"), run_length.alias("run"), total.alias("total")
        )

    def update_state(acc: Column, character: Column) -> Column:
        prev_count = F.when(character == acc["last"], acc["run"]).otherwise(0)
        return make_state(
            character,
            prev_count + 1,
            acc["total"] + n_log2_n(prev_count + 1) - n_log2_n(prev_count),
        )

    characters = F.sort_array(F.split(text, ""))
    total = F.aggregate(
        characters, make_state(F.lit(""), F.lit(0), F.lit(0.0)), update_state
    )["total"]
    return (n_log2_n(F.length(text)) - total) / F.greatest(F.length(text), F.lit(1))


def _parse_urls(df: DataFrame) -> DataFrame:
    df = df.withColumn("url", F.coalesce("url", F.lit("")))
    suffix_cols = {name: F.regexp_extract(*spec, 1) for name, spec in SUFFIXES.items()}
    return df.select("*", *host_and_path(F.col("url"))).withColumns(suffix_cols)


def _with_features(parsed: DataFrame, model: UrlModel) -> DataFrame:
    features = list(lexical_features(*map(F.col, ("url", "host", "path"))).values())
    for name, suffix_stats in model.suffixes.items():
        parsed = suffix_stats.join(parsed, "left")
        features.append(F.coalesce(f"{name}_rate", F.lit(model.block_rate)))
        features.append(F.zeroifnull(f"{name}_urls"))
    return parsed.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``[host + path, verdict]`` for the longest matching rule, or null if none matches."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("array<string>"))
