"""An exact Jaccard similarity self-join on word shingles, using set-relation skipping.

The two kinds of skipping follow Wang et al., "Leveraging Set Relations in Exact Set Similarity
Join" (2017):

* Posting lists are split into blocks by position, and a probe skips blocks whose positions are
  too late to meet the threshold (``_find_candidate_tiles``).
* A set's overlaps are computed incrementally from those of a highly similar set, using only the
  shingles in which the two differ (``set_packs``).

Identical sets are deduplicated first, and sets with too many unique shingles are pruned. Similar
sets are batched into packs of bounded size, so a large group of near-duplicates is distributed
across tasks and its pairs are never materialized as rows. Sets so close to the group's core that
any two must match are not compared with each other. Shingles are compared by 64-bit hash.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import set_packs
from tickloom.llm.arrays import (
    to_list_array,
    run_offsets,
    mix64,
    concat_ranges,
    run_starts,
    run_sums,
)
from tickloom.llm.execution import (
    Columns,
    join_on_id,
    map_batches,
    map_texts,
    deduplicate_by_id,
    store,
)
from tickloom.llm.words import Words, window_hashes
from tickloom.operators.graph import find_component_roots
from tickloom.operators.lookup import LookupTable, join_lookup

POSITION_BLOCKS = 4
PACK_SHINGLES = 500_000

# Fraction of the shingle hash space that the prefilter samples in addition to 1 - threshold.
# It only affects how early a set with no matches is pruned, not the result.
_SCREENING_MARGIN = 0.2


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    pack_sets: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's set is the distinct n-grams of ``shingle_words`` words in its full text, with A-Z
    lowercased; shorter texts produce a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``n_links`` counts a document's matches,
    and ``component_id`` is the minimum ID in its connected component. ``pack_sets`` is roughly the
    number of sets on each side of a task's batched comparison; it does not affect the result.

    A text that is null or has no words has an empty set and matches nothing. Rows with a null ID
    are dropped, and for duplicate IDs the text that sorts last is used. No other columns are read.
    An empty input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("need 0 < threshold <= 1 and shingles of at least one word")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    texts = deduplicate_by_id(texts)
    doc_sets = _group_identical_sets(texts, shingle_words)
    sets = _prefilter_sets(texts, doc_sets, shingle_words, ratio)
    packed = _assign_packs(
        _find_shared_shingles(texts, sets, shingle_words, ratio), ratio, pack_sets
    )
    edges = store(_find_tile_links(packed, ratio).union(_find_clique_links(packed)))
    roots = find_component_roots(edges, [], ["set_id", "joined_to"]).toDF(
        "set_id", "root"
    )
    match_counts = edges.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    return doc_sets.join(
        store(match_counts.join(roots, "set_id", "left")), "set_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "set_id").alias("component_id"),
        (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum ID in each similarity class, with all its columns.

    Documents with no words or a null ID are all kept. Rows with the same ID are deduplicated
    first, keeping the one whose text sorts last.
    """
    documents = deduplicate_by_id(documents)
    components = similarity_classes(documents, shingle_words, threshold)
    duplicate_ids = components.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return join_on_id(documents, store(duplicate_ids), "left_anti")


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text."""
    words = Words([text.lower() for text in texts])
    hashes, starts = words.hashes(gap=width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes(hashes, width)[concat_ranges(starts, counts)]
    offsets = run_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_distinct = run_starts(shingles)
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], run_sums(is_distinct, offsets)


def _meets_threshold(part: Column, total: Column, ratio: Fraction) -> Column:
    return part.cast("bigint") * ratio.denominator >= total * ratio.numerator


def _group_identical_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's set ``size``, ``copies`` and ``set_id`` (lowest ID with that set)."""

    def compute_fingerprints(chunk: list[bytes], doc_ids: pa.Array) -> Columns:
        shingles, sizes = shingle_sets(chunk, width)
        digests = (
            run_sums(values, run_offsets(sizes))
            for values in (shingles, mix64(shingles))
        )
        return doc_ids, sizes, *(digest.view(np.int64) for digest in digests)

    join_keys = ["size", "digest", "second_digest"]
    schema = "doc_id bigint, size bigint, digest bigint, second_digest bigint"
    fingerprints = store(map_texts(texts, compute_fingerprints, schema, "doc_id"))
    duplicate_sets = store(
        fingerprints.filter(F.col("size") > 0)
        .groupBy(*join_keys)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return store(
        fingerprints.join(duplicate_sets, join_keys, "left").select(
            "doc_id",
            "size",
            F.coalesce("first", "doc_id").alias("set_id"),
            F.coalesce("holders", F.lit(1)).alias("copies"),
        )
    )


def _prefilter_sets(
    texts: DataFrame, doc_sets: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return the distinct sets, pruning those with too many unique shingles to match any other.

    Counting a single hash range across the corpus is enough to rule out most sets.
    """
    max_hash = np.uint64(min(int((1 - ratio + _SCREENING_MARGIN) * 2**64), 2**64 - 1))

    def sample_postings(chunk: list[bytes], doc_ids: pa.Array) -> Columns:
        shingles, sizes = shingle_sets(chunk, width)
        is_sampled = shingles <= max_hash
        return (
            shingles[is_sampled].view(np.int64),
            np.repeat(doc_ids.to_numpy(), sizes)[is_sampled],
        )

    is_duplicate = F.col("doc_id") != F.col("set_id")
    representatives = join_on_id(
        texts, doc_sets.filter(is_duplicate).select("doc_id"), "left_anti"
    )
    unique_shingle_counts = (
        map_texts(
            representatives, sample_postings, "shingle bigint, doc_id bigint", "doc_id"
        )
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    size = F.col("size")
    return store(
        doc_sets.filter(~is_duplicate & (size > 0))
        .join(unique_shingle_counts, "doc_id", "left")
        .filter(_meets_threshold(size - F.zeroifnull("private"), size, ratio))
        .select("doc_id", "size", "copies")
    )


def _find_shared_shingles(
    texts: DataFrame, sets: DataFrame, width: int, ratio: Fraction
) -> DataFrame:
    """Return the sets with enough ``shared`` shingles to match, listing those rarest first.

    A set's ``family`` is the mode of the minimum ``doc_id`` of each shared shingle.
    Near-duplicates get the same family because they have most of their shingles in common.
    """

    def build_shingle_lists(chunk: list[bytes], doc_ids: pa.Array) -> Columns:
        shingles, sizes = shingle_sets(chunk, width)
        return doc_ids, to_list_array(shingles.view(np.int64), sizes)

    candidate_texts = join_on_id(texts, sets.select("doc_id"), "left_semi")
    postings = map_texts(
        candidate_texts,
        build_shingle_lists,
        "doc_id bigint, shingles array<bigint>",
        "doc_id",
    )
    postings = postings.select("doc_id", F.explode("shingles").alias("shingle"))
    frequencies = store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_holder"))
        .filter(F.col("holders") > 1)
    )
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle"))
    )["shingle"]
    return store(
        postings.join(frequencies, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            shingles_by_frequency.alias("shared"),
            F.mode("first_holder", True).alias("family"),
        )
        .join(sets, "doc_id")
        .filter(_meets_threshold(F.size("shared"), F.col("size"), ratio))
    )


def _assign_packs(sets: DataFrame, ratio: Fraction, pack_sets: int) -> DataFrame:
    """Assign each set a ``pack`` by family, salting oversized families into several packs.

    In an oversized family, a set is also assigned a ``clique`` if its distance from the family's
    core is at most half of what the threshold allows. Any two sets in a clique are sure to match.
    """
    member_count = F.count("*")
    num_parts = F.col("parts")
    load_factor = F.greatest(
        member_count / pack_sets, F.sum(F.size("shared")) / PACK_SHINGLES
    )
    family_sizes = sets.groupBy("family").agg(
        member_count.alias("members"), F.ceil(load_factor).alias("parts")
    )
    large_families = store(family_sizes.filter(num_parts > 1))
    majority_shingle = F.when(2 * F.col("count") > F.col("members"), F.col("shingle"))
    cores = store(
        join_lookup(sets, large_families, ["family"])
        .withColumn("shingle", F.explode("shared"))
        .groupBy(*large_families.columns, "shingle")
        .count()
        .groupBy("family", num_parts)
        .agg(F.collect_list(majority_shingle).alias("core"))
    )
    core_size = F.array_size("core").cast("bigint")
    overlap = F.array_size(F.array_intersect("core", "shared"))
    distance = (core_size - overlap) * ratio.denominator + (
        F.col("size") - overlap
    ) * ratio.numerator
    is_near_core = 2 * distance <= core_size * (ratio.denominator - ratio.numerator)
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce(num_parts, F.lit(1)))
    return store(
        join_lookup(sets, cores, ["family"], "left")
        .withColumn("clique", F.when(is_near_core, F.xxhash64("family")))
        .withColumn("pack", F.xxhash64("family", salt, "clique"))
        .drop("family", "parts", "core")
    )


def _find_clique_links(sets: DataFrame) -> DataFrame:
    """Return each clique member, its clique's minimum ID and the other members' document count."""
    clique_members = sets.filter(F.col("clique").isNotNull()).select(
        "clique", "doc_id", "copies"
    )
    aggregates = F.min("doc_id").alias("first"), F.sum("copies").alias("all")
    joined = join_lookup(
        clique_members,
        store(clique_members.groupBy("clique").agg(*aggregates)),
        ["clique"],
    )
    return joined.select("doc_id", "first", F.col("all") - F.col("copies"))


def _find_candidate_tiles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the ``left`` and ``right`` pack pairs that may match according to the prefix index.

    The first common shingle splits each of two sets into preceding and remaining shingles. The
    sets can match only if their preceding-to-remaining ratios sum to at most ``(1 - t) / t``. An
    index entry's block records how much of that budget it has used. A probe joins only the blocks
    within its remaining budget, and none after its own, since the reverse probe covers those.
    All packs in a clique are indexed as a single pack.
    """
    size = F.col("size")
    shared_count = F.size("shared")
    block = F.col("block")
    slack = ratio.denominator - ratio.numerator
    max_missing = F.call_function("div", size * slack, F.lit(ratio.denominator))
    prefix = F.slice("shared", 1, (max_missing - (size - shared_count) + 1).cast("int"))
    remaining = F.col("n_shared") - F.col("pos")
    position_block = F.call_function(
        "div",
        (size - remaining) * ratio.numerator * POSITION_BLOCKS,
        remaining.cast("bigint") * max(slack, 1),
    )
    prefix_index = store(
        sets.withColumn("pack", F.coalesce("clique", "pack"))
        .select("pack", size, shared_count.alias("n_shared"), F.posexplode(prefix))
        .groupBy(F.col("col").alias("shingle"), "pack")
        .agg(
            F.min(position_block).alias("block"),
            F.min(size).alias("least"),
            F.max(size).alias("most"),
        )
    )
    probes = prefix_index.select(
        "shingle",
        F.explode(F.sequence(F.lit(0), F.least(block, POSITION_BLOCKS - block))).alias(
            "block"
        ),
        F.struct("pack", "least", "most").alias("probe"),
    )
    tiles = (
        probes.join(prefix_index, ["shingle", "block"])
        .filter(F.col("pack") != F.col("probe.pack"))
        .filter(_meets_threshold(F.col("most"), F.col("probe.least"), ratio))
        .filter(_meets_threshold(F.col("probe.most"), F.col("least"), ratio))
        .select(F.least("pack", "probe.pack"), F.greatest("pack", "probe.pack"))
        .toDF("left", "right")
        .distinct()
    )
    clique_packs = LookupTable(
        store(sets.select("clique", "pack").dropna().distinct()), ["clique"]
    )
    for side in ("left", "right"):
        tiles = clique_packs.join(tiles.withColumnRenamed(side, "clique"), "left")
        tiles = tiles.withColumn(side, F.coalesce("pack", "clique")).drop(
            "pack", "clique"
        )
    return tiles


def _find_tile_links(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return a ``joined_to`` set and a ``partners`` count for each tile and matched ``set_id``."""
    set_struct = F.struct("doc_id", "size", "copies", "shared")
    sets_by_pack = (
        sets.repartition("pack")
        .groupBy("pack", "clique")
        .agg(F.collect_list(set_struct))
    )
    schema = "pack bigint, clique bigint, content binary"
    packs = store(map_batches(sets_by_pack, set_packs.encode_packs, schema))
    cross_tiles = store(_find_candidate_tiles(sets, ratio))
    for side in ("left", "right"):
        cross_tiles = cross_tiles.join(
            packs.drop("clique").toDF(side, f"{side}_pack"), side
        ).drop(side)
    self_tiles = packs.filter(F.col("clique").isNull()).select("content", F.lit(None))
    schema = "set_id bigint, joined_to bigint, partners bigint"
    return map_batches(
        cross_tiles.union(self_tiles),
        partial(set_packs.link_tiles, ratio=ratio),
        schema,
    )
