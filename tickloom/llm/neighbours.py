"""Approximate maximum inner product search using shifted Hilbert curves.

Vectors are ranked along each curve by a range-partitioned sort and split into equal-sized cells.
Each query is scored against the cells within a window around its key on every curve, and the
top-k results are merged. The window size is calibrated by running a brute-force search for a
bounded sample of queries and choosing a size that reaches the target recall. It stays small for
clustered vectors and grows with the table size for unclustered ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    to_list_array,
    struct_fields,
    run_ids,
    concat_ranges,
    run_starts,
)
from tickloom.llm.execution import Columns, map_batches, store
from tickloom.llm.hilbert import Curves, lengths
from tickloom.llm.ordering import with_exclusive_prefix_sums

_NEIGHBOURS_SCHEMA = (
    "query_id bigint, found array<struct<vec_id: bigint, score: double>>"
)
_LISTS_PER_MERGE = 1024


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    count: int = 20,
    recall: float = 0.96,
    num_curves: int = 8,
    cell_rows: int = 512,
    sample_rows: int = 256,
) -> DataFrame:
    """Find each query's top ``count`` neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``embeddings`` has ``vec_id`` and ``embedding`` columns, and ``is_query`` selects the query
    rows. Every row except the query itself is a candidate. ``score`` is the double-precision inner
    product; ranks start at 1, and ties go to the smaller id. ``recall`` is the target recall used
    to calibrate the window on ``sample_rows`` sampled queries. The curve grids are fitted on a
    vector sample of the same size, but all vectors are indexed.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or have a null or
    non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the maximum vector. No other column is read. The result is empty if there are no queries.
    """
    if min(count, num_curves, cell_rows, sample_rows) < 1 or not 0 < recall <= 1:
        raise ValueError("need positive sizes and 0 < recall <= 1")
    vectors = _prepare_vectors(embeddings, is_query)
    queries = vectors.filter("is_query")
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    rows, width, radius = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    if not rows:
        return _explode_with_rank(
            embeddings.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        )
    curves = Curves.fit(
        _to_matrix(_sample_vectors(vectors, sample_rows)["vector"], width),
        radius,
        num_curves,
    )
    places = store(_places(vectors, queries, curves, width))
    ground_truth = _explode_with_rank(
        _brute_force_neighbours(
            vectors, _sample_vectors(queries, sample_rows), count, width
        )
    )
    window = max(_window_size_for_recall(ground_truth, places, recall), count + 1)
    cell_pairs = _meetings(vectors, places, rows, window, cell_rows)
    partial_top_k = map_batches(
        cell_pairs, partial(_score_cells, count=count, width=width), _NEIGHBOURS_SCHEMA
    )
    return _explode_with_rank(
        _merge_top_k(
            partial_top_k, count, lists=num_curves * (2 * window // cell_rows + 2)
        )
    )


def measure_recall(
    embeddings: DataFrame,
    neighbours: DataFrame,
    count: int = 20,
    sample_rows: int = 256,
) -> float:
    """Estimate recall on a sample of the result's queries; return 1 if no true neighbours exist.

    The sample is independent of the one used to calibrate the window size.
    """
    vectors = _prepare_vectors(embeddings, F.lit(False))
    neighbours = store(neighbours)
    queries = vectors.join(
        neighbours.select("query_id").toDF("vec_id"), "vec_id", "left_semi"
    )
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    ground_truth = _explode_with_rank(
        _brute_force_neighbours(
            vectors, _sample_vectors(queries, sample_rows, seed=1), count, width
        )
    )
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        neighbours.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _prepare_vectors(embeddings: DataFrame, is_query: Column) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return store(
        embeddings.filter(is_valid)
        .select(F.col("vec_id").cast("bigint"), vector, is_query.alias("is_query"))
        .groupBy("vec_id")
        .agg(F.max(vector).alias("vector"), F.max("is_query").alias("is_query"))
    )


def _sample_vectors(vectors: DataFrame, size: int, seed: int = 0) -> pa.RecordBatch:
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(size)
    table = sample.select("vec_id", "vector").toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def _places(
    vectors: DataFrame, queries: DataFrame, curves: Curves, width: int
) -> DataFrame:
    """Count the candidates (``place``) and queries (``turn``) preceding each row on each curve."""

    def compute_keys(batch: pa.RecordBatch, as_queries: bool) -> Iterator[Columns]:
        for curve, keys in enumerate(
            curves.keys(_to_matrix(batch["vector"], width), as_queries)
        ):
            yield np.full(len(keys), curve), keys, batch["vec_id"], np.full(
                len(keys), as_queries
            )

    schema = "curve int, key bigint, vec_id bigint, asks boolean"
    curve_keys = map_batches(
        vectors, partial(compute_keys, as_queries=False), schema
    ).union(map_batches(queries, partial(compute_keys, as_queries=True), schema))
    query_flag = F.col("asks").cast("int")
    return with_exclusive_prefix_sums(
        store(curve_keys),
        ["curve"],
        ["key", "vec_id", "asks"],
        place=1 - query_flag,
        turn=query_flag,
    ).drop("key")


def _brute_force_neighbours(
    vectors: DataFrame, queries: pa.RecordBatch, count: int, width: int
) -> DataFrame:
    """Compute the exact neighbours of a bounded batch of queries."""
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield _select_top_k(
            *_score_candidates(*queries_bc.value.columns, *batch.columns, count, width),
            count
        )

    partial_top_k = map_batches(
        vectors.select("vec_id", "vector"), search, _NEIGHBOURS_SCHEMA
    )
    return _merge_top_k(partial_top_k, count, lists=vectors.rdd.getNumPartitions())


def _window_size_for_recall(
    ground_truth: DataFrame, places: DataFrame, recall: float
) -> int:
    """Return the search distance along the curves needed to reach the target recall."""
    is_query = F.col("asks")
    query_positions = places.filter(is_query).select("vec_id", "curve", "place")
    distances = (
        F.broadcast(ground_truth)
        .join(query_positions.toDF("query_id", "curve", "origin"), "query_id")
        .hint("broadcast")
        .join(places.filter(~is_query), ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("distance"))
    )
    return distances.agg(F.ceil(F.percentile("distance", recall))).first()[0] or 0


def _meetings(
    vectors: DataFrame, places: DataFrame, rows: int, window: int, cell_rows: int
) -> DataFrame:
    """Join cells to the queries whose windows overlap them, up to ``cell_rows`` per side per row.

    Adjacent queries on a curve are batched, which spreads a hot key across many tasks.
    """

    def to_cell_id(position: Column) -> Column:
        return F.floor(
            F.greatest(F.least(position, F.lit(rows - 1)), F.lit(0)) / cell_rows
        )

    position, cell = F.col("place"), F.col("cell")
    ranked = places.join(vectors.select("vec_id", "vector"), "vec_id")
    cells = (
        ranked.filter(~F.col("asks"))
        .withColumn("cell", to_cell_id(position))
        .repartition("curve", cell)
        .groupBy("curve", cell)
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("candidates"))
    )
    bounds = to_cell_id(position - window).alias("first"), to_cell_id(
        position + window
    ).alias("last")
    query_batches = (
        ranked.filter("asks")
        .groupBy("curve", F.floor(F.col("turn") / cell_rows))
        .agg(F.collect_list(F.struct("vec_id", "vector", *bounds)).alias("bundle"))
    )
    cell_range = F.sequence(F.array_min("bundle.first"), F.array_max("bundle.last"))
    cell_queries = F.filter(
        "bundle", lambda query: cell.between(query["first"], query["last"])
    )
    probes = query_batches.withColumn("cell", F.explode(cell_range))
    probes = probes.select("curve", cell, cell_queries.alias("queries")).filter(
        F.size("queries") > 0
    )
    return probes.join(store(cells), ["curve", "cell"]).select("queries", "candidates")


def _score_cells(batch: pa.RecordBatch, count: int, width: int) -> Iterator[Columns]:
    for queries, candidates in zip(*batch.columns):
        arrays = *queries.values.flatten()[:2], *candidates.values.flatten()
        yield _select_top_k(*_score_candidates(*arrays, count, width), count)


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width))
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _score_candidates(
    query_ids: pa.Array,
    queries: pa.Array,
    ids: pa.Array,
    vectors: pa.Array,
    count: int,
    width: int,
) -> Columns:
    """Return the pairs that could be in each query's top ``count``, with their inner products.

    A matrix product selects a shortlist. Its rounding depends on a vector's position in the matrix,
    so the shortlist is rescored component by component to give equal vectors equal scores.
    """
    query_ids = query_ids.to_numpy()
    ids = ids.to_numpy()
    queries = _to_matrix(queries, width)
    vectors = _to_matrix(vectors, width)
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, queries @ vectors.T, -np.inf)
    kth = max(len(ids) - count, 0)
    tolerance = 1e-12 * lengths(queries) * lengths(vectors).max()
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, candidate_idx = np.nonzero(
        not_self & ~(approx_scores < threshold[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(queries.T.copy(), vectors.T.copy()):
        scores += query_component[query_idx] * candidate_component[candidate_idx]
    return query_ids[query_idx], ids[candidate_idx], scores


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> Columns:
    """Return each query's top ``count`` distinct candidates, sorted by descending score."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[run_starts(query_ids[order]) | run_starts(ids[order])]
    group_starts = np.flatnonzero(run_starts(query_ids[order]))
    sizes = np.minimum(np.diff(group_starts, append=len(order)), count)
    top_idx = order[concat_ranges(group_starts, sizes)]
    neighbours = pa.StructArray.from_arrays(
        [ids[top_idx], scores[top_idx]], ["vec_id", "score"]
    )
    return query_ids[order[group_starts]], to_list_array(neighbours, sizes)


def _merge_top_k(top_k: DataFrame, count: int, lists: int) -> DataFrame:
    """Tree-reduce about ``lists`` top-k lists per query into one, with bounded fan-in."""

    def merge(batch: pa.RecordBatch) -> Iterator[Columns]:
        query_idx = run_ids(batch["found"].value_lengths().to_numpy())
        yield _select_top_k(
            batch["query_id"].to_numpy()[query_idx],
            *struct_fields(batch["found"].flatten()),
            count
        )

    num_groups = -(-max(lists, 1) // _LISTS_PER_MERGE)
    grouped = top_k.groupBy(
        "query_id", F.pmod(F.hash("found"), F.lit(num_groups)).alias("group")
    )
    combined = grouped.agg(F.flatten(F.collect_list("found")).alias("found"))
    top_k = map_batches(combined, merge, _NEIGHBOURS_SCHEMA)
    return top_k if num_groups == 1 else _merge_top_k(top_k, count, num_groups)


def _explode_with_rank(top_k: DataFrame) -> DataFrame:
    exploded = top_k.select("query_id", F.posexplode("found"))
    return exploded.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )
