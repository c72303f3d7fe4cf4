"""Approximate nearest neighbour search by inner product, using shifted Hilbert curves.

Vectors and queries are range-partitioned by their key on each curve to assign each a position.
A query is compared with the vectors in a window around its position on every curve, then the top
candidates from all windows are merged and ranked by exact inner product. Curves are searched
sequentially and only the running top-k is kept, limiting disk usage to a few copies of the vectors.

The window size and number of curves are tuned automatically. More curves allow a narrower window,
but each one shuffles every vector again. The search uses the cheapest combination that reaches the
target recall on a sample of trial queries.

Identical vectors are deduplicated into one point, so frequent vectors do not cause block skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from strikemart.llm.arrays import list_lengths, chunk_slices, iter_sorted_groups
from strikemart.llm.frames import (
    compute_shard_offsets,
    sort_into_shards,
    stage,
    stage_and_cleanup,
)
from strikemart.llm.hilbert import ShiftedCurves

# Each task holds one block of consecutive vectors from a curve in memory and streams the queries.
MIN_BLOCK, MAX_BLOCK_ENTRIES = 32, 1 << 21
# Approximate cost of shuffling one vector into its block on one curve, measured in scored pairs.
_SHUFFLE_COST_IN_SCORES = 3000
_SCORES_PER_BATCH = 1 << 20
_KEYS_PER_BATCH = 1 << 16
_SCORED_SCHEMA = "query long, point long, first_id long, score double"
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 32,
    recall: float = 0.95,
    num_trial_queries: int = 200,
    sample_size: int = 2000,
    window: int | None = None,
    seed: int = 0,
    min_curves: int = 3,
    curves_at_once: int = 1,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. A query never matches its own id, and ties go to the
    smaller id. Rows are skipped if the id is null, or the vector is null, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Rows that share an id are deduplicated,
    keeping the highest score. If either input is empty, the result is empty.

    If `window` (the number of positions to search on each side) is set, all `curves` are used.
    Otherwise at least `min_curves` are used, with a window tuned to reach `recall` on
    `num_trial_queries` queries sampled by hash. The curves are scaled on `sample_size` vectors
    and cover all vectors. Raising `curves_at_once` runs fewer jobs, at the cost of one more copy
    on disk per additional curve.
    """
    spark = vectors.sparkSession
    rows = _select_valid_vectors(vectors, is_query=False).union(
        _select_valid_vectors(queries, is_query=True)
    )
    points = stage(
        rows.groupBy("point", "is_query").agg(
            F.first("vector").alias("vector"), F.min("vec_id").alias("first_id")
        )
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    indexed_norm = when(~col("is_query"), sqrt(squared_norm))
    counts = [count_if(~col("is_query")), count_if("is_query")]
    stats = points.agg(F.max(size("vector")), F.max(indexed_norm), *counts)
    dim, max_norm, n_indexed, n_queries = stats.first()
    if not n_indexed or not n_queries:
        return spark.createDataFrame([], _NEIGHBOURS_SCHEMA)

    sample = _to_matrix(
        _sample_points(points.filter("not is_query"), sample_size)["vector"], dim
    )
    shifted_curves = ShiftedCurves.fit(sample, max_norm, curves, seed)
    # Search for k + 1 neighbours throughout, since the nearest may be the query's own row.
    if window is None:
        gaps = _measure_trial_gaps(
            points, shifted_curves, dim, k + 1, num_trial_queries
        )
        n_curves, window = choose_search_params(
            gaps, recall, n_indexed, n_queries, min(min_curves, curves)
        )
        shifted_curves = shifted_curves[:n_curves]

    def search_curves(subset: ShiftedCurves) -> DataFrame:
        """Return the running top-k over these curves, freeing data staged for earlier ones."""
        previous = subset[:-curves_at_once]
        current = subset[-curves_at_once:]
        best = (
            stage_and_cleanup(lambda: search_curves(previous))
            if len(previous)
            else None
        )
        scored = _search_windows(
            _build_curve_index(points, current, dim), dim, k + 1, max(window, k + 1)
        )
        return _merge_top_points(scored if best is None else scored.union(best), k + 1)

    return _resolve_ranked_ids(
        stage_and_cleanup(lambda: search_curves(shifted_curves)), rows, k
    )


def choose_search_params(
    gaps: np.ndarray, recall: float, n_indexed: int, n_queries: int, min_curves: int
) -> tuple[int, int]:
    """Return the cheapest curve count and window size for the given point and query counts.

    `gaps` has one row per curve, holding the distance of each true neighbour from its query.
    """
    windows = np.quantile(np.minimum.accumulate(gaps), recall, axis=1, method="higher")
    scoring_costs = float(n_queries) * np.minimum(2 * windows, n_indexed)
    costs = np.arange(1, len(gaps) + 1) * (
        n_indexed * _SHUFFLE_COST_IN_SCORES + scoring_costs
    )
    n_curves = min_curves + int(costs[min_curves - 1 :].argmin())
    return n_curves, int(windows[n_curves - 1])


def _select_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        lit(is_query).alias("is_query"),
        xxhash64("embedding", lit(is_query)).alias("point"),
    )


def _sample_points(points: DataFrame, sample_size: int) -> pa.RecordBatch:
    """Return a deterministic pseudo-random sample by ordering on the `point` hash."""
    sample = (
        points.select("point", "vector").orderBy("point").limit(sample_size).toArrow()
    )
    return sample.combine_chunks().to_batches()[0]


def _build_curve_index(points: DataFrame, curves: ShiftedCurves, dim: int) -> DataFrame:
    """Return a row per point and curve. `position` counts preceding indexed rows on all curves."""
    n_curves = len(curves)

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split(batches, n_curves, _KEYS_PER_BATCH):
            is_query = np.asarray(batch["is_query"])
            yield pa.record_batch(
                {
                    "curve": np.arange(n_curves).repeat(len(batch)),
                    "key": curves.keys(
                        _to_matrix(batch["vector"], dim), is_query
                    ).ravel(),
                    "point": np.tile(batch["point"], n_curves),
                    "indexed": np.tile(1 - is_query, n_curves),
                }
            )

    keyed = points.mapInArrow(
        compute_keys, "curve long, key long, point long, indexed long"
    )
    ordered = stage(sort_into_shards(keyed, ["curve", "key", "point"], "indexed"))
    position = (col("shard_start") + col("offset")).alias("position")
    with_offsets = ordered.join(
        broadcast(compute_shard_offsets(ordered, "indexed")), "shard"
    )
    return points.join(with_offsets.select("point", position), "point")


def _measure_trial_gaps(
    points: DataFrame, curves: ShiftedCurves, dim: int, k: int, num_trial_queries: int
) -> np.ndarray:
    """Find the trial queries' neighbours by brute force and measure their distance on each curve.

    A gap is the number of points between two keys. Each task counts its own points, so no global
    sort is needed. The result has one value per curve, trial query and neighbour.
    """
    indexed = points.filter("not is_query")
    trials = _sample_points(points.filter("is_query"), num_trial_queries)

    def compute_keys(vectors: pa.Array, is_query: bool) -> np.ndarray:
        return curves.keys(_to_matrix(vectors, dim), np.full(len(vectors), is_query))

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split(batches, dim, MAX_BLOCK_ENTRIES):
            yield from _search_block([trials], block, dim, k)

    exact = _merge_top_points(
        indexed.mapInArrow(search_exact, _SCORED_SCHEMA), k
    ).select("query", "point")
    pairs = indexed.join(broadcast(exact), "point").select("query", "vector").toArrow()
    query_keys = compute_keys(trials["vector"], True)[
        :, np.searchsorted(trials["point"], pairs["query"])
    ]
    lows, highs = np.sort(
        [query_keys, compute_keys(pairs["vector"].combine_chunks(), False)], axis=0
    )

    def count_between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = np.zeros(lows.shape, np.int64)
        for batch in _split(batches, len(curves), _KEYS_PER_BATCH):
            keys = np.sort(compute_keys(batch["vector"], False))
            for gap, curve_keys, low, high in zip(gaps, keys, lows, highs):
                gap += np.searchsorted(curve_keys, high, "right") - np.searchsorted(
                    curve_keys, low
                )
        yield pa.record_batch({"cell": np.flatnonzero(gaps), "gap": gaps[gaps > 0]})

    partial_counts = indexed.select("vector").mapInArrow(
        count_between, "cell long, gap long"
    )
    cells, totals = partial_counts.groupBy("cell").sum("gap").toArrow().columns
    return np.bincount(cells, totals, lows.size).reshape(lows.shape)


def _search_windows(index: DataFrame, dim: int, k: int, window: int) -> DataFrame:
    """Return the top `k` points from each block that overlaps a query's window."""
    block_size = max(min(window // 2, MAX_BLOCK_ENTRIES // dim), MIN_BLOCK)
    # Scoring is CPU-heavy for its data size, so set the partition count to prevent coalescing.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    radius = when(col("is_query"), window).otherwise(0)
    first, last = (
        floor((col("position") + sign * radius) / block_size) for sign in (-1, 1)
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in iter_sorted_groups(batches, "block"):
            block = None
            for is_query, group_batches in iter_sorted_groups(
                block_batches, "is_query"
            ):
                if not is_query:
                    # A block that spans two curves may contain duplicate points.
                    block = pa.concat_batches(group_batches)
                    block = block.take(np.unique(block["point"], return_index=True)[1])
                elif block is not None:
                    yield from _search_block(group_batches, block, dim, k)

    return (
        index.withColumn("block", explode(sequence(first, last)))
        .select("block", col("is_query").cast("byte"), "point", "first_id", "vector")
        .repartition(n_partitions, "block")
        .sortWithinPartitions("block", "is_query")
        .mapInArrow(search_blocks, _SCORED_SCHEMA)
    )


def _merge_top_points(scored: DataFrame, k: int) -> DataFrame:
    """Keep each query's top `k` distinct points. Duplicates across curves share a dense rank."""
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), "first_id", "point"
    )
    top_points = _top_k(scored, dense_rank().over(rank_window), k)
    return top_points.drop("rank").distinct()


def _resolve_ranked_ids(top_points: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Map points back to ranked ids. Only the k + 1 smallest ids of identical vectors can rank."""
    filters = ("not is_query", "is_query")
    ids, query_ids = (
        rows.filter(cond).select("point", "vec_id").distinct() for cond in filters
    )
    smallest_ids = _top_k(
        ids, row_number().over(Window.partitionBy("point").orderBy("vec_id")), k + 1
    )
    scored = (
        top_points.join(stage(smallest_ids), "point")
        .join(query_ids.toDF("query", "query_id"), "query")
        .filter(col("vec_id") != col("query_id"))
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = _top_k(scored, row_number().over(rank_window), k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _top_k(df: DataFrame, rank: Column, k: int) -> DataFrame:
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _split(
    batches: Iterator[pa.RecordBatch], row_cost: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a total row cost of about `limit` each."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(np.full(len(batch), row_cost), limit)
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _search_block(
    queries: Iterator[pa.RecordBatch], block: pa.RecordBatch, dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` points within a block.

    A matrix product selects the candidates. Its rounding error depends on the block, so candidates
    are rescored pairwise to give each pair the same score in every block.
    """
    vectors = _to_matrix(block["vector"], dim)
    first_ids = block["first_id"].to_numpy()
    tolerance = 1e-12 * np.linalg.norm(vectors, axis=1).max()
    kth = max(len(block) - k, 0)
    for batch in _split(queries, len(block), _SCORES_PER_BATCH):
        query_vectors = _to_matrix(batch["vector"], dim)
        approx_scores = query_vectors @ vectors.T
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - tolerance * np.linalg.norm(query_vectors, axis=1)
        query_idx, point_idx = np.nonzero(approx_scores >= threshold[:, None])
        scores = np.zeros(len(query_idx))
        for chunk in chunk_slices(np.full(len(query_idx), dim), _SCORES_PER_BATCH):
            scores[chunk] = (
                query_vectors[query_idx[chunk]] * vectors[point_idx[chunk]]
            ).sum(axis=1)
        order = np.lexsort((first_ids[point_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            {
                "query": batch["point"].take(query_idx[top_idx]),
                "point": block["point"].take(point_idx[top_idx]),
                "first_id": first_ids[point_idx[top_idx]],
                "score": scores[top_idx],
            }
        )
