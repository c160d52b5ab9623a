"""Approximate nearest neighbour search by inner product, using several shifted Hilbert curves.

Every vector gets a key on each curve, and Spark range-partitions the keys to assign global sort
positions. A query is scored against the vector blocks that overlap a window around its position.
The top candidates from all blocks and curves are merged by exact score.

The required window size depends on the data: small for clustered vectors, and much of the table for
unstructured ones. It is therefore calibrated by running an exact search on a bounded sample of the
queries and choosing a radius that reaches the target recall.

Both inputs need `vec_id` and `embedding` columns; others are ignored. Rows with a null id and
vectors that are null, zero or contain a null or non-finite value are dropped. Rows are deduplicated
by id, keeping the greatest vector, and short vectors are zero-padded. A query never matches its own
id, ties go to the smaller id, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    percentile,
    posexplode_outer,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from changeloom.llm.hilbert import HilbertCurves
from changeloom.llm.prefix_sums import with_offsets
from changeloom.sources.folders import materialize

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
# A tile pairs one vector block on a curve with a bounded group (lane) of the queries that probe it.
_TILE_KEYS = ["curve", "block", "lane"]
_MAX_BLOCK_ROWS, _LANE_QUERIES = 1 << 15, 1 << 15
_MAX_SCORES_PER_CHUNK = 1 << 20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    num_curves: int = 6,
    target_recall: float = 0.95,
    sample_rows: int = 4096,
    sample_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    All vectors are indexed. The curves are fitted on at most `sample_rows` vectors, and the search
    window is calibrated on at most `sample_queries` queries.
    """
    vectors = materialize(filter_valid_vectors(vectors))
    queries = materialize(filter_valid_vectors(queries))
    sample = _sample(vectors, sample_rows, seed).toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return exact_neighbours(vectors, queries.limit(0), k)
    dim = _get_max_dimension(vectors, queries)
    max_norm = vectors.agg(sqrt(F.max(_squared_norm()))).first()[0]
    curves = HilbertCurves.fit(_to_matrix(sample, dim), max_norm, num_curves, seed)
    hilbert_keys = _compute_hilbert_keys(vectors, curves, dim, False).union(
        _compute_hilbert_keys(queries, curves, dim, True)
    )
    # Sort each query before vectors with the same key, so its window starts at their smallest ids.
    positions = with_offsets(
        materialize(hilbert_keys).orderBy("curve", "key", "is_vector", "vec_id"),
        {"place": "is_vector", "queries_before": "is_query"},
    )
    ground_truth = _scan(vectors, _sample(queries, sample_queries, seed), k, dim)
    radius = max(k + 1, _reach(ground_truth, positions, target_recall))
    tiles = _build_tiles(positions, vectors, queries, radius)
    return _select_top_k(
        tiles.mapInArrow(lambda batches: _score_tiles(batches, k, dim), _SCORES_SCHEMA),
        k,
    )


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, max_queries: int = 10_000
) -> DataFrame:
    """Return each query's exact top `k` neighbours by brute-force search.

    The queries are broadcast, so exceeding `max_queries` raises `ValueError`.
    """
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries)
    if queries.count() > max_queries:
        raise ValueError(
            f"a full scan takes at most {max_queries} queries; sample them"
        )
    return _scan(vectors, queries, k, _get_max_dimension(vectors, queries))


def recall(retrieved: DataFrame, truth: DataFrame) -> float:
    """Return the fraction of `truth` neighbours in `retrieved`, or 1 if `truth` is empty."""
    hits = truth.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    return hits / total if (total := truth.count()) else 1.0


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero norm, deduplicated by `vec_id`."""
    squared_norm = _squared_norm()
    return (
        vectors.filter(
            col("vec_id").isNotNull()
            & squared_norm.between(5e-324, np.finfo(float).max)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _squared_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _sample(rows: DataFrame, count: int, seed: int) -> DataFrame:
    return rows.orderBy(xxhash64(lit(seed), "vec_id")).limit(count)


def _get_max_dimension(vectors: DataFrame, queries: DataFrame) -> int:
    return vectors.union(queries).agg(F.max(size("embedding"))).first()[0] or 0


def _to_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dim))
    mask = np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[mask] = embeddings.flatten().to_numpy()
    return matrix


def _compute_hilbert_keys(
    rows: DataFrame, curves: HilbertCurves, dim: int, as_queries: bool
) -> DataFrame:
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(embeddings, dim), as_queries)
        offsets = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    return rows.select(
        "vec_id",
        posexplode_outer(arrow_udf(compute_keys, "array<long>")("embedding")).alias(
            "curve", "key"
        ),
        lit(int(not as_queries)).alias("is_vector"),
        lit(int(as_queries)).alias("is_query"),
    )


def _scan(vectors: DataFrame, queries: DataFrame, k: int, dim: int) -> DataFrame:
    query_table = queries.toArrow()
    queries_broadcast = vectors.sparkSession.sparkContext.broadcast(
        (
            query_table["vec_id"].to_numpy(),
            _to_matrix(query_table["embedding"].combine_chunks(), dim),
        )
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_scores(
                *queries_broadcast.value, *_unpack_batch(batch, dim), k
            )

    return _select_top_k(vectors.mapInArrow(score_batches, _SCORES_SCHEMA), k)


def _reach(truth: DataFrame, places: DataFrame, share: float) -> int:
    """Return the window radius that covers `share` of the true neighbours, each on its best curve.

    `truth` has at most `k` rows per sampled query, which bounds the broadcast size.
    """
    query_positions = places.filter("is_query = 1").selectExpr(
        "vec_id AS query_id", "curve", "place AS home"
    )
    true_pairs = query_positions.join(broadcast(truth), "query_id")
    distances = (
        places.filter("is_vector = 1")
        .join(broadcast(true_pairs), ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(col("place") - col("home"))).alias("gap"))
    )
    return distances.agg(ceil(percentile("gap", share))).first()[0] or 0


def _build_tiles(
    places: DataFrame, vectors: DataFrame, queries: DataFrame, radius: int
) -> DataFrame:
    """Partition rows by tile, vectors before queries. Tile size is bounded even under key skew."""
    block_size = min(radius // 2 + 1, _MAX_BLOCK_ROWS)

    def get_block_id(offset: int) -> Column:
        return floor(greatest(col("place") + offset, lit(0)) / block_size)

    def attach_embeddings(assignments: DataFrame, rows: DataFrame) -> DataFrame:
        # Join each embedding once, before replicating it across tiles.
        tiles = assignments.groupBy("vec_id", "is_query").agg(
            collect_list(struct("curve", "blocks", "lane")).alias("tiles")
        )
        replicated = (
            tiles.join(rows, "vec_id").select("*", inline("tiles")).drop("tiles")
        )
        return replicated.withColumn("block", explode("blocks")).drop("blocks")

    query_assignments = places.filter("is_query = 1").withColumns(
        {
            "blocks": sequence(get_block_id(-radius), get_block_id(radius)),
            "lane": floor(col("queries_before") / _LANE_QUERIES),
        }
    )
    probed_tiles = (
        query_assignments.withColumn("block", explode("blocks"))
        .select(*_TILE_KEYS)
        .distinct()
    )
    vector_assignments = (
        places.filter("is_vector = 1")
        .withColumn("block", get_block_id(0))
        .join(probed_tiles, ["curve", "block"])
        .withColumn("blocks", array("block"))
    )
    rows = attach_embeddings(vector_assignments, vectors).union(
        attach_embeddings(query_assignments, queries)
    )
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "is_query")


def _score_tiles(
    batches: Iterable[pa.RecordBatch], k: int, dim: int
) -> Iterator[pa.RecordBatch]:
    """Buffer one tile's vectors at a time and score its queries against them as they stream in."""
    current_tile, vector_buffer = None, []
    for batch in batches:
        group_keys = np.column_stack(
            [batch[name].to_numpy() for name in (*_TILE_KEYS, "is_query")]
        )
        starts = np.flatnonzero(np.diff(group_keys, axis=0, prepend=-1).any(axis=1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            *tile_key, is_query = group_keys[start].tolist()
            if tile_key != current_tile:
                current_tile, vector_buffer = tile_key, []
            rows = _unpack_batch(batch.slice(start, end - start), dim)
            if not is_query:
                vector_buffer.append(rows)
            elif vector_buffer:
                yield from _top_scores(
                    *rows, *map(np.concatenate, zip(*vector_buffer)), k
                )


def _unpack_batch(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"], dim)


def _top_scores(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` matches among `vectors`.

    Rounding in a matrix product varies by position, so it is only used to select candidates. These
    are rescored one dimension at a time, so a pair scores the same in every tile and ties are exact.
    """
    chunk_size = max(1, _MAX_SCORES_PER_CHUNK // max(1, len(ids)))
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    for start in range(0, len(queries) if len(ids) else 0, chunk_size):
        chunk_ids, chunk = (
            query_ids[start : start + chunk_size],
            queries[start : start + chunk_size],
        )
        is_not_self = chunk_ids[:, None] != ids
        approx_scores = np.where(is_not_self, chunk @ vectors.T, -np.inf)
        kth = max(0, len(ids) - k)
        threshold = np.partition(approx_scores, kth)[
            :, kth
        ] - 1e-12 * max_norm * np.linalg.norm(chunk, axis=1)
        row, column = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))
        scores = sum(a[row] * b[column] for a, b in zip(chunk.T, vectors.T))
        order = np.lexsort((ids[column], -scores, row))
        top_k = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        arrays = [chunk_ids[row[top_k]], ids[column[top_k]], scores[top_k]]
        yield pa.record_batch(arrays, ["query_id", "vec_id", "score"])


def _select_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = scores.withColumn("rank", dense_rank().over(rank_window))
    return (
        ranked.filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )
