"""Exact nearest vectors by inner product, through coarse approximations.

Vectors are kept in blocks with a small cell number for each component.  For a query,
the cells bound every vector's score from both sides.  Exact vectors are then read from
the highest upper bound down, until no vector left can reach the best ones found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.llm.storage import stored

CELLS = 64
#: Groups that the blocks of vectors are dealt into for each block of queries.
SALTS = 48


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector) with components floor(scale * x); vectors null or with a null or non-finite component are left out."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return vectors.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).where(sound).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"))


def to_blocks(rows: int):
    """(id, vector) rows to blocks of at most ``rows``: ids, width and components, shorter vectors filled up with 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                sizes = np.asarray(part.column(1).value_lengths()).astype(np.int64)
                block = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
                block[np.arange(block.shape[1]) < sizes[:, None]] = np.asarray(part.column(1).flatten())
                ids = np.asarray(part.column(0))
                yield pa.record_batch(
                    [pa.array([ids.tobytes()], pa.binary()), pa.array([block.shape[1]], pa.int32()), pa.array([block.tobytes()], pa.binary())],
                    names=["ids", "width", "vectors"],
                )

    return run


def best_of_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its row, and the ids and scores of the k best vectors of the block."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    step = (high - low) // CELLS + 1
    cells = ((vectors - low) // step).astype(np.uint8)
    floor = (cells * step + low).astype(np.float64)
    exact = queries.astype(np.float64)
    lower = exact @ floor.T
    slack = np.abs(exact) @ np.abs(np.stack([low, high])).max(axis=0).astype(np.float64) * 1e-12 + 1
    above = np.maximum(exact, 0) @ (step - 1).astype(np.float64) + slack
    below = np.minimum(exact, 0) @ (step - 1).astype(np.float64) - slack
    for q in range(len(queries)):
        other = np.flatnonzero(ids != own[q])
        if not len(other):
            continue
        base = lower[q, other]
        enough = np.partition(base, len(base) - k)[len(base) - k] + below[q] if len(base) > k else -np.inf
        maybe = other[base + above[q] >= enough]
        maybe = maybe[np.argsort(-lower[q, maybe], kind="stable")]
        scores = np.zeros(0, np.int64)
        # read exact vectors in the order of their bounds until the kth best is certain
        for at in range(0, len(maybe), 64):
            if at >= k and lower[q, maybe[at]] + above[q] < np.partition(scores, len(scores) - k)[len(scores) - k]:
                break
            scores = np.concatenate([scores, vectors[maybe[at : at + 64]] @ queries[q]])
        read = ids[maybe[: len(scores)]]
        best = np.lexsort((read, -scores))[:k]
        yield q, read[best], scores[best]


def search_blocks(k: int):
    def matrix(data, width: int, n: int) -> np.ndarray:
        return np.frombuffer(data.as_buffer(), np.int64).reshape(n, width) if width else np.zeros((n, 0), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, width, vectors, own, other, queries in zip(*batch.columns):
                ids, own = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(own.as_buffer(), np.int64)
                vectors, queries = matrix(vectors, width.as_py(), len(ids)), matrix(queries, other.as_py(), len(own))
                both = min(vectors.shape[1], queries.shape[1])
                found = list(best_of_block(queries[:, :both], vectors[:, :both], ids, own, k))
                if found:
                    asked = np.concatenate([np.full(len(i), own[q]) for q, i, _ in found])
                    yield pa.record_batch([pa.array(asked), pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))], names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", rows: int = 2048) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Queries are the vectors whose id is divisible by ``every``.  Components are first made whole numbers,
    floor(``scale`` * x).  Equal scores go to the smaller id.  A vector with a null or non-finite component
    takes no part; of vectors of different lengths, the missing components are 0.  Rows
    that repeat an id are candidates each, but one query: the smallest vector.
    """
    spark = vectors.sparkSession
    usable = whole_vectors(vectors, id_col, vector_col, scale)
    blocks = stored(usable.mapInArrow(to_blocks(rows), "ids binary, width int, vectors binary"), "vector-blocks")
    asked = usable.where(F.col("id") % every == 0).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = stored(asked.mapInArrow(to_blocks(rows), "ids binary, width int, vectors binary").withColumn("q", F.monotonically_increasing_id()), "query-blocks")
    # one number for every few thousand queries
    numbers = [row["q"] for row in asked.select("q").collect()]
    if not numbers:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    dealt = blocks.withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(SALTS))).withColumn("q", F.explode(F.lit(numbers)))
    copies = asked.select("q", F.col("ids").alias("own"), F.col("width").alias("other"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    pairs = dealt.join(copies.withColumn("salt", F.col("salt").cast("long")), ["q", "salt"]).select("ids", "width", "vectors", "own", "other", "queries")
    found = pairs.mapInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
