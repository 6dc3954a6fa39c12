"""Nearest neighbours by largest inner product, with collision-counting hashing.

One more component makes all vectors equally long, so that the largest inner
product is the smallest distance. Each of PROJECTIONS random directions keeps
the vectors sorted by their projection. A query opens a window around its own
projection in each of them and widens all windows step by step (virtual
rehashing); vectors that lie in enough windows are compared exactly.

Vectors are dealt to blocks by id, and every block sees every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROJECTIONS = 96
#: Windows of a query that a vector must share to be compared.
COLLISIONS = 76
#: Windows grow until this share of a block's different vectors, and MIN_COMPARED, collide.
COMPARED, MIN_COMPARED = 0.15, 200
FIRST_WIDTH, GROWTH = 0.2, 1.15
BLOCK_ROWS, QUERY_ROWS = 8192, 16384


def _distinct(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Different vectors, each with its ``most`` smallest ids."""
    ids, at = np.unique(ids, return_index=True)
    vectors = np.ascontiguousarray(vectors[at])
    rows = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    _, first, group = np.unique(rows, return_index=True, return_inverse=True)
    order = np.argsort(group, kind="stable")
    ends = np.cumsum(np.bincount(group))
    return vectors[first], [ids[order[a:min(b, a + most)]] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def search(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, sought: np.ndarray, k: int, longest: float) -> Iterator[tuple[int, int, float]]:
    """(query, id, inner product): for each query the k best of one block that are found."""
    vectors, members = _distinct(ids, vectors, k + 1)
    exact = vectors.astype(float)
    unit = exact / longest
    directions = np.random.default_rng(5).standard_normal((exact.shape[1] + 1, PROJECTIONS))
    spare = np.sqrt(np.maximum(0.0, 1.0 - (unit * unit).sum(axis=1)))
    places = unit @ directions[:-1] + spare[:, None] * directions[-1]
    order = np.argsort(places, axis=0)
    places, order = np.asfortranarray(np.take_along_axis(places, order, axis=0)), np.asfortranarray(order.astype(np.int32))
    sought = sought.astype(float)
    own = sought / np.linalg.norm(sought, axis=1)[:, None] @ directions[:-1]
    enough = min(len(exact), max(MIN_COMPARED, k + 1, int(COMPARED * len(exact))))

    def collide(q: int, width: float) -> np.ndarray:
        """Vectors in enough windows of a query, found by counting the windows that they are not in."""
        low, high = (np.array([np.searchsorted(column, x) for column, x in zip(places.T, own[q] + s * width, strict=True)]) for s in (-1, 1))
        outside = np.concatenate([x for column, a, b in zip(order.T, low, high, strict=True) for x in (column[:a], column[b:])])
        return np.flatnonzero(np.bincount(outside, minlength=len(exact)) <= PROJECTIONS - COLLISIONS)

    reached: list[float] = []
    for q in range(len(queries)):
        # Most queries need about the same width, so start a little below it.
        width = float(np.median(reached[:25])) / GROWTH if len(reached) >= 5 else FIRST_WIDTH
        while len(found := collide(q, width)) < enough:
            width *= GROWTH
        reached.append(width)
        scores = (exact[found] * sought[q]).sum(axis=1)
        if len(found) > k + 1:
            best = scores >= np.partition(scores, -k - 1)[-k - 1]
            found, scores = found[best], scores[best]
        hits = [(-s, int(x)) for f, s in zip(found, scores, strict=True) for x in members[f] if x != queries[q]]
        yield from ((int(queries[q]), x, -float(s)) for s, x in sorted(hits)[:k])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its k nearest vectors found, without the query's own row.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id. Vectors that are NULL or zero, that hold NULLs or
    non-finite numbers, or that have another length than most, take no part.
    Rows with the same vec_id count as one vector.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
        return rows.withColumn("square", square).where("square > 0 AND square < double('infinity')").withColumn("size", F.size("embedding"))

    rows, asked = usable(vectors), usable(queries)
    shapes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max("square")).alias("longest"))
    shape = shapes.orderBy(F.desc("n"), "size").first()
    size, n, longest = shape or (0, 0, 1.0)
    asked = asked.where(F.col("size") == size)
    blocks, groups = -(-n // BLOCK_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1

    def deal(rows: DataFrame, sought: bool) -> DataFrame:
        part = [F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int") for m in (blocks, groups)]
        every = [F.explode(F.sequence(F.lit(0), F.lit(m - 1))) for m in (blocks, groups)]
        return rows.select((every[0] if sought else part[0]).alias("block"), (part[1] if sought else every[1]).alias("group"),
                           F.lit(sought).alias("sought"), "vec_id", "embedding")

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        flat = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        ids, sought = table.column("vec_id").to_numpy(), table.column("sought").to_numpy()
        queries, at = np.unique(ids[sought], return_index=True)
        found = list(search(ids[~sought], flat[~sought], queries, flat[sought][at], k, longest)) if len(queries) and not sought.all() else []
        return pa.table([pa.array([x[i] for x in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    dealt = deal(rows.where(F.col("size") == size), False).unionByName(deal(asked, True))
    found = dealt.groupBy("block", "group").applyInArrow(run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
