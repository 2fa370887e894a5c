"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash table projects vectors on a few random normal directions and cuts each
projection into cells; a bucket is one cell per direction.  A query visits a
table's buckets from the likeliest on, as a near vector's projections are
normal around the query's own, until they hold a near vector with the wanted
probability and enough candidates for a full answer, or none is left.  The
candidates of all tables are merged and then ranked by their exact inner
product in double precision.

Largest inner product becomes nearest direction by one more component that
gives all vectors the same length.  Every task indexes its own part of the
vectors and answers the queries, which come in blocks of bounded size, with
its best few; only these are shuffled.  Equal vectors are scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.llm import tables

NEAREST = 20
TABLES = 2
DIRECTIONS = 3
CELL = 1.0
CELLS = range(-4, 4)
#: Cosine of a near vector that the visiting order assumes, and the wanted probability per table.
NEAR, FOUND = 0.35, 0.75
#: Queries sent to the executors at a time, and vectors that a task indexes at a time.
BLOCK_QUERIES = 20_000
BLOCK_VECTORS = 50_000
#: Inner products that a task holds at a time.
SCORES_PER_STEP = 4_000_000

_GRID = np.array(list(product(range(len(CELLS)), repeat=DIRECTIONS)))


class HashTables:
    """Directions and offsets of all tables, the same wherever they are made."""

    def __init__(self, width: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((TABLES, DIRECTIONS, width + 1))
        self.offsets = rng.uniform(0, CELL, (TABLES, DIRECTIONS))

    def buckets(self, table: int, unit: np.ndarray) -> np.ndarray:
        """Bucket numbers of unit vectors; the outer cells are open-ended."""
        cells = np.floor((unit @ self.directions[table].T + self.offsets[table]) / CELL).astype(int)
        cells = np.clip(cells, CELLS[0], CELLS[-1]) - CELLS[0]
        return cells @ len(CELLS) ** np.arange(DIRECTIONS)[::-1]

    def visited(self, table: int, unit: np.ndarray, held: np.ndarray | None = None, least: int = 0) -> np.ndarray:
        """Per query and bucket, whether the query visits it.

        With ``held``, the number of vectors in each bucket, a query goes on
        until it has met at least ``least`` of them.
        """
        own = unit @ self.directions[table].T + self.offsets[table]
        centre = NEAR * (own - self.offsets[table]) + self.offsets[table]
        edges = np.array([*CELLS, CELLS[-1] + 1], dtype=float) * CELL
        edges[0], edges[-1] = -np.inf, np.inf
        below = np.vectorize(erf)((edges - centre[..., None]) / sqrt(2 * (1 - NEAR**2)))
        success = np.diff(below, axis=-1) / 2  # query, direction, cell
        chance = np.prod([success[:, i, _GRID[:, i]] for i in range(DIRECTIONS)], axis=0)
        order = np.argsort(-chance, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)
        before = np.hstack([np.zeros((len(unit), 1)), reached[:, :-1]])
        out = np.zeros(chance.shape, dtype=bool)
        on = before < FOUND
        if held is not None:
            on |= np.cumsum(held[order], axis=1) - held[order] < least
        np.put_along_axis(out, order, on, 1)
        return out


def _matrix(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    return batch["vec_id"].to_numpy(), batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _directions(queries: np.ndarray) -> np.ndarray:
    """Queries at length 1, with 0 as the component that vectors get."""
    return np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])


def pair_scores(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Inner products of single pairs."""
    steps = range(0, len(q), 100_000)
    return np.concatenate([(queries[q[i : i + 100_000]] * vectors[r[i : i + 100_000]]).sum(1) for i in steps])


def candidate_scores(queries: np.ndarray, vectors: np.ndarray, buckets: list, visits: list) -> np.ndarray:
    """Inner product of each query and each of its candidates from any table, computed once; others are -inf."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    order = np.argsort(buckets[0], kind="stable")
    kinds, starts = np.unique(buckets[0][order], return_index=True)
    for bucket, rows in zip(kinds, np.split(order, starts[1:])):
        asked = np.flatnonzero(visits[0][:, bucket])
        scores[np.ix_(asked, rows)] = queries[asked] @ vectors[rows].T
    for bucket, visit in zip(buckets[1:], visits[1:]):
        q, r = np.nonzero(visit[:, bucket] & (scores == -np.inf))
        if len(q):
            scores[q, r] = pair_scores(queries, vectors, q, r)
    return scores


def best_of_block(ids, vectors, query_ids, queries, hashes, visits, longest, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates in one block of vectors: (query place, vec_id, score)."""
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(1)])
    first, kind = np.flatnonzero(new), np.cumsum(new) - 1
    same = np.diff(np.append(first, len(ids)))
    vectors = vectors[first]
    scaled = vectors / longest
    unit = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))])
    buckets = [hashes.buckets(table, unit) for table in range(TABLES)]
    for table, bucket in enumerate(buckets):
        held = np.bincount(bucket, weights=same, minlength=len(_GRID))
        few = np.flatnonzero(visits[table].astype(np.float32) @ held.astype(np.float32) < k + 1)
        if len(few):
            visits = [v.copy() if t == table else v for t, v in enumerate(visits)]
            visits[table][few] = hashes.visited(table, _directions(queries[few]), held, k + 1)
    found = [(np.zeros(0, int), np.zeros(0, int))]
    step = max(1, SCORES_PER_STEP // len(vectors))
    for at in range(0, len(queries), step):
        scores = candidate_scores(queries[at : at + step], vectors, buckets, [v[at : at + step] for v in visits])
        if len(vectors) > k + 1:  # one more, as the query itself may be among them
            least = np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
            q, r = np.nonzero((scores >= least - 1e-9 * np.abs(least)) & (scores > -np.inf))
        else:
            q, r = np.nonzero(scores > -np.inf)
        found.append((at + q, r))
    q, r = (np.concatenate(x) for x in zip(*found))
    if not len(q):
        return q, r, np.zeros(0)
    score = pair_scores(queries, vectors, q, r)
    n = np.minimum(same[r], k + 1)  # of equal vectors, the smallest ids are enough
    place = np.repeat(first[r] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    q, score, vec = np.repeat(q, n), np.repeat(score, n), ids[place]
    other = vec != query_ids[q]
    q, score, vec = q[other], score[other], vec[other]
    order = np.lexsort((vec, -score, q))
    q, score, vec = q[order], score[order], vec[order]
    start = np.flatnonzero(np.concatenate([[True], q[1:] != q[:-1]])) if len(q) else np.zeros(0, int)
    keep = np.arange(len(q)) - np.repeat(start, np.diff(np.append(start, len(q)))) < k
    return q[keep], vec[keep], score[keep]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest rows of ``vectors`` found.

    Both tables hold (vec_id, embedding).  Nearness is the inner product in
    double precision; ties go to the smaller vec_id; a query is not its own
    neighbour.  Vectors that are null, zero, of another length than most, or
    hold null or non-finite components take no part.
    """
    spark = vectors.sparkSession
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = norm.isNotNull() & (norm > 0) & (norm < float("inf"))  # NaN is above infinity
    vectors, queries = (x.select("vec_id", "embedding").where(usable & F.col("vec_id").isNotNull()) for x in (vectors, queries))
    shape = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    shape = shape.orderBy(F.desc("n"), "width").first()
    schema = "query_id long, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, longest = shape.width, shape.longest
    vectors, queries = (x.where(F.size("embedding") == width) for x in (vectors, queries))
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    found = None
    for block in range(blocks):
        # Each block is bounded: an even share of the queries by hash.
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        shared = spark.sparkContext.broadcast(_matrix(mine.to_batches()[0], width) if len(mine) else (np.zeros(0, int), np.zeros((0, width))))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            hashes = HashTables(width)
            unit = _directions(asked)
            visits = [hashes.visited(t, unit) for t in range(TABLES)] if len(asked) else []
            held, n = [], 0

            def answer() -> pa.RecordBatch:
                ids, own = (np.concatenate(x) for x in zip(*held))
                q, vec, score = best_of_block(ids, own, query_ids, asked, hashes, visits, longest, k)
                return pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(vec), pa.array(score)], names=["query_id", "vec_id", "score"])

            for batch in batches:
                if batch.num_rows and len(asked):
                    held.append(_matrix(batch, width))
                    n += batch.num_rows
                if n >= BLOCK_VECTORS:
                    yield answer()
                    held, n = [], 0
            if held:
                yield answer()

        part = vectors.mapInArrow(run, schema)
        if blocks > 1:  # the executors need one block of queries at a time
            part = tables.stored(part, "neighbours")
            shared.destroy()
        found = part if found is None else found.union(part)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = tables.read(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
