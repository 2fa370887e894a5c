"""Exact integer k-means whose assignments a table of pivot distances shortens.

The distances of every vector to a few fixed pivots are computed once and
stored beside the vector.  By the triangle inequality, a centroid is at least
as far from a vector as their distances to any pivot differ.  Each round
compares these bounds with the distance to the most promising centroid and
computes exact integer distances only to the centroids that could still be as
near.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import tables

WIDTH = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Squared integer length up to which every squared distance fits a 64-bit integer.
MOST_SQUARED_LENGTH = float(2**60)
ROWS_PER_STEP = 20_000
#: Distances come from rounded roots, so bounds give way by this share of the lengths involved.
ROUNDING = 1e-9


def _integers(batch: pa.RecordBatch, width: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows with a usable vector, and their integer components."""
    batch = batch.filter(pc.equal(pc.list_value_length(batch["embedding"]), width))
    values = pc.fill_null(pc.cast(batch["embedding"].flatten(), pa.float64()), np.nan).to_numpy().reshape(-1, width)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(SCALE * values)
        usable = (scaled**2).sum(axis=1) <= MOST_SQUARED_LENGTH  # false for NaN and infinity as well
    return batch.filter(pa.array(usable)), scaled[usable].astype(np.int64)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of every point to each of a few others, rounded."""
    return np.stack([np.sqrt(((points - x) ** 2).sum(axis=1).astype(np.float64)) for x in others], axis=1)


def pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, point, to_pivots): integer components and pivot distances, as little-endian 64-bit numbers."""
    width = pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                rows, points = _integers(batch.slice(at, ROWS_PER_STEP), width)
                columns = [[x.tobytes() for x in part] for part in (points, _distances(points, pivots))]
                yield pa.RecordBatch.from_arrays(
                    [rows["vec_id"], *(pa.array(x, pa.binary()) for x in columns)],
                    names=["vec_id", "point", "to_pivots"],
                )

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, point binary, to_pivots binary")


def nearest(
    points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each point's nearest centroid (ties: the smaller number), the squared distance, and how many were computed."""
    between = _distances(centroids, pivots)
    bounds = np.zeros((len(points), len(centroids)))
    for i in range(len(pivots)):
        mine, theirs = to_pivots[:, i, None], between[None, :, i]
        np.maximum(bounds, np.abs(mine - theirs) - ROUNDING * (mine + theirs), out=bounds)
    rows = np.arange(len(points))
    best = bounds.argmin(axis=1)
    least = ((points - centroids[best]) ** 2).sum(axis=1)
    computed = len(points)
    first, reach = best.copy(), np.sqrt(least.astype(np.float64)) * (1 + ROUNDING)
    for number in range(len(centroids)):
        near = rows[(bounds[:, number] <= reach) & (first != number)]
        found = ((points[near] - centroids[number]) ** 2).sum(axis=1)
        computed += len(near)
        closer = (found < least[near]) | ((found == least[near]) & (number < best[near]))
        best[near[closer]], least[near[closer]] = number, found[closer]
    return best, least, computed


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray):
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_PER_STEP):
            rows = batch.slice(at, ROWS_PER_STEP)
            points = np.frombuffer(b"".join(rows["point"].to_pylist()), "<i8").reshape(-1, centroids.shape[1])
            to_pivots = np.frombuffer(b"".join(rows["to_pivots"].to_pylist()), "<f8").reshape(-1, len(pivots))
            yield rows, points, *nearest(points, to_pivots, centroids, pivots)[:2]


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round; sums are exact, and a cluster without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, points, cluster, _ in _assigned(batches, centroids, pivots):
            for number in np.unique(cluster).tolist():
                own = points[cluster == number]
                yield pa.RecordBatch.from_pydict(
                    {
                        "cluster": pa.array([number] * own.shape[1], pa.int32()),
                        "place": pa.array(range(own.shape[1]), pa.int32()),
                        "total": own.sum(axis=0),
                        "n": pa.array([len(own)] * own.shape[1], pa.int64()),
                    }
                )

    sums = (
        table.select("point", "to_pivots")
        .mapInArrow(run, "cluster int, place int, total long, n long")
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    )
    centroids = centroids.copy()
    for row in sums.collect():  # one row per centroid and component
        centroids[row.cluster, row.place] = int(row.total) // row.n
    return centroids


def first_centroids(vectors: DataFrame, clusters: int, width: int, seed: int) -> np.ndarray:
    """The usable vectors whose ids, hashed with the seed, come first."""

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_STEP):
                rows, points = _integers(batch.slice(at, ROWS_PER_STEP), width)
                yield pa.RecordBatch.from_arrays([rows["vec_id"], pa.array(list(points), pa.list_(pa.int64()))], ["id", "point"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = (
        vectors.select("vec_id", "embedding")
        .mapInArrow(usable, "id long, point array<long>")
        .orderBy(order.asc_nulls_last(), "point")
        .limit(clusters)
    )
    return np.array([r.point for r in first.collect()], dtype=np.int64).reshape(-1, width)


def cluster(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable row of ``vectors`` (vec_id, embedding), and the final centroids.

    Components count as ``floor(1024 * x)``; ``distance`` is squared.  Vectors
    that are null, have another width or hold a null or non-finite component
    take no part, nor do those whose squared distances would not fit 64 bits
    (lengths over a million).  With fewer vectors than clusters, each starts a
    cluster; an empty table gives no rows.  Rows repeat as often as they
    occur, also with a null or repeated vec_id; other columns are ignored.
    """
    centroids = first_centroids(vectors, clusters, width, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    pivots = centroids
    table = tables.stored(pivot_table(vectors, pivots), "pivot-table")
    for _ in range(rounds):
        moved = _moved(table, centroids, pivots)
        if np.array_equal(moved, centroids):
            break  # every later round would repeat this one
        centroids = moved
    final = centroids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, number, distance in _assigned(batches, final, pivots):
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], pa.array(number, pa.int32()), pa.array(distance, pa.int64())],
                names=["vec_id", "cluster", "distance"],
            )

    return table.mapInArrow(run, "vec_id long, cluster int, distance long"), final


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every 64-component embedding with its cluster, distance, inertia and its centroid's digest."""
    assigned, centroids = cluster(tables.read(spark, source_dir, "embeddings"))
    assigned = tables.stored(assigned, "clusters")
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    known = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), x) for i, x in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
