"""Clustering of vectors around centroids, in whole numbers, by lookup tables.

Components are stored as codes of the values that occur in a block of vectors.  Each
round tabulates the squared difference between every such value and every centroid, one
dimension after the other; a distance is then a sum of table entries.  All sums are exact, so
the result doesn't depend on how rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import stored

DIMENSIONS = 64
CENTROIDS = 8
ROUNDS = 10
STEPS = 1024
SEED = 3
#: Components from this size on count as not finite: squared distances would pass 64 bits.
LARGEST = 1 << 17

_BLOCK = "ids binary, codes binary, numbers binary, sizes binary"


def _encode(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Pack vectors into blocks: for each dimension, its distinct numbers and a code for each row."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1 << 16):
            part = batch.slice(start, 1 << 16)
            matrix = pc.list_flatten(part.column(1)).to_numpy().reshape(-1, width)
            found = [np.unique(column, return_inverse=True) for column in matrix.T]
            yield pa.record_batch({
                "ids": [part.column(0).to_numpy().tobytes()],
                "codes": [np.stack([codes for _, codes in found]).astype(np.uint16).tobytes()],
                "numbers": [np.concatenate([numbers for numbers, _ in found]).tobytes()],
                "sizes": [np.array([len(numbers) for numbers, _ in found]).tobytes()]})


class Block:
    """One block of vectors, read back."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.numbers, sizes = np.frombuffer(row["numbers"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.dimension = np.repeat(np.arange(len(sizes)), sizes)
        self.places = np.frombuffer(row["codes"], np.uint16).reshape(len(sizes), -1) + (np.cumsum(sizes) - sizes)[:, None]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid (ties: smaller number)."""
        table = (self.numbers[:, None] - centroids.T[self.dimension]) ** 2
        distance = np.zeros((len(self.ids), len(centroids)), np.int64)
        for places in self.places:
            distance += table[places]
        cluster = distance.argmin(1)
        return cluster, distance[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, count: int) -> np.ndarray:
        """The vectors' sum for each cluster, with their number in front."""
        total = np.zeros((count, len(self.places) + 1), np.int64)
        for k in np.unique(cluster):
            rows = cluster == k
            total[k] = [rows.sum(), *self.numbers[self.places[:, rows]].sum(1)]
        return total


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                total += block.sums(block.nearest(centroids)[0], len(centroids))
        cluster, place = np.nonzero(total)
        yield pa.record_batch({"cluster": cluster.astype(np.int32), "place": place.astype(np.int32), "total": total[cluster, place]})

    # One row for each cluster and dimension reaches the driver, however many vectors there are.
    rows = (blocks.mapInArrow(partial, "cluster int, place int, total long").groupBy("cluster", "place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    total = {(r.cluster, r.place): int(r.total) for r in rows}
    return np.array([[total.get((k, d + 1), 0) // total[k, 0] for d in range(len(old))] if (k, 0) in total else old
                     for k, old in enumerate(centroids)], np.int64)


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, width: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 of every vector.

    ``vectors`` has vec_id (long) and ``vector`` (whole numbers).  Vectors that are null, hold
    null or have another number of components than ``width`` take no part, nor do rows without
    an id.  The first centroids are the vectors whose ids, after the seed, have the smallest SHA-256
    digests; equal rows count as often as they come.  With fewer vectors than ``count`` there are
    fewer clusters, and an empty table gives an empty one.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")).where(
        (F.size("vector") == width) & ~F.exists("vector", lambda x: x.isNull()) & F.col("vec_id").isNotNull())
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(digest, "vector").limit(count).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, width)
    blocks = stored(usable.mapInArrow(lambda b: _encode(b, width), _BLOCK), "vector-codes")
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(blocks, centroids)
        if (before == centroids).all():
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                cluster, distance = block.nearest(centroids)
                yield pa.record_batch({"vec_id": block.ids, "cluster": cluster.astype(np.int32), "distance": distance})

    assigned = stored(blocks.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids.tolist()]).cast("array<string>")
    spread = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    inertia = F.array(*[F.lit(spread.get(k, 0)) for k in range(len(centroids))]).cast("array<long>")
    return assigned.select("vec_id", "cluster", "distance", F.get(inertia, "cluster").alias("cluster_inertia"),
                           F.lit(sum(spread.values())).cast("long").alias("inertia"), F.get(digests, "cluster").alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings, in steps of 1/1024."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS))
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").where(~odd).select("vec_id", steps.alias("vector")))
