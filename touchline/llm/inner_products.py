"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are ranged by length into buckets.  The longest bucket gives every query a
first bound on its k-th score.  In each other bucket that bound, divided by both
lengths, is the least cosine a vector needs: above 1 the bucket is passed over by
length alone; close to 1 the query's largest coordinate narrows down which vectors
can reach it; else the whole bucket is multiplied out.  What is left is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import stored

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
#: From this least cosine on, one coordinate decides first which vectors to multiply.
NARROW_COSINE = 0.95

_BLOCK = "ids binary, vectors binary, width int, longest double"


def _matrix(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors, np.float64).reshape(-1, width)


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Pack ids and vectors (shorter ones end in zeros) into blocks of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            sizes = pc.list_value_length(part.column(1)).to_numpy()
            matrix = np.zeros((part.num_rows, max(1, int(sizes.max()))))
            matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(part.column(1)).to_numpy()
            longest = float(np.sqrt((matrix**2).sum(1)).max())
            yield pa.record_batch({"ids": [part.column(0).to_numpy().tobytes()], "vectors": [matrix.tobytes()],
                                   "width": pa.array([matrix.shape[1]], pa.int32()), "longest": [longest]})


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
         bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the places and scores of its k best vectors, if they reach its bound."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, lengths = queries[:, :width], np.sqrt((queries**2).sum(1))
    vectors, norms = vectors[:, :width], np.sqrt((vectors**2).sum(1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(bounds > 0, bounds / (lengths * norms.max()), -1.0)
    open_queries = np.flatnonzero((cosine <= 1 + 1e-9) | (bounds <= 0))
    narrow = cosine[open_queries] >= NARROW_COSINE
    directions = vectors / np.maximum(norms, 1e-300)[:, None] if narrow.any() else None
    wide = open_queries[~narrow]
    products = iter(queries[wide] @ vectors.T)
    for q in np.sort(open_queries):
        if cosine[q] >= NARROW_COSINE:
            focus = int(np.abs(queries[q]).argmax())
            x, c = queries[q, focus] / lengths[q], min(cosine[q], 1.0)
            slack = np.sqrt(max(0.0, 1 - x * x) * (1 - c * c)) + 1e-9
            near = np.flatnonzero(np.abs(directions[:, focus] - x * c) <= slack + abs(x) * (1 - c))
            scores = vectors[near] @ queries[q]
        else:
            near, scores = np.arange(len(ids)), next(products)
        good = np.flatnonzero((scores >= bounds[q]) & (ids[near] != query_ids[q]))
        if len(good) > k:
            good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
            good = good[np.lexsort((ids[near[good]], -scores[good]))[:k]]
        yield q, near[good], scores[good]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k largest inner products.

    Both sides have vec_id and ``vector`` (array of doubles).  Rows with the query's
    own id are left out and ties go to the smaller id; a query row held twice asks once.  Rows with a null id or a
    vector that is null or holds null or non-finite components take no part;
    missing last components count as 0.  Fewer than k others give fewer rows.
    """
    def usable(frame: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return frame.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd)

    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows = usable(vectors)
    buckets = stored(rows.repartitionByRange(max(1, -(-rows.count() // BUCKET_ROWS)), length.desc(), "vec_id")
                     .mapInArrow(lambda b: _pack(b, BUCKET_ROWS), _BLOCK), "vector-buckets")
    # One bucket at most, of a fixed number of rows.
    seed = buckets.orderBy(F.desc("longest"), "ids").limit(1).collect()
    asked = usable(queries).distinct()
    packed = asked.repartition(max(1, -(-asked.count() // QUERY_ROWS))).mapInArrow(lambda b: _pack(b, QUERY_ROWS), _BLOCK)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = _matrix(seed[0]["ids"], seed[0]["vectors"], seed[0]["width"])
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                query_ids, asked = _matrix(row["ids"], row["vectors"], row["width"])
                bounds = np.full(len(query_ids), -np.inf)
                for q, _, scores in best(query_ids, asked, ids, matrix, k, bounds.copy()):
                    if len(scores) == k:
                        bounds[q] = scores.min()
                lengths = np.sqrt((asked**2).sum(1))
                # A vector as long as this can reach the bound of one query at least.
                least = np.where(bounds > 0, bounds / np.maximum(lengths, 1e-300), 0).min() * (1 - 1e-9)
                out.append(row | {"bounds": bounds.tobytes(), "least": float(least)})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()), ("longest", pa.float64()), ("bounds", pa.binary()), ("least", pa.float64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, asked = _matrix(row["query_ids"], row["queries"], row["query_width"])
                ids, matrix = _matrix(row["ids"], row["vectors"], row["width"])
                found = list(best(query_ids, asked, ids, matrix, k, np.frombuffer(row["bounds"])))
                many = [len(near) for _, near, _ in found]
                if sum(many):
                    yield pa.record_batch({
                        "query_id": np.repeat(query_ids[[q for q, _, _ in found]], many),
                        "vec_id": ids[np.concatenate([near for _, near, _ in found])],
                        "score": np.concatenate([s for _, _, s in found]).astype(np.int64)})

    if not seed:
        return asked.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).where("false")
    bounded = stored(packed.mapInArrow(bound, _BLOCK + ", bounds binary, least double").withColumn("block", F.xxhash64("ids", "vectors")), "query-blocks")
    numbered = buckets.withColumn("bucket", F.xxhash64("ids"))
    # Only numbers and lengths of blocks meet here; vectors go where the lengths allow a find.
    visits = (bounded.select("block", "least").crossJoin(numbered.select("bucket", F.col("longest").alias("reach")))
              .where("reach >= least").select("block", "bucket").distinct())
    asking = bounded.select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.col("width").alias("query_width"), "bounds")
    found = (numbered.join(visits.join(asking, "block"), "bucket").drop("bucket", "block", "longest")
             .select("ids", "vectors", "width", "query_ids", "queries", "query_width", "bounds").mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th embedding, in steps of 1/64.

    An empty table gives an empty result.
    """
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite).select("vec_id", steps.alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 20 = 0"), 20)
