"""Keyed tables stored as Parquet and updated by idempotent upserts.

The merge is "greatest order wins" per key, so applying batches in any
order, split differently, or twice, yields the same table, and a stopped
upsert can simply be run again.

The table is partitioned by columns that group keys (such as a season); a batch
rewrites only the partitions it touches: those of its rows and those where its
keys live or once lived.  A key that moves leaves a marker row in its old
partition, so no partition runs empty and a repeated batch finds every
partition that it changes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from touchline.operators.matches import newest_per_key

#: False in marker rows, whose key now lives in another partition.
LIVES_HERE = "_lives_here"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(conf)


def _has_data(spark: SparkSession, table_dir: str) -> bool:
    jvm, p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", "."))
               for s in fs.listStatus(p))


def _with_markers(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    stored = StructType([*schema.fields, StructField(LIVES_HERE, BooleanType())])
    return spark.read.schema(stored).parquet(table_dir).select(*stored.names)


def homes(spark: SparkSession, table_dir: str, batch: DataFrame, key: list[str],
          partition_by: list[str]) -> list[Row]:
    """The partitions where the keys of ``batch`` live or once lived: as many
    rows at most as the table has partitions."""
    table, keys = _with_markers(spark, table_dir, batch.schema), batch.select(*key).distinct()
    same = reduce(and_, [table[k].eqNullSafe(keys[k]) for k in key])
    return table.join(keys, same, "left_semi").select(*partition_by).distinct().collect()


def in_partitions(partitions: list[Row]) -> Column:
    """A condition on partition columns alone, so that Spark reads no other folders."""
    return reduce(or_, [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in p.asDict().items()])
                        for p in partitions], F.lit(False))


def upsert_partitioned(spark: SparkSession, table_dir: str, batch: DataFrame, key: list[str],
                       order: list[str], partition_by: list[str]) -> DataFrame:
    """Merge ``batch`` into a table partitioned by ``partition_by``.

    Only the touched partitions are read and rewritten; the merged rows are
    staged below the table folder first, so the table is never read and
    overwritten by the same job.  Returns the whole table.
    """
    from touchline.session import new_run_id
    from touchline.sources.files import write_partitioned
    columns = batch.columns
    others = [c for c in columns if c not in key]
    if not _has_data(spark, table_dir):
        # A first load reads nothing from the table, so it is written directly.
        merged = newest_per_key(batch, key, order, others).withColumn(LIVES_HERE, F.lit(True))
        write_partitioned(merged, table_dir, partition_by, spread_by=key)
        return read_store(spark, table_dir, batch.schema)
    touched = batch.select(*partition_by).distinct().collect() + homes(
        spark, table_dir, batch, key, partition_by)
    rows = (_with_markers(spark, table_dir, batch.schema).filter(in_partitions(list(set(touched))))
            .unionByName(batch.withColumn(LIVES_HERE, F.lit(True))))
    # Of equally new rows a live one beats the markers made from it.
    newest = rows.groupBy(*key).agg(
        F.max(F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                       LIVES_HERE, *others)).alias("_row"),
        F.collect_set(F.struct(*partition_by)).alias("_homes"))
    home = F.struct(*[F.col(f"_row.{c}").alias(c) for c in partition_by])
    merged = newest.withColumn("_home", F.explode("_homes")).select(
        *key, *[F.col(f"_row.{c}").alias(c) for c in others if c not in partition_by],
        *[F.col(f"_home.{c}").alias(c) for c in partition_by],
        (F.col(f"_row.{LIVES_HERE}") & (F.col("_home") == home)).alias(LIVES_HERE))
    staged = f"{table_dir}/_staging/{new_run_id()}"
    merged.write.parquet(staged)
    write_partitioned(spark.read.schema(merged.schema).parquet(staged), table_dir, partition_by,
                      spread_by=key)
    # The staging folder was made by this call and is removed by it.
    jvm, p, fs = _fs(spark, staged)
    fs.delete(p, True)
    return read_store(spark, table_dir, batch.schema)


def read_store(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The table's current rows, one per key."""
    return _with_markers(spark, table_dir, schema).filter(LIVES_HERE).select(*schema.names)
