"""Readers for the football tables, one Parquet dataset per table.

Known tables are read with their declared schema, so a file that drifts from
the expected layout fails loudly instead of being re-inferred.  Readers are
lazy: Catalyst prunes the columns a job does not use and pushes its filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table by name from ``data_dir`` with its declared schema."""
    schema = schemas.table_schema(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for streaming a table's files.

    A table stored as a folder of Parquet parts is streamed as that folder;
    a table stored as a single file is streamed from its parent folder,
    filtered to its file name.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return data_dir.rstrip("/"), f"{name}.parquet"


def stream_folder(spark: SparkSession, base: str, data_dir: str, name: str) -> str:
    """The folder below ``base`` for a stream's checkpoint and tables.

    A file stream reads each path once, so it would miss a file that was written anew.
    Each run records the files it finds with their times and lengths; when one that
    an earlier run read has changed or gone, the stream starts over in a new folder.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    now = {s.getPath().toString(): (s.getModificationTime(), s.getLen())
           for s in (fs.globStatus(path) if fs.getFileStatus(path).isFile() else fs.listStatus(path))}
    record = f"{base}/_read"
    schema = "run long, path string, modified long, bytes long"
    target = jvm.org.apache.hadoop.fs.Path(record)
    seen = spark.read.schema(schema).parquet(record) if target.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).exists(target) else spark.createDataFrame([], schema)
    last = seen.agg({"run": "max"}).first()[0] or 0
    before = {r.path: (r.modified, r.bytes) for r in seen.filter(seen.run == last).collect()}
    run = last if all(now.get(p) == stamp for p, stamp in before.items()) else last + 1
    new = [(run, p, *stamp) for p, stamp in now.items() if run > last or p not in before]
    if new:
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(record)
    return f"{base}/{run}"


class Tables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
