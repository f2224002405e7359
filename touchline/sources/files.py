"""Writers and folder-level readers: Parquet, CSV, per-league folders and
discovery of the tables that carry a key column."""

from __future__ import annotations

import gzip

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_by_league(df: DataFrame, path: str, key: str = "league_key") -> None:
    """One folder per league value.  With dynamic partition overwrite, a
    league absent from ``df`` keeps the folder an earlier run wrote."""
    write_partitioned(df, path, [key])


def write_partitioned(df: DataFrame, path: str, keys: list[str],
                      spread_by: list[str] | None = None) -> None:
    """Replace only the folders of the key values present in ``df``.

    Without ``spread_by``, rows are hash-partitioned on the keys, so each
    folder is written by one task as one file: meant for per-league or
    per-season tables whose folders are bounded in size.  With ``spread_by``
    (columns that order rows inside a folder), rows are range-partitioned on
    keys plus those columns, so a large folder is written by several tasks,
    each holding a contiguous slice, and still gets few files.
    """
    if spread_by:
        df = df.repartitionByRange(*keys, *spread_by)
    else:
        df = df.repartition(*keys)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv_parts(df: DataFrame, path: str, parts: int) -> None:
    """CSV with a header row in each of ``parts`` files, written in parallel."""
    (df.repartition(parts).write.mode("overwrite")
     .option("header", True).csv(path))


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one CSV file with one header row.  Returns the file path.

    The rows are written in parallel as header-less parts, in the dialect that
    ``csv_import`` reads back unchanged.  Where the file system can join
    files (HDFS does), only their names pass through here; elsewhere their bytes are
    copied one after the other, one buffer at a time.  A path that ends in ``.gz`` gets a
    gzip file, whose parts are compressed where they are written.
    """
    from touchline.sources.csv_import import write_delivery
    parts_dir, packed = path + ".parts", path.endswith(".gz")
    write_delivery(df, parts_dir, header=False, compression="gzip" if packed else None)
    jvm, conf, target, fs = _jvm_fs(df.sparkSession, path)
    parts = sorted((s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts_dir))
                    if s.getPath().getName().startswith("part-") and s.getLen()), key=lambda p: p.getName())

    header = (",".join(map(_csv_field, df.columns)) + "\n").encode("utf-8")

    def write(bodies: list) -> None:
        out = fs.create(target, True)
        try:
            # Gzip files may be joined end to end, so header and parts need no packing anew.
            out.write(bytearray(gzip.compress(header) if packed else header))
            for part in bodies:
                stream = fs.open(part)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
                finally:
                    stream.close()
        finally:
            out.close()

    write([])
    if parts and not _joined(df.sparkSession, fs, target, parts):
        write(parts)
    # The parts folder was created by this call, so it is removed here.
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts_dir), True)
    return path


def _joined(spark: SparkSession, fs, target, parts: list) -> bool:
    """Append the parts to ``target`` inside the file system, if it can."""
    array = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(parts))
    for k, part in enumerate(parts):
        array[k] = part
    try:
        fs.concat(target, array)
    except UnsupportedOperationException:
        return False
    return True


def _csv_field(name: str) -> str:
    if any(ch in name for ch in ',"\n'):
        return '"' + name.replace('"', '""') + '"'
    return name


def read_csv(spark: SparkSession, path: str, schema=None,
             null_value: str | None = None) -> DataFrame:
    """CSV with a header row.  With ``schema`` the columns are typed as
    declared (no inference pass over the data); ``null_value`` names the
    text that stands for a missing value, such as ``N/A``."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def discover_tables(spark: SparkSession, root: str, key: str,
                    fmt: str = "parquet") -> list[tuple[str, DataFrame]]:
    """Every table below ``root`` (searched recursively) that has a ``key``
    column, sorted by table name.

    A table is a ``<name>.<fmt>`` file or folder.  Only file listings and
    schemas are read (Parquet footers, or the CSV header with inference off),
    so tables without the key cost no scan.
    """
    jvm, conf, base, fs = _jvm_fs(spark, root)
    suffix = "." + fmt
    found: dict[str, str] = {}
    base_path = fs.makeQualified(base).toString()
    pending = [base]
    while pending:
        for status in sorted(fs.listStatus(pending.pop(0)), key=lambda s: s.getPath().getName()):
            path = status.getPath()
            name = path.getName()
            if name.startswith((".", "_")):
                continue
            if name.endswith(suffix):
                # A second table of a name goes by its place below the root.
                name = name[: -len(suffix)]
                below = path.getParent().toString().removeprefix(base_path).strip("/")
                found[name if name not in found else f"{below}/{name}"] = path.toString()
            elif status.isDirectory():
                pending.append(path)
    tables = []
    for name in sorted(found):
        if fmt == "csv":
            df = spark.read.option("header", True).csv(found[name])
        else:
            df = spark.read.format(fmt).load(found[name])
        if key in df.columns:
            tables.append((name, df))
    return tables


LOG_SCHEMA = "run_id string, last_update timestamp_ntz, status string, " \
    "leagues_updated array<string>"


def append_ingestion_log(spark: SparkSession, log_path: str, run_id: str,
                         run_at, status: str, leagues: DataFrame) -> bool:
    """Append one run row (time, status, sorted leagues) unless ``run_id``
    is logged already, so a restarted run is logged once.  ``leagues`` is a
    one-column DataFrame of the league keys written."""
    existing = _read_log(spark, log_path)
    if existing is not None and existing.filter(F.col("run_id") == run_id).limit(1).count():
        return False
    row = (leagues.agg(F.sort_array(F.collect_set(leagues.columns[0])).alias("leagues_updated"))
           .select(F.lit(run_id).alias("run_id"),
                   F.lit(run_at).cast("timestamp_ntz").alias("last_update"),
                   F.lit(status).alias("status"), "leagues_updated"))
    row.write.mode("append").parquet(log_path)
    return True


def _read_log(spark: SparkSession, log_path: str) -> DataFrame | None:
    jvm, conf, p, fs = _jvm_fs(spark, log_path)
    if not fs.exists(p):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
