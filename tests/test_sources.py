"""Sources and sinks: CSV, table discovery, per-league
folders and the fee-list parser, checked by exact round trips."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from touchline.functions.fees import max_listed_fee
from touchline.session import shared_dir
from touchline.sources import files
from touchline.sources.tables import read_table

from oracle import assert_same_rows, rows_of_spark


def test_csv_round_trip_keeps_rows_and_types(spark, odd, scratch):
    df = read_table(spark, odd, "transfers")
    path = os.path.join(scratch, "transfers_csv")
    files.write_csv_parts(df, path, 3)
    back = files.read_csv(spark, path, schema=df.schema)
    assert back.schema == df.schema
    assert_same_rows(rows_of_spark(back), rows_of_spark(df), label="csv")


def test_single_csv_has_one_header(spark, sf0001, scratch):
    df = read_table(spark, sf0001, "teams")
    path = files.write_single_csv(df, os.path.join(scratch, "teams.csv"))
    lines = open(path, encoding="utf-8").read().splitlines()
    assert lines[0] == ",".join(df.columns)
    assert len(lines) == df.count() + 1
    assert not os.path.exists(path + ".parts")


def test_discover_keyed_tables(spark, sf0001):
    found = [name for name, _ in files.discover_tables(spark, sf0001, "player_id")]
    assert found == ["player_valuations", "players", "transfers"]


def test_per_league_folders_keep_absent_leagues(spark, scratch):
    path = os.path.join(scratch, "tables")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "league_key string, rank int")
    files.write_by_league(first, path)
    files.write_by_league(spark.createDataFrame([("a", 5)], "league_key string, rank int"), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path)
                 .select("league_key", "rank").collect())
    assert got == [("a", 5), ("b", 2)]


@pytest.mark.parametrize("text,want", [("0.0, 500000.0", 500000.0), ("1.0, N/A", None),
                                       (None, None), ("", None), ("250.5", 250.5)])
def test_max_listed_fee(spark, text, want):
    got = spark.range(1).select(max_listed_fee(F.lit(text).cast("string"))).first()[0]
    assert got == want


def test_nested_tables_of_one_name_are_all_found(spark, scratch):
    for place, ids in (("a", [1]), ("b", [2])):
        spark.createDataFrame([(i,) for i in ids], "player_id long").write.parquet(f"{scratch}/{place}/players.parquet")
    found = files.discover_tables(spark, scratch, "player_id")
    assert sorted((name, df.first()[0]) for name, df in found) == [("b/players", 2), ("players", 1)]


@pytest.mark.parametrize("master,settings,folder", [
    ("local[2]", {"spark.sql.warehouse.dir": "file:/data/warehouse/"}, "file:/data/warehouse"),
    ("yarn", {"spark.sql.warehouse.dir": "hdfs://names/warehouse"}, "hdfs://names/warehouse"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/data/warehouse", "spark.checkpoint.dir": "/shared/"}, "/shared"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/data/warehouse"}, None),
])
def test_stored_tables_need_a_folder_all_machines_reach(master, settings, folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))
    if folder:
        assert shared_dir(session) == folder
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(session)
