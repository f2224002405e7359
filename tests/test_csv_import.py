"""CSV deliveries come back value by value.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from touchline.operators.players import nan_as_null
from touchline.plans.player_jobs import import_player_files

ODD_TEXTS = [None, "", "N/A", "null", " outer spaces ", "comma, quote \" and ''", "back\\slash\\", "line\nbreak\r\nand \r return",
             '"quoted"', '""', "\t", "É accents ñ", "#", "\\N", "trailing\\\"", "a" * 50_000, "NaN", ",", "\n"]


def test_files_are_found_by_header(spark, scratch):
    os.makedirs(f"{scratch}/in/deep/mixed")
    files = {"top.csv": "player_id,note\n1,a\n2,\n", "deep/mixed/one.csv": 'player_id,"odd, name"\n3,""\n', "deep/mixed/two.CSV": "other\n4\n",
             "deep/mixed/empty.csv": "", "deep/notes.txt": "player_id\n9\n"}
    for name, text in files.items():
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    got = import_player_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert {k: sorted(map(tuple, v.collect()), key=str) for k, v in got.items()} == {"top": [("1", "a"), ("2", None)], "one": [("3", "")]}
    assert spark.read.parquet(f"{scratch}/out/_files").filter("rows IS NULL").count() == 2


@pytest.mark.parametrize("text", ["player_id,note\n1\n", "player_id,note\n1,a,b\n"])
def test_broken_rows_stop_the_import(spark, scratch, text):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/broken.csv", "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(Exception, match="MALFORMED"):
        import_player_files(spark, f"{scratch}/in", f"{scratch}/out")
