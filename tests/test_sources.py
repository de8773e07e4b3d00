"""Readers and writers: numbered lines, strict and validating match ingest, totals, keyed and history lines."""

import os

import pytest

from tally.sources.keyed import read_keyed


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def lines_df(spark, values, source="in/batch-1.csv"):
    return spark.createDataFrame([(source, i + 1, v) for i, v in enumerate(values)], "source_file STRING, line_no BIGINT, value STRING")


# Made-up delivered lines covering each way a match line can be malformed.
ODD_MATCH_LINES = [
    "id,home,away,home_goals,away_goals,stage", "\ufeff1,1,2,3,2,1", "2,1,5,0,0,1\r", "", "   ", "\t\r",
    "3,1,2, 3,2,1", "4,1,2,x,2,1", "5,1,2,,2,1", "6,1,2", "7,1,2,3,2", "8,1,2,3,2,1,extra",
    "9,1,2,3,2,1\r\r", "1234567890123456789,1,2,3,2,1", "10,1,2,٣,2,1", "11,1,2,+3,2,1",
]


def test_keyed_lines_keep_everything_but_trailing_commas(spark):
    df = read_keyed(lines_df(spark, ["1,2,3,,", "1: 14", "", " a , b\r", "\ufeffk,v,"]))
    got = {r.line_no: (r.key, r.fields) for r in df.collect()}
    assert got == {1: ("1", ["2", "3"]), 2: ("1: 14", []), 3: ("", []), 4: (" a ", [" b\r"]), 5: ("\ufeffk", ["v"])}
