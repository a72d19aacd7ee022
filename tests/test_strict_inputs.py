"""Inputs that are easily lost or misread; all texts and messages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from sluice.functions.csv_fields import drop_trailing_cr, split_csv
from sluice.functions.sql_text import SOURCE_NAME, summary_names
from sluice.operators.catalog import read_staged, stage_csv
from sluice.sources.topics import ENVELOPE_SCHEMA


def test_csv_line_with_many_quoted_fields(spark):
    line = ",".join(['"a,b"'] * 20_000)
    df = spark.createDataFrame([(line,), ('1,"x,""y""",',), ('a"b,c',), ("",)], "t string")
    rows = [r[0] for r in df.select(split_csv(F.col("t"))).collect()]
    assert rows[0] == ['"a,b"'] * 20_000
    assert rows[1:] == [["1", '"x,""y"""', ""], ['a"b', "c"], [""]]


def test_only_commas_separate_and_only_one_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\ufdd0b,c\r",), ("a,b\r\r",), ("a,b\r\u2028",)], "t string")
    rows = [r[0] for r in df.select(split_csv(drop_trailing_cr(F.col("t")))).collect()]
    assert rows == [["a\ufdd0b", "c"], ["a", "b\r"], ["a", "b\r\u2028"]]


def test_text_like_the_null_mark_survives_staging(spark, folder):
    values = ["\\N", "\\\\N", "", None, "N"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "k string, v string")
    stage_csv(df, f"{folder}/staged")
    assert [r.v for r in read_staged(spark, f"{folder}/staged", ["k", "v"]).orderBy("k").collect()] == values


def test_name_after_repeated_keywords(spark):
    df = spark.createDataFrame([("select 1 from from t",)], "s string")
    assert "t" in df.select(summary_names(F.col("s"), SOURCE_NAME, True)).first()[0]
