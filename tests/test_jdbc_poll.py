import datetime as dt

import pytest

from sluice.sources import jdbc as J

SCHEMA = "empno long, ename string, hiredate date"
# Made-up emp rows: a repeated top key, a shared date, the lowest key with the latest date.
ROWS = [(7369, "A", dt.date(1990, 1, 1)), (7499, "B", dt.date(1981, 2, 20)), (7521, "C", dt.date(1981, 2, 20)),
        (7900, "D", None), (7934, "E", dt.date(1982, 1, 23)), (7934, "E", dt.date(1982, 1, 23))]


def test_two_incremental_polls_equal_one_full_read(spark):
    first = spark.createDataFrame(ROWS[:3], SCHEMA)
    b1 = J.increment_bound(first, "empno")
    p1 = J.increment_rows(first, "empno", None, b1).collect()
    later = spark.createDataFrame(ROWS, SCHEMA)
    b2 = J.increment_bound(later, "empno")
    p2 = J.increment_rows(later, "empno", b1, b2).collect()
    assert sorted(p1 + p2) == sorted(later.collect())


def test_date_cursor_reads_ties_and_skips_null_dates(spark):
    t = spark.createDataFrame(ROWS, SCHEMA)
    bound = J.date_key_bound(t, "hiredate", "empno")
    assert bound == (dt.date(1990, 1, 1), 7369)
    rows = J.date_key_rows(t, "hiredate", "empno", (dt.date(1981, 2, 20), 7499), bound).collect()
    assert sorted(r["empno"] for r in rows) == [7369, 7521, 7934, 7934]


def test_missing_cursor_column_is_rejected(spark):
    with pytest.raises(ValueError):
        J.increment_bound(spark.createDataFrame(ROWS, SCHEMA), "hiredateorders")


def test_retried_poll_replaces_its_batch(spark, folder):
    t = spark.createDataFrame(ROWS, SCHEMA)
    for poll in (1, 2, 2):
        J.write_poll_batch(t, f"{folder}/emp", poll)
    got = spark.read.parquet(f"{folder}/emp").groupBy("poll_id").count().orderBy("poll_id").collect()
    assert [(r["poll_id"], r["count"]) for r in got] == [(1, 6), (2, 6)]
