import datetime as dt
import json

import pytest
from sluice.sources import jdbc as J

EMP = "empno long not null, ename string, hiredate date, sal decimal(7,2), deptno int"


def test_cursor_polls_add_up_to_a_snapshot(spark, folder):
    schema = "empno long, ename string"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], schema)
    args = (f"{folder}/emp", f"{folder}/cursors")
    assert J.poll_increment(spark, first, "emp", "empno", *args, poll_id=1) == 2
    later = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (5, "e"), (3, "c")], schema)
    assert J.poll_increment(spark, later, "emp", "empno", *args, poll_id=2) == 5
    assert J.poll_increment(spark, later, "emp", "empno", *args, poll_id=3) == 5
    got = sorted((r.empno, r.ename) for r in spark.read.parquet(f"{folder}/emp").collect())
    assert got == sorted(map(tuple, later.collect()))


def test_poll_retried_after_failing_before_the_cursor_write(spark, folder):
    schema = "empno long, ename string"
    args = (f"{folder}/emp", f"{folder}/cursors")
    first = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    J.poll_increment(spark, first, "emp", "empno", *args, poll_id=1)
    later = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], schema)
    # The second poll writes its batch, then dies before saving the cursor.
    J.write_poll_batch(J.increment_rows(later, "empno", 2, 4), args[0], 2)
    assert J.load_cursor(spark, args[1], "emp")["cursor"] == 2
    assert J.poll_increment(spark, later, "emp", "empno", *args, poll_id=2) == 4
    got = sorted((r.empno, r.ename) for r in spark.read.parquet(args[0]).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
