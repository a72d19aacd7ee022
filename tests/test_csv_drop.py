import datetime as dt
from decimal import Decimal

from sluice.operators import csv_drop as CD
from sluice.streaming.csv_drop import numbered_lines

T1 = dt.datetime(2026, 3, 1, 10, 0, 0)
T2 = dt.datetime(2026, 3, 2, 10, 0, 0)
HEADER = "empno,ename,job,mgr,hiredate,sal,comm,deptno\r"

# Made-up CSV drop lines with the usual defects.
LINES = [
    ("a.csv", T1, 1, "﻿" + HEADER),
    ("a.csv", T1, 2, "7001,KING,PRESIDENT,,17-11-81,5000.00,,10\r"),
    ("a.csv", T1, 3, '7002,"SMITH, JR",CLERK,7001,01-01-2001,800,,20\r'),
    ("a.csv", T1, 4, "7003,JONES,MANAGER,7001,31-02-2021,2975.00,,20\r"),
    ("a.csv", T1, 5, "\r"),
    ("a.csv", T1, 6, "#7004,X,Y,,,,,\r"),
    ("a.csv", T1, 7, "7005,WARD,SALESMAN,7001,22-02-1981,1250,00,500,30\r"),
    ("a.csv", T1, 8, "7006,ALLEN,SALESMAN_LONGER,7001,20-02-1981,1600,300,30\r"),
    ("a.csv", T1, 9, "7007,BLAKE,MANAGER,70x1,01-05-1981,2850,,30\r"),
    ("a.csv", T1, 10, '7008,"A ""Q"" B",CLERK,,05-06-1990,1.5,0,10'),
    ("b.csv", T1, 1, HEADER),
    ("b.csv.tmp", T1, 1, HEADER),
    ("b.csv.tmp", T1, 2, "9999,NOPE,,,,,,\r"),
    ("a.csv", T2, 1, HEADER),
    ("a.csv", T2, 2, "7001,KING,CEO,,17-11-1981,5100.00,,10\r"),
]


def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, arrived_at timestamp, line_no int, line string")


def test_reasons_and_typed_rows(spark):
    parsed = CD.parse_lines(lines(spark)).collect()
    by = {(r["arrived_at"], r["line_no"]): r for r in parsed}
    assert by[(T1, 2)]["good"] and by[(T1, 2)]["hiredate"] == dt.date(1981, 11, 17)
    assert by[(T1, 3)]["good"] and by[(T1, 3)]["ename"] == "SMITH, JR"
    assert by[(T1, 4)]["reason"] == "date"
    assert (T1, 5) not in by
    assert by[(T1, 6)]["reason"] == "empno"
    assert by[(T1, 7)]["reason"] == "field_count"
    assert by[(T1, 8)]["reason"] == "length"
    assert by[(T1, 9)]["reason"] == "number"
    assert by[(T1, 10)]["good"] and by[(T1, 10)]["ename"] == 'A "Q" B' and by[(T1, 10)]["sal"] == Decimal("1.50")


def test_ledger_counts_header_only_and_skips_other_names(spark):
    df = lines(spark)
    led = {(r["file_name"], r["arrived_at"]): r for r in CD.ledger(df, CD.parse_lines(df)).collect()}
    assert set(led) == {("a.csv", T1), ("b.csv", T1), ("a.csv", T2)}
    assert (led[("a.csv", T1)]["n_rows"], led[("a.csv", T1)]["n_bad"], led[("a.csv", T1)]["status"]) == (8, 5, "error")
    assert (led[("b.csv", T1)]["n_rows"], led[("b.csv", T1)]["status"]) == (0, "finished")


def test_merge_latest_delivery_wins(spark):
    emp = spark.createDataFrame(
        [(7001, "OLD", None, None, None, None, None, None), (7001, "OLD", None, None, None, None, None, None),
         (9000, "KEEP", None, None, None, None, None, None), (9000, "KEEP", None, None, None, None, None, None)],
        "empno long, ename string, job string, mgr long, hiredate date, sal decimal(7,2), comm decimal(7,2), deptno int",
    )
    good = CD.good_rows(CD.parse_lines(lines(spark)))
    merged = CD.merge_latest(emp, good).collect()
    kings = [r for r in merged if r["empno"] == 7001]
    assert len(kings) == 1 and kings[0]["job"] == "CEO"
    assert len([r for r in merged if r["empno"] == 9000]) == 2


def test_hiredate_texts(spark):
    df = spark.createDataFrame(
        [("f", T1, 2, "1,a,b,,01-01-70,1,,1"), ("f", T1, 3, "1,a,b,, 01-01-1999,1,,1"), ("f", T1, 4, "1,a,b,,29-02-2024"),
         ("f", T1, 5, "1,a,b"), ("f", T1, 6, "1,a,b,,02-01-69\r")],
        "file_name string, arrived_at timestamp, line_no int, line string",
    )
    got = {r["line_no"]: r["hiredate"] for r in CD.hiredate_texts(df, 1).collect()}
    assert got == {2: dt.date(1969, 12, 31), 3: None, 4: dt.date(2024, 2, 28), 6: dt.date(2069, 1, 1)}


def test_file_names_are_kept_as_delivered(spark, tmp_path):
    names = {"c d.csv", "e+f.csv", "g%41.csv", "ü.csv"}
    for name in names:
        (tmp_path / name).write_text("1,a\n2,b\n")
    found = {(r.file_name, r.line_no, r.line) for r in numbered_lines(spark, [str(tmp_path / n) for n in names]).collect()}
    assert found == {(name, n, line) for name in names for n, line in ((1, "1,a"), (2, "2,b"))}
