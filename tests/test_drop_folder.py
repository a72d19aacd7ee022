"""Lines of dropped files that Spark reads in several splits."""

from __future__ import annotations

import os

from sluice.streaming.csv_drop import ingest_drop_folder, numbered_lines


def test_lines_are_numbered_across_splits(spark, folder):
    """Made-up files: one of many splits, one with odd characters in its name, one without any line."""
    texts = {
        "long.csv": "".join(f"{i},{'x' * (i % 90)}\r\n" for i in range(900)),
        "a+b [1]{2} é%20?.csv": "one\n\nthree\n\n",
        "open.csv": "no line break",
        "empty.csv": "",
    }
    paths = []
    for name, text in texts.items():
        paths.append(os.path.join(folder, name))
        with open(paths[-1], "w", encoding="utf-8", newline="") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = numbered_lines(spark, paths).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {
        (name, at + 1, line)
        for name, text in texts.items()
        if text
        for at, line in enumerate(text.removesuffix("\n").split("\n"))
    }
    assert {(r["file_name"], r["line_no"], r["line"]) for r in found} == expected and len(found) == len(expected)


def test_files_without_rows_are_in_the_ledger(spark, folder):
    """Made-up deliveries: only a header, no byte at all, and a name that doesn't match."""
    head = "empno,ename,job,mgr,hiredate,sal,comm,deptno\n"
    files = {"emp_20260301_0000001.csv": head, "emp_20260301_0000002.csv": "", "emp.txt": head}
    os.makedirs(f"{folder}/drop/first")
    for name, text in files.items():
        with open(f"{folder}/drop/first/{name}", "w") as file:
            file.write(text)
    for _ in range(2):
        ingest_drop_folder(spark, f"{folder}/drop", *(f"{folder}/{n}" for n in ("emp", "bad", "ledger", "checkpoint")))
    entries = spark.read.parquet(f"{folder}/ledger").collect()
    assert sorted((r["file_name"], r["n_rows"], r["status"]) for r in entries) == [("emp_20260301_0000001.csv", 0, "finished")]
