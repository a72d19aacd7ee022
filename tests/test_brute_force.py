"""Jobs without reference SQL, checked against plain-Python versions and exact round trips."""

from __future__ import annotations

import ast
import collections
import csv
import datetime as dt
import json
import os
import re
from decimal import Decimal

import duckdb
import pytest
from sluice.plans import  ingest, topics

FIELDS = ["lsoa_code", "borough", "major_category", "minor_category", "value", "year", "month"]
SCALES = ["sf0.001", "odd"]


def _rows(root, table, cols, where="true"):
    sql = f"select {cols} from read_parquet('{root}/{table}.parquet') where {where}"
    return duckdb.connect().execute(sql).fetchall()


def _text(b):
    return None if b is None else b.decode("utf-8", "replace")


def _json_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _lenient(s):
    if s is None:
        return None
    s = s.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s, re.ASCII):
        return None
    m = re.match(r"([+-]?)([0-9]*)", s)
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -(2**31) <= v < 2**31 else None


@pytest.mark.parametrize("scale", SCALES)
def test_key_value_text_matches_python_decoding(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = _rows(root, "topic_messages", 'key, value, topic, "partition", "offset"')
    exp = collections.Counter((t, p, o, _text(k), _text(v)) for k, v, t, p, o in rows)
    got = collections.Counter(tuple(r) for r in topics.topic_key_value_text(spark, root).collect())
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_csv_quarantine_matches_python_csv(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)

    def intok(s, bits):
        return s == "" or (re.fullmatch(r"[+-]?[0-9]+", s) is not None and -(2 ** (bits - 1)) <= int(s) < 2 ** (bits - 1))

    def decok(s):
        if s == "":
            return True
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
            return False
        d = Decimal(s)
        return d == d.quantize(Decimal("0.01")) and abs(d) < 100000

    def dateok(s):
        m = re.fullmatch(r"([0-9]{2})-([0-9]{2})-([0-9]{4}|[0-9]{2})", s)
        if not m:
            return False
        y = m.group(3) if len(m.group(3)) == 4 else ("19" if int(m.group(3)) >= 70 else "20") + m.group(3)
        try:
            dt.date(int(y), int(m.group(2)), int(m.group(1)))
            return True
        except ValueError:
            return False

    exp = {}
    for f, at, n, line in _rows(root, "emp_csv_lines", "file_name, arrived_at, line_no, line"):
        body = line[:-1] if line.endswith("\r") else line
        if not re.fullmatch(r".*\.csv", f) or n == 1 or body == "":
            continue
        x = next(csv.reader([body]))
        if len(x) != 8:
            r = "field_count"
        elif not (re.fullmatch(r"[+-]?[0-9]+", x[0]) and intok(x[0], 64)):
            r = "empno"
        elif len(x[1]) > 10 or len(x[2]) > 9:
            r = "length"
        elif not (intok(x[3], 64) and intok(x[7], 32) and decok(x[5]) and decok(x[6])):
            r = "number"
        elif not (x[4] == "" or dateok(x[4])):
            r = "date"
        else:
            continue
        exp[(f, at.replace(tzinfo=None), n)] = r
    got = {(r.file_name, r.arrived_at, r.line_no): r.reason for r in ingest.csv_drop_quarantine(spark, root).collect()}
    assert got == exp


def test_generated_records_do_not_depend_on_partitioning(spark):
    from sluice.sources.generate import generate_records

    template = {"Name": "name", "ID": "uuid4", "Contact": {"Email": "email"}}
    a = sorted(map(tuple, generate_records(spark, template, 50, 3, partitions=1).collect()))
    b = sorted(map(tuple, generate_records(spark, template, 50, 3, partitions=7).collect()))
    assert a == b
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r[2]) for r in a)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_meet_their_bounds(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    keys = collections.Counter(k for (k,) in _rows(root, "topic_messages", "key", "key is not null"))
    n = sum(keys.values())
    got = {r.key: r.est_count for r in topics.heavy_hitter_keys_approx(spark, root).collect()}
    true = {_text(k): c for k, c in keys.items()}
    assert all(k in got for k, c in true.items() if c >= 0.01 * n)
    assert all(true[k] >= 0.005 * n and abs(true[k] - c) <= 0.001 * n for k, c in got.items())
