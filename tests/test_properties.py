"""Property tests: random text through the Spark expressions and through plain-Python rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions import sql_text as S
from sluice.functions.text import lenient_int

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=list(HealthCheck))
FEW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _sort_key(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def py_lenient(s):
    if s is None:
        return None
    s = s.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s, re.ASCII):
        return None
    m = re.match(r"([+-]?)([0-9]*)", s)
    v = int(m.group(1) + (m.group(2) or "0"))
    return v if -(2**31) <= v < 2**31 else None


number_text = st.one_of(
    st.text(alphabet="+-.0123456789 \t\nxe٣", max_size=14),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(str),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), number_text), min_size=1, max_size=40))
def test_lenient_int_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lenient_int("t")).collect()] == [py_lenient(t) for t in texts]


WORDS = ["select", "from", "join", "valid_from", "as", "(", ")", "c1", "t", "[db].[t]", "a,", "x;", "--", "/*", "*/",
         "with", '"q"', "\n", "\r\n", "\t", "\xa0", " ", "SELECT", "FROM", "(select", "as(", "Étable", "from(", ""]


def py_normalize(sql):
    if sql is None:
        return None
    s = sql.lower()
    s = re.sub(r"/\*[\s\S]*?\*/", "", s)
    s = re.sub(r"--[^\n]*", "", s)
    return " ".join(s.split())


def py_refs(norm):
    toks = norm.split(" ") if norm else []
    return sorted({t for i, t in enumerate(toks) if i and (toks[i - 1].endswith("from") or toks[i - 1].endswith("join"))})


def py_ctes(norm):
    return sorted(set(re.findall(r"(\S+)\sas\W*\(", norm)))


sql_text = st.lists(st.sampled_from(WORDS), max_size=25).map(lambda ws: " ".join(ws))


@SETTINGS
@given(st.lists(sql_text, min_size=1, max_size=20))
def test_sql_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "sql string").select(S.normalize_sql(F.col("sql")).alias("n"))
    out = df.select(
        "n", F.array_sort(F.array_distinct(S.raw_references(F.col("n")))), F.array_sort(F.array_distinct(S.cte_names(F.col("n"))))
    ).collect()
    for t, (n, refs, ctes) in zip(texts, out):
        assert n == py_normalize(t)
        assert refs == py_refs(n)
        assert ctes == py_ctes(n)


EMP_SCHEMA = (
    '{"type": "record", "name": "emp", "fields": [{"name": "empno", "type": "long"}, '
    '{"name": "ename", "type": ["null", "string"]}, {"name": "hiredate", "type": ["null", {"type": "int", "logicalType": "date"}]}, '
    '{"name": "sal", "type": ["null", {"type": "bytes", "logicalType": "decimal", "precision": 7, "scale": 2}]}, '
    '{"name": "deptno", "type": ["null", "int"]}]}'
)

emp_rows = st.tuples(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.dates()),
    st.one_of(st.none(), st.decimals(min_value="-99999.99", max_value="99999.99", places=2, allow_nan=False)),
    st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1)),
)


# Any character up to U+FFFF, control characters included.
printable = st.text(alphabet=st.characters(max_codepoint=0xFFFF, blacklist_categories=("Cs",)) | st.sampled_from("\n\t'\"\\"), max_size=15)


def py_day_month_year(s):
    m = re.fullmatch(r"([0-9]{2})-([0-9]{2})-([0-9]{4}|[0-9]{2})", s)
    if not m:
        return None
    y = m.group(3) if len(m.group(3)) == 4 else ("19" if int(m.group(3)) >= 70 else "20") + m.group(3)
    try:
        return dt.date(int(y), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


date_text = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.strftime("%d-%m-") + f"{d.year:04d}"),
    st.dates().map(lambda d: d.strftime("%d-%m-%y")),
    st.text(alphabet="0123456789- /", max_size=11),
)


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=40))
def test_day_month_year_matches_python(spark, texts):
    from sluice.functions.csv_fields import day_month_year

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(day_month_year(F.col("t"))).collect()] == [py_day_month_year(t) for t in texts]
