import pytest

from sluice.operators import lineage as L

# Made-up query log texts, one feature of pattern-based lineage each.
CASES = [
    ("SELECT * FROM A JOIN b ON 1", ["a", "b"]),
    ("select * from [db].[t]", ["db.t"]),
    ("select * from (select 1 from t) x", ["t"]),
    ("with c as (select 1 from t) select * from c", ["t"]),
    ("with c as (select 1 from t) select * from (select * from c) z", ["c", "t"]),
    ("select * from a, b", ["a,"]),
    ("select valid_from from t", ["from", "t"]),
    ("select extract(year from d) from t;", ["d", "t;"]),
    ("select 1 -- from x", []),
    ("select * from/**/t", []),
    ("SELECT *\r\n FROM s.t\t-- c\r\nJOIN /* x\n y */ u", ["s.t", "u"]),
    (None, []),
]


@pytest.fixture()
def log(spark):
    rows = [(f"o{i}", "view", sql, None) for i, (sql, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "object_name string, object_type string, sql string, logged_at timestamp")


def test_parents_follow_the_rules(log):
    got = {r["object_name"]: r["parents"] for r in L.parents(log).collect()}
    assert got == {f"o{i}": expected for i, (_, expected) in enumerate(CASES)}


def test_children_invert_parents(log):
    parents = L.parents(log).collect()
    pairs = {(p, r["object_name"]) for r in parents for p in r["parents"]}
    kids = {(r["parent"], c) for r in L.children(L.parent_edges(log)).collect() for c in r["children"]}
    assert pairs == kids


def test_summary_roles(spark):
    sql = (
        "INSERT INTO x.t SELECT * FROM x.s JOIN x.t ON 1; "
        "with c as (select 1 from x.u) insert overwrite table x.v select * from c; "
        "create view x.w as select valid_from from x.s"
    )
    log = spark.createDataFrame([("o", "table", sql, None)], "object_name string, object_type string, sql string, logged_at timestamp")
    got = {(r["table_name"], r["role"]) for r in L.summary(log).collect()}
    assert got == {("x.t", "both"), ("x.s", "source"), ("x.u", "source"), ("x.v", "target"), ("x.w", "target")}


def test_latest_definition_prefers_latest_then_greatest_text(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    log = spark.createDataFrame(
        [("o", "view", "a", t1), ("o", "view", "b", t2), ("o", "view", None, t2), ("o", "view", "b", t2)],
        "object_name string, object_type string, sql string, logged_at timestamp",
    )
    r = L.latest_definitions(log).first()
    assert (r["sql"], r["logged_at"], r["versions"]) == ("b", t2, 3)


def test_summary_keeps_known_false_sources(spark):
    # Made-up SQL: a keyword inside a string literal and extract(... from ...) both read as sources.
    sql = "select extract(year from d) from t where note = 'from x.y'"
    log = spark.createDataFrame([("o", "chart", sql, None)], "object_name string, object_type string, sql string, logged_at timestamp")
    got = {(r["table_name"], r["role"]) for r in L.summary(log).collect()}
    assert got == {("d", "source"), ("t", "source"), ("x.y'", "source")}


def test_summary_target_forms(spark):
    # Made-up statements, one per target form.
    sql = (
        "insert into table a.t1 select * from s.x; create table a.t2 as select 1 from s.x; "
        "create or replace view a.v1 as select * from s.y; insert into `a`.`t3` select 1 from table_src"
    )
    log = spark.createDataFrame([("o", "table", sql, None)], "object_name string, object_type string, sql string, logged_at timestamp")
    got = {(r["table_name"], r["role"]) for r in L.summary(log).collect()}
    assert got == {
        ("a.t1", "target"), ("a.t2", "target"), ("a.v1", "target"), ("a.t3", "target"),
        ("s.x", "source"), ("s.y", "source"), ("table_src", "source"),
    }
