"""Checks and hierarchy analytics over the keyless emp table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import graph

EMP_FIELDS = ["ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]


def key_conflicts(emp: DataFrame) -> DataFrame:
    """Employee numbers on more than one row: repeated identical rows or conflicting rows.

    ``differing_columns`` lists, in table order, the columns whose values (NULL counting as a
    value) are not all equal across the number's rows. Identical rows are first folded into one
    row with a count, so a number repeated very often costs one row per map task.
    """
    per_row = emp.groupBy("empno", *EMP_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    differs = {
        c: (F.min(c) != F.max(c)) | (F.max(F.col(c).isNull().cast("int")) != F.min(F.col(c).isNull().cast("int")))
        for c in EMP_FIELDS
    }
    per_key = per_row.groupBy("empno").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(d, F.lit(False)).alias(f"_x_{c}") for c, d in differs.items()],
    )
    differing = F.filter(
        F.array(*[F.when(F.col(f"_x_{c}"), F.lit(c)) for c in EMP_FIELDS]), lambda x: x.isNotNull()
    )
    return per_key.where(F.col("rows") > 1).select(
        "empno",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.when(F.col("distinct_rows") == 1, "repeated").otherwise("conflict").alias("status"),
        differing.alias("differing_columns"),
    )


def manager_links(emp: DataFrame) -> DataFrame:
    """Distinct (empno, mgr) links whose manager is an employee of the table."""
    pairs = emp.select("empno", "mgr").where(F.col("mgr").isNotNull()).distinct()
    ids = emp.select(F.col("empno").alias("mgr")).distinct()
    return pairs.join(ids, "mgr", "left_semi")


def manager_depth(emp: DataFrame) -> DataFrame:
    """Chain length to the top of the hierarchy and the top employee reached, per employee.

    Breadth-first from the top employees down the report links: level k+1 is every not yet
    placed employee with a manager on level k, and its top is the smallest top among those
    managers. Employees caught only in cycles get NULLs.
    """
    people = emp.select("empno").distinct()
    links = manager_links(emp)
    tops = people.join(links.select("empno"), "empno", "left_anti")
    placed = graph.bfs_levels(
        seeds=tops.select(F.col("empno").alias("node"), F.col("empno").alias("label")),
        edges=links.select(F.col("mgr").alias("src"), F.col("empno").alias("dst")),
    )
    return people.join(
        placed.select(F.col("node").alias("empno"), F.col("depth"), F.col("label").alias("top_empno")),
        "empno",
        "left",
    ).select("empno", F.col("depth").cast("int").alias("depth"), F.col("top_empno").cast("bigint"))


def reports_count(emp: DataFrame) -> DataFrame:
    """Direct and all (transitive) reports for each manager."""
    links = manager_links(emp)
    edges = links.select(F.col("mgr").alias("src"), F.col("empno").alias("dst"))
    direct = edges.groupBy(F.col("src").alias("empno")).agg(F.count(F.lit(1)).alias("direct_reports"))
    reach = graph.reachability(edges)
    all_reports = reach.where(F.col("src") != F.col("dst")).groupBy(F.col("src").alias("empno")).agg(
        F.count(F.lit(1)).alias("all_reports")
    )
    return direct.join(all_reports, "empno", "left").select(
        "empno",
        F.col("direct_reports").cast("bigint"),
        F.coalesce("all_reports", F.lit(0)).cast("bigint").alias("all_reports"),
    )
