"""CSV drop-folder ingestion of emp rows: validate, type, quarantine, ledger and merge.

The input is a frame of file lines ``(file_name, arrived_at, line_no, line)``; a delivery, or file
version, is ``(file_name, arrived_at)``, so a file delivered again is processed again. Line 1 of a
delivery is its header; column names come from it. Every step is a column expression or a join on
the delivery key, so files spread over tasks and no file is collected anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import csv_fields as C

EMP_COLUMNS = ["empno", "ename", "job", "mgr", "hiredate", "sal", "comm", "deptno"]
DEFAULT_PATTERN = r".*\.csv"
DELIVERY = ["file_name", "arrived_at"]


def name_matches(file_name: Column, pattern: str = DEFAULT_PATTERN) -> Column:
    """Whole, case-sensitive match of a file name against a regular expression."""
    return file_name.rlike(f"^(?:{pattern})\\z")


def _headers(lines: DataFrame) -> DataFrame:
    header = C.drop_trailing_cr(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    return lines.where(F.col("line_no") == 1).select(
        *DELIVERY, C.split_csv(header).alias("_header")
    )


def parse_lines(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Data lines of matching deliveries with their typed fields, ``good`` flag and ``reason``.

    Empty lines (after one trailing carriage return is dropped) are left out. ``reason`` is the
    first failed check of 'field_count', 'empno', 'length', 'number', 'date', or NULL if good.
    """
    matching = lines.where(name_matches(F.col("file_name"), pattern))
    body = C.drop_trailing_cr(F.col("line"))
    data = matching.where((F.col("line_no") > 1) & (body != "")).withColumn(
        "_fields", C.split_csv(body)
    )
    data = data.join(_headers(matching), DELIVERY, "left")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_header"), F.lit(name))
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
        return C.unquote(raw)

    f = {name: field(name) for name in EMP_COLUMNS}
    n_ok = (F.size("_fields") == 8) & F.forall(
        F.array(*[F.lit(c) for c in EMP_COLUMNS]), lambda c: F.array_contains(F.col("_header"), c)
    )
    empno_ok = C.is_integer_text(f["empno"]) & f["empno"].try_cast("bigint").isNotNull()
    len_ok = (F.length(f["ename"]) <= 10) & (F.length(f["job"]) <= 9)
    mgr_ok, mgr = C.integer_or_empty(f["mgr"], 64)
    dept_ok, dept = C.integer_or_empty(f["deptno"], 32)
    sal_ok, sal = C.decimal_or_empty(f["sal"])
    comm_ok, comm = C.decimal_or_empty(f["comm"])
    date_ok, hiredate = C.date_or_empty(f["hiredate"])
    reason = (
        F.when(~F.coalesce(n_ok, F.lit(False)), F.lit("field_count"))
        .when(~empno_ok, F.lit("empno"))
        .when(~len_ok, F.lit("length"))
        .when(~(mgr_ok & dept_ok & sal_ok & comm_ok), F.lit("number"))
        .when(~date_ok, F.lit("date"))
    )
    return data.select(
        *DELIVERY,
        "line_no",
        "line",
        reason.alias("reason"),
        f["empno"].try_cast("bigint").alias("empno"),
        C.empty_to_null(f["ename"]).alias("ename"),
        C.empty_to_null(f["job"]).alias("job"),
        mgr.alias("mgr"),
        hiredate.alias("hiredate"),
        sal.alias("sal"),
        comm.alias("comm"),
        dept.alias("deptno"),
    ).withColumn("good", F.col("reason").isNull())


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed emp rows of good lines, with their file and line number."""
    return parsed.where("good").select("file_name", "arrived_at", "line_no", *EMP_COLUMNS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines, verbatim, with their position and reason."""
    return parsed.where(~F.col("good")).select(*DELIVERY, "line_no", "line", "reason")


def ledger(lines: DataFrame, parsed: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One entry per matching delivery, header-only files included: rows, bad rows, status."""
    deliveries = (
        lines.where(name_matches(F.col("file_name"), pattern)).select(*DELIVERY).distinct()
    )
    counts = parsed.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("good")).alias("n_bad")
    )
    return deliveries.join(counts, DELIVERY, "left").select(
        *DELIVERY,
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.when(F.coalesce("n_bad", F.lit(0)) == 0, "finished").otherwise("error").alias("status"),
    )


def hiredate_texts(lines: DataFrame, shift_days: int = 0) -> DataFrame:
    """The fifth CSV field of every data line with at least five fields, parsed as a date."""
    fields = C.split_csv(C.drop_trailing_cr(F.col("line")))
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("_fields", fields)
        .where(F.size("_fields") >= 5)
        .select(
            *DELIVERY,
            "line_no",
            F.try_element_at(F.col("_fields"), F.lit(5)).alias("hiredate_text"),
        )
        .withColumn("hiredate", F.date_sub(C.day_month_year(F.col("hiredate_text")), shift_days))
    )


def merge_latest(table: DataFrame, good: DataFrame) -> DataFrame:
    """Upsert good CSV rows into the emp table by ``empno``; the latest delivered row wins.

    The winner per employee number is the row with the latest ``arrived_at``, then greatest file
    name, then greatest line number: an aggregation of ``max(struct(...))``, not a window, so an
    employee number delivered very often still costs one row per map task. Every table row whose
    number has no good row is kept unchanged, duplicates included.
    """
    order = F.struct("arrived_at", "file_name", "line_no", *[F.col(c).alias(f"_{c}") for c in EMP_COLUMNS])
    latest = good.groupBy("empno").agg(F.max(order).alias("_w")).select(
        *[F.col(f"_w._{c}").alias(c) for c in EMP_COLUMNS]
    )
    kept = table.select(*EMP_COLUMNS).join(latest.select("empno"), "empno", "left_anti")
    return kept.unionByName(latest)



def redeliveries(lines: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Files delivered more than once: deliveries, distinct contents, first and last arrival.

    A delivery's content is fingerprinted by SHA-256 over its lines in line order; a file's lines
    are gathered in one group, which a single delivered file bounds.
    """
    per_delivery = (
        lines.where(name_matches(F.col("file_name"), pattern))
        .groupBy(*DELIVERY)
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
        .select(*DELIVERY, F.sha2(F.concat_ws("\n", F.transform("_lines", lambda x: x["line"])), 256).alias("_digest"))
    )
    return (
        per_delivery.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("_digest").alias("contents"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") > 1)
        .withColumn("changed", F.col("contents") > 1)
    )
