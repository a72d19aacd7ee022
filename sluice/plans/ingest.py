"""Ingestion jobs: CSV drops of emp rows, polls of the emp source table, table routing and emp checks.

The CSV jobs here read the drop folder's content as a table of file lines,
``emp_csv_lines(file_name, line_no, line, arrived_at)``; ``sluice.streaming.csv_drop`` reads the
same content from real files in a folder as a restartable stream. The polls take the emp table as
a DataFrame, so a JDBC reader (``sluice.sources.jdbc.jdbc_table``) drops in for the Parquet table.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.avro import avro_encode, messages_to_rows, registry, rows_to_messages
from sluice.operators import audit as A
from sluice.operators import csv_drop as CD
from sluice.operators import emp as EMP
from sluice.operators import history as HI
from sluice.operators.records import table_load
from sluice.session import materialize, run_folder
from sluice.sources import jdbc as J
from sluice.sources.tables import read_back, read_table
from sluice.sources.topics import topic_publish, topic_scan

EMP_COLUMNS = CD.EMP_COLUMNS
LOG = logging.getLogger("sluice")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "emp_csv_lines")


def csv_hiredate_parse(spark: SparkSession, root: str, shift_days: int = 0) -> DataFrame:
    """Day-month-year hire dates of dropped CSV lines, two-digit years expanded, optionally shifted."""
    return CD.hiredate_texts(csv_lines(spark, root), shift_days)


def csv_drop_ledger(spark: SparkSession, root: str, pattern: str = CD.DEFAULT_PATTERN) -> DataFrame:
    """One ledger entry per delivered matching file: rows, bad rows, finished or error."""
    lines = csv_lines(spark, root)
    return CD.ledger(lines, CD.parse_lines(lines, pattern), pattern)


def csv_drop_quarantine(spark: SparkSession, root: str, pattern: str = CD.DEFAULT_PATTERN) -> DataFrame:
    """Rejected lines of matching CSV drop files with the reason."""
    return CD.quarantine(CD.parse_lines(csv_lines(spark, root), pattern))


def csv_drop_rows(spark: SparkSession, root: str, pattern: str = CD.DEFAULT_PATTERN) -> DataFrame:
    """Good typed emp rows of matching CSV drop files, with file name and line number."""
    good = CD.good_rows(CD.parse_lines(csv_lines(spark, root), pattern))
    return good.select("file_name", "line_no", *EMP_COLUMNS)


def csv_drop_redeliveries(spark: SparkSession, root: str, pattern: str = CD.DEFAULT_PATTERN) -> DataFrame:
    """Matching CSV files delivered more than once, and whether their content changed."""
    return CD.redeliveries(csv_lines(spark, root), pattern)


def emp_csv_merge(spark: SparkSession, root: str, pattern: str = CD.DEFAULT_PATTERN) -> DataFrame:
    """The emp table with accepted CSV rows upserted by employee number, latest delivery winning.

    The merged table is written as a new snapshot and read back; the inputs are left intact, and
    a rerun on the same input writes the same rows.
    """
    good = CD.good_rows(CD.parse_lines(csv_lines(spark, root), pattern))
    merged = CD.merge_latest(read_table(spark, root, "employees"), good)
    path = f"{run_folder(spark, 'emp_merge')}/emp"
    merged.write.parquet(path)
    return spark.read.parquet(path)


# ---- polls of the emp table ----------------------------------------------------------------


def _with_poll_id(rows: DataFrame) -> T.StructType:
    return T.StructType(list(rows.schema.fields) + [T.StructField("poll_id", T.LongType())])


def _emp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "employees").select(*EMP_COLUMNS)


def _emp_messages(spark: SparkSession, root: str, rows: DataFrame, schema_id: int = 202) -> DataFrame:
    """Emp rows as framed messages under the registered row schema, or a derived one if there is none."""
    registered = registry(read_table(spark, root, "avro_schemas"), [schema_id])
    if schema_id in registered:
        return avro_encode(rows, registered[schema_id], schema_id, EMP_COLUMNS).select("value")
    return rows_to_messages(rows, schema_id, "emp").select("value")


def jdbc_bulk_poll(
    spark: SparkSession,
    root: str,
    prefix: str = "mysql-01-",
    poll_id: int = 1,
    table: str = "emp",
    schema_id: int = 202,
    folder: str | None = None,
) -> DataFrame:
    """One bulk poll: every row of the table, as poll batch ``poll_id`` of topic prefix + table.

    The batch replaces only its own poll partition, so a retried poll does not add rows and
    earlier polls stay. The rows are also published to the topic as registry-framed Avro under
    the registered row schema. ``folder`` keeps both from poll to poll; a run without it starts anew.
    """
    topic = prefix + table
    rows = _emp(spark, root).withColumn("topic", F.lit(topic))
    folder = folder or run_folder(spark, "polls")
    J.write_poll_batch(rows, f"{folder}/{table}", poll_id)
    batch = read_back(spark, f"{folder}/{table}", _with_poll_id(rows)).where(F.col("poll_id") == poll_id)
    messages = _emp_messages(spark, root, batch.select(*EMP_COLUMNS), schema_id)
    topic_publish(messages, f"{folder}/topics/{topic}", topic, batch=poll_id)
    return batch.select(F.col("poll_id").cast("bigint").alias("poll_id"), "topic", *EMP_COLUMNS)


def jdbc_incremental_poll(
    spark: SparkSession,
    root: str,
    after: int | None = None,
    prefix: str = "mysql-05-",
    column: str = "empno",
    table: str = "emp",
) -> DataFrame:
    """One incrementing poll: rows whose key exceeds the saved cursor, then the new cursor.

    The upper bound is fixed first, the rows in ``(after, bound]`` are written as the poll's
    batch, and only then is the cursor saved, so a failed poll is retried with the same rows.
    """
    src = _emp(spark, root)
    bound = J.increment_bound(src, column)
    next_cursor = bound if bound is not None and (after is None or bound > after) else after
    rows = J.increment_rows(src, column, after, bound).withColumn("topic", F.lit(prefix + table))
    folder = run_folder(spark, "polls")
    poll_id = 1
    J.write_poll_batch(rows, f"{folder}/{table}", poll_id)
    J.save_cursor(spark, f"{folder}/cursors", table, poll_id, {"cursor": next_cursor})
    batch = read_back(spark, f"{folder}/{table}", _with_poll_id(rows)).where(F.col("poll_id") == poll_id)
    return batch.select(
        "topic", *EMP_COLUMNS, F.lit(next_cursor).cast("bigint").alias("next_cursor")
    )


def jdbc_incremental_by_date_poll(
    spark: SparkSession,
    root: str,
    after_date: dt.date | None = None,
    after_key: int | None = None,
    date_column: str = "hiredate",
    key_column: str = "empno",
    table: str = "emp",
) -> DataFrame:
    """One poll with (hire date, employee number) as the cursor; rows strictly after it."""
    src = _emp(spark, root)
    after = (after_date, after_key) if after_date is not None else None
    bound = J.date_key_bound(src, date_column, key_column)
    nxt = bound if bound is not None and (after is None or bound > after) else after
    rows = J.date_key_rows(src, date_column, key_column, after, bound)
    folder = run_folder(spark, "polls")
    J.write_poll_batch(rows, f"{folder}/{table}", 1)
    J.save_cursor(
        spark,
        f"{folder}/cursors",
        table,
        1,
        {"cursor_date": nxt[0] if nxt else None, "cursor_key": nxt[1] if nxt else None},
    )
    batch = read_back(spark, f"{folder}/{table}", _with_poll_id(rows)).where(F.col("poll_id") == 1)
    return batch.select(
        *EMP_COLUMNS,
        F.lit(nxt[0] if nxt else None).cast("date").alias("next_date"),
        F.lit(nxt[1] if nxt else None).cast("bigint").alias("next_key"),
    )


def _later_polls(polls: DataFrame, last: tuple[int, dict] | None) -> list[int]:
    """The polls after the last finished one, in order."""
    later = polls if last is None else polls.where(F.col("poll_id") > last[0])
    return sorted(r["poll_id"] for r in later.select("poll_id").distinct().collect())


def jdbc_incremental_resume(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The incrementing polls of emp, each from the cursor that the one before saved.

    Each ``poll_id`` of ``emp_polls`` is the table as that poll found it. ``folder`` keeps the target
    and the cursors: the next run does only the polls that have not finished.
    """
    folder = folder or run_folder(spark, "increments")
    polls = read_table(spark, root, "emp_polls")
    target, cursors = f"{folder}/emp", f"{folder}/cursors"
    for poll_id in _later_polls(polls, J.last_poll(spark, cursors, "emp")):
        state = polls.where(F.col("poll_id") == poll_id).select(*EMP_COLUMNS)
        J.poll_increment(spark, state, "emp", "empno", target, cursors, poll_id)
    stamps = [T.StructField(c, T.LongType()) for c in ("cursor_before", "cursor_after", "poll_id")]
    collected = read_back(spark, target, T.StructType([*polls.select(*EMP_COLUMNS).schema, *stamps]))
    return collected.select("poll_id", F.lit("mysql-05-emp").alias("topic"), *EMP_COLUMNS, "cursor_before", "cursor_after")


def jdbc_incremental_repair(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What the table collected by incrementing polls lacks or has too many of, against its source.

    Such polls never see updates, deletes and late low keys. The changes are applied to the copy,
    which is written as ``repaired``; with the same ``folder``, another repair starts from there.
    """
    folder = folder or run_folder(spark, "repairs")
    collected = jdbc_incremental_resume(spark, root, folder).select(*EMP_COLUMNS)
    polls = read_table(spark, root, "emp_polls")
    newest = polls.agg(F.max("poll_id")).first()[0]
    last = J.last_poll(spark, f"{folder}/cursors", "repair")
    step = last[1]["step"] if last else 0
    copy = read_back(spark, f"{folder}/repaired/step={step}", collected.schema) if last else collected
    source = polls.where(F.col("poll_id") == newest).select(*EMP_COLUMNS)
    changes = materialize(HI.differences(copy, source, EMP_COLUMNS))
    if newest is not None:
        HI.apply_differences(copy, changes, EMP_COLUMNS).write.mode("overwrite").parquet(f"{folder}/repaired/step={step + 1}")
        J.save_cursor(spark, f"{folder}/cursors", "repair", newest, {"step": step + 1})
    return changes


def emp_change_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """From when to when each version of an emp row was in the table, by its successive bulk polls.

    ``folder`` keeps the history: a run continues it with the polls after the last one applied.
    A step adds the rows that it closed and all rows still valid; the latter replace those of the
    step before. The cursor is saved last, so a step that failed is simply overwritten.
    """
    folder = folder or run_folder(spark, "history")
    polls = read_table(spark, root, "emp_polls")
    cursors = f"{folder}/cursors"
    last = J.last_poll(spark, cursors, "emp")
    step = last[1]["step"] if last else 0
    stamps = [T.StructField(c, T.TimestampType()) for c in ("valid_from", "valid_to")]
    stamps += [T.StructField(c, T.IntegerType()) for c in ("step", "valid")]
    schema = T.StructType([*polls.select(*EMP_COLUMNS).schema, *stamps])

    def written() -> DataFrame:
        rows = read_back(spark, f"{folder}/emp", schema)
        return rows.where((F.col("step") == step) | ((F.col("step") < step) & (F.col("valid") == 0)))

    later = _later_polls(polls, last)
    if later:
        new = polls if last is None else polls.where(F.col("poll_id") > last[0])
        open_rows = written().where("valid = 1") if last else None
        rows = HI.validity(new, EMP_COLUMNS, open_rows)
        step += 1
        rows.withColumn("valid", F.col("valid_to").isNull().cast("int")).write.mode("overwrite").partitionBy(
            "valid"
        ).parquet(f"{folder}/emp/step={step}")
        J.save_cursor(spark, cursors, "emp", later[-1], {"step": step})
    return written().select(*EMP_COLUMNS, "valid_from", "valid_to")


def emp_poll_audit_cycle(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """After each bulk poll of emp: publish its rows to the topic, then audit the whole topic.

    ``folder`` keeps the topic, the audit table and the finished polls with their counts. A poll
    that stopped before its end is done again and replaces its own messages.
    """
    folder = folder or run_folder(spark, "audit_cycle")
    topic = "mysql-01-emp"
    polls = read_table(spark, root, "emp_polls")
    sink, audit, cursors = f"{folder}/topics/{topic}", f"{folder}/audit", f"{folder}/cursors"
    A.audit_create(spark, audit)
    for poll_id in _later_polls(polls, J.last_poll(spark, cursors, topic)):
        rows = polls.where(F.col("poll_id") == poll_id).select(*EMP_COLUMNS)
        topic_publish(_emp_messages(spark, root, rows), sink, topic, batch=poll_id)
        A.audit_overwrite(A.audit_project(topic_scan(spark, sink, topic)), audit)
        done = {
            "messages": spark.read.parquet(f"{sink}/batch={poll_id}").count(),
            "audit_rows": A.audit_scan(spark, audit).count(),
        }
        J.save_cursor(spark, cursors, topic, poll_id, done)
    return J.finished_polls(spark, cursors, topic).select(
        "poll_id", *[F.get_json_object("cursor", f"$.{c}").cast("bigint").alias(c) for c in ("messages", "audit_rows")]
    )


#: Tables of the source database and the names that they are stored under.
SOURCE_TABLES = {
    "emp": "employees",
    **{name: name for name in ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")},
}


def database_bulk_load(
    spark: SparkSession,
    root: str,
    prefix: str = "mysql-01-",
    allow: list[str] | None = None,
    first_schema_id: int = 1000,
    poll_id: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """One bulk poll of every table into a topic of its own, and what its messages hold when read back.

    Each topic has a schema derived from its table. ``allow`` limits the poll to these tables.
    """
    folder = folder or run_folder(spark, "bulk_load")
    reports = []
    for i, (name, stored) in enumerate(SOURCE_TABLES.items()):
        if allow is not None and name not in allow:
            continue
        table, topic, schema_id = read_table(spark, root, stored), prefix + name, first_schema_id + i
        topic_publish(rows_to_messages(table, schema_id, name), f"{folder}/{topic}", topic, batch=poll_id)
        landed = topic_scan(spark, f"{folder}/{topic}/batch={poll_id}", topic)
        back = messages_to_rows(landed, table.schema, schema_id, name)
        nulls = sum((F.col(f"`{c}`").isNull().cast("int") for c in back.columns), F.lit(0))
        reports.append(
            back.agg(F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_fields")).select(
                F.lit(topic).alias("topic"), "messages", F.lit(len(table.columns)).alias("fields"), "null_fields"
            )
        )
    if not reports:
        return spark.createDataFrame([], "topic string, messages bigint, fields int, null_fields bigint")
    return reduce(DataFrame.unionByName, reports)


def emp_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Append the emp rows to a typed emp table under its NOT NULL and length limits; read back.

    ``empno`` must be present, ``ename`` at most 10 and ``job`` at most 9 characters; a row that
    breaks a limit fails the load, as the database would reject the insert. Duplicates stay.
    """
    path = f"{run_folder(spark, 'tables')}/emp"
    table_load(_emp(spark, root), path, not_null=["empno"], max_length={"ename": 10, "job": 9})
    return spark.read.parquet(path)


def emp_rows_to_messages(spark: SparkSession, root: str, schema_id: int = 900, key: str = "empno") -> DataFrame:
    """The emp rows as connector messages: key as text, value framed Avro under a derived schema.

    The schema is derived from the table's own columns, as a source connector does; ``value_hex``
    is the message in lower-case hex.
    """
    msgs = rows_to_messages(_emp(spark, root), schema_id, "emp", key=key)
    return msgs.select(F.col("key").cast("string").alias("key"), F.lower(F.hex("value")).alias("value_hex"))


# ---- routing and emp checks ----------------------------------------------------------------


def _table_list(spark: SparkSession, root: str) -> DataFrame:
    dbs = read_table(spark, root, "meta_dbs").select("db_id", F.col("name").alias("schema_name"))
    return read_table(spark, root, "meta_tbls").select("db_id", "tbl_name").join(dbs, "db_id")


def route_source_tables(
    spark: SparkSession,
    root: str,
    catalog: str = "hive",
    allow: list[str] | None = None,
    prefix: str = "mysql-01-",
) -> DataFrame:
    """Tables of one catalog (and allow-list, if given) with the topic each one goes to.

    Allow-list names that match no table are reported as a warning on the ``sluice`` logger and
    not routed; ``unrouted_names`` returns them.
    """
    tables = _table_list(spark, root)
    if allow is not None:
        missing = unrouted_names(spark, tables, catalog, allow)
        if missing:
            LOG.warning("allow-list names not in catalog %r: %s", catalog, sorted(missing))
    return J.route_tables(tables, prefix, catalog, allow)


def unrouted_names(spark: SparkSession, tables: DataFrame, catalog: str, allow: list[str]) -> list[str]:
    """Allow-list names with no table in the catalog."""
    wanted = spark.createDataFrame([(n,) for n in allow], "tbl_name string")
    found = tables.where(F.col("schema_name") == catalog).select("tbl_name")
    return [r[0] for r in wanted.join(found, "tbl_name", "left_anti").collect()]


def emp_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Employee numbers with repeated identical rows or with conflicting rows."""
    return EMP.key_conflicts(read_table(spark, root, "employees"))


def emp_manager_depth(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's chain length to the top of the hierarchy and the top reached."""
    return EMP.manager_depth(read_table(spark, root, "employees"))


def emp_reports_count(spark: SparkSession, root: str) -> DataFrame:
    """Direct and indirect reports per manager."""
    return EMP.reports_count(read_table(spark, root, "employees"))


# ---- reference SQL (DuckDB) over the same tables, used by the tests --------------------------

BULK_POLL_SQL = """
SELECT 1::BIGINT AS poll_id, 'mysql-01-emp' AS topic, empno, ename, job, mgr, hiredate, sal, comm, deptno
FROM employees
"""

INCREMENTAL_POLL_SQL = """
SELECT 'mysql-05-emp' AS topic, empno, ename, job, mgr, hiredate, sal, comm, deptno,
       (SELECT max(empno) FROM employees) AS next_cursor
FROM employees
"""

INCREMENTAL_BY_DATE_POLL_SQL = """
WITH top AS (SELECT hiredate, empno FROM employees WHERE hiredate IS NOT NULL
             ORDER BY hiredate DESC, empno DESC LIMIT 1)
SELECT e.empno, e.ename, e.job, e.mgr, e.hiredate, e.sal, e.comm, e.deptno,
       top.hiredate AS next_date, top.empno AS next_key
FROM employees e, top WHERE e.hiredate IS NOT NULL
"""

ROUTE_TABLES_SQL = """
SELECT d.name AS schema_name, t.tbl_name, 'mysql-01-' || t.tbl_name AS topic
FROM meta_tbls t JOIN meta_dbs d USING (db_id) WHERE d.name = 'hive'
"""

EMP_TABLE_LOAD_SQL = "SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno FROM employees"

CSV_REDELIVERIES_SQL = """
WITH d AS (SELECT file_name, arrived_at, sha256(string_agg(line, chr(10) ORDER BY line_no)) AS digest
           FROM emp_csv_lines WHERE regexp_full_match(file_name, '.*\\.csv') GROUP BY file_name, arrived_at)
SELECT file_name, count(*) AS deliveries, count(DISTINCT digest) AS contents,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(DISTINCT digest) > 1 AS changed
FROM d GROUP BY file_name HAVING count(*) > 1
"""

KEY_CONFLICTS_SQL = """
WITH r AS (SELECT empno, ename, job, mgr, hiredate, sal, comm, deptno, count(*) AS n FROM employees GROUP BY ALL),
k AS (SELECT empno, sum(n) AS rows, count(*) AS distinct_rows,
             count(DISTINCT ename) + max((ename IS NULL)::INT) > 1 AS d_ename,
             count(DISTINCT job) + max((job IS NULL)::INT) > 1 AS d_job,
             count(DISTINCT mgr) + max((mgr IS NULL)::INT) > 1 AS d_mgr,
             count(DISTINCT hiredate) + max((hiredate IS NULL)::INT) > 1 AS d_hiredate,
             count(DISTINCT sal) + max((sal IS NULL)::INT) > 1 AS d_sal,
             count(DISTINCT comm) + max((comm IS NULL)::INT) > 1 AS d_comm,
             count(DISTINCT deptno) + max((deptno IS NULL)::INT) > 1 AS d_deptno
      FROM r GROUP BY empno)
SELECT empno, rows, distinct_rows, CASE WHEN distinct_rows = 1 THEN 'repeated' ELSE 'conflict' END AS status,
       list_filter([CASE WHEN d_ename THEN 'ename' END, CASE WHEN d_job THEN 'job' END,
                    CASE WHEN d_mgr THEN 'mgr' END, CASE WHEN d_hiredate THEN 'hiredate' END,
                    CASE WHEN d_sal THEN 'sal' END, CASE WHEN d_comm THEN 'comm' END,
                    CASE WHEN d_deptno THEN 'deptno' END], lambda x: x IS NOT NULL) AS differing_columns
FROM k WHERE rows > 1
"""

REPORTS_COUNT_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT empno, mgr FROM employees
                         WHERE mgr IS NOT NULL AND mgr IN (SELECT empno FROM employees)),
reach(m, e) AS (SELECT mgr, empno FROM links
                UNION SELECT r.m, l.empno FROM reach r JOIN links l ON l.mgr = r.e)
SELECT d.empno, d.direct_reports, coalesce(a.all_reports, 0) AS all_reports
FROM (SELECT mgr AS empno, count(*) AS direct_reports FROM links GROUP BY mgr) d
LEFT JOIN (SELECT m AS empno, count(DISTINCT e) FILTER (WHERE e <> m) AS all_reports FROM reach GROUP BY m) a
USING (empno)
"""

MANAGER_DEPTH_SQL = """
WITH RECURSIVE links AS (SELECT DISTINCT empno, mgr FROM employees
                         WHERE mgr IS NOT NULL AND mgr IN (SELECT empno FROM employees)),
people AS (SELECT DISTINCT empno FROM employees),
tops AS (SELECT empno FROM people WHERE empno NOT IN (SELECT empno FROM links)),
walk(node, top, depth) AS (SELECT empno, empno, 0 FROM tops
    UNION SELECT l.empno, w.top, w.depth + 1 FROM walk w JOIN links l ON l.mgr = w.node
          WHERE w.depth < (SELECT count(*) FROM people)),
best AS (SELECT node, min(depth) AS depth FROM walk GROUP BY node),
pick AS (SELECT w.node, w.depth, min(w.top) AS top FROM walk w JOIN best b ON w.node = b.node AND w.depth = b.depth
         GROUP BY w.node, w.depth)
SELECT p.empno, pick.depth, pick.top AS top_empno FROM people p LEFT JOIN pick ON p.empno = pick.node
"""
