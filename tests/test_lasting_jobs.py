"""Jobs that continue from their last run: repeated, stopped and restarted runs on one folder."""

from __future__ import annotations

import os
import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sluice.plans import ingest, topics
from sluice.sources import jdbc
from sluice.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def until(spark, odd, folder, last):
    """A copy of the tables as they were after poll ``last``."""
    root = f"{folder}/until-{last}"
    read_table(spark, odd, "emp_polls").where(F.col("poll_id") <= last).write.parquet(f"{root}/emp_polls.parquet")
    shutil.copy(f"{odd}/avro_schemas.parquet", f"{root}/avro_schemas.parquet")
    return root


def counted(df):
    return Counter(map(tuple, df.collect()))


class Stopped(RuntimeError):
    pass


def stop_at(monkeypatch, poll):
    """Let the job die once, when it is about to save the cursor of this poll."""
    save = jdbc.save_cursor

    def saving(spark, table, source, poll_id, cursor):
        if poll_id == poll:
            monkeypatch.setattr(jdbc, "save_cursor", save)
            raise Stopped
        save(spark, table, source, poll_id, cursor)

    monkeypatch.setattr(jdbc, "save_cursor", saving)


def test_bulk_poll_and_audit_table_are_replaced(spark, odd, folder):
    for _ in range(2):
        polled = ingest.jdbc_bulk_poll(spark, odd, folder=f"{folder}/polls")
        audit = topics.topic_audit_snapshot(spark, odd, show=False, table=f"{folder}/audit")
    assert polled.count() == read_table(spark, odd, "employees").count()
    assert spark.read.parquet(f"{folder}/polls/topics/mysql-01-emp").count() == polled.count()
    assert audit.count() == topics.topics(spark, odd, "db-emp").count()


@pytest.fixture()
def arriving(spark, odd, folder):
    """A root whose topic table arrives file by file, in random order and with copies."""
    root = f"{folder}/root"
    rows = topics.topics(spark, odd, ["db-emp", "employee-info"]).collect()
    random.Random(5).shuffle(rows)
    os.makedirs(root)
    shutil.copy(f"{odd}/avro_schemas.parquet", f"{root}/avro_schemas.parquet")

    def land(part):
        mine = rows[part::3] + rows[part : part + 50]
        spark.createDataFrame(mine, topics.ENVELOPE_SCHEMA).write.mode("append").parquet(f"{root}/topic_messages.parquet")

    return root, land


def test_compacting_again_changes_nothing(spark, odd, folder):
    once = topics.topic_latest_per_key(spark, odd)
    once.write.parquet(f"{folder}/topic_messages.parquet")
    assert counted(topics.topic_latest_per_key(spark, folder)) == counted(once)
