import datetime as dt

from sluice.operators import catalog as C

NODE_SCHEMA = "key string, label string, name string, detail string, publish_tag string, published_at timestamp"
T_OLD = dt.datetime(2026, 1, 1)


def test_publish_keeps_descriptions_and_absent_nodes(spark):
    # Made-up graph nodes, one description edited by hand.
    current = spark.createDataFrame(
        [("k/t", "Table", "t", None, "old_tag", T_OLD), ("k/t/_description", "Description", None, "edited by hand", "old_tag", T_OLD),
         ("k/gone", "Table", "gone", None, "hive_metadata_old", T_OLD), ("k/t/c", "Column", "c", "int", "old_tag", T_OLD)],
        NODE_SCHEMA,
    )
    new = spark.createDataFrame(
        [("k/t", "Table", "t", None, "x"), ("k/t/_description", "Description", None, "from metastore", "x"),
         ("k/t/c", "Column", "c", "bigint", "x"), ("k/t/c/_description", "Description", None, "new", "x")],
        "key string, label string, name string, detail string, publish_tag string",
    )
    run = dt.datetime(2026, 3, 1)
    once = {r["key"]: r for r in C.publish_nodes(current, new, "hive_metadata", run).collect()}
    assert once["k/t/_description"]["detail"] == "edited by hand" and once["k/t/_description"]["published_at"] == T_OLD
    assert once["k/gone"]["publish_tag"] == "hive_metadata_old"
    assert (once["k/t/c"]["detail"], once["k/t/c"]["published_at"]) == ("bigint", run)
    assert once["k/t/c/_description"]["detail"] == "new"
    again = C.publish_nodes(spark.createDataFrame(list(once.values()), NODE_SCHEMA), new, "hive_metadata", run)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.values()))


def test_staged_csv_reads_back_exactly(spark, folder):
    rows = [("k1", "Description", None, 'line one\nline "two", with comma', "t"), ("k2", "Column", "c", "", "t"),
            ("k3", "Description", None, "  padded  ", "t")]
    df = spark.createDataFrame(rows, "key string, label string, name string, detail string, publish_tag string")
    C.stage_csv(df, f"{folder}/nodes")
    back = C.read_staged(spark, f"{folder}/nodes", C.NODE_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
