"""The reporting queries found in the SQL samples: a SKU classification and a BI usage inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify_rows(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """First-match CASE: the label of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sku_classification(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join of SKU tables ``(fskuid, info)`` and ``(idfsk, inform)``, classified per row.

    'Jam' when ``info`` is NULL, else 'Butter' when ``inform`` starts with 'N/A', else 'Apricot'
    when ``info > 4``, else 'Organic'. A NULL ``inform`` never matches the prefix.
    """
    joined = left.join(right, left["fskuid"] == right["idfsk"], "left")
    information = classify_rows(
        [
            (F.col("info").isNull(), "Jam"),
            (F.coalesce(F.col("inform").startswith("N/A"), F.lit(False)), "Butter"),
            (F.col("info") > 4, "Apricot"),
        ],
        "Organic",
    )
    return joined.select(F.col("fskuid").cast("bigint").alias("fskuid"), information.alias("information"))


def live_rows(df: DataFrame, deleted: str = "deleted_at") -> DataFrame:
    """Rows not soft-deleted."""
    return df.where(F.col(deleted).isNull())


def usage_inventory(views: DataFrame, charts: DataFrame, dashboards: DataFrame, csvs: DataFrame) -> DataFrame:
    """Live views, charts on live dashboards and CSV uploads, unioned by position with a type tag.

    Inputs: ``views(id, name, sql, deleted_at)``, ``charts(id, name, sql, dashboard_id,
    deleted_at)``, ``dashboards(id, deleted_at)``, ``csvs(id, name)``. Duplicates are kept.
    """
    v = live_rows(views).select(
        F.col("id").cast("bigint").alias("thing_id"), "name", "sql", F.lit("view").alias("tpe")
    )
    live_dash = live_rows(dashboards).select(F.col("id").alias("_dash"))
    c = (
        live_rows(charts)
        .join(live_dash, F.col("dashboard_id") == F.col("_dash"))
        .select(F.col("id").cast("bigint"), "name", "sql", F.lit("chart"))
    )
    s = csvs.select(F.col("id").cast("bigint"), "name", F.lit(""), F.lit("csv"))
    return v.union(c).union(s)


def insert_select(df: DataFrame, path: str, columns: Sequence[str] | None = None, fmt: str = "parquet") -> None:
    """Append a query result, with columns renamed to the target's, to a table."""
    out = df.toDF(*columns) if columns else df
    out.write.format(fmt).mode("append").save(path)
