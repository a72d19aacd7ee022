"""Run one job over a folder of Parquet tables and print its rows.

    python -m sluice topics.audit_key_totals /data/tables [--rows 20] [--out folder]

The job is named as ``<plans module>.<function>``; ``--out`` writes the result as Parquet
instead of printing it. ``spark.checkpoint.dir`` and other settings come from the usual Spark
configuration (``spark-submit --conf`` or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib

from sluice.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. lineage.lineage_parents")
    parser.add_argument("root", help="folder holding the Parquet tables")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"sluice.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
