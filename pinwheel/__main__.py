"""Run one job from the command line, for example under spark-submit:

    spark-submit --py-files pinwheel.zip -m pinwheel current_posts /data/tables --out /data/out/current_posts

Without ``--out`` the first rows are printed. Jobs that write (sinks, streams) also write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pinwheel.plans import archive, flows, ingest, payloads, serving, source, streams, topic, trends


def jobs() -> dict:
    """Every job of the plan modules that takes (spark, data_dir), by function name."""
    found = {}
    for module in (topic, ingest, source, archive, serving, streams, flows, trends, payloads):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="pinwheel", description="Run a pinwheel job over a folder of tables.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pinwheel-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
