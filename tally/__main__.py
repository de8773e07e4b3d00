"""Run a named query from the command line.

    python -m tally list
    python -m tally run NAME TABLES_DIR OUT [--format parquet|csv] [--master local[*]]

``run`` writes the query's result to ``OUT`` (Parquet by default). Jobs that write their own
outputs put them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tally.plans.catalog import named_queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("out")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--master", default=None, help="Spark master when no cluster configuration is given")
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.name not in queries:
        print(f"unknown query {args.name!r}; see 'python -m tally list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tally-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = queries[args.name](spark, args.tables_dir)
    writer = result.write.mode("errorifexists")
    (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
