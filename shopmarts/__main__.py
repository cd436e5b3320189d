"""Run one shop job from the command line.

    python -m shopmarts JOB --source DIR [--target DIR] [--as-of YYYY-MM-DD] [--show N]

JOB is a job name such as ``refresh_marts`` or ``daily_refresh``; ``--list``
prints them all.  The source and target are parquet folders or JDBC URLs;
jobs that write use the target (or a fresh folder below
spark.checkpoint.dir).  A database is read in parallel ranges of each table's
key, for example to copy one of its tables:

    python -m shopmarts replicate_table --source jdbc:postgresql://host/shop --target /data/shop \\
        --table Users --key Users=id --partitions 64 --option user=reader --option password=...
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shopmarts.plans import analytics, catalog, changes, generation, learning, lifecycle, loads, marts, quality, streams
from shopmarts.sources.store import Store, jdbc_store

MODULES = (marts, loads, quality, analytics, catalog, changes, streams, learning, lifecycle, generation)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return found


def store(location: str, args: argparse.Namespace) -> Store | str:
    """A JDBC URL as a database store with the given options; a folder as it is."""
    if not location or not location.startswith("jdbc:"):
        return location
    pairs = lambda items: dict(item.split("=", 1) for item in items)
    return jdbc_store(location, partitions=args.partitions, keys=pairs(args.key), **pairs(args.option))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shopmarts", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--source", help="folder of the source tables")
    parser.add_argument("--target", help="folder to write to (jobs that write)")
    parser.add_argument("--as-of", dest="as_of", help="run date, YYYY-MM-DD (jobs that take one)")
    parser.add_argument("--table", help="table to copy (jobs that take one)")
    parser.add_argument("--partitions", type=int, help="parallel reads per database table")
    parser.add_argument("--key", action="append", default=[], metavar="TABLE=COLUMN", help="numeric key of a database table")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the database connection")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.target and "target" in params:
        kwargs["target"] = store(args.target, args)
    if args.table and "table" in params:
        kwargs["table"] = args.table
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    spark = SparkSession.builder.appName(f"shopmarts-{args.job}").getOrCreate()
    fn(spark, store(args.source, args), **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
