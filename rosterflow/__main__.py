"""Run one job from the command line.

    python -m rosterflow JOB DATA_DIR [--out PATH] [--master URL] [--show N]

JOB is the name of any job function in ``rosterflow.plans`` (for example ``pantheon_value_counts``
or ``land_payload_files``); ``python -m rosterflow --list`` prints them. The result is written as
Parquet to ``--out`` by the executors, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from rosterflow.plans import (catalog_reports, estimates, fetch_reports, history_jobs, lineage, payload_reports, stream_jobs,
                              table_jobs, table_rules)
from rosterflow.session import build_session

_MODULES = (catalog_reports, estimates, fetch_reports, history_jobs, lineage, payload_reports, stream_jobs, table_jobs,
            table_rules)


def jobs() -> dict:
    """Every job function ``(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "data_dir"] and returns_frame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rosterflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
