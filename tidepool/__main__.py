"""Command line: run one job over a folder of raw tables.

    python -m tidepool list
    python -m tidepool top_airlines /data/raw --show 20
    python -m tidepool clean_flights /data/raw --out /data/clean/flights
    python -m tidepool top_airlines --loaded

With ``--loaded`` an aviation report reads the tables of the last ``aviation_load``
instead of raw ones. Without ``--out`` the result is printed; with it the result is written as
Parquet (the write fails if the path exists unless ``--overwrite`` is given).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidepool.jobs import arrays, aviation, characters, heart, loads, rental, streams
from tidepool.jobs.loaded import loaded_report

MODULES = (aviation, rental, characters, heart, arrays, loads, streams)


def available() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = str(fn.__annotations__.get("return", ""))
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"]
                    and returns == "DataFrame" and not name.startswith("_")):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--loaded", action="store_true", help="report on the tables of the last load")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    jobs = available()
    if args.job == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or bool(args.folder) == args.loaded:
        parser.error(f"unknown job, or not one of a folder and --loaded; try 'list' ({len(jobs)} jobs)")
    from tidepool.session import build_session
    spark = build_session(args.master)
    result = loaded_report(spark, args.job) if args.loaded else jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
