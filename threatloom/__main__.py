"""Run one job from the command line.

    python -m threatloom <job> <tables folder> [--out PATH] [--format parquet|json|csv] [--show N]

Without ``--out`` the result is shown; with it, the result is written there
(a new folder).  ``python -m threatloom --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threatloom.plans import analysis, files, hosts, hunting, ingest, models, results, streams

MODULES = (analysis, hosts, hunting, results, files, models, streams, ingest)


def jobs() -> dict:
    """Public jobs of the plan modules: functions taking (spark, tables, ...)."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if (fn.__module__ == m.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "tables"]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m threatloom", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").split("\n")[0]
            print(f"{name:30s} {doc}")
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder (see --list)")
    from threatloom.session import build_session

    spark = build_session(args.master)
    df = known[args.job](spark, args.tables)
    if args.out:
        df.write.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
