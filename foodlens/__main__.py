"""Run one job from the command line.

    python -m foodlens refresh_charts /data/landed
    python -m foodlens phase_analyses_latest /data/landed --write /data/out/latest
    python -m foodlens live_phase_totals /data/landed --show 10

The job reads its landed tables from the folder given; its result is either
written as Parquet (replacing the folder), shown, or only counted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from foodlens import jobs
from foodlens.session import build_session


def job_names() -> list[str]:
    """Public jobs taking ``(spark, tables_dir, ...)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m foodlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out-dir", help="where publishing jobs write charts and tables")
    parser.add_argument("--write", metavar="PATH", help="write the result as Parquet")
    parser.add_argument("--show", type=int, metavar="N", help="print the first N rows")
    args = parser.parse_args(argv)

    spark = build_session(f"foodlens-{args.job}")
    job = getattr(jobs, args.job)
    kwargs = {}
    if args.out_dir and "out_dir" in inspect.signature(job).parameters:
        kwargs["out_dir"] = args.out_dir
    result = job(spark, args.tables_dir, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
