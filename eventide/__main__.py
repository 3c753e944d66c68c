"""Run one job from the command line.

    python -m eventide <module>.<job> <data_dir> [--out PATH] [--show N] [--master URL]

``<module>`` is one of the ``eventide.plans`` modules (rides, fares, geo, orders,
text, titles, lookup, cells), or ``streams``, ``alerts`` or ``predictions`` for those of ``eventide.streaming``. The
result is written as Parquet to ``--out`` or its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = {name: f"eventide.plans.{name}"
           for name in ("rides", "fares", "geo", "orders", "text", "titles", "lookup", "cells")}
MODULES["streams"] = "eventide.streaming.jobs"
MODULES["alerts"] = "eventide.streaming.alerts"
MODULES["predictions"] = "eventide.streaming.predictions"


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job>, for example geo.pickup_cell_counts")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here (replaced)")
    parser.add_argument("--files", help="CSV files, gzip or plain, for an ingest job to read instead of its table")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL; default from the environment")
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.partition(".")
    if module_name not in MODULES or not job_name:
        parser.error(f"unknown job {args.job!r}; modules: {', '.join(sorted(MODULES))}")
    job = getattr(importlib.import_module(MODULES[module_name]), job_name, None)
    if job is None:
        parser.error(f"no job {job_name!r} in {MODULES[module_name]}")

    from eventide.session import build_session
    spark = build_session(app_name=f"eventide {args.job}", master=args.master)
    result = job(spark, args.data_dir, files=args.files) if args.files else job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
