"""Run one job from the command line.

    python -m reelstore JOB STORE_FOLDER [--param NAME=VALUE ...] [--show N] [--save FOLDER]

``JOB`` is any job of ``reelstore.plans`` (for example ``top_customers`` or
``revenue_between``).  Parameters are passed as text (dates as YYYY-MM-DD).
The result is shown (``--show``) or written as Parquet (``--save``).
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["reports", "catalog", "checks", "workflows", "feeds", "customers", "layout", "approx", "models", "staff",
           "loading", "copies", "rollover"]


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(f"reelstore.plans.{module}"), name, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name!r} in reelstore.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelstore", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("store")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--save", metavar="FOLDER")
    args = parser.parse_args(argv)

    from reelstore.session import build_session

    job = find_job(args.job)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"reelstore-{args.job}")
    result = job(spark, args.store, **params)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
