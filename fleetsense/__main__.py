"""Run one ready-made job over a data folder: ``python -m fleetsense <module.job> <data_dir>``."""

from __future__ import annotations

import argparse
import importlib

from fleetsense.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetsense", description=__doc__)
    parser.add_argument("job", help="module.job under fleetsense.plans, e.g. rules.evaluate_policies")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"fleetsense.plans.{module}"), name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
