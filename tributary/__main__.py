"""Run one job and write its result: ``python -m tributary <module.function> <tables_dir> <out_dir>``.

Example: ``python -m tributary shop.materialize_current /data/tables /data/out/customers``.
The function is looked up in ``tributary.plans``; the result is written as Parquet (a new
folder is required; nothing is overwritten).
"""

from __future__ import annotations

import argparse
import importlib

from tributary.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.splitlines()[0])
    ap.add_argument("job", help="module.function under tributary.plans, e.g. shop.materialize_current")
    ap.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    ap.add_argument("out_dir", help="new folder for the result")
    ap.add_argument("--master", default=None, help="Spark master (leave unset on a cluster)")
    args = ap.parse_args(argv)
    module, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tributary.plans.{module}"), name)
    spark = build_session(args.master)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
