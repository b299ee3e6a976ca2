"""Command line: run one job or the full refresh.

    python -m paylake job daily_kpis --tables /data/tables [--out /data/out/daily_kpis] [--show 20]
    python -m paylake refresh --tables /data/tables --root /data/root
    python -m paylake list

``job`` runs a job of ``paylake.jobs`` over the input tables folder and writes the result as Parquet
(or shows its first rows).  ``refresh`` ingests ``<root>/landing`` and rebuilds every layer, then shows
the business summary.
"""

from __future__ import annotations

import argparse
import importlib

from paylake.session import build_session

JOB_MODULES = ["paylake.jobs.silver", "paylake.jobs.gold", "paylake.jobs.reports", "paylake.jobs.lakehouse"]


def jobs() -> dict:
    """Every public function of the job modules taking ``(spark, tables_dir)``."""
    found = {}
    for name in JOB_MODULES:
        for attr, fn in vars(importlib.import_module(name)).items():
            code = getattr(fn, "__code__", None)
            if (not attr.startswith("_") and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")
                    and getattr(fn, "__module__", "").startswith("paylake.jobs")):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paylake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="run one job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    ref = sub.add_parser("refresh", help="ingest the landing folders and rebuild every layer")
    ref.add_argument("--tables", required=True, help="folder with fx_rates and dq_rules")
    ref.add_argument("--root", required=True, help="folder holding landing/batch_NN/*.csv")
    sub.add_parser("list", help="list the jobs")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return
    spark = build_session(args.master)
    if args.command == "job":
        df = jobs()[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        from paylake.plans.inputs import Inputs
        from paylake.plans.refresh import lakehouse_for, run_full_refresh

        inputs = Inputs(spark, args.tables)
        lake = lakehouse_for(spark, args.tables)
        run_full_refresh(spark, lake, f"{args.root.rstrip('/')}/landing", inputs.rates, inputs.rules,
                         relative_to=args.root).show(truncate=False)


if __name__ == "__main__":
    main()
