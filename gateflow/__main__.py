"""Run one job over a folder of tables and write its result as parquet.

    python -m gateflow contract_monitor --tables /data/tables --out /data/out/monitor
    python -m gateflow --list

Jobs are the ``*_job`` functions of the ``plans`` and ``streaming`` modules
(``contract_monitor`` runs ``plans.items.contract_monitor_job``).  Extra
``--param name=value`` pairs are passed to the job as keyword arguments, for
example ``--param as_of=2024-02-01``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable


def available_jobs() -> dict[str, Callable]:
    """Job name -> function of (spark, folder, **params), from the plan and streaming modules."""
    import gateflow.plans
    import gateflow.streaming

    jobs: dict[str, Callable] = {}
    for pkg in (gateflow.plans, gateflow.streaming):
        for info in pkgutil.iter_modules(pkg.__path__, pkg.__name__ + "."):
            module = importlib.import_module(info.name)
            for attr, fn in vars(module).items():
                if attr.endswith("_job") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                    jobs[attr[: -len("_job")]] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gateflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. contract_monitor")
    parser.add_argument("--tables", help="folder holding {table}.parquet")
    parser.add_argument("--out", help="where to write the result (parquet; must not exist)")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--master", default=None, help="Spark master when not run through spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    params = dict(p.split("=", 1) for p in args.param)

    from pyspark.sql import SparkSession

    from gateflow.session import SESSION_CONF

    builder = SparkSession.builder.appName(f"gateflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    jobs[args.job](spark, args.tables, **params).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
