"""Command line: run the whole analysis, or one job, over a folder of tables.

    python -m churnscope run  --tables DIR [--out DIR]
    python -m churnscope job  NAME --tables DIR [--rows 20]
    python -m churnscope jobs

``DIR`` holds one Parquet file per table (``subscriber_extract.parquet``,
``extract_batches.parquet``, ``level_catalog.parquet``,
``retention_scenarios.parquet``). Output and job state go under ``--out``
or, by default, under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from churnscope.plans import history_jobs, model_jobs, pipeline, quality_jobs, reports, state_jobs
from churnscope.streaming import jobs as streaming_jobs

JOB_MODULES = (reports, quality_jobs, model_jobs, history_jobs, state_jobs, pipeline, streaming_jobs)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def job_names() -> list[str]:
    names = set()
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(inspect.signature(fn).parameters.values())
                takes_tables = [p.name for p in params[:2]] == ["spark", "tables_dir"]
                if takes_tables and all(p.default is not p.empty for p in params[2:]):
                    names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnscope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="whole analysis: load, checks, marts, export")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    one = sub.add_parser("job", help="run one job and show its rows")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--rows", type=int, default=20)
    one.add_argument("--state", help="folder of an incremental or streaming job; the same one continues where it stopped")
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("churnscope").getOrCreate()
    if args.command == "run":
        from churnscope.sources.tables import new_run_dir

        out = args.out or new_run_dir(spark, "churn_analysis")
        pipeline.run_analysis(spark, args.tables, out).show(truncate=False)
        print(f"output: {out}")
    else:
        state = {"state_dir": args.state} if args.state else {}
        find_job(args.name)(spark, args.tables, **state).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
