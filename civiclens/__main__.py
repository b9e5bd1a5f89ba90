"""Command line: run the whole study, or one job, over a catalogue folder.

    python -m civiclens study /data/catalogue [--out /shared/civiclens]
    python -m civiclens job analyses.crime_rate_by_income /data/catalogue [--show 20]

Uses the active cluster session when run through spark-submit, otherwise a
local one.  Jobs that store tables write under --out, or under the session's
spark.checkpoint.dir when --out is not given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from civiclens.session import build_session

JOB_MODULES = ("tables", "analyses", "extended", "models", "report")


def _job(path: str):
    module, _, name = path.rpartition(".")
    if module in JOB_MODULES:
        return getattr(importlib.import_module(f"civiclens.plans.{module}"), name)
    if module == "loaders":
        return getattr(importlib.import_module("civiclens.sources.loaders"), name)
    if module == "streaming":
        return getattr(importlib.import_module("civiclens.streaming.jobs"), name)
    raise SystemExit(f"unknown job module {module!r}; use one of {', '.join(JOB_MODULES + ('loaders', 'streaming'))}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civiclens")
    sub = parser.add_subparsers(dest="command", required=True)
    study = sub.add_parser("study", help="build and store every derived table and analysis")
    study.add_argument("root")
    study.add_argument("--out")
    job = sub.add_parser("job", help="run one job and show its first rows")
    job.add_argument("name", help="module.function, for example analyses.crime_rate_by_income")
    job.add_argument("root")
    job.add_argument("--out")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "study":
        from civiclens.plans.report import socio_crime_report_run

        socio_crime_report_run(spark, args.root, out_dir=args.out).orderBy("output").show(100, truncate=False)
        return
    fn = _job(args.name)
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    fn(spark, args.root, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
