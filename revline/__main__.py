"""Run one job over a folder of tables and write its result.

    python -m revline kpi_summary /data/revenue /out/kpi_summary \\
        --checkpoint-dir /shared/revline-work [--format parquet|csv] [--master local[8]]
    python -m revline publish_dashboard /data/revenue /out/panels \\
        --set target=/dashboards/revenue --set months=12 --set yearly=off --set pct=5

Jobs are the functions of the modules below that take (spark, folder); ``--set`` gives any other
parameter of theirs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from revline.plans import (backtests, company, dashboards, folder_jobs, forecast_jobs, hourly, model_upkeep,
                           plan_tracking, publish, stream_jobs, tuning, unit_changes)
from revline.session import build_session

_MODULES = (folder_jobs, forecast_jobs, dashboards, plan_tracking, company, model_upkeep, backtests,
            hourly, unit_changes, publish, stream_jobs, tuning)
_HELPERS = {"raw_daily", "clean_series", "plan", "txns", "fitted_models", "rescore",
            "holdout_scores", "model_scenario", "forecast_requests", "all_actuals"}


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and rest_default:
                jobs[name] = fn
    return jobs


def job_settings(job, given: list[str]) -> dict:
    """``name=value`` texts as keyword arguments of ``job``, each of the type of its default."""
    known = {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
    settings = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no setting {name!r}; it has {', '.join(known) or 'none'}")
        settings[name] = type(known[name])(value) if isinstance(known[name], (int, float)) else value
    return settings


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m revline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB",
                        help="one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("folder", help="folder holding the Parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for intermediate tables, if the session has none")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a parameter of the job, such as months=12; may be repeated")
    args = parser.parse_args(argv)
    try:
        settings = job_settings(jobs[args.job], args.settings)
    except ValueError as wrong:
        parser.error(str(wrong))
    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = jobs[args.job](spark, args.folder, **settings)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
