"""Run one job over a folder of tables and store its result in a new folder.

    python -m tableworks <job> <data_dir> <output_path> [--format parquet]
    python -m tableworks --list

``<job>`` is ``module.function`` under ``tableworks.plans`` or
``tableworks.streaming.jobs`` (for example ``gradebook.student_totals_report``
or ``jobs.crew_roster_latest``).  The session comes from the environment
(``spark-submit`` settings); nothing runs on the driver but planning.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PACKAGES = ("tableworks.plans", "tableworks.streaming")
MODULES = ("basics", "crew", "directory", "games", "gradebook", "live", "metro", "pitching", "prices", "responses",
           "roster", "storage", "jobs")


def _module(name: str):
    for pkg in PACKAGES:
        try:
            return importlib.import_module(f"{pkg}.{name}")
        except ModuleNotFoundError:
            continue
    raise SystemExit(f"unknown job module {name!r}")


def available() -> list[str]:
    out = []
    for name in MODULES:
        mod = _module(name)
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "data_dir"]:
                out.append(f"{name}.{fn_name}")
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tableworks", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    module, _, fn_name = args.job.rpartition(".")
    fn = getattr(_module(module), fn_name, None)
    if fn is None:
        raise SystemExit(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tableworks {args.job}").getOrCreate()
    fn(spark, args.data_dir).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
