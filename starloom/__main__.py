"""Run one job from the command line and store its result as Parquet.

    python -m starloom music.plays_by_song_level /data/raw /data/marts/plays_by_song_level
    python -m starloom --list

The job is ``<module>.<function>`` from ``starloom.jobs`` (music, rental, usage), called
with the session and the folder of raw tables. The result is written to the output
path, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("music", "rental", "usage")


def available_jobs() -> list[str]:
    names = []
    for m in MODULES:
        mod = importlib.import_module(f"starloom.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "d"]:
                names.append(f"{m}.{name}")
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description="Run a starloom job and store its result.")
    parser.add_argument("job", nargs="?", help="<module>.<function>, e.g. music.plays_by_song_level")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available_jobs()))
        return
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    module, _, name = args.job.partition(".")
    if module not in MODULES or not name:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = getattr(importlib.import_module(f"starloom.jobs.{module}"), name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"starloom {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
