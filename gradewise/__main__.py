"""Run one job from the command line.

    python -m gradewise student_jobs.trim_outliers_exact /data/tables --output /data/out/t
    python -m gradewise explore.explore_grade_charts /data/tables --show 20

The job is named as ``<module>.<function>`` of ``gradewise.plans`` or
``gradewise.streaming``; it is called with the session and the data folder.
With ``--output`` the result is written as Parquet (replacing earlier output),
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from gradewise.session import build_session

PACKAGES = ("gradewise.plans", "gradewise.streaming", "gradewise")


def resolve(name: str):
    module_name, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        job = getattr(module, function, None)
        if callable(job):
            return job
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m gradewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function>, e.g. student_jobs.dedupe_records")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--checkpoint-dir", help="folder shared by all executors for intermediate "
                        "tables; by default the one in spark.checkpoint.dir")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
