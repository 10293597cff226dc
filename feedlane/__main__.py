"""Run one job over a data folder: ``python -m feedlane JOB DATA_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``--master`` and ``--checkpoint-dir`` configure a session when none is supplied by
``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedlane.plans import cells, clicks, documents, feeds, models, offsets, survey, text

JOBS = {
    module.__name__.rsplit(".", 1)[-1] + "." + name: getattr(module, name)
    for module in (clicks, offsets, cells, documents, feeds, text, survey, models)
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_argcount == 2
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "data_dir")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlane", description=__doc__)
    parser.add_argument("job", help="job name, e.g. clicks.click_totals; 'list' prints all jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for job state (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return
    matches = [name for name in JOBS if name == args.job or name.endswith("." + args.job)]
    if len(matches) != 1 or not args.data_dir:
        parser.error(f"unknown or ambiguous job {args.job!r}, or no data folder; try 'list'")
    builder = SparkSession.builder.appName(f"feedlane {matches[0]}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = JOBS[matches[0]](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
