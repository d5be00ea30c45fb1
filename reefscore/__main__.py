"""Run one job by name and store or show its result.

    python -m reefscore JOB --tables DIR [--synth ID] [--out PATH] [--show N]

``--tables`` is the folder holding ``sample_metadata.parquet``, ``count_records.parquet``,
``length_records.parquet`` and ``life_history.parquet``.  With ``--out`` the result is written
as Parquet (replacing what was there); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reefscore.plans import all_jobs


def main(argv: list[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="reefscore", description="Survey quality and abundance jobs on Spark")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding the archive tables")
    parser.add_argument("--synth", help="synthesis to work on, for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reefscore-{args.job}").getOrCreate()
    job = jobs[args.job]
    kwargs = {}
    if args.synth is not None and "synth" in inspect.signature(job).parameters:
        kwargs["synth"] = args.synth
    result = job(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
