"""Run one job over a folder of tables from the command line.

    python -m adrecs JOB TABLES_DIR [--as-of DAY] [--advertiser ID] [--model NAME] [--out PATH] [--show N]
    python -m adrecs refresh_stored_tables TABLES_DIR --ctr-table PATH --products-table PATH --run-dir PATH

JOB is any public function of ``adrecs.jobs`` (for example ``refresh_models``
or ``top_ctr``).  With ``--out`` the result is written there as Parquet;
otherwise its first rows are printed.  The Spark session comes from the
usual configuration (``spark-submit`` options, ``spark-defaults.conf``);
jobs that stage tables need ``spark.checkpoint.dir`` to name shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from adrecs import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in ("latest_traffic_day", "lookup_day")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m adrecs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the five input tables")
    parser.add_argument("--out", help="write the result here as Parquet, replacing what is there")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="day to answer for (yyyy-mm-dd), where the job takes one")
    parser.add_argument("--advertiser", help="advertiser id, where the job takes one")
    parser.add_argument("--model", help="TopCTR or TopProduct, where the job takes one")
    parser.add_argument("--ctr-table", help="stored TopCTR table to update, where the job takes one")
    parser.add_argument("--products-table", help="stored TopProduct table to update, where the job takes one")
    parser.add_argument("--run-dir", help="this run's folder in shared storage; repeating a stopped run with it completes the run")
    args = parser.parse_args(argv)
    takes = inspect.signature(getattr(jobs, args.job)).parameters
    chosen = {k: v for k in ("as_of", "advertiser", "model", "ctr_table", "products_table", "run_dir") if (v := getattr(args, k)) is not None}
    if unknown := chosen.keys() - takes:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    needed = [k for k, p in takes.items() if p.default is p.empty and k not in ("spark", "tables_dir", *chosen)]
    if needed:
        parser.error(f"{args.job} needs {', '.join(needed)}")
    spark = SparkSession.builder.appName(f"adrecs-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **chosen)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
