"""Upserting new ranking rows into a stored table without deleting anything.

A stored table is a Parquet folder partitioned by date.  An upsert touches
only the dates that receive new rows: for each, the stored rows whose key is
not among the new rows stay unchanged, and the new rows are added with their
new metric.  Rows of other dates -- older days, future days -- are never
rewritten.

The write is staged so that a run stopped at any point can be rerun with
the same run folder and ends with the tables of one clean run:

1. the merged content of the touched dates is written to the run folder;
2. those date partitions of the table are replaced from that copy
   (dynamic partition overwrite);
3. a marker records that the table is done.

A rerun skips finished steps.  Step 2 reads only the staged copy, never the
table it overwrites, so repeating it is harmless even after a stop halfway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecs import schemas as S
from adrecs.operators.stored import constraint_counts
from adrecs.sources.files import path_exists, touch
from adrecs.sources.models import conform_model_rows, create_model_table, read_model, write_model_partitions


class ConstraintViolation(ValueError):
    """Rows meant for a stored table hold nulls or repeated keys."""


def check_model_rows(rows: DataFrame, model: S.Model) -> list:
    """Raise ``ConstraintViolation`` unless every column is filled and every key unique.

    Returns the distinct dates of the rows, gathered by the same job: at
    most one value per calendar day.
    """
    found = constraint_counts(rows, model).first().asDict()
    dates = found.pop("dates")
    bad = {k: v for k, v in found.items() if v}
    if bad:
        raise ConstraintViolation(f"{model.table}: {bad}")
    return [d for d in dates if d is not None]


def done(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and read it back, cutting the lineage.

    A finished copy from an earlier attempt of the same run is reused.
    """
    if not done(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def merge_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows whose key is not new, plus all new rows (keys compared exactly)."""
    kept = stored.join(new.select(*S.KEY), S.KEY, "left_anti")
    return kept.unionByName(new)


def upsert_model(
    spark: SparkSession,
    table: str,
    new_rows: DataFrame,
    model: S.Model,
    run_dir: str,
    dates: list | None = None,
) -> None:
    """Insert new keys, replace the metric of existing keys, delete nothing.

    ``new_rows`` should already be staged (see ``stage``): it is read several
    times.  ``run_dir`` is this run's folder in shared storage.  ``dates``
    are the new rows' dates when a caller has already checked the rows with
    ``check_model_rows``; otherwise the rows are checked here.
    """
    marker = f"{run_dir}/committed/{model.table}"
    if path_exists(spark, marker):
        return
    create_model_table(spark, table, model)
    new = conform_model_rows(new_rows, model)
    if dates is None:
        dates = check_model_rows(new, model)
    merged_path = f"{run_dir}/merged/{model.table}"
    if not done(spark, merged_path):
        stored = read_model(spark, table, model).where(F.col("date").isin(dates)) if dates else None
        merged = merge_rows(stored, new) if dates else new
        conform_model_rows(merged, model).write.mode("overwrite").parquet(merged_path)
    if dates:
        write_model_partitions(spark.read.schema(model.schema).parquet(merged_path), table, model)
    touch(spark, marker)


def replace_days(spark: SparkSession, table: str, merged: DataFrame, model: S.Model, run_dir: str) -> None:
    """Replace the days in ``merged`` of a stored table, once for each run folder.

    ``merged`` is staged, in ranges of (date, advertiser_id), and holds all rows
    that those days shall have.
    """
    marker = f"{run_dir}/committed/{model.table}"
    if not path_exists(spark, marker):
        write_model_partitions(merged, table, model, in_ranges=True)
        touch(spark, marker)


def complete_upsert(spark: SparkSession, table: str, model: S.Model, run_dir: str) -> None:
    """Finish a stopped upsert of ``run_dir`` if it may have begun to replace days of the table."""
    merged_path, marker = f"{run_dir}/merged/{model.table}", f"{run_dir}/committed/{model.table}"
    if done(spark, merged_path) and not path_exists(spark, marker):
        write_model_partitions(spark.read.schema(model.schema).parquet(merged_path), table, model)
        touch(spark, marker)
