"""Tables that streaming batches keep current, each batch applied once.

Running counts grow by one folder per batch, named by the batch's number, so a
batch writes only its own counts and a repeated one finds its folder.  Reading
sums them; now and then all are merged into one folder.

Other tables are partitioned by date and rewritten one partition set at a time.
A micro-batch touches a few days.  It reads those days' partitions, computes
their new content, stages it under a folder named for the batch, and then
replaces exactly those partitions from the staged copy.  A marker closes the
batch.  When Spark re-runs a batch after a restart (same batch id, same
input), finished steps are skipped and the staged copy -- computed from the
table as it was before the batch -- is reused, so a batch is applied once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrecs import schemas as S
from adrecs.operators.upsert import done, stage
from adrecs.sources.files import folder_names, path_exists, remove_own, touch

#: Batches after which their counts are merged into one folder.
MERGE_EVERY = 50


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a date-partitioned table, empty when it does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Running counts per KEY over all batches, empty when there is none yet.

    The newest merged folder stands for every batch up to its number.
    """
    found = [n.split("-") for n in folder_names(spark, path) if n[:6] in ("batch-", "merged") and done(spark, f"{path}/{n}")]
    merged = max((number for kind, number in found if kind == "merged"), default="")
    paths = [f"{path}/{kind}-{number}" for kind, number in found if number > merged or (kind, number) == ("merged", merged)]
    rows = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    metrics = [n for n in schema.fieldNames() if n not in S.KEY]
    return rows.groupBy(*S.KEY).agg(*[F.sum(m).alias(m) for m in metrics]).select(*schema.fieldNames())


class BatchCounts:
    """Adds batches to a folder of running counts and merges them now and then.

    Merged folders are deleted one merge later, so that readers can finish, and
    only if this object wrote them; those of a stopped run stay, unread.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.schema, self.merge_every = spark, path, schema, merge_every
        self._written: list[str] = []
        self._replaced: list[str] = []

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        folder = f"{self.path}/{name}"
        if not path_exists(self.spark, folder):
            self._written.append(folder)
        # Sorted by day, so that reading a few days skips most of a file.
        return stage(self.spark, rows.select(*self.schema.fieldNames()).sortWithinPartitions("date"), folder)

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's counts, or find those of its first attempt; return them."""
        return self._write(rows, f"batch-{batch_id:012d}")

    def merge(self, batch_id: int) -> None:
        """After every ``merge_every`` batches, sum all up to this one into one folder."""
        if (batch_id + 1) % self.merge_every:
            return
        for folder in self._replaced:
            remove_own(self.spark, folder)
        self._replaced, self._written = self._written, []
        self._write(read_counts(self.spark, self.path, self.schema), f"merged-{batch_id:012d}")


def write_partitions(rows: DataFrame, path: str, schema: T.StructType, order: list[str]) -> None:
    """Replace the date partitions present in ``rows``; other dates stay."""
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    (
        out.repartitionByRange("date", order[0])
        .sortWithinPartitions("date", *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def rewrite_dates(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    dates: list,
    compute: Callable[[DataFrame], DataFrame],
    batch_dir: str,
    name: str,
    order: list[str],
) -> None:
    """Replace the ``dates`` partitions of ``table`` with ``compute(old rows of those dates)``."""
    staged = f"{batch_dir}/{name}"
    marker = f"{batch_dir}/{name}.done"
    if path_exists(spark, marker) or not dates:
        return
    if not done(spark, staged):
        old = read_table(spark, table, schema).where(F.col("date").isin(dates))
        new = compute(old)
        new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).write.mode(
            "overwrite"
        ).parquet(staged)
    write_partitions(spark.read.schema(schema).parquet(staged), table, schema, order)
    touch(spark, marker)
