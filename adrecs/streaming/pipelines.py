"""Structured Streaming pipelines over landing folders of the two logs.

Log rows land as files; each pipeline reads a folder (or glob) as a file
stream in landing order and keeps an output current:

* ``start_filter_active`` appends active rows to filtered Parquet outputs;
* ``start_rejected`` appends rejected rows to quarantine folders;
* ``start_ad_ranker`` / ``start_view_ranker`` keep daily counts, the daily
  top lists and, optionally, the stored model tables current;
* ``start_hourly_landing`` keeps rows and late rows per log and landing hour.

No row is ever dropped for being late: each batch adds its counts to the
running ones, so a row for an old day updates that day whenever it lands.  File sinks and the batch-staged table rewrites make every
pipeline exactly-once across restarts from its checkpoint.

The active list is read once when a pipeline starts and kept as a reliable
checkpoint in the shared checkpoint folder, so every batch uses the same list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adrecs import schemas as S
from adrecs.functions.dates import parse_day, utc_date
from adrecs.operators.active import ActiveList
from adrecs.operators.conform import rejected_rows
from adrecs.operators.counts import ad_counts, counted_ad_rows, counted_view_rows
from adrecs.operators.ranking import ctr_from_counts, with_rank
from adrecs.operators.upsert import stage, upsert_model
from adrecs.sources.files import path_exists, remove_own, touch
from adrecs.streaming.tables import BatchCounts, read_counts, read_table, rewrite_dates

AD_COUNTS = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
    ]
)
VIEW_COUNTS = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("views", T.LongType()),
    ]
)
TOP_CTR_LIST = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
TOP_PRODUCTS_LIST = T.StructType(
    [
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("views", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
HOURLY_LANDING = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

KEY_ORDER = ["advertiser_id", "product_id"]


def read_log_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A log landing folder (or glob) as a stream of raw rows, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def frozen_active_list(advertiser_ids: DataFrame) -> ActiveList:
    """The active list as read now, checkpointed so later batches reuse this copy."""
    return ActiveList(advertiser_ids, freeze=True)


def _start(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_filter_active(
    ads: DataFrame,
    views: DataFrame,
    listed: ActiveList,
    ads_out: str,
    views_out: str,
    checkpoint_dir: str,
    trigger: dict,
) -> list[StreamingQuery]:
    """Append active rows of each log stream to its filtered Parquet output."""
    queries = []
    for name, stream, out in ((S.ADS_SOURCE, ads, ads_out), (S.VIEWS_SOURCE, views, views_out)):
        writer = listed.keep(stream).writeStream.format("parquet").option("path", out).outputMode("append")
        queries.append(_start(writer, f"{checkpoint_dir}/{name}", trigger))
    return queries


def start_rejected(
    ads: DataFrame, views: DataFrame, quarantine_dir: str, checkpoint_dir: str, trigger: dict
) -> list[StreamingQuery]:
    """Append rejected rows of each log stream to ``quarantine_dir/<log>``."""
    queries = []
    for name, stream in ((S.ADS_SOURCE, ads), (S.VIEWS_SOURCE, views)):
        writer = (
            rejected_rows(stream, name).writeStream.format("parquet")
            .option("path", f"{quarantine_dir}/{name}").outputMode("append")
        )
        queries.append(_start(writer, f"{checkpoint_dir}/{name}", trigger))
    return queries


@dataclass
class RankerTables:
    """Where a ranker keeps its state and outputs; ``lists``/``model`` are optional."""

    counts: str
    work: str
    lists: str | None = None
    model: str | None = None


def _check_same_stream(spark: SparkSession, work: str, checkpoint: str) -> None:
    """Refuse a new checkpoint for a work folder that holds another stream's batches.

    Batch numbers would begin anew, and batches of the same numbers would count as done.
    """
    if path_exists(spark, f"{work}/batches") and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{work} holds batches of another checkpoint than {checkpoint}")


class _DailyRanker:
    """foreachBatch body: add a batch's counts, then re-rank the advertiser-days it touched."""

    counts_schema: T.StructType
    list_schema: T.StructType
    model: S.Model

    def __init__(self, spark: SparkSession, listed: ActiveList, tables: RankerTables):
        self.spark = spark
        self.listed = listed
        self.tables = tables
        self.counts = BatchCounts(spark, tables.counts, self.counts_schema)
        self.finished_work: str | None = None

    def increments(self, batch: DataFrame) -> DataFrame:
        raise NotImplementedError

    def rank(self, counts: DataFrame) -> DataFrame:
        raise NotImplementedError

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch_dir = f"{self.tables.work}/batches/{batch_id:012d}"
        # A new batch begins only after the one before it is committed, so that one is never repeated.
        if self.finished_work:
            remove_own(spark, self.finished_work)
        self.finished_work = None if path_exists(spark, batch_dir) else batch_dir
        touch(spark, f"{batch_dir}/started")
        inc = self.counts.add(self.increments(batch), batch_id)
        self.update(inc, batch_dir)
        self.counts.merge(batch_id)

    def update(self, inc: DataFrame, batch_dir: str) -> None:
        """Bring the lists and the stored table up to date with a batch's counts."""
        spark, t = self.spark, self.tables
        if not t.lists and not t.model:
            return
        # A batch touches at most one date per calendar day.
        dates = sorted(r["date"] for r in inc.select("date").distinct().collect())
        if not dates:
            return
        touched = inc.select("advertiser_id", "date").distinct()
        counts = read_counts(spark, t.counts, self.counts_schema).where(F.col("date").isin(dates))
        fresh = self.rank(counts.join(touched, ["advertiser_id", "date"], "left_semi"))
        if t.lists:
            rewrite_dates(
                spark,
                t.lists,
                self.list_schema,
                dates,
                lambda old: old.join(touched, ["advertiser_id", "date"], "left_anti").unionByName(fresh),
                batch_dir,
                "lists",
                KEY_ORDER,
            )
        if t.model:
            upsert_model(spark, t.model, stage(spark, fresh, f"{batch_dir}/ranked"), self.model, batch_dir)


class _AdRanker(_DailyRanker):
    counts_schema = AD_COUNTS
    list_schema = TOP_CTR_LIST
    model = S.TOP_CTR

    def increments(self, batch: DataFrame) -> DataFrame:
        rows = counted_ad_rows(self.listed.before_aggregate(batch))
        return self.listed.after_aggregate(ad_counts(rows, S.KEY))

    def rank(self, counts: DataFrame) -> DataFrame:
        ranked = with_rank(ctr_from_counts(counts, S.KEY), ["advertiser_id", "date"], "ctr")
        return ranked.where(F.col("rank") <= S.TOP_K)


class _ViewRanker(_DailyRanker):
    counts_schema = VIEW_COUNTS
    list_schema = TOP_PRODUCTS_LIST
    model = S.TOP_PRODUCT

    def increments(self, batch: DataFrame) -> DataFrame:
        rows = counted_view_rows(self.listed.before_aggregate(batch))
        return self.listed.after_aggregate(rows.groupBy(*S.KEY).agg(F.count(F.lit(1)).alias("views")))

    def rank(self, counts: DataFrame) -> DataFrame:
        return with_rank(counts, ["advertiser_id", "date"], "views").where(F.col("rank") <= S.TOP_K)


def start_ad_ranker(
    spark: SparkSession, ads: DataFrame, listed: ActiveList, tables: RankerTables, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Keep daily click/impression counts, the TopCTR lists and optionally top_ctr_model current."""
    _check_same_stream(spark, tables.work, checkpoint)
    writer = ads.writeStream.foreachBatch(_AdRanker(spark, listed, tables))
    return _start(writer, checkpoint, trigger)


def start_view_ranker(
    spark: SparkSession, views: DataFrame, listed: ActiveList, tables: RankerTables, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Keep daily view counts, the TopProduct lists and optionally top_products_model current."""
    _check_same_stream(spark, tables.work, checkpoint)
    writer = views.writeStream.foreachBatch(_ViewRanker(spark, listed, tables))
    return _start(writer, checkpoint, trigger)


class _ReplaceWindows:
    """foreachBatch body: replace updated hourly windows in the landing table."""

    def __init__(self, spark: SparkSession, table: str, work: str):
        self.spark, self.table, self.work = spark, table, work

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self.work}/batches/{batch_id:012d}"
        updated = stage(self.spark, batch.withColumn("date", utc_date("window_start")), f"{batch_dir}/updated")
        dates = sorted(r["date"] for r in updated.select("date").distinct().collect())
        keys = ["source", "window_start"]
        rewrite_dates(
            self.spark,
            self.table,
            HOURLY_LANDING,
            dates,
            lambda old: old.join(updated.select(*keys), keys, "left_anti").unionByName(updated),
            batch_dir,
            "windows",
            keys,
        )


def start_hourly_landing(
    spark: SparkSession,
    ads: DataFrame,
    views: DataFrame,
    table: str,
    work: str,
    checkpoint: str,
    trigger: dict,
) -> StreamingQuery:
    """Rows and late rows per log and UTC landing hour, from Spark's windowed streaming aggregate.

    A row is late when its valid day is at least two days before the UTC date
    it landed.  Windows are kept in the state store and emitted in update
    mode; each batch replaces the windows it updated.  No landing row is ever
    dropped, however late.
    """
    logs = ads.select(F.lit(S.ADS_SOURCE).alias("source"), "date", "received_at").unionByName(
        views.select(F.lit(S.VIEWS_SOURCE).alias("source"), "date", "received_at")
    )
    day = parse_day("date")
    late = day.isNotNull() & (F.datediff(utc_date("received_at"), day) >= 2)
    windows = logs.groupBy("source", F.window("received_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    ).select("source", F.col("window.start").alias("window_start"), "rows", "late_rows")
    _check_same_stream(spark, work, checkpoint)
    writer = windows.writeStream.outputMode("update").foreachBatch(_ReplaceWindows(spark, table, work))
    return _start(writer, checkpoint, trigger)


def run_until_caught_up(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an ``availableNow`` trigger; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
