"""The four streaming jobs and the micro-batch merges behind them."""

from __future__ import annotations

import hashlib
import json
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions import normalize_timestamp
from churnscope.operators.cleaning import clean_subscription_events, dedup_events, normalize_app_events
from churnscope.session import path_exists, table_path, use_utc
from churnscope.sources.schemas import APP_EVENTS, SCHEMAS, SUBSCRIPTION_EVENTS
from churnscope.streaming.store import CELL_COL, CellTable, cell_of, gathered

APP_KEYS = ["merchant_id", "event_timestamp", "event_type"]
LATE_LIMIT_DAYS = 21
DEFAULT_BUCKETS = 16

CLEAN_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("event_id", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("sms_sent", T.LongType()),
    T.StructField("sms_failed", T.LongType()),
    T.StructField("integration_errors", T.LongType()),
])
MONTHLY_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("n", T.LongType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.LongType()),
    T.StructField("last_event_ts", T.TimestampType()),
    T.StructField("last_event_id", T.LongType()),
    T.StructField("last_event_type", T.StringType()),
    T.StructField("flag_ts", T.TimestampType()),
    T.StructField("flag_is_cancel", T.IntegerType()),
])
LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("late_beyond_limit", T.LongType()),
    T.StructField("max_ts", T.TimestampType()),
    T.StructField("sides", T.MapType(T.StringType(), T.IntegerType())),
])


def read_feed(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """The raw table under ``source_dir`` as a stream, with the declared schema.

    Files named ``<table>*.parquet`` are picked up, and the part files of
    folders so named, also those that arrive later.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(posixpath.join(source_dir, f"{table}*.parquet"))


class StreamJob:
    """Locations and stores of one streaming job over one source folder."""

    def __init__(self, spark: SparkSession, name: str, source_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.name = name
        self.source_dir = source_dir
        tag = hashlib.md5(source_dir.encode()).hexdigest()[:12]
        self.root = table_path(spark, posixpath.join("streams", f"{name}-{tag}"))
        # The stream's offsets live beside its result table, so the two can
        # never disagree about which files were already merged.
        self.checkpoint = posixpath.join(self.root, "_stream_checkpoint")
        self.buckets = buckets
        self.log_path = posixpath.join(self.root, "batch_log")

    def store(self, part: str, schema: T.StructType) -> CellTable:
        return CellTable(self.spark, posixpath.join(self.root, part), schema)

    def done_batches(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def published(self) -> dict[str, int]:
        """The side of each cell that its latest finished batch wrote."""
        done = self.done_batches().select("batch_id", F.explode("sides").alias(CELL_COL, "side"))
        return {r[0]: r[1] for r in done.groupBy(CELL_COL).agg(F.max_by("side", "batch_id")).collect()}

    def log_batch(self, batch_id: int, rows: DataFrame, sides: dict[str, int]) -> None:
        """Publish the batch's cells, with its late-row counts (relative to earlier batches).

        This is the last step of a batch. A stop before it leaves the earlier
        results in place, and the batch runs again as a whole.
        """
        prior = self.done_batches().agg(F.max("max_ts").alias("m")).first()["m"]
        ts = F.col("_ts")
        stats = rows.agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_if(ts < F.lit(prior)) if prior is not None else F.lit(0)).cast("long").alias("late_rows"),
            (
                F.count_if(ts < F.lit(prior) - F.expr(f"INTERVAL {LATE_LIMIT_DAYS} DAYS"))
                if prior is not None
                else F.lit(0)
            ).cast("long").alias("late_beyond_limit"),
            F.max(ts).alias("max_ts"),
        )
        written = F.from_json(F.lit(json.dumps(sides)), "map<string,int>")
        stats = stats.select(F.lit(batch_id).cast("long").alias("batch_id"), "*", written.alias("sides"))
        # One file, so the batch is published at once or not at all.
        stats.coalesce(1).write.mode("append").parquet(self.log_path)

    def already_done(self, batch_id: int) -> bool:
        return self.done_batches().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def run(self, source: DataFrame, merge: Callable[[DataFrame, int], None]) -> None:
        """Process every file available now, then stop (restartable from the checkpoint)."""

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            if self.already_done(batch_id):
                return
            merge(batch, batch_id)

        q = (
            source.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def _other_sides(df: DataFrame, published: dict[str, int]) -> dict[str, int]:
    """The cells of ``df``, each with the side that readers do not see."""
    # At most one value per cell.
    return {r[0]: 1 - published.get(r[0], 1) for r in df.select(CELL_COL).distinct().collect()}


def _run_app_job(
    spark: SparkSession, source_dir: str, max_files: int | None, part: str = "clean", schema: T.StructType = CLEAN_SCHEMA
) -> DataFrame:
    """Bring the cleaned app events and their summaries up to date; returns the table named ``part``.

    All app-event streams share one store. Within each (merchant, second,
    type) key the lowest event_id wins, whichever batch it arrived in. A batch
    reads and replaces only the months and merchant buckets that it has rows of.
    """
    use_utc(spark)
    job = StreamJob(spark, "app_events", source_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        norm = normalize_app_events(batch)
        norm = norm.withColumn(CELL_COL, cell_of(F.col("merchant_id"), job.buckets, F.col("event_timestamp")))
        published = job.published()
        sides = _other_sides(norm, published)
        if sides:
            store = job.store("clean", CLEAN_SCHEMA)
            both = store.read(published, sides).unionByName(norm.select(*CLEAN_SCHEMA.fieldNames(), CELL_COL))
            # Each range holds whole keys of neighbouring cells, so one shuffle
            # serves the deduplication and the files, however active a merchant is.
            keys = [CELL_COL, *APP_KEYS]
            store.write(dedup_events(both.repartitionByRange(*keys), keys), sides)
            merged = store.read(sides)
            for name, (columns, summary) in SUMMARIES.items():
                job.store(name, columns).write(gathered(summary(merged), sides), sides)
        job.log_batch(batch_id, batch.select(normalize_timestamp("event_timestamp").alias("_ts")), sides)

    job.run(read_feed(spark, source_dir, APP_EVENTS, max_files), merge)
    return job.store(part, schema).read(job.published())


def stream_clean_app_events(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the cleaning stream over ``source_dir`` and return the cleaned table."""
    clean = _run_app_job(spark, source_dir, max_files)
    return clean.select("merchant_id", "event_timestamp", "event_type", "metadata")


def _daily_reliability(events: DataFrame) -> DataFrame:
    t = F.col("event_type")
    rel = events.where(F.col("event_timestamp").isNotNull() & t.isin("sms_sent", "sms_failed", "integration_error"))
    return rel.groupBy(CELL_COL, "merchant_id", F.to_date("event_timestamp").alias("day")).agg(
        F.count_if(t == "sms_sent").alias("sms_sent"),
        F.count_if(t == "sms_failed").alias("sms_failed"),
        F.count_if(t == "integration_error").alias("integration_errors"),
    )


def stream_daily_reliability(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the daily SMS and integration-error counts stream and return the counts."""
    out = _run_app_job(spark, source_dir, max_files, "daily", DAILY_SCHEMA)
    return out.where(F.col("merchant_id").isNotNull()).select(*DAILY_SCHEMA.fieldNames())


def _monthly_usage(events: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("event_timestamp"), "month").alias("month")
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(CELL_COL, "merchant_id", month, "event_type").agg(F.count(F.lit(1)).alias("n"))


def stream_monthly_usage(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the monthly usage stream and return counts per merchant, month and type."""
    out = _run_app_job(spark, source_dir, max_files, "monthly", MONTHLY_SCHEMA)
    return out.where(F.col("merchant_id").isNotNull()).select(*MONTHLY_SCHEMA.fieldNames())


# Summaries of the cleaned events; each row of them comes from events of one cell.
SUMMARIES = {"daily": (DAILY_SCHEMA, _daily_reliability), "monthly": (MONTHLY_SCHEMA, _monthly_usage)}


def stream_latest_subscription_state(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Run the billing-state stream and return each merchant's latest event and paying flag."""
    use_utc(spark)
    job = StreamJob(spark, "latest_subscription_state", source_dir)
    store = job.store("state", STATE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        clean = clean_subscription_events(batch).where(F.col("event_timestamp").isNotNull())
        flag = F.col("event_type").isin("upgrade_pro", "cancel")
        per = clean.groupBy("merchant_id").agg(
            F.max(F.struct("event_timestamp", "event_id", "event_type")).alias("_last"),
            F.max(
                F.when(
                    flag,
                    F.struct(
                        F.col("event_timestamp").alias("ts"), (F.col("event_type") == "cancel").cast("int").alias("is_cancel")
                    ),
                )
            ).alias("_flag"),
        )
        fresh = per.select(
            "merchant_id",
            F.col("_last.event_timestamp").alias("last_event_ts"),
            F.col("_last.event_id").alias("last_event_id"),
            F.col("_last.event_type").alias("last_event_type"),
            F.col("_flag.ts").alias("flag_ts"),
            F.col("_flag.is_cancel").alias("flag_is_cancel"),
        ).withColumn(CELL_COL, cell_of(F.col("merchant_id"), job.buckets)).checkpoint(eager=True)
        published = job.published()
        sides = _other_sides(fresh, published)
        if sides:
            both = store.read(published, sides).unionByName(fresh)
            merged = both.groupBy(CELL_COL, "merchant_id").agg(
                F.max(F.struct("last_event_ts", "last_event_id", "last_event_type")).alias("_l"),
                F.max(F.when(F.col("flag_ts").isNotNull(), F.struct("flag_ts", "flag_is_cancel"))).alias("_f"),
            ).select(
                CELL_COL, "merchant_id",
                F.col("_l.last_event_ts").alias("last_event_ts"), F.col("_l.last_event_id").alias("last_event_id"),
                F.col("_l.last_event_type").alias("last_event_type"),
                F.col("_f.flag_ts").alias("flag_ts"), F.col("_f.flag_is_cancel").alias("flag_is_cancel"),
            ).checkpoint(eager=True)
            store.write(gathered(merged, sides), sides)
        job.log_batch(batch_id, batch.select(normalize_timestamp("event_timestamp").alias("_ts")), sides)

    job.run(read_feed(spark, source_dir, SUBSCRIPTION_EVENTS, max_files), merge)
    return store.read(job.published()).select(
        "merchant_id",
        "last_event_ts",
        "last_event_type",
        F.coalesce(F.col("flag_is_cancel") == 0, F.lit(False)).alias("is_paying"),
    )
