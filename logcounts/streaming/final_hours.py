"""Word counts of whole hours, published once when no record can change them any more."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logcounts.functions.time import MICROS_PER_SECOND, bucket_start
from logcounts.operators.words import count_words, tokens
from logcounts.streaming.jobs import start, unique_records

HOUR = 3600
OPEN_HOURS = "hour_start timestamp, word string, n bigint"


def _drop_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def publish_final_hours(records: DataFrame, root: str, checkpoint: str, run: int = 1, max_late_s: int = HOUR,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count words per UTC hour of ``created_ts`` and publish each hour once, marked with ``run``.

    Records without ``created_ts``, or appended over ``max_late_s`` after it, are dropped. So an
    hour is final once any record was appended ``max_late_s`` after its end; what lands
    for it later is dropped too. Each micro-batch adds its counts to those of the hours
    still open, appends the final ones to ``<root>/published`` and hands on only the rest, so
    what is kept covers a few hours however long the stream runs. A micro-batch that is run
    again reads what its predecessor left and replaces its own output.
    """
    unique = unique_records(records, None, ["created_ts", "appended_ts", "msg_value"])
    spark = records.sparkSession
    handed_on: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = None
        still_open = spark.createDataFrame([], OPEN_HOURS)
        if batch_id:
            before = spark.read.schema("newest bigint").parquet(f"{root}/newest/batch_id={batch_id - 1}").first()[0]
            still_open = spark.read.schema(OPEN_HOURS).parquet(f"{root}/open/batch_id={batch_id - 1}")
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        merged = None
        try:
            landed = batch.agg(F.max(F.unix_micros("appended_ts"))).first()[0]
            newest = max((moment for moment in (before, landed) if moment is not None), default=None)
            final_at = F.unix_micros("hour_start") + (HOUR + max_late_s) * MICROS_PER_SECOND
            on_time = batch.where(F.unix_micros("appended_ts") - F.unix_micros("created_ts")
                                  <= max_late_s * MICROS_PER_SECOND)
            on_time = on_time.withColumn("hour_start", bucket_start("created_ts", HOUR))
            if before is not None:
                on_time = on_time.where(final_at > before)
            counts = count_words(tokens(on_time, keep=["hour_start"]), by=["hour_start"])
            merged = still_open.unionByName(counts).groupBy("hour_start", "word").agg(F.sum("n").alias("n"))
            merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
            final = F.coalesce(final_at <= F.lit(newest).cast("bigint"), F.lit(False))
            (merged.where(final).withColumn("run", F.lit(run))
             .write.mode("overwrite").parquet(f"{root}/published/batch_id={batch_id}"))
            merged.where(~final).write.mode("overwrite").parquet(f"{root}/open/batch_id={batch_id}")
            (spark.createDataFrame([(newest,)], "newest bigint").coalesce(1)
             .write.mode("overwrite").parquet(f"{root}/newest/batch_id={batch_id}"))
        finally:
            batch.unpersist()
            if merged is not None:
                merged.unpersist()
        # The predecessor is needed until this batch is committed, those before it no more.
        handed_on.append(f"{root}/open/batch_id={batch_id}")
        while len(handed_on) > 2:
            _drop_folder(spark, handed_on.pop(0))

    return start(unique, handle, checkpoint, trigger)


def published_hours(spark: SparkSession, root: str) -> DataFrame:
    """All hours published so far: ``hour_start``, ``word``, ``n`` and the ``run`` that published them."""
    return spark.read.schema(OPEN_HOURS + ", run int").parquet(f"{root}/published").select("hour_start", "word", "n", "run")
