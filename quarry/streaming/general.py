"""General streaming building blocks: sources, windowed counts, deduplication,
sessions, SQL over a streaming view and multi-sink output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def read_file_stream(spark: SparkSession, path: str, schema: str, fmt: str = "csv", max_files: int | None = None,
                     **options) -> DataFrame:
    """New files of a folder as a stream (CSV, JSON, Parquet or text)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_message_stream(spark: SparkSession, servers: str, topics: str, max_per_trigger: int | None = None) -> DataFrame:
    """Broker subscription with key and value as strings (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return reader.load().select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def windowed_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str | None = None,
                    delay: str | None = None) -> DataFrame:
    """Counts per tumbling (slide = size) or sliding event-time window.

    With ``delay`` a watermark accepts rows up to that late and lets old
    windows be finalised and dropped from state.
    """
    src = df.withWatermark(ts, delay) if delay else df
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = src.groupBy(w.alias("window"), *keys).agg(F.count(F.lit(1)).alias("count"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "count")


def dedupe_stream(df: DataFrame, keys: Sequence[str], ts: str, delay: str) -> DataFrame:
    """Drop repeated events that share ``keys``, keeping state for ``delay`` after each event's time."""
    return df.withWatermark(ts, delay).dropDuplicatesWithinWatermark(list(keys))


def sessionize(df: DataFrame, key: str, ts: str, gap: str, delay: str | None = None) -> DataFrame:
    """Sessions per key closed after ``gap`` without an event; counts and bounds per session.

    Spark's rule: an event exactly ``gap`` after the previous one still joins its session.
    """
    src = df.withWatermark(ts, delay) if delay else df
    s = src.groupBy(key, F.session_window(ts, gap).alias("s")).agg(F.count(F.lit(1)).alias("events"))
    return s.select(key, F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "events")


def running_summary(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Running count and mean of a column per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.avg(col).alias("mean"))


def stream_sql(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Run SQL over a streaming frame registered as a temporary view."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def fan_out(df: DataFrame, sinks: Sequence[Callable[[DataFrame, int], None]]) -> DataStreamWriter:
    """One micro-batch, several outputs: each sink gets the batch and its id (computed once)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return df.writeStream.foreachBatch(run)
