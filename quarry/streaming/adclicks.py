"""Streaming ad-click jobs.

Messages are read from the landing folder as a file stream. A broker position is
counted once however late its message or a copy of it arrives, so the positions
seen stay in the state store, which keeps them on disk. Counts are kept by Spark's streaming aggregation (running totals
in the state store, emitted in ``update`` mode) and written with keyed,
versioned upserts, so a replayed micro-batch rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.times import epoch_ms_date
from quarry.operators.store import KeyedTable, added, newest, span
from quarry.plans import adclicks as A
from quarry.sources.tables import read_table_stream
from quarry.streaming.runner import each_batch, run_available
from quarry.workspace import job_folder


def distinct_messages(
    spark: SparkSession, data_dir: str, max_files: int | None = None, parse: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Message stream with redelivered copies removed; ``parse`` adds columns to the messages before."""
    msgs = read_table_stream(spark, data_dir, "ad_click_messages", max_files)
    return (parse(msgs) if parse else msgs).dropDuplicates(["msg_partition", "msg_offset"])


def click_stream(spark: SparkSession, data_dir: str, max_files: int | None = None, few_fields: bool = False) -> DataFrame:
    """Valid, parsed clicks, one per broker position.

    Messages move between tasks to be compared with the positions seen. A job that counts by a few numbers sets
    ``few_fields``: its messages are parsed before, and only those numbers move. All fields together are larger than
    the text.
    """
    if few_fields:
        return distinct_messages(spark, data_dir, max_files, A.click_columns).where("valid")
    return A.click_columns(distinct_messages(spark, data_dir, max_files)).where("valid")


def _upsert_job(spark, name, counts: DataFrame, schema: str, keys: list[str], folder: str | None) -> KeyedTable:
    folder = folder or job_folder(spark, name)
    table = KeyedTable(spark, f"{folder}/table", schema, newest(*keys))
    run_available(counts.writeStream.outputMode("update").foreachBatch(each_batch(table.change)), f"{folder}/checkpoint")
    return table


def run_daily_counts(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream clicks into the stored (day, ad, province, city) counts table and return it."""
    clicks = click_stream(spark, data_dir, max_files=max_files)
    counts = clicks.groupBy(epoch_ms_date("event_ms").alias("day"), "ad_id", "province", "city").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    schema = "day date, ad_id bigint, province string, city string, clicks bigint"
    keys = ["day", "ad_id", "province", "city"]
    return _upsert_job(spark, "ad-daily", counts, schema, keys, folder).read()


def run_clicks_per_minute(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream clicks into the stored per-minute volume table; late clicks still count."""
    clicks = click_stream(spark, data_dir, max_files=max_files)
    minute = F.timestamp_seconds(F.floor(F.col("event_ms") / 60000) * 60)
    counts = clicks.groupBy(minute.alias("minute_start")).agg(F.count(F.lit(1)).alias("clicks"))
    return _upsert_job(spark, "ad-minute", counts, "minute_start timestamp, clicks bigint", ["minute_start"], folder).read()


def run_blacklist(spark: SparkSession, data_dir: str, threshold: int = 50, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream daily per-user, per-ad counts and merge users over the threshold into the stored blacklist."""
    clicks = click_stream(spark, data_dir, max_files=max_files, few_fields=True)
    daily = clicks.groupBy(epoch_ms_date("event_ms").alias("day"), "user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    folder = folder or job_folder(spark, "ad-blacklist")
    table = KeyedTable(spark, f"{folder}/blacklist", "user_id bigint", newest("user_id"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.change(batch.where(F.col("n") > threshold).select("user_id").distinct(), batch_id)

    run_available(daily.writeStream.outputMode("update").foreachBatch(each_batch(merge)), f"{folder}/checkpoint")
    return table.read()


def run_top_per_province(spark: SparkSession, data_dir: str, n: int = 5, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Keep per-(day, province, ad) totals and replace the ranking of every touched (day, province)."""
    clicks = click_stream(spark, data_dir, max_files=max_files)
    totals = clicks.groupBy(epoch_ms_date("event_ms").alias("day"), "province", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    folder = folder or job_folder(spark, "ad-province-top")
    stored = KeyedTable(spark, f"{folder}/totals", "day date, province string, ad_id bigint, clicks bigint", newest("day", "province", "ad_id"))
    ranking = KeyedTable(spark, f"{folder}/ranking", RANKING_SCHEMA, newest("day", "province"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        stored.change(batch, batch_id)
        touched = batch.select("day", "province").distinct()
        current = stored.read(only=span(batch, "day")).join(touched, ["day", "province"], "left_semi")
        ranking.change(A.top_ads_by_province(current, n), batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(each_batch(merge)), f"{folder}/checkpoint")
    return ranking.read()


def _by_day(minutes: DataFrame, size: int) -> DataFrame:
    """Per-minute counts with their epoch ``minute``, one row for each ``day`` on which a window that holds it starts."""
    minute = F.floor(F.unix_seconds("minute_start") / 60)
    days = F.sequence(F.floor((minute - (size - 1)) / DAY), F.floor(minute / DAY))
    return minutes.withColumn("minute", minute).withColumn("day", F.explode(days))


def _trend_rows(minutes: DataFrame, touched: DataFrame, size: int = 30) -> DataFrame:
    """Counts of the windows that hold a ``changed`` minute, from stored per-minute counts; ``touched`` has the changed ones.

    A minute enters the count with the window that starts ``size - 1`` minutes before it and leaves it after the
    window that starts with it. The running sum of what enters and leaves is each window's count, so a minute is
    sorted as two rows and not as one per window. Each ad's windows are dealt out by the day on which they start.
    """
    days = _by_day(touched, size).select("ad_id", "day").distinct()
    near = _by_day(minutes, size).join(days, ["ad_id", "day"], "left_semi")
    changed = F.col("changed").cast("int")
    steps = near.select(
        "ad_id",
        "day",
        F.stack(
            F.lit(2),
            F.greatest(F.col("minute") - (size - 1), F.col("day") * DAY), F.col("clicks"), changed,
            F.least(F.col("minute") + 1, (F.col("day") + 1) * DAY), -F.col("clicks"), -changed,
        ).alias("start", "clicks", "changed"),
    )
    w = Window.partitionBy("ad_id", "day").orderBy("start")
    # Steps at the same minute share one sum; only the last of them has a later one next.
    sums = steps.select(
        "ad_id", "start", F.lead("start").over(w).alias("next"), F.sum("clicks").over(w).alias("clicks"), F.sum("changed").over(w).alias("changed")
    )
    counts = sums.where("changed > 0 and next > start").select(F.explode(F.sequence("start", F.col("next") - 1)).alias("start"), "ad_id", "clicks")
    counts = counts.withColumn("window_start", F.timestamp_seconds(F.col("start") * 60))
    end = F.col("window_start") + F.make_dt_interval(mins=F.lit(size))
    from quarry.functions.times import utc_text

    return counts.select(
        "window_start",
        end.alias("window_end"),
        utc_text(end, "yyyy-MM-dd").alias("trend_date"),
        utc_text(end, "HH").alias("trend_hour"),
        utc_text(end, "mm").alias("trend_minute"),
        "ad_id",
        "clicks",
    )


DAY = 1440  # minutes
CLICKS_PER_TASK = 250_000  # of one micro-batch; the state store's partitions are fixed, a batch's size isn't
RANKING_SCHEMA = "day date, province string, ad_id bigint, clicks bigint, rank int"
TREND_SCHEMA = (
    "window_start timestamp, window_end timestamp, trend_date string, trend_hour string, trend_minute string, "
    "ad_id bigint, clicks bigint"
)


def run_trend(spark: SparkSession, data_dir: str, size: int = 30, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Keep per-minute ad counts and rewrite the half-hour windows each batch touches."""
    clicks = click_stream(spark, data_dir, max_files=max_files, few_fields=True)
    minute = F.timestamp_seconds(F.floor(F.col("event_ms") / 60000) * 60)
    per_minute = clicks.groupBy(minute.alias("minute_start"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    folder = folder or job_folder(spark, "ad-trend")
    minutes = KeyedTable(spark, f"{folder}/minutes", "minute_start timestamp, ad_id bigint, clicks bigint", newest("minute_start", "ad_id"))
    trend = KeyedTable(spark, f"{folder}/trend", TREND_SCHEMA, newest("window_start", "ad_id"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        minutes.change(batch, batch_id)
        near = span(batch, "minute_start", f"{size} minutes", f"{size} minutes")
        trend.change(_trend_rows(minutes.read(only=near, changed_in=batch_id), batch, size), batch_id)

    run_available(per_minute.writeStream.outputMode("update").foreachBatch(each_batch(merge)), f"{folder}/checkpoint")
    return trend.read()


def run_dedupe(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Every broker message once, valid or not, appended to a folder sink."""
    folder = folder or job_folder(spark, "ad-dedupe")
    msgs = distinct_messages(spark, data_dir, max_files=max_files)
    run_available(msgs.writeStream.format("parquet").option("path", f"{folder}/messages").outputMode("append"),
                  f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/messages").select("msg_partition", "msg_offset", "broker_ts", "msg_value")


def run_finalized_counts(
    spark: SparkSession,
    data_dir: str,
    size: str = "10 minutes",
    delay: str = "1 hour",
    max_files: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ten-minute click counts per ad, emitted once the event-time watermark closes the window.

    Clicks later than the delay are dropped; windows still open when the input
    ends are not emitted.
    """
    folder = folder or job_folder(spark, "ad-final")
    msgs = read_table_stream(spark, data_dir, "ad_click_messages", max_files)
    clicks = A.click_columns(msgs).where("valid").withWatermark("event_time", delay)
    clicks = clicks.dropDuplicates(["msg_partition", "msg_offset", "event_time"])
    counts = clicks.groupBy(F.window("event_time", size).alias("w"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ad_id", "clicks")
    run_available(out.writeStream.format("parquet").option("path", f"{folder}/counts").outputMode("append"),
                  f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/counts")


def run_stream_job(spark: SparkSession, data_dir: str, threshold: int = 50, max_clicks: int = 1,
                   n: int = 5, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """The whole ad-click job in one ``foreachBatch``.

    Per micro-batch: drop clicks of users blacklisted by earlier batches; store
    the burst-filtered clicks; add the batch's daily per-user, per-ad counts
    and blacklist users over the threshold (seen by later batches); add daily
    (ad, province, city) counts; re-rank touched provinces; add per-minute ad
    counts and rewrite touched half-hour trend windows. Every table is
    versioned by batch id, so a replayed batch reproduces the same versions.
    Returns the stored daily counts.
    """
    folder = folder or job_folder(spark, "ad-job")
    clicks = click_stream(spark, data_dir, max_files=max_files)
    counts = {
        "user_daily": "day date, user_id bigint, ad_id bigint",
        "daily": "day date, ad_id bigint, province string, city string",
        "minutes": "minute_start timestamp, ad_id bigint",
    }
    t = {n: KeyedTable(spark, f"{folder}/{n}", f"{keys}, clicks bigint", added([k.split()[0] for k in keys.split(", ")], "clicks")) for n, keys in counts.items()}
    t |= {
        "blacklist": KeyedTable(spark, f"{folder}/blacklist", "user_id bigint", newest("user_id")),
        "ranking": KeyedTable(spark, f"{folder}/ranking", RANKING_SCHEMA, newest("day", "province")),
        "trend": KeyedTable(spark, f"{folder}/trend", TREND_SCHEMA, newest("window_start", "ad_id")),
    }

    def add(table: KeyedTable, delta: DataFrame, batch_id: int) -> DataFrame:
        """Add the batch's counts and return the stored ones of the days it covers."""
        table.change(delta, batch_id)
        return table.read(only=span(delta, "day"))

    def step(batch: DataFrame, batch_id: int) -> None:
        listed = t["blacklist"].read(before=batch_id)
        # The clicks are dealt out by user as the blacklist is; bursts and daily counts per user don't move them again.
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-batch.count() // CLICKS_PER_TASK))
        listed = listed.repartition(parts, "user_id").hint("merge")
        kept = batch.join(listed, "user_id", "left_anti").select("event_ms", *A.CLICK_KEY).persist()
        A.burst_filtered(kept, max_clicks).write.mode("overwrite").parquet(f"{folder}/clicks/batch={batch_id}")
        day = epoch_ms_date("event_ms").alias("day")
        user_daily = add(t["user_daily"], kept.groupBy(day, "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks")), batch_id)
        new_users = user_daily.where(F.col("clicks") > threshold).select("user_id").distinct()
        t["blacklist"].change(new_users, batch_id)
        daily = add(t["daily"], A.daily_counts(kept), batch_id)
        touched = kept.select(epoch_ms_date("event_ms").alias("day"), "province").distinct()
        ranked = A.top_ads_by_province(daily.join(touched, ["day", "province"], "left_semi"), n)
        t["ranking"].change(ranked, batch_id)
        per_minute = A.minute_counts(kept, ["ad_id"])
        t["minutes"].change(per_minute, batch_id)
        near = span(per_minute, "minute_start", "30 minutes", "30 minutes")
        t["trend"].change(_trend_rows(t["minutes"].read(only=near, changed_in=batch_id), per_minute), batch_id)
        kept.unpersist()

    run_available(clicks.writeStream.foreachBatch(each_batch(step)), f"{folder}/checkpoint")
    return t["daily"].read()
