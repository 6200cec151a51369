"""Ad-click analyses over broker messages.

A message value is ``epoch_ms<TAB>ip<TAB>user_id<TAB>ad_id<TAB>province<TAB>city``.
The broker may redeliver a message (same partition and offset, whole row
repeated); each position counts once. A user re-submitting the same click gets a
new offset and does count. Every analysis here is a function of parsed clicks,
so the same code serves a batch run and each micro-batch of a stream.

Windowed counts are aggregated per minute (or per slide) first and only then
spread over their overlapping windows, so a row is never copied once per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.times import epoch_ms_date, utc_text
from quarry.operators.graph import connected_components
from quarry.operators.relational import rank_all, top_k, top_n_per_group
from quarry.sources.tables import read_table
from quarry.workspace import job_folder

CLICK_KEY = ["event_time", "ip", "user_id", "ad_id", "province", "city"]


def click_columns(messages: DataFrame) -> DataFrame:
    """Add the parsed click fields and a ``valid`` flag to every message row."""
    # Split once into a column of its own; Spark does not copy an expensive
    # expression into every column that uses it.
    split = messages.withColumn("_f", F.split(F.btrim(F.col("msg_value"), F.lit(" \t")), "\t"))

    def as_long(a: Column, i: int) -> Column:
        return F.trim(F.get(a, i)).try_cast("bigint")

    # The check refers to the fields through a lambda, so the split is also
    # evaluated once when the filter is pushed below the projection.
    check = F.transform(
        F.array("_f"),
        lambda a: (F.size(a) == 6) & as_long(a, 0).isNotNull() & as_long(a, 2).isNotNull() & as_long(a, 3).isNotNull(),
    )
    f = F.col("_f")
    ms = as_long(f, 0)
    return split.withColumns(
        {
            "valid": F.coalesce(F.col("msg_value").isNotNull() & F.get(check, 0), F.lit(False)),
            "event_ms": ms,
            "event_time": F.timestamp_millis(ms),
            "ip": F.trim(F.get(f, 1)),
            "user_id": as_long(f, 2),
            "ad_id": as_long(f, 3),
            "province": F.trim(F.get(f, 4)),
            "city": F.trim(F.get(f, 5)),
        }
    ).drop("_f")


def parse_clicks(messages: DataFrame, cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed clicks, one per broker position, and the quarantine of invalid messages.

    ``cols`` limits the click columns to those a report needs. Redelivered
    copies are whole-row repeats, so a distinct over the position and those
    columns removes them; it is a hash aggregation on its keys alone and
    shuffles only the named columns.
    """
    parsed = click_columns(messages)
    wanted = cols if cols is not None else ["event_ms", *CLICK_KEY]
    clicks = parsed.where("valid").select("msg_partition", "msg_offset", *wanted).distinct()
    quarantine = parsed.where(~F.col("valid")).select("msg_partition", "msg_offset", "broker_ts", "msg_value").distinct()
    return clicks, quarantine


def clicks_from(messages: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Valid clicks, one per broker position (all click columns, or only ``cols``)."""
    return parse_clicks(messages, cols)[0]


def burst_filtered(clicks: DataFrame, max_clicks: int = 1) -> DataFrame:
    """Count identical clicks and keep keys at or below the limit; bursts lose every copy."""
    counts = clicks.groupBy(*CLICK_KEY).agg(F.count(F.lit(1)).alias("clicks"))
    return counts.where(F.col("clicks") <= max_clicks)


def blacklist_candidates(clicks: DataFrame, threshold: int = 50) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one UTC day."""
    daily = clicks.groupBy(epoch_ms_date("event_ms").alias("day"), "user_id", "ad_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return daily.where(F.col("n") > threshold).select("user_id").distinct()


def daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per UTC day, ad, province and city."""
    return clicks.groupBy(epoch_ms_date("event_ms").alias("day"), "ad_id", "province", "city").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def top_ads_by_province(counts: DataFrame, n: int = 5) -> DataFrame:
    """Top n ads per day and province from (day, ad, province, city) counts."""
    by_province = counts.groupBy("day", "province", "ad_id").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    ranked = top_n_per_group(by_province, ["day", "province"], [F.desc("clicks"), F.asc("ad_id")], n)
    return ranked.select("day", "province", "ad_id", "clicks", F.col("rank").cast("int").alias("rank"))


def minute_counts(clicks: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Clicks per epoch minute (and keys)."""
    keys = keys or []
    minute = F.timestamp_seconds(F.floor(F.col("event_ms") / 60000) * 60)
    return clicks.groupBy(minute.alias("minute_start"), *keys).agg(F.count(F.lit(1)).alias("clicks"))


def sliding_counts(
    clicks: DataFrame, keys: list[str], size_minutes: int, slide_minutes: int
) -> DataFrame:
    """Counts per sliding event-time window, ``[start, start + size)``, starts every slide.

    Clicks are first counted per slide-long bucket; each bucket then adds its
    count to the ``size / slide`` windows that cover it.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    slide_ms = slide_minutes * 60000
    bucket = F.floor(F.col("event_ms") / slide_ms) * slide_ms
    per_bucket = clicks.groupBy(bucket.alias("_bucket"), *keys).agg(F.count(F.lit(1)).alias("_n"))
    steps = size_minutes // slide_minutes
    spread = per_bucket.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    start_ms = F.col("_bucket") - F.col("_i") * slide_ms
    windows = spread.groupBy(start_ms.alias("_start"), *keys).agg(F.sum("_n").cast("bigint").alias("clicks"))
    return windows.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_minutes * 60000).alias("window_end"),
        *keys,
        "clicks",
    )


def ad_trend(clicks: DataFrame, size_minutes: int = 30, slide_minutes: int = 1) -> DataFrame:
    """Clicks per ad over half-hour windows starting every minute, labelled by window end."""
    w = sliding_counts(clicks, ["ad_id"], size_minutes, slide_minutes)
    return w.select(
        "window_start",
        "window_end",
        utc_text("window_end", "yyyy-MM-dd").alias("trend_date"),
        utc_text("window_end", "HH").alias("trend_hour"),
        utc_text("window_end", "mm").alias("trend_minute"),
        "ad_id",
        "clicks",
    )


def hot_ads(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The k most clicked ads, ranked."""
    counts = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    best = top_k(counts, [F.desc("clicks"), F.asc("ad_id")], k)
    return rank_all(best, [F.desc("clicks"), F.asc("ad_id")]).select(
        "ad_id", "clicks", F.col("rank").cast("int").alias("rank")
    )


def clicks_by_region(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct clicking users per province and city."""
    return clicks.groupBy("province", "city").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")
    )


def shared_ip_alerts(clicks: DataFrame, min_users: int = 3, hours: int = 1) -> DataFrame:
    """IPs used by at least ``min_users`` accounts within one window of ``hours``.

    Distinct (window, ip, user) triples are formed first with map-side
    deduplication, so a click bot on one IP costs one row per user, not per click.
    """
    span = hours * 3600000
    hour = (F.floor(F.col("event_ms") / span) * span).alias("_h")
    per_user = clicks.groupBy(hour, "ip", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_ip = per_user.groupBy("_h", "ip").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_n").cast("bigint").alias("clicks")
    )
    return per_ip.where(F.col("users") >= min_users).select(
        F.timestamp_millis("_h").alias("hour_start"), "ip", "users", "clicks"
    )


def click_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per-user sessions: a click at least ``gap_minutes`` after the previous one starts a new session.

    Clicks of one clock slot as long as the gap always belong together, so each
    slot is summed up before any shuffle and a user with most of the clicks costs
    one row per slot. A slot then starts a new session when its first click comes
    at least the gap after the last click of the slot before.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    slots = clicks.groupBy("user_id", F.floor(F.col("event_ms") / (gap_minutes * 60000)).alias("_slot")).agg(
        F.min("event_time").alias("_start"), F.max("event_time").alias("_last"),
        F.count(F.lit(1)).alias("clicks"), F.collect_set("ad_id").alias("_ads"),
    )
    w = Window.partitionBy("user_id").orderBy("_slot")
    starts = F.coalesce((F.col("_start") >= F.lag("_last").over(w) + gap).cast("int"), F.lit(1))
    chained = slots.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    s = chained.groupBy("user_id", "_sid").agg(
        F.min("_start").alias("session_start"),
        (F.max("_last") + gap).alias("session_end"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_ads")))).cast("bigint").alias("ads"),
    )
    return s.select("user_id", "session_start", "session_end", "clicks", "ads")


# ---------------------------------------------------------------- jobs


def _clicks(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return clicks_from(read_table(spark, data_dir, "ad_click_messages"), list(cols) if cols else None)


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Invalid messages per reason and UTC hour of arrival; the first reason that applies counts."""
    bad = parse_clicks(messages)[1].withColumn("left", F.btrim("msg_value", F.lit(" \t")))
    reason = (
        F.when(F.col("msg_value").isNull(), "null")
        .when(F.col("left") == "", "empty")
        .when(F.size(F.split("left", "\t")) != 6, "fields")
        .otherwise("number")
    )
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("broker_ts") / 3600) * 3600)
    return bad.groupBy(hour.alias("hour_start"), reason.alias("reason")).agg(F.count(F.lit(1)).alias("messages"))


def account_groups(messages: DataFrame, limit: int = 50) -> DataFrame:
    """Accounts joined by chains of shared IP addresses, without those that click one ad more than ``limit`` times a day.

    Such accounts give no row but still link others and count in ``group_users``. Each address links its accounts
    to the lowest of them, so a busy address adds one link per account, not one per pair.
    """
    spark = messages.sparkSession
    path = f"{job_folder(spark, 'ad-accounts')}/clicks"
    clicks = clicks_from(messages, ["event_ms", "ip", "user_id", "ad_id"])
    counts = clicks.groupBy("user_id", "ip", "ad_id", epoch_ms_date("event_ms").alias("day")).agg(F.count(F.lit(1)).alias("clicks"))
    counts.write.parquet(path)
    counts = spark.read.schema(counts.schema).parquet(path)

    seen = counts.where("ip != ''").select("ip", "user_id").distinct()
    lowest = seen.groupBy("ip").agg(F.min("user_id").alias("dst"))
    links = seen.join(lowest, "ip").where("user_id != dst").select(F.col("user_id").alias("src"), "dst").distinct()
    accounts = counts.groupBy(F.col("user_id").alias("id")).agg(F.sum("clicks").alias("clicks"))
    grouped = connected_components(accounts, links)
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("group_users"))
    heavy = counts.groupBy("user_id", "ad_id", "day").agg(F.sum("clicks").alias("n")).where(F.col("n") > limit)
    rows = accounts.join(heavy.select(F.col("user_id").alias("id")), "id", "left_anti").join(grouped, "id").join(sizes, "component")
    return rows.select(F.col("id").alias("user_id"), F.col("component").alias("group_id"), "group_users", "clicks")


def run_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the ad-click feed: invalid messages per hour and reason."""
    return quarantine_report(read_table(spark, data_dir, "ad_click_messages"))


def run_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts behind shared addresses that the blacklist misses."""
    return account_groups(read_table(spark, data_dir, "ad_click_messages"))


def run_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks; invalid messages are written to a quarantine folder."""
    clicks, quarantine = parse_clicks(read_table(spark, data_dir, "ad_click_messages"))
    quarantine.write.mode("overwrite").parquet(f"{job_folder(spark, 'ad-quarantine')}/quarantine")
    return clicks.select("msg_partition", "msg_offset", *CLICK_KEY)


def run_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click keys at or below the burst limit of one."""
    return burst_filtered(_clicks(spark, data_dir)).select(*CLICK_KEY, "clicks")


def run_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users clicking one ad more than fifty times a day."""
    return blacklist_candidates(_clicks(spark, data_dir, "event_ms", "user_id", "ad_id"))


def run_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, ad, province and city."""
    return daily_counts(_clicks(spark, data_dir, "event_ms", "ad_id", "province", "city"))


def run_top_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five ads per day and province."""
    return top_ads_by_province(daily_counts(_clicks(spark, data_dir, "event_ms", "ad_id", "province", "city")))


def run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half-hour click trend per ad, every minute."""
    return ad_trend(_clicks(spark, data_dir, "event_ms", "ad_id"))


def run_hot_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most clicked ads."""
    return hot_ads(_clicks(spark, data_dir, "ad_id"))


def run_clicks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per province and city."""
    return clicks_by_region(_clicks(spark, data_dir, "province", "city", "user_id"))


def run_shared_ip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs shared by three or more users within an hour."""
    return shared_ip_alerts(_clicks(spark, data_dir, "event_ms", "ip", "user_id"))


def run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-minute-gap click sessions per user."""
    return click_sessions(_clicks(spark, data_dir, "event_ms", "event_time", "user_id", "ad_id"))


def run_sliding_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province in ten-minute windows sliding by five."""
    return sliding_counts(_clicks(spark, data_dir, "event_ms", "province"), ["province"], 10, 5)


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

CLICKS_SQL = r"""
f AS (
  SELECT msg_partition, msg_offset, string_split(regexp_replace(msg_value, '^[ \t]+|[ \t]+$', '', 'g'), chr(9)) AS p
  FROM (SELECT DISTINCT msg_partition, msg_offset, msg_value FROM ad_click_messages)
  WHERE msg_value IS NOT NULL
),
clicks AS (
  SELECT msg_partition, msg_offset, TRY_CAST(trim(p[1]) AS BIGINT) AS ms,
         make_timestamp(TRY_CAST(trim(p[1]) AS BIGINT) * 1000) AS event_time,
         trim(p[2]) AS ip, TRY_CAST(trim(p[3]) AS BIGINT) AS user_id, TRY_CAST(trim(p[4]) AS BIGINT) AS ad_id,
         trim(p[5]) AS province, trim(p[6]) AS city,
         CAST(to_timestamp(TRY_CAST(trim(p[1]) AS BIGINT) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM f
  WHERE len(p) = 6 AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(p[3]) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(p[4]) AS BIGINT) IS NOT NULL
)"""

PARSE_SQL = f"""
WITH {CLICKS_SQL}
SELECT msg_partition, msg_offset, event_time, ip, user_id, ad_id, province, city FROM clicks
"""

QUARANTINE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, broker_ts, msg_value, trim(msg_value, ' ' || chr(9)) AS v FROM ad_click_messages),
r AS (SELECT date_trunc('hour', broker_ts) AS hour_start, string_split(v, chr(9)) AS f, msg_value, v FROM m),
c AS (SELECT hour_start, CASE WHEN msg_value IS NULL THEN 'null' WHEN v = '' THEN 'empty' WHEN len(f) != 6 THEN 'fields'
        WHEN NOT (regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+')
                  AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+')) THEN 'number' END AS reason FROM r)
SELECT hour_start, reason, count(*) AS messages FROM c WHERE reason IS NOT NULL GROUP BY ALL
"""

BURSTS_SQL = f"""
WITH {CLICKS_SQL}
SELECT event_time, ip, user_id, ad_id, province, city, count(*) AS clicks FROM clicks
GROUP BY ALL HAVING count(*) <= 1
"""

BLACKLIST_SQL = f"""
WITH {CLICKS_SQL}
SELECT DISTINCT user_id FROM clicks GROUP BY day, user_id, ad_id HAVING count(*) > 50
"""

DAILY_COUNTS_SQL = f"""
WITH {CLICKS_SQL}
SELECT day, ad_id, province, city, count(*) AS clicks FROM clicks GROUP BY ALL
"""

TOP_PER_PROVINCE_SQL = f"""
WITH {CLICKS_SQL},
p AS (SELECT day, province, ad_id, count(*) AS clicks FROM clicks GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day, province ORDER BY clicks DESC, ad_id) AS INTEGER) AS rank FROM p)
SELECT day, province, ad_id, clicks, rank FROM r WHERE rank <= 5
"""

TREND_SQL = f"""
WITH {CLICKS_SQL},
w AS (SELECT (floor(ms / 60000) - i) * 60000 AS s, ad_id FROM clicks, range(0, 30) t(i))
SELECT make_timestamp(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(s AS BIGINT) * 1000) + INTERVAL 30 MINUTE AS window_end,
       strftime(make_timestamp(CAST(s AS BIGINT) * 1000) + INTERVAL 30 MINUTE, '%Y-%m-%d') AS trend_date,
       strftime(make_timestamp(CAST(s AS BIGINT) * 1000) + INTERVAL 30 MINUTE, '%H') AS trend_hour,
       strftime(make_timestamp(CAST(s AS BIGINT) * 1000) + INTERVAL 30 MINUTE, '%M') AS trend_minute,
       ad_id, count(*) AS clicks
FROM w GROUP BY s, ad_id
"""

HOT_ADS_SQL = f"""
WITH {CLICKS_SQL}
SELECT ad_id, count(*) AS clicks, CAST(row_number() OVER (ORDER BY count(*) DESC, ad_id) AS INTEGER) AS rank
FROM clicks GROUP BY ad_id ORDER BY clicks DESC, ad_id LIMIT 3
"""

CLICKS_BY_REGION_SQL = f"""
WITH {CLICKS_SQL}
SELECT province, city, count(*) AS clicks, count(DISTINCT user_id) AS users FROM clicks GROUP BY ALL
"""

SHARED_IP_ALERTS_SQL = f"""
WITH {CLICKS_SQL}
SELECT make_timestamp(CAST(floor(ms / 3600000) * 3600000 AS BIGINT) * 1000) AS hour_start, ip,
       count(DISTINCT user_id) AS users, count(*) AS clicks
FROM clicks GROUP BY 1, 2 HAVING count(DISTINCT user_id) >= 3
"""

SESSIONS_SQL = f"""
WITH {CLICKS_SQL},
l AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, msg_partition, msg_offset) AS prev
      FROM clicks),
g AS (SELECT *, CASE WHEN prev IS NULL OR event_time >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session FROM l),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_time, msg_partition, msg_offset
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS clicks, count(DISTINCT ad_id) AS ads
FROM s GROUP BY user_id, sid
"""

SLIDING_PROVINCE_COUNTS_SQL = f"""
WITH {CLICKS_SQL},
w AS (SELECT (floor(ms / 300000) - i) * 300000 AS s, province FROM clicks, range(0, 2) t(i))
SELECT make_timestamp(CAST(s AS BIGINT) * 1000) AS window_start,
       make_timestamp(CAST(s AS BIGINT) * 1000) + INTERVAL 10 MINUTE AS window_end,
       province, count(*) AS clicks
FROM w GROUP BY s, province
"""

CLICKS_PER_MINUTE_SQL = f"""
WITH {CLICKS_SQL}
SELECT make_timestamp(CAST(floor(ms / 60000) * 60000 AS BIGINT) * 1000) AS minute_start, count(*) AS clicks
FROM clicks GROUP BY 1
"""

DEDUPE_STREAM_SQL = """
SELECT DISTINCT msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts, msg_value FROM ad_click_messages
"""
