"""Which share of each month's new shop users comes back in the weeks after registering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import parse_utc, utc_date
from quarry.sources.tables import read_table

WEEK = 7 * 86400


def cohort_retention(log: DataFrame, users: DataFrame, as_of: str, weeks: int = 12) -> DataFrame:
    """Users and active users per registration month and week since registering, counted to the second.

    A user counts in a week that ended by ``as_of`` (UTC). Weeks in which nobody came back stay.
    """
    end = F.unix_seconds(parse_utc(F.lit(as_of)))
    joined = users.select("user_id", parse_utc("registered_time").alias("at")).where("at is not null").select(
        "user_id", F.unix_seconds("at").alias("since"), F.trunc(utc_date("at"), "month").alias("cohort")
    )
    joined = joined.withColumn("whole", F.least(F.lit(weeks), F.floor((end - F.col("since")) / WEEK)).cast("int")).where("whole > 0")
    # Users are counted by how many weeks they have behind them: a few rows per cohort.
    sizes = joined.groupBy("cohort", "whole").agg(F.count(F.lit(1)).alias("n")).withColumn("week", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)))
    sizes = sizes.groupBy("cohort", "week").agg(F.sum("n").alias("users"))
    seen = log.select("user_id", F.unix_seconds(parse_utc("time")).alias("t")).where("t is not null").join(joined, "user_id")
    seen = seen.withColumn("week", F.floor((F.col("t") - F.col("since")) / WEEK).cast("int")).where("week >= 0 and week < whole")
    active = seen.select("cohort", "week", "user_id").distinct().groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active"))
    out = sizes.join(active, ["cohort", "week"], "left").withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    return out.select("cohort", "week", "users", "active", (F.col("active") / F.col("users")).alias("retention"))


def run_cohort_retention(spark: SparkSession, data_dir: str, as_of: str = "2026-04-01 0:00:00") -> DataFrame:
    """Retention of all cohorts up to April 2026."""
    return cohort_retention(read_table(spark, data_dir, "shop_log"), read_table(spark, data_dir, "shop_users"), as_of)


COHORT_RETENTION_SQL = """
WITH u AS (SELECT user_id, try_strptime(registered_time, '%Y-%m-%d %H:%M:%S') AS born FROM shop_users),
w AS (SELECT user_id, born, CAST(date_trunc('month', born) AS DATE) AS cohort, CAST(week AS INTEGER) AS week FROM u, range(12) t(week)
      WHERE born + to_days(CAST(7 * (week + 1) AS INTEGER)) <= TIMESTAMP '2026-04-01'),
l AS (SELECT user_id, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS t FROM shop_log),
a AS (SELECT DISTINCT w.user_id, w.week FROM w JOIN l ON l.user_id = w.user_id AND t >= born + to_days(7 * week) AND t < born + to_days(7 * (week + 1)))
SELECT cohort, week, count(*) AS users, count(a.user_id) AS active, count(a.user_id) / count(*) AS retention
FROM w LEFT JOIN a USING (user_id, week) GROUP BY cohort, week
"""
