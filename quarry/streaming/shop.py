"""Visits and purchases of the shop matched within an hour, while both stream in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import parse_utc
from quarry.operators.store import KeyedTable, newest, span
from quarry.sources.tables import read_table_stream
from quarry.streaming.runner import each_batch, run_available
from quarry.workspace import job_folder

# An event may arrive this late and still find its pairs; join state is kept as long.
LATEST = "3650 days"
HOUR = 3600

VISIT, PURCHASE = 0, 1
EVENT = "log_id string, user_id bigint, event_time timestamp"
OUTCOME = "visit_log_id string, purchase_log_id string, user_id bigint, visit_time timestamp, purchase_time timestamp"


def timed_events(log: DataFrame) -> DataFrame:
    """(log_id, typed, user_id, event_time) of the log rows that have a user and a valid time."""
    rows = log.select("log_id", "typed", "user_id", parse_utc("time").alias("event_time"))
    return rows.where("event_time is not null and user_id is not null")


def slot(time: str | Column, within: int) -> Column:
    """Number of the time slot of ``within`` seconds that holds an instant."""
    return F.floor(F.unix_seconds(F.col(time) if isinstance(time, str) else time) / within)


def matches(visits: DataFrame, purchases: DataFrame, within: int = HOUR) -> DataFrame:
    """Pairs of a visit and a purchase of the same user at most ``within`` seconds later.

    A purchase meets the visits of its own time slot and the one before, so a busy user's events spread over
    their slots. Purchases are the ones copied to two slots, as a shop has more visits than purchases.
    """
    bought = slot("purchase_time", within)
    p = purchases.withColumnRenamed("user_id", "buyer").withColumn("slot", F.explode(F.array(bought - 1, bought)))
    soon = (F.col("visit_time") <= F.col("purchase_time")) & (F.col("purchase_time") <= F.col("visit_time") + F.make_dt_interval(secs=F.lit(within)))
    return visits.join(p, (F.col("user_id") == F.col("buyer")) & (slot("visit_time", within) == F.col("slot")) & soon).drop("slot", "buyer")


def _side(events: DataFrame, typed: int, name: str, delay: str) -> DataFrame:
    """One side of the streamed join, each log id once.

    The watermark follows ``{name}_seen``: the event's time, or the time it arrives if it claims a later one, so
    an event dated far ahead can't make others late.
    """
    seen = F.least("event_time", F.current_timestamp())
    rows = events.where(F.col("typed") == typed).withColumn(f"{name}_seen", seen).withWatermark(f"{name}_seen", delay)
    rows = rows.dropDuplicatesWithinWatermark(["log_id"])
    return rows.select(F.col("log_id").alias(f"{name}_log_id"), "user_id", F.col("event_time").alias(f"{name}_time"), f"{name}_seen")


def visit_to_purchase(log_stream: DataFrame, within: int = HOUR, delay: str = LATEST) -> DataFrame:
    """Each purchase paired with the same user's visits in the ``within`` seconds before it."""
    events = timed_events(log_stream)
    pairs = matches(_side(events, VISIT, "visit", delay), _side(events, PURCHASE, "purchase", delay), within)
    return pairs.select("purchase_log_id", "visit_log_id", "user_id", "purchase_time", "visit_time")


def run_visit_to_purchase(spark: SparkSession, data_dir: str, delay: str = LATEST, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream both sides from the shop log, append matched pairs to a folder sink and return them.

    The watermark delay bounds how late an event may arrive and still be matched.
    """
    folder = folder or job_folder(spark, "visit-purchase")
    pairs = visit_to_purchase(read_table_stream(spark, data_dir, "shop_log", max_files), delay=delay)
    run_available(pairs.writeStream.format("parquet").option("path", f"{folder}/pairs").outputMode("append"),
                  f"{folder}/checkpoint")
    return spark.read.schema(pairs.schema).parquet(f"{folder}/pairs")


class VisitOutcomes:
    """What follows each visit, kept in stored tables below ``folder`` that every batch of events updates.

    An outer join of two streams can only state that nothing followed once nothing more may arrive. Here a visit
    counts as one without purchase until a purchase arrives, however late, and replaces that row.
    """

    def __init__(self, spark: SparkSession, folder: str, within: int = HOUR):
        self.within = within
        self.events = {kind: KeyedTable(spark, f"{folder}/{name}", EVENT, newest("log_id")) for kind, name in ((VISIT, "visits"), (PURCHASE, "purchases"))}
        self.outcomes = KeyedTable(spark, f"{folder}/outcomes", OUTCOME, newest("visit_log_id"))

    def _stored(self, kind: int, name: str, near: DataFrame, before: str, after: str) -> DataFrame:
        rows = self.events[kind].read(only=span(near, "event_time", before, after))
        return rows.select(F.col("log_id").alias(f"{name}_log_id"), "user_id", F.col("event_time").alias(f"{name}_time"))

    def update(self, batch: DataFrame, version: int) -> None:
        """Store a batch of :func:`timed_events` and the outcomes of all visits that it concerns."""
        width = f"{self.within} seconds"
        new = {kind: batch.where(F.col("typed") == kind).dropDuplicates(["log_id"]).drop("typed") for kind in (VISIT, PURCHASE)}
        for kind, rows in new.items():
            self.events[kind].change(rows, version)

        # Visits that arrive now, and earlier ones that a purchase arriving now follows.
        arrived = new[VISIT].select(F.col("log_id").alias("visit_log_id"), "user_id", F.col("event_time").alias("visit_time"))
        bought = new[PURCHASE].select(F.col("log_id").alias("purchase_log_id"), "user_id", F.col("event_time").alias("purchase_time"))
        earlier = matches(self._stored(VISIT, "visit", new[PURCHASE], width, "0 seconds"), bought, self.within)
        visits = arrived.unionByName(earlier.select(*arrived.columns)).dropDuplicates(["visit_log_id"]).persist()
        near = visits.withColumnRenamed("visit_time", "event_time")
        found = matches(visits, self._stored(PURCHASE, "purchase", near, "0 seconds", width), self.within)
        followed = visits.join(found.select("visit_log_id", "purchase_log_id", "purchase_time"), "visit_log_id", "left")
        self.outcomes.change(followed, version)
        visits.unpersist()


def run_visit_outcomes(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream the shop log and return every visit with the purchases in the hour after it, or one row without any."""
    folder = folder or job_folder(spark, "visit-outcomes")
    joined = VisitOutcomes(spark, folder)
    events = timed_events(read_table_stream(spark, data_dir, "shop_log", max_files)).where(F.col("typed").isin(VISIT, PURCHASE))
    run_available(events.writeStream.foreachBatch(each_batch(joined.update)), f"{folder}/checkpoint")
    return joined.outcomes.read()


_EVENTS = """
WITH l AS (SELECT DISTINCT log_id, user_id, typed, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS t FROM shop_log
           WHERE try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND user_id IS NOT NULL)"""

VISIT_TO_PURCHASE_SQL = f"""{_EVENTS}
SELECT p.log_id AS purchase_log_id, v.log_id AS visit_log_id, p.user_id, p.t AS purchase_time, v.t AS visit_time
FROM l p JOIN l v ON v.user_id = p.user_id AND v.t >= p.t - INTERVAL 1 HOUR AND v.t <= p.t
WHERE p.typed = 1 AND v.typed = 0
"""

VISIT_OUTCOMES_SQL = f"""{_EVENTS}
SELECT v.log_id AS visit_log_id, p.log_id AS purchase_log_id, v.user_id, v.t AS visit_time, p.t AS purchase_time
FROM l v LEFT JOIN (SELECT * FROM l WHERE typed = 1) p ON p.user_id = v.user_id AND p.t >= v.t AND p.t <= v.t + INTERVAL 1 HOUR
WHERE v.typed = 0
"""
