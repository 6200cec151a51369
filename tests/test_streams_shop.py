"""Visits and purchases matched by streams: late files, dates far ahead, and restarts."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quarry.streaming import shop
from tests.oracle import assert_matches
from tests.streams import land_in_parts

JOBS = [(shop.run_visit_outcomes, shop.VISIT_OUTCOMES_SQL), (shop.run_visit_to_purchase, shop.VISIT_TO_PURCHASE_SQL)]

# Made-up events: a visit and a purchase dated far ahead, which arrive first.
AHEAD = [("ahead-1", 1, "2099-01-01 10:00:00", 0, None), ("ahead-2", 1, "2099-01-01 10:30:00", 1, 5.0)]


@pytest.fixture(params=["newest_first", "mixed"])
def landed(request, spark, sf0001):
    folder = land_in_parts(spark, sf0001, "shop_log", 4, "time", **{request.param: True})
    table = os.path.join(folder, "shop_log.parquet")
    spark.createDataFrame(AHEAD, "log_id string, user_id bigint, time string, typed bigint, consumed double").coalesce(1).write.mode("append").parquet(table)
    first = max((os.path.join(table, f) for f in os.listdir(table) if f.startswith("part-")), key=os.path.getmtime)
    os.utime(first, (1_600_000_000, 1_600_000_000))
    return folder


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_dates_far_ahead_and_a_restart_lose_nothing(spark, landed, tmp_path, job, sql):
    table, stage = os.path.join(landed, "shop_log.parquet"), tmp_path / "log"
    files = sorted((f for f in os.listdir(table) if f.startswith("part-")), key=lambda f: os.path.getmtime(os.path.join(table, f)))
    (stage / "shop_log.parquet").mkdir(parents=True)
    for some in (files[:3], files[3:], []):
        for f in some:
            shutil.copy2(os.path.join(table, f), stage / "shop_log.parquet")
        found = job(spark, str(stage), max_files=1, folder=str(tmp_path / "job"))
    parts = str(tmp_path / "all")
    os.makedirs(parts)
    spark.read.parquet(table).coalesce(1).write.parquet(f"{parts}/whole")
    shutil.copy2(next(os.path.join(parts, "whole", f) for f in os.listdir(f"{parts}/whole") if f.endswith(".parquet")), f"{parts}/shop_log.parquet")
    assert assert_matches(found, sql, parts) > 2


# Made-up times of one user's events: on the edges of an hour, exactly an hour apart, and before 1970.
TIMES = ["1969-12-31 23:10:00", "1970-01-01 00:00:00", "2026-03-01 09:00:00", "2026-03-01 09:59:59", "2026-03-01 10:00:00", "2026-03-01 10:00:01", "2026-03-01 11:00:00"]


def test_each_pair_is_matched_once_and_visits_are_not_copied(spark):
    events = spark.createDataFrame([(t, u) for t in TIMES for u in (1, None)], "time string, user_id bigint")
    side = lambda name: events.select(F.col("time").alias(f"{name}_log_id"), "user_id", F.col("time").cast("timestamp").alias(f"{name}_time"))
    pairs = shop.matches(side("visit"), side("purchase"))
    seconds = {t: datetime.fromisoformat(t).timestamp() for t in TIMES}
    wanted = [(v, p) for v in TIMES for p in TIMES if 0 <= seconds[p] - seconds[v] <= 3600]
    assert sorted((r.visit_log_id, r.purchase_log_id) for r in pairs.collect()) == sorted(wanted)
    copied = [x for x in pairs._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in x]
    assert len(copied) == 1 and "purchase_time" in copied[0]
