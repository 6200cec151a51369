import pytest
from pyspark.sql import functions as F

from quarry.operators.store import KeyedTable, newest
from quarry.plans import adclicks as A
from quarry.streaming import adclicks as S
from quarry.streaming.runner import run_available
from tests.oracle import assert_matches
from tests.streams import land_in_parts

CASES = [
    (S.run_daily_counts, A.DAILY_COUNTS_SQL),
    (S.run_clicks_per_minute, A.CLICKS_PER_MINUTE_SQL),
    (S.run_blacklist, A.BLACKLIST_SQL),
    (S.run_top_per_province, A.TOP_PER_PROVINCE_SQL),
    (S.run_trend, A.TREND_SQL),
    (S.run_dedupe, A.DEDUPE_STREAM_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return land_in_parts(spark, sf0001, "ad_click_messages", 4, "broker_ts")


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_single_batch_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_many_batches_match_sql(spark, sf0001, landed, job, sql):
    # Four files read one per micro-batch give the same final table as one batch.
    assert assert_matches(job(spark, landed, max_files=1), sql, sf0001) > 0


@pytest.fixture(scope="module", params=["newest_first", "mixed"])
def disordered(request, spark, sf0001):
    return land_in_parts(spark, sf0001, "ad_click_messages", 3, "broker_ts", **{request.param: True})


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_file_order_loses_nothing(spark, sf0001, disordered, job, sql):
    assert assert_matches(job(spark, disordered, max_files=1), sql, sf0001) > 0


def test_whole_job_runs_over_batches(spark, sf0001, landed):
    daily = S.run_stream_job(spark, landed, max_files=1)
    assert daily.count() > 0
    assert daily.where("clicks <= 0").count() == 0


def test_finalized_counts_only_closed_windows(spark, sf0001):
    out = S.run_finalized_counts(spark, sf0001)
    rows = out.collect()
    assert rows and all((r.window_end - r.window_start).total_seconds() == 600 for r in rows)


def test_restart_continues_without_double_counting(spark, sf0001, landed):
    import os
    import shutil
    import tempfile

    # Land two of the four files, run, land the rest, run again on the same folder.
    src = os.path.join(landed, "ad_click_messages.parquet")
    parts = sorted(f for f in os.listdir(src) if f.startswith("part-"))
    stage = tempfile.mkdtemp(prefix="quarry-restart-")
    dst = os.path.join(stage, "ad_click_messages.parquet")
    os.makedirs(dst)
    for f in parts[:2]:
        shutil.copy2(os.path.join(src, f), dst)
    folder = tempfile.mkdtemp(prefix="quarry-job-")
    S.run_daily_counts(spark, stage, max_files=1, folder=folder)
    for f in parts[2:]:
        shutil.copy2(os.path.join(src, f), dst)
    final = S.run_daily_counts(spark, stage, max_files=1, folder=folder)
    assert_matches(final, A.DAILY_COUNTS_SQL, sf0001)
    # Running again with nothing new changes nothing.
    again = S.run_daily_counts(spark, stage, max_files=1, folder=folder)
    assert_matches(again, A.DAILY_COUNTS_SQL, sf0001)


def test_stream_job_deals_clicks_by_the_size_of_the_batch(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "CLICKS_PER_TASK", 100, raising=False)
    S.run_stream_job(spark, sf0001, folder=str(tmp_path))
    files = list((tmp_path / "clicks" / "batch=0").glob("*.parquet"))
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))


# Made-up counts per minute: around midnight, with gaps, and one ad that the batch doesn't touch.
MINUTES = [
    ("2026-03-01 22:10:00", 1, 9, False), ("2026-03-01 23:31:00", 1, 2, False), ("2026-03-01 23:59:00", 1, 3, True),
    ("2026-03-02 00:00:00", 1, 4, False), ("2026-03-02 00:28:00", 1, 5, False), ("2026-03-02 00:29:00", 1, 6, False),
    ("2026-03-02 00:05:00", 2, 1, True), ("2026-03-02 00:06:00", 2, 1, True), ("2026-03-02 00:05:00", 3, 7, False),
]


def _minutes(spark):
    rows = spark.createDataFrame(MINUTES, "minute_start string, ad_id bigint, clicks bigint, changed boolean")
    return rows.withColumn("minute_start", F.col("minute_start").cast("timestamp"))


def test_trend_rewrites_the_windows_of_changed_minutes(spark):
    minutes = _minutes(spark)
    found = S._trend_rows(minutes, minutes.where("changed")).collect()
    at = [(int(r.m), r.ad_id, r.clicks, r.changed) for r in minutes.withColumn("m", F.unix_seconds("minute_start") / 60).collect()]
    wanted = {}
    for start, ad in {(m - i, ad) for m, ad, _, changed in at if changed for i in range(30)}:
        wanted[start, ad] = sum(n for m, a, n, _ in at if a == ad and start <= m < start + 30)
    assert {(int(r.window_start.timestamp()) // 60, r.ad_id): r.clicks for r in found} == wanted
    assert len(found) == len(wanted)
    assert S._trend_rows(minutes.limit(0), minutes.limit(0)).count() == 0


def test_trend_moves_a_minute_not_each_of_its_windows(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = S._trend_rows(_minutes(spark), _minutes(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange for the stored minutes and one for the days that the batch touches.
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("Exchange hashpartitioning(ad_id") == 2


def test_whole_job_stores_the_same_trend(spark, sf0001, landed, tmp_path):
    S.run_stream_job(spark, landed, threshold=10**9, max_files=1, folder=str(tmp_path))
    trend = KeyedTable(spark, f"{tmp_path}/trend", S.TREND_SCHEMA, newest("window_start", "ad_id")).read()
    assert assert_matches(trend, A.TREND_SQL, sf0001) > 0


# Made-up messages: a copy, texts that aren't clicks, no text, and positions without an offset.
MESSAGES = [
    (1, 1, "60000\t10.0.0.1\t7\t3\tnorth\ttown"), (1, 1, "60000\t10.0.0.1\t7\t3\tnorth\ttown"), (1, 2, "60000\t10.0.0.1\t7\t3\tnorth\ttown"),
    (1, 3, "not a click"), (1, 4, None), (2, None, None), (2, None, "60000\t10.0.0.1\t8\t3\tnorth\ttown"), (3, None, "1\t\t9\t4\t\ttown"),
]


def test_clicks_by_few_fields_are_the_same_and_move_no_text(spark, tmp_path):
    rows = spark.createDataFrame(MESSAGES, "msg_partition int, msg_offset bigint, msg_value string")
    rows.coalesce(1).withColumn("broker_ts", F.lit(None).cast("timestamp")).write.parquet(f"{tmp_path}/ad_click_messages.parquet")
    found = []
    for few in (False, True):
        clicks = S.click_stream(spark, str(tmp_path), few_fields=few).select("event_ms", "user_id", "ad_id")
        query = run_available(clicks.writeStream.format("parquet").option("path", f"{tmp_path}/out-{few}"), f"{tmp_path}/checkpoint-{few}")
        found.append(sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out-{few}").collect())))
    assert found[0] == found[1] == [(1, 9, 4), (60000, 7, 3), (60000, 7, 3)]
    plan = query._jsq.streamingQuery().lastExecution().optimizedPlan()
    while plan.nodeName() != "Deduplicate":
        plan = plan.children().apply(0)
    moved = plan.children().apply(0).output()
    assert {moved.apply(i).name() for i in range(moved.size())} == {"msg_partition", "msg_offset", "valid", "event_ms", "user_id", "ad_id"}
