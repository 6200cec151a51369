import pytest

from quarry.plans import adclicks as A
from tests.oracle import assert_matches

ORACLES = [
    (A.run_parse, A.PARSE_SQL),
    (A.run_bursts, A.BURSTS_SQL),
    (A.run_blacklist, A.BLACKLIST_SQL),
    (A.run_daily_counts, A.DAILY_COUNTS_SQL),
    (A.run_top_per_province, A.TOP_PER_PROVINCE_SQL),
    (A.run_trend, A.TREND_SQL),
    (A.run_hot_ads, A.HOT_ADS_SQL),
    (A.run_clicks_by_region, A.CLICKS_BY_REGION_SQL),
    (A.run_shared_ip_alerts, A.SHARED_IP_ALERTS_SQL),
    (A.run_sessions, A.SESSIONS_SQL),
    (A.run_sliding_province_counts, A.SLIDING_PROVINCE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", ORACLES[:4], ids=[j.__name__ for j, _ in ORACLES[:4]])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, odd), sql, odd)


MSG = "msg_partition int, msg_offset bigint, broker_ts timestamp, msg_value string"


def test_parse_rules(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    rows = [
        (0, 1, t, "1772409600957\t10.0.0.1\t7\t13\tP\tC"),
        (0, 1, t, "1772409600957\t10.0.0.1\t7\t13\tP\tC"),  # redelivered copy
        (0, 2, t, " 1772409600957\t10.0.0.1 \t7\t13\tP\tC \t"),  # outer spaces and tab
        (0, 3, t, "NaN\t10.0.0.1\t7\t13\tP\tC"),
        (0, 4, t, "1772409600957\t10.0.0.1\t7\t13"),
        (0, 5, t, ""),
        (0, 6, t, None),
        (1, 1, t, "1772409600957\t10.0.0.1\t7\t13\tP\tC"),  # double submit on another partition
    ]
    clicks, quarantine = A.parse_clicks(spark.createDataFrame(rows, MSG))
    got = sorted((r.msg_partition, r.msg_offset, r.ip, r.city) for r in clicks.collect())
    assert got == [(0, 1, "10.0.0.1", "C"), (0, 2, "10.0.0.1", "C"), (1, 1, "10.0.0.1", "C")]
    assert sorted(r.msg_offset for r in quarantine.collect()) == [3, 4, 5, 6]
    bursts = A.burst_filtered(clicks).collect()
    assert bursts == []  # all three share one click key, so the whole burst goes


def test_blacklist_threshold(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    base = 1772409600000
    rows = [(0, i, t, f"{base + i}\t1.1.1.1\t5\t1\tP\tC") for i in range(50)]
    rows += [(0, 100 + i, t, f"{base + i}\t1.1.1.1\t6\t1\tP\tC") for i in range(51)]
    clicks = A.clicks_from(spark.createDataFrame(rows, MSG))
    assert [r.user_id for r in A.blacklist_candidates(clicks).collect()] == [6]


def test_sessions_chain_across_pieces(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    day = 1772409600000  # 2026-03-02 00:00 UTC in epoch ms
    ms = [day - 20 * 60000, day + 5 * 60000, day + 34 * 60000, day + 64 * 60000, day + 64 * 60000 + 1]
    rows = [(0, i, t, f"{m}\t1.1.1.1\t9\t{i % 2}\tP\tC") for i, m in enumerate(ms)]
    clicks = A.clicks_from(spark.createDataFrame(rows, MSG))
    got = sorted((r.clicks, r.ads) for r in A.click_sessions(clicks).collect())
    # 23:40 and 00:05 merge across the day boundary, 00:34 joins (29 minutes), 01:04 starts anew (30 minutes).
    assert got == [(2, 2), (3, 2)]
