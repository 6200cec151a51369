"""Spend by event type, health of the click feed, account rings and policy rates over time."""

import json
from collections import Counter

import pytest

from quarry.plans import adclicks, cdc


def test_account_groups_match_a_direct_search(spark, sf001):
    clicks = [r for r in adclicks.run_parse(spark, sf001).collect()]
    low = {r.user_id: r.user_id for r in clicks}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    first = {}
    for r in clicks:
        if r.ip:
            a, b = root(first.setdefault(r.ip, r.user_id)), root(r.user_id)
            low[max(a, b)] = min(a, b)
    size = Counter(root(u) for u in low)
    daily = Counter((r.user_id, r.ad_id, r.event_time.timestamp() // 86400) for r in clicks)
    heavy = {u for (u, _, _), n in daily.items() if n > 50}
    own = Counter(r.user_id for r in clicks)
    expected = {(u, root(u), size[root(u)], own[u]) for u in low if u not in heavy}
    assert sorted(map(tuple, adclicks.run_account_groups(spark, sf001).collect())) == sorted(expected)


def test_rate_history_ends_and_resumes(spark):
    # Change messages made up for this test: a repeated rate, a delete and a return to the old rate, newest first.
    steps = [("INSERT", "0.5"), ("UPDATE", "0.50"), ("UPDATE", "0.6"), ("DELETE", "0.6"), ("INSERT", "0.5")]
    rows = [
        (i, None, json.dumps({"data": [{"p_num": "p", "mor_rate": rate}], "database": "credit_src", "table": "policy_credit", "type": kind, "es": 1000 * i, "id": i}))
        for i, (kind, rate) in enumerate(steps)
    ]
    messages = spark.createDataFrame(rows[::-1] + rows[:1], "msg_offset bigint, received_ts timestamp, payload string")
    found = cdc.rate_history(messages).selectExpr("version", "cast(mor_rate as double)", "unix_seconds(valid_from)", "unix_seconds(valid_to)")
    assert sorted(map(tuple, found.collect())) == [(1, 0.5, 0, 2), (2, 0.6, 2, 3), (3, 0.5, 4, None)]
