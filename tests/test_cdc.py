import datetime as dt
import decimal
import json
import os

import pytest

from quarry.plans import cdc as D
from tests.oracle import assert_matches

ORACLES = [
    (D.run_change_rows, D.CHANGE_ROWS_SQL),
    (D.run_column_audit, D.COLUMN_AUDIT_SQL),
    (D.run_current_state, D.CURRENT_STATE_SQL),
    (D.run_risk_alerts, D.RISK_ALERTS_SQL),
]
IDS = [j.__name__ for j, _ in ORACLES]


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, odd), sql, odd)


MSG = "msg_offset bigint, received_ts timestamp, payload string"


def _msg(offset, type_, data, old=None, table="policy_credit", db="credit_src", es=None):
    body = {"data": data, "old": old, "database": db, "table": table, "type": type_, "es": es or 1000 + offset,
            "id": offset, "isDdl": False, "sql": ""}
    return (offset, dt.datetime(2026, 3, 2), json.dumps(body))


def row(p, status, rate, t="2026-03-02 00:00:01"):
    return {"p_num": p, "policy_status": status, "mor_rate": rate, "load_time": t}


def test_alert_bands_and_multi_row_insert(spark):
    msgs = [
        _msg(1, "INSERT", [row("a", "1", "0.7500"), row("b", "1", "0.8000"), row("c", "1", "1.0000")]),
        _msg(2, "UPDATE", [row("d", "1", "1.0100")], old=[{"mor_rate": "0.5500"}]),
        _msg(3, "UPDATE", [row("e", "1", "0.8800")], old=[{"load_time": "x"}]),  # rate unchanged: no alert
        _msg(4, "UPDATE", [row("f", "1", "0.8800")], old=[{"mor_rate": None}]),
        _msg(5, "INSERT", [row("g", "0", "0.9000")]),
        _msg(6, "INSERT", [row("h", "1", "0.7700")], table="policy_note"),
        (7, dt.datetime(2026, 3, 2), '{"data":[{"p_num":"x"'),  # truncated payload
    ]
    df = spark.createDataFrame(msgs, MSG)
    got = {r.p_num: (r.risk_rank, r.ch_mor_rate) for r in D.risk_alerts(df).collect()}
    assert got == {
        "a": ("R1", decimal.Decimal("0.7500")),
        "b": ("R2", decimal.Decimal("0.8000")),
        "c": ("R2", decimal.Decimal("1.0000")),
        "d": ("G1", decimal.Decimal("0.4600")),
        "f": ("R2", None),
    }
    assert [r.msg_offset for r in D.quarantined(df).collect()] == [7]


def test_current_state_applies_in_change_order(spark):
    msgs = [
        _msg(1, "INSERT", [row("a", "1", "0.1")], es=10),
        _msg(2, "UPDATE", [row("a", "1", "0.3")], old=[{"mor_rate": "0.1"}], es=30),
        _msg(3, "UPDATE", [row("a", "0", "0.2")], old=[{"mor_rate": "0.1"}], es=20),  # older change arriving later
        _msg(4, "INSERT", [row("b", "1", "0.5")], es=11),
        _msg(5, "DELETE", [row("b", "1", "0.5")], es=40),
    ]
    state = D.current_state(D.latest_changes(spark.createDataFrame(msgs, MSG))).collect()
    assert [(r.p_num, r.mor_rate, r.last_change_id) for r in state] == [("a", decimal.Decimal("0.3000"), 2)]


def test_audit_lists_changed_columns(spark):
    msgs = [_msg(1, "UPDATE", [row("a", "1", "0.3")], old=[{"mor_rate": "0.1"}]),
            _msg(2, "DELETE", [{"p_num": "b", "note": None}])]
    got = sorted((r.msg_offset, r.column_name, r.before_value, r.after_value) for r in D.column_audit(spark.createDataFrame(msgs, MSG)).collect())
    assert got == [(1, "mor_rate", "0.1", "0.3"), (2, "note", None, None), (2, "p_num", "b", None)]


def test_current_state_stream_restart_and_replay(spark, sf0001):
    import shutil
    import tempfile

    from tests.streams import land_in_parts

    landed = land_in_parts(spark, sf0001, "change_messages", 3, "msg_offset")
    src = os.path.join(landed, "change_messages.parquet")
    parts = sorted(f for f in os.listdir(src) if f.startswith("part-"))
    stage = tempfile.mkdtemp(prefix="quarry-cdc-")
    dst = os.path.join(stage, "change_messages.parquet")
    os.makedirs(dst)
    shutil.copy2(os.path.join(src, parts[0]), dst)
    folder = tempfile.mkdtemp(prefix="quarry-job-")
    D.run_current_state(spark, stage, folder=folder)
    for f in parts[1:]:
        shutil.copy2(os.path.join(src, f), dst)
    # A redelivered copy of the first file arrives again under a new name.
    shutil.copy2(os.path.join(src, parts[0]), os.path.join(dst, "redelivered-" + parts[0]))
    final = D.run_current_state(spark, stage, folder=folder)
    assert_matches(final, D.CURRENT_STATE_SQL, sf0001)


def test_risk_alerts_once_per_message_across_batches(spark, sf0001):
    import shutil
    import tempfile

    from tests.streams import land_in_parts

    landed = land_in_parts(spark, sf0001, "change_messages", 3, "msg_offset")
    src = os.path.join(landed, "change_messages.parquet")
    parts = sorted(f for f in os.listdir(src) if f.startswith("part-"))
    stage = tempfile.mkdtemp(prefix="quarry-alerts-")
    dst = os.path.join(stage, "change_messages.parquet")
    os.makedirs(dst)
    for f in parts[:2]:
        shutil.copy2(os.path.join(src, f), dst)
    folder = tempfile.mkdtemp(prefix="quarry-job-")
    D.run_risk_alerts(spark, stage, folder=folder)
    shutil.copy2(os.path.join(src, parts[2]), dst)
    shutil.copy2(os.path.join(src, parts[1]), os.path.join(dst, "again-" + parts[1]))  # redelivered file
    final = D.run_risk_alerts(spark, stage, folder=folder)
    assert_matches(final, D.RISK_ALERTS_SQL, sf0001)
