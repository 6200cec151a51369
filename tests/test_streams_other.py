import os

import pytest

from quarry.plans import lending as L
from quarry.streaming import lending as SL
from quarry.streaming import ratings as SR
from quarry.streaming import shop as SS
from quarry.streaming import text as ST
from tests.oracle import assert_matches
from tests.streams import land_in_parts

CASES = [
    (SR.run_with_titles, SR.WITH_TITLES_SQL, ["ratings"]),
    (SR.run_rater_join, SR.RATER_JOIN_SQL, ["ratings", "raters"]),
    (SR.run_running_summary, SR.RUNNING_SUMMARY_SQL, ["ratings"]),
    (ST.run_word_count_stream, ST.WORD_COUNT_STREAM_SQL, ["text_lines"]),
    (ST.run_word_windows_stream, ST.WORD_WINDOWS_STREAM_SQL, ["text_lines"]),
    (SS.run_visit_to_purchase, SS.VISIT_TO_PURCHASE_SQL, ["shop_log"]),
    (SS.run_visit_outcomes, SS.VISIT_OUTCOMES_SQL, ["shop_log"]),
    (SL.run_aging_stream, SL.AGING_STREAM_SQL, ["loan_plan", "loan_repayments"]),
]
IDS = [j.__name__ for j, _, _ in CASES]


@pytest.mark.parametrize("job,sql,tables", CASES, ids=IDS)
def test_single_batch_matches_sql(spark, sf001, job, sql, tables):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


def _landed(spark, src, tables, order):
    import shutil

    out = None
    for t in tables:
        d = land_in_parts(spark, src, t, 3, order.get(t))
        if out is None:
            out = d
        else:
            shutil.copytree(os.path.join(d, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    for name in os.listdir(src):
        target = os.path.join(out, name)
        if not os.path.exists(target):
            os.symlink(os.path.join(src, name), target)
    return out


ORDER = {"shop_log": "time", "ratings": "rated_at"}


@pytest.mark.parametrize("job,sql,tables", CASES, ids=IDS)
def test_many_batches_match_sql(spark, sf0001, job, sql, tables):
    landed = _landed(spark, sf0001, tables, ORDER)
    assert assert_matches(job(spark, landed, max_files=1), sql, sf0001) > 0


def test_indicator_job_values(spark, sf001):
    from quarry.plans.indicators import run_indicator_job

    rows = {r.indicator: r.value for r in run_indicator_job(spark, sf001).collect()}
    assert len(rows) == 6 + 6 + 8 + 3 + 3 + 6
    amounts = {r.months_back: r.overdue_amount for r in L.run_overdue_amount(spark, sf001).collect()}
    assert rows["yqjea1"] == pytest.approx(amounts[1])
