import datetime as dt

import pytest
from quarry.plans import lending as L
from quarry.plans import retention, roll_rates
from tests.oracle import assert_matches

ORACLES = [
    (L.run_first_unpaid, L.FIRST_UNPAID_SQL),
    (L.run_overdue_amount, L.OVERDUE_AMOUNT_SQL),
    (L.run_overdue_contracts, L.OVERDUE_CONTRACTS_SQL),
    (L.run_aging_buckets, L.AGING_BUCKETS_SQL),
    (L.run_early_overdue_instalments, L.EARLY_OVERDUE_INSTALMENTS_SQL),
    (L.run_overdue_daily_change, L.OVERDUE_DAILY_CHANGE_SQL),
    (L.run_severe_overdue_ratio, L.SEVERE_OVERDUE_RATIO_SQL),
    (L.run_instalment_calendar, L.INSTALMENT_CALENDAR_SQL),
    (roll_rates.run_roll_rates, roll_rates.ROLL_RATES_SQL),
    (retention.run_cohort_retention, retention.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__module__.split(".")[-1] + "." + j.__name__ for j, _ in ORACLES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, odd), sql, odd)


PLAN = "loan_contract_id string, term string, maturity_date date, inte double, balance double"
RPY = "loan_contract_id string, term string, rpy_date date"


def test_aging_bucket_boundaries(spark):
    cutoff = dt.date(2026, 6, 30)
    days = [0, 1, 30, 31, 60, 61, 90, 91]
    plan = spark.createDataFrame(
        [(f"c{d}", "1", cutoff - dt.timedelta(days=d), 1.0, 10.0) for d in days]
        + [("paid", "1", dt.date(2026, 1, 1), None, 5.0)],
        PLAN,
    )
    rpy = spark.createDataFrame([("paid", "1", dt.date(2026, 7, 15))], RPY)  # paid late, any date counts
    got = {(r.months_back, r.bucket): r.contracts for r in L.aging_buckets(spark, plan, rpy, "2026-07-01", 1).collect()}
    assert got == {(1, "1-30"): 2, (1, "31-60"): 2, (1, "61-90"): 2, (1, "91+"): 1}


def test_severe_ratio_restores_unpaid_test(spark):
    plan = spark.createDataFrame(
        [("a", "1", dt.date(2026, 1, 1), 1.0, 9.0), ("a", "2", dt.date(2026, 8, 1), None, 10.0),
         ("b", "1", dt.date(2026, 1, 1), 0.0, 80.0)],
        PLAN,
    )
    rpy = spark.createDataFrame([("b", "1", dt.date(2026, 1, 2))], RPY)
    row = L.severe_overdue_ratio(plan, rpy, "2026-07-01").first()
    assert (row.severe_amount, row.total_amount) == (20.0, 100.0)
    assert row.ratio == pytest.approx(0.2)
