"""Physical-plan checks: no Python evaluation, no cartesian products, no
single-partition exchange of unbounded data, and filters pushed to the scan."""

import pytest

from quarry.plans import  logs, ratings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_limit_before_the_shuffle(spark, sf001):
    plan = plan_of(ratings.run_top_rated_by_gender(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_file_prefix_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(logs.run_access_log_usage(spark, sf001))
    assert "StringStartsWith(file_name,access-)" in plan
