"""Streams give their final result whatever the order in which files arrive."""

import pytest

from quarry.plans import cdc
from quarry.streaming import shop
from tests.oracle import assert_matches
from tests.streams import land_in_parts

CASES = [
    (cdc.run_current_state, cdc.CURRENT_STATE_SQL, "change_messages", "received_ts"),
    (cdc.run_risk_alerts, cdc.RISK_ALERTS_SQL, "change_messages", "received_ts"),
    (shop.run_visit_to_purchase, shop.VISIT_TO_PURCHASE_SQL, "shop_log", "time"),
]


@pytest.mark.parametrize("how", ["newest_first", "mixed"])
@pytest.mark.parametrize("job,sql,table,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_file_order_loses_nothing(spark, sf0001, job, sql, table, order, how):
    landed = land_in_parts(spark, sf0001, table, 3, order, **{how: True})
    assert assert_matches(job(spark, landed, max_files=1), sql, sf0001) > 0
