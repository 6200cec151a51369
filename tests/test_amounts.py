import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.times import shift_time
from quarry.operators.relational import word_count
from quarry.plans.lending import overdue_at_month_ends


def test_instalment_without_interest_adds_nothing(spark):
    due = dt.date(2026, 4, 10)
    plan = spark.createDataFrame(
        [("a", "1", due, 5.0, 100.0), ("a", "2", due, None, 900.0), ("b", "1", due, None, 70.0)],
        "loan_contract_id string, term string, maturity_date date, inte double, balance double",
    )
    none = spark.createDataFrame([], "loan_contract_id string, term string, rpy_date date")
    (last,) = overdue_at_month_ends(spark, plan, none, "2026-06-15", 1).collect()
    assert (last["overdue_amount"], last["overdue_contracts"]) == (105.0, 2)


def test_adding_months_keeps_the_time(spark):
    at = spark.sql("SELECT timestamp'2026-01-31 13:45:00' AS t").select(shift_time("t", 1, "months").cast("string")).first()[0]
    assert at == "2026-02-28 13:45:00"


def test_word_count_is_ordered(spark):
    lines = spark.createDataFrame([("b a c",), ("c a",), ("c",)], "line string")
    assert [tuple(r) for r in word_count(lines, "line").collect()] == [("c", 3), ("a", 2), ("b", 1)]
    assert word_count(lines.where(F.lit(False)), "line").count() == 0
