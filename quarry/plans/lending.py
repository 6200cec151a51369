"""Loan arrears indicators over a repayment schedule and repayment records.

Two cut-off rules are used:

* month-end: an instalment is unpaid at a cut-off when it is due by then and
  has no repayment record of any date, so a late payment clears past arrears;
* daily: an instalment is unpaid on day D when it is due before D and has no
  repayment dated before D; days past due are measured at D - 1.

Under the month-end rule "paid" does not depend on the cut-off, so the earliest
unpaid due date per contract is computed once and compared with every cut-off;
a contract's first unpaid instalment at cut-off c is that date when it is on or
before c. Amounts from the first unpaid instalment onwards are likewise one
per-contract figure. The cut-offs form a table of a few rows, so no input is
scanned once per month.

Tables with a row per instalment or contract are joined by merging. Their files are
small for the rows they hold, so Spark would otherwise broadcast them through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

BUCKETS = [("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91+", 91, None)]
KEY = ["loan_contract_id", "term"]


def _d(value: str) -> Column:
    return F.to_date(F.lit(value))


def plan_rows(plan: DataFrame) -> DataFrame:
    """Schedule with identical rows counted once and the instalment amount."""
    rows = plan.select("loan_contract_id", "term", "maturity_date", "inte", "balance").distinct()
    return rows.withColumn("amount", F.coalesce(F.col("inte"), F.lit(0.0)) + F.col("balance"))


def month_end_cutoffs(spark: SparkSession, as_of: str, months: int) -> DataFrame:
    """Table of (months_back, cutoff): last day of each of the ``months`` months before as_of's month."""
    return spark.range(1, months + 1).select(
        F.col("id").cast("int").alias("months_back"),
        F.last_day(F.add_months(_d(as_of), -F.col("id").cast("int"))).alias("cutoff"),
    )


def unpaid_ever(plan: DataFrame, repayments: DataFrame) -> DataFrame:
    """Instalments with no repayment record of any date."""
    paid = repayments.select(*KEY).distinct()
    return plan_rows(plan).join(paid.hint("merge"), KEY, "left_anti")


def unpaid_before(plan: DataFrame, repayments: DataFrame, day: str) -> DataFrame:
    """Instalments due before ``day`` with no repayment dated before ``day``."""
    paid = repayments.where(F.col("rpy_date") < _d(day)).select(*KEY).distinct()
    return plan_rows(plan).where(F.col("maturity_date") < _d(day)).join(paid.hint("merge"), KEY, "left_anti")


def earliest_unpaid(unpaid: DataFrame) -> DataFrame:
    """Earliest unpaid due date per contract."""
    return unpaid.groupBy("loan_contract_id").agg(F.min("maturity_date").alias("first_unpaid"))


def amount_from_first_unpaid(plan: DataFrame, first: DataFrame) -> DataFrame:
    """Per contract: first unpaid date and the planned amount of every instalment from it on."""
    rows = plan_rows(plan).join(first.hint("merge"), "loan_contract_id", "inner").where(F.col("maturity_date") >= F.col("first_unpaid"))
    return rows.groupBy("loan_contract_id", "first_unpaid").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("instalments")
    )


def first_unpaid(plan: DataFrame, repayments: DataFrame, cutoff: str) -> DataFrame:
    """Earliest unpaid due date per contract at a month-end cut-off, and days past due."""
    first = earliest_unpaid(unpaid_ever(plan, repayments).where(F.col("maturity_date") <= _d(cutoff)))
    return first.select(
        "loan_contract_id", "first_unpaid", F.datediff(_d(cutoff), F.col("first_unpaid")).alias("days_past_due")
    )


def _by_first_date(plan: DataFrame, repayments: DataFrame) -> DataFrame:
    """Overdue totals grouped by first unpaid date: small, one row per distinct date."""
    first = earliest_unpaid(unpaid_ever(plan, repayments))
    # An instalment without interest adds nothing, its balance included, but still counts as unpaid.
    due = plan.withColumn("balance", F.when(F.col("inte").isNotNull(), F.col("balance")).otherwise(F.lit(0.0)))
    per_contract = amount_from_first_unpaid(due, first)
    return per_contract.groupBy("first_unpaid").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("contracts")
    )


def overdue_at_month_ends(
    spark: SparkSession, plan: DataFrame, repayments: DataFrame, as_of: str, months: int = 6
) -> DataFrame:
    """Overdue amount and overdue contracts at each month-end cut-off."""
    by_date = _by_first_date(plan, repayments)
    cut = month_end_cutoffs(spark, as_of, months)
    joined = cut.join(by_date, F.col("first_unpaid") < F.col("cutoff"), "left")
    return joined.groupBy("months_back", "cutoff").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("overdue_amount"),
        F.coalesce(F.sum("contracts"), F.lit(0)).cast("bigint").alias("overdue_contracts"),
    )


def aging_buckets(
    spark: SparkSession, plan: DataFrame, repayments: DataFrame, as_of: str, months: int = 2
) -> DataFrame:
    """Overdue contracts per days-past-due bucket at each month-end; empty buckets give 0."""
    return aging_from_first_unpaid(spark, earliest_unpaid(unpaid_ever(plan, repayments)), as_of, months)


def aging_from_first_unpaid(spark: SparkSession, first: DataFrame, as_of: str, months: int = 2) -> DataFrame:
    """Bucket counts from a per-contract table of earliest unpaid due dates (month-end rule)."""
    per_date = first.groupBy("first_unpaid").agg(F.count(F.lit(1)).alias("n"))
    cut = month_end_cutoffs(spark, as_of, months)
    dpd = F.datediff(F.col("cutoff"), F.col("first_unpaid"))
    bucket = F.when((dpd >= 1) & (dpd <= 30), "1-30").when((dpd >= 31) & (dpd <= 60), "31-60")
    bucket = bucket.when((dpd >= 61) & (dpd <= 90), "61-90").when(dpd > 90, "91+")
    counted = (
        cut.join(per_date, F.col("first_unpaid") <= F.col("cutoff"), "inner")
        .withColumn("bucket", bucket)
        .where(F.col("bucket").isNotNull())
        .groupBy("months_back", "bucket")
        .agg(F.sum("n").alias("contracts"))
    )
    grid = cut.withColumn("bucket", F.explode(F.array(*[F.lit(b) for b, _, _ in BUCKETS])))
    return grid.join(counted, ["months_back", "bucket"], "left").select(
        "months_back", "cutoff", "bucket", F.coalesce(F.col("contracts"), F.lit(0)).cast("bigint").alias("contracts")
    )


def _daily_first(plan: DataFrame, repayments: DataFrame, day: str) -> DataFrame:
    return earliest_unpaid(unpaid_before(plan, repayments, day))


def early_overdue_instalments(plan: DataFrame, repayments: DataFrame, as_of: str) -> DataFrame:
    """Instalment rows from the first unpaid one of contracts 1-30 days past due (daily rule)."""
    first = _daily_first(plan, repayments, as_of)
    dpd = F.datediff(F.date_sub(_d(as_of), 1), F.col("first_unpaid"))
    early = first.where((dpd >= 1) & (dpd <= 30))
    per = amount_from_first_unpaid(plan, early)
    return per.agg(F.coalesce(F.sum("instalments"), F.lit(0)).cast("bigint").alias("instalments")).select(
        _d(as_of).alias("as_of"), "instalments"
    )


def overdue_daily_change(plan: DataFrame, repayments: DataFrame, as_of: str) -> DataFrame:
    """Overdue contracts today over yesterday, minus one; both measured at as_of - 1."""
    measure = F.date_sub(_d(as_of), 1)
    yesterday_text = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    today = _daily_first(plan, repayments, as_of).withColumn("_day", F.lit("today"))
    yesterday = _daily_first(plan, repayments, yesterday_text).withColumn("_day", F.lit("yesterday"))
    overdue = F.datediff(measure, F.col("first_unpaid")) > 0
    counts = today.unionByName(yesterday).agg(
        F.count_if(overdue & (F.col("_day") == "today")).alias("today"),
        F.count_if(overdue & (F.col("_day") == "yesterday")).alias("yesterday"),
    )
    ratio = F.when(F.col("yesterday") != 0, F.col("today") / F.col("yesterday") - 1)
    return counts.select("today", "yesterday", ratio.alias("change"))


def severe_overdue_ratio(plan: DataFrame, repayments: DataFrame, as_of: str, min_days: int = 90) -> DataFrame:
    """Share of all planned amount belonging to contracts over ``min_days`` past due (daily rule)."""
    first = _daily_first(plan, repayments, as_of)
    dpd = F.datediff(F.date_sub(_d(as_of), 1), F.col("first_unpaid"))
    severe = amount_from_first_unpaid(plan, first.where(dpd > min_days)).select(
        F.col("amount").alias("_severe"), F.lit(None).cast("double").alias("_all")
    )
    planned = plan_rows(plan).select(F.lit(None).cast("double").alias("_severe"), F.col("amount").alias("_all"))
    totals = severe.unionByName(planned).agg(
        F.coalesce(F.sum("_severe"), F.lit(0.0)).alias("severe_amount"),
        F.coalesce(F.sum("_all"), F.lit(0.0)).alias("total_amount"),
    )
    return totals.select(
        "severe_amount", "total_amount", F.when(F.col("total_amount") != 0, F.col("severe_amount") / F.col("total_amount")).alias("ratio")
    )


def instalment_calendar(plan: DataFrame, as_of: str) -> DataFrame:
    """Calendar columns of each instalment relative to the report date."""
    rows = plan.select("loan_contract_id", "term", "maturity_date", "inte", "balance").distinct()
    m = F.col("maturity_date")
    return rows.select(
        "loan_contract_id",
        "term",
        "maturity_date",
        F.datediff(_d(as_of), m).alias("days_to_as_of"),
        F.trunc(m, "month").alias("month_start"),
        F.last_day(m).alias("month_end"),
        F.date_format(m, "yyyy-MM").alias("month_label"),
        F.add_months(m, 1).alias("due_plus_1m"),
    )


# ---------------------------------------------------------------- jobs

AS_OF = "2026-07-01"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "loan_plan"), read_table(spark, data_dir, "loan_repayments")


def run_first_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest unpaid due date per contract at 2026-06-30."""
    return first_unpaid(*_inputs(spark, data_dir), "2026-06-30")


def run_overdue_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue amount at the six month-ends before the report date."""
    out = overdue_at_month_ends(spark, *_inputs(spark, data_dir), AS_OF, 6)
    return out.select("months_back", "cutoff", "overdue_amount")


def run_overdue_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue contracts at the six month-ends before the report date."""
    out = overdue_at_month_ends(spark, *_inputs(spark, data_dir), AS_OF, 6)
    return out.select("months_back", "cutoff", "overdue_contracts")


def run_aging_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days-past-due buckets at the last two month-ends."""
    return aging_buckets(spark, *_inputs(spark, data_dir), AS_OF, 2)


def run_early_overdue_instalments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments of contracts 1 to 30 days past due."""
    return early_overdue_instalments(*_inputs(spark, data_dir), AS_OF)


def run_overdue_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-on-day change of overdue contracts."""
    return overdue_daily_change(*_inputs(spark, data_dir), AS_OF)


def run_severe_overdue_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of planned amount over ninety days past due."""
    return severe_overdue_ratio(*_inputs(spark, data_dir), AS_OF)


def run_instalment_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns of every instalment."""
    return instalment_calendar(read_table(spark, data_dir, "loan_plan"), AS_OF)


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_PLAN = "p AS (SELECT DISTINCT loan_contract_id, term, maturity_date, inte, balance FROM loan_plan)"
_UNPAID_EVER = """u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM loan_repayments r
                 WHERE r.loan_contract_id = p.loan_contract_id AND r.term = p.term))"""
_CUTOFFS = """c AS (SELECT CAST(m AS INTEGER) AS months_back,
                  CAST(last_day(DATE '2026-07-01' - to_months(CAST(m AS INTEGER))) AS DATE) AS cutoff
           FROM range(1, {n} + 1) t(m))"""

FIRST_UNPAID_SQL = f"""
WITH {_PLAN}, {_UNPAID_EVER}
SELECT loan_contract_id, min(maturity_date) AS first_unpaid,
       CAST(DATE '2026-06-30' - min(maturity_date) AS INTEGER) AS days_past_due
FROM u WHERE maturity_date <= DATE '2026-06-30' GROUP BY loan_contract_id
"""

_MONTH_END = f"""
WITH {_PLAN}, {_UNPAID_EVER}, {_CUTOFFS.format(n=6)},
f AS (SELECT c.months_back, c.cutoff, u.loan_contract_id, min(u.maturity_date) AS fu
      FROM c JOIN u ON u.maturity_date <= c.cutoff GROUP BY ALL),
o AS (SELECT * FROM f WHERE cutoff - fu > 0)
"""

OVERDUE_AMOUNT_SQL = _MONTH_END + """
SELECT c.months_back, c.cutoff,
       coalesce((SELECT sum(CASE WHEN p.inte IS NOT NULL THEN p.inte + p.balance ELSE 0 END) FROM o JOIN p ON p.loan_contract_id = o.loan_contract_id
                 AND p.maturity_date >= o.fu WHERE o.months_back = c.months_back), 0) AS overdue_amount
FROM c
"""

OVERDUE_CONTRACTS_SQL = _MONTH_END + """
SELECT c.months_back, c.cutoff,
       (SELECT count(DISTINCT loan_contract_id) FROM o WHERE o.months_back = c.months_back) AS overdue_contracts
FROM c
"""

AGING_BUCKETS_SQL = f"""
WITH {_PLAN}, {_UNPAID_EVER}, {_CUTOFFS.format(n=2)},
f AS (SELECT c.months_back, c.cutoff, u.loan_contract_id, min(u.maturity_date) AS fu
      FROM c JOIN u ON u.maturity_date <= c.cutoff GROUP BY ALL),
b AS (SELECT months_back, loan_contract_id,
             CASE WHEN cutoff - fu BETWEEN 1 AND 30 THEN '1-30' WHEN cutoff - fu BETWEEN 31 AND 60 THEN '31-60'
                  WHEN cutoff - fu BETWEEN 61 AND 90 THEN '61-90' WHEN cutoff - fu > 90 THEN '91+' END AS bucket
      FROM f),
names AS (SELECT * FROM (VALUES ('1-30'), ('31-60'), ('61-90'), ('91+')) t(bucket))
SELECT c.months_back, c.cutoff, names.bucket,
       (SELECT count(DISTINCT loan_contract_id) FROM b WHERE b.months_back = c.months_back AND b.bucket = names.bucket) AS contracts
FROM c, names
"""

_DAILY = """
d{tag} AS (SELECT loan_contract_id, min(maturity_date) AS fu FROM p
        WHERE maturity_date < DATE '{day}' AND NOT EXISTS (SELECT 1 FROM loan_repayments r
              WHERE r.loan_contract_id = p.loan_contract_id AND r.term = p.term AND r.rpy_date < DATE '{day}')
        GROUP BY loan_contract_id)"""

EARLY_OVERDUE_INSTALMENTS_SQL = f"""
WITH {_PLAN}, {_DAILY.format(tag='', day='2026-07-01')}
SELECT DATE '2026-07-01' AS as_of, count(*) AS instalments
FROM d JOIN p ON p.loan_contract_id = d.loan_contract_id AND p.maturity_date >= d.fu
WHERE (DATE '2026-06-30' - d.fu) BETWEEN 1 AND 30
"""

OVERDUE_DAILY_CHANGE_SQL = f"""
WITH {_PLAN}, {_DAILY.format(tag='t', day='2026-07-01')}, {_DAILY.format(tag='y', day='2026-06-30')},
n AS (SELECT (SELECT count(*) FROM dt WHERE DATE '2026-06-30' - fu > 0) AS today,
             (SELECT count(*) FROM dy WHERE DATE '2026-06-30' - fu > 0) AS yesterday)
SELECT today, yesterday, CASE WHEN yesterday <> 0 THEN today / yesterday - 1 END AS change FROM n
"""

SEVERE_OVERDUE_RATIO_SQL = f"""
WITH {_PLAN}, {_DAILY.format(tag='', day='2026-07-01')},
s AS (SELECT coalesce(sum(coalesce(p.inte, 0) + p.balance), 0) AS severe_amount
      FROM d JOIN p ON p.loan_contract_id = d.loan_contract_id AND p.maturity_date >= d.fu
      WHERE DATE '2026-06-30' - d.fu > 90),
t AS (SELECT coalesce(sum(coalesce(inte, 0) + balance), 0) AS total_amount FROM p)
SELECT severe_amount, total_amount, CASE WHEN total_amount <> 0 THEN severe_amount / total_amount END AS ratio FROM s, t
"""

INSTALMENT_CALENDAR_SQL = f"""
WITH {_PLAN}
SELECT loan_contract_id, term, maturity_date, CAST(DATE '2026-07-01' - maturity_date AS INTEGER) AS days_to_as_of,
       CAST(date_trunc('month', maturity_date) AS DATE) AS month_start, CAST(last_day(maturity_date) AS DATE) AS month_end,
       strftime(maturity_date, '%Y-%m') AS month_label, CAST(maturity_date + INTERVAL 1 MONTH AS DATE) AS due_plus_1m
FROM p
"""
