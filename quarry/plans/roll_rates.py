"""How loan contracts move between days-past-due buckets from one month-end to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def month_ends(as_of: str, months: int) -> list[dt.date]:
    """Last days of the ``months`` months before that of ``as_of``, latest first."""
    day, out = dt.date.fromisoformat(as_of), []
    for _ in range(months):
        day = day.replace(day=1) - dt.timedelta(days=1)
        out.append(day)
    return out


def bucket(days: Column) -> Column:
    """Name of the days-past-due bucket; no day past due is '0'."""
    named = F.when(days > 90, "91+").when(days > 60, "61-90").when(days > 30, "31-60").when(days > 0, "1-30")
    return named.otherwise("0")


def roll_rates(plan: DataFrame, repayments: DataFrame, as_of: str, months: int = 6) -> DataFrame:
    """Contracts and their share per month-end, bucket a month earlier and bucket on the month-end.

    An instalment is paid from its first repayment date on, so later repayments never change
    earlier month-ends. Contracts take part once an instalment was due and while one is unpaid. All month-ends
    are read off one aggregation per contract.
    """
    paid = repayments.groupBy("loan_contract_id", "term").agg(F.min("rpy_date").alias("paid"))
    rows = plan.join(paid.hint("merge"), ["loan_contract_id", "term"], "left")
    states = []
    ends = month_ends(as_of, months + 1)
    for end in ends:
        day = F.lit(end)
        unpaid, due = F.col("paid").isNull() | (F.col("paid") > day), F.col("maturity_date") <= day
        first = F.min(F.when(unpaid & due, F.col("maturity_date")))
        states.append(F.struct(
            (F.coalesce(F.bool_or(due), F.lit(False)) & F.bool_or(unpaid)).alias("open"), bucket(F.coalesce(F.datediff(day, first), F.lit(0))).alias("bucket"),
        ))
    contracts = rows.groupBy("loan_contract_id").agg(F.array(*states).alias("s"))
    moves = [F.struct(F.lit(end).alias("month_end"), F.col("s")[i + 1]["open"].alias("open"), F.col("s")[i + 1]["bucket"].alias("from_bucket"), F.col("s")[i]["bucket"].alias("to_bucket")) for i, end in enumerate(ends[:-1])]
    moved = contracts.select(F.explode(F.array(*moves)).alias("m")).select("m.*").where("open")
    counts = moved.groupBy("month_end", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("contracts"))
    whole = F.sum("contracts").over(Window.partitionBy("month_end", "from_bucket"))
    return counts.withColumn("share", F.col("contracts") / whole)


def run_roll_rates(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01", months: int = 6) -> DataFrame:
    """Roll rates of the six month-ends before July 2026."""
    return roll_rates(read_table(spark, data_dir, "loan_plan"), read_table(spark, data_dir, "loan_repayments"), as_of, months)


ROLL_RATES_SQL = """
WITH m AS (SELECT CAST(last_day(DATE '2026-07-01' - to_months(CAST(i AS INTEGER))) AS DATE) AS d, i FROM range(1, 8) t(i)),
r AS (SELECT loan_contract_id, term, min(rpy_date) AS paid FROM loan_repayments GROUP BY ALL),
p AS (SELECT DISTINCT l.loan_contract_id, l.term, l.maturity_date, r.paid FROM loan_plan l LEFT JOIN r USING (loan_contract_id, term)),
s AS (SELECT loan_contract_id, i, d, coalesce(bool_or(maturity_date <= d), false) AND bool_or(paid IS NULL OR paid > d) AS open,
             coalesce(d - min(maturity_date) FILTER (WHERE maturity_date <= d AND (paid IS NULL OR paid > d)), 0) AS dpd
      FROM p CROSS JOIN m GROUP BY loan_contract_id, i, d),
b AS (SELECT *, CASE WHEN dpd > 90 THEN '91+' WHEN dpd > 60 THEN '61-90' WHEN dpd > 30 THEN '31-60' WHEN dpd > 0 THEN '1-30' ELSE '0' END AS bucket FROM s),
c AS (SELECT t.d AS month_end, f.bucket AS from_bucket, t.bucket AS to_bucket, count(*) AS contracts
      FROM b f JOIN b t ON t.loan_contract_id = f.loan_contract_id AND t.i = f.i - 1 WHERE f.open GROUP BY ALL)
SELECT *, contracts / sum(contracts) OVER (PARTITION BY month_end, from_bucket) AS share FROM c
"""
