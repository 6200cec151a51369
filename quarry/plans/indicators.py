"""The daily indicator job: every loan-arrears and claim indicator for one
report date, stored as one keyed row set ``(report_date, indicator, value)``.

Indicator codes: ``yqjea1``-``yqjea6`` overdue amount and ``yqbsa1``-``yqbsa6``
overdue contracts at the six previous month-ends; ``yqlm1a``, ``yqlm2a``,
``ysqzla`` and ``bllm3a`` with suffix 1-2, contracts 1-30, 31-60, 61-90 and over
90 days past due at the last two month-ends; ``yqbs`` early overdue
instalments; ``yqbshb`` day-on-day change of overdue contracts; ``yqlb2``
severe overdue share; ``pfje``, ``pfjehb``, ``pfjeljze`` claims settled
yesterday, its change and the total to date; ``pfjea1``-``pfjea6`` claims per
previous month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import claims as K
from quarry.plans import lending as L
from quarry.sources.tables import read_table
from quarry.workspace import job_folder

BUCKET_CODES = {"1-30": "yqlm1a", "31-60": "yqlm2a", "61-90": "ysqzla", "91+": "bllm3a"}


def indicator_rows(
    spark: SparkSession, plan: DataFrame, repayments: DataFrame, claims: DataFrame, policies: DataFrame, as_of: str
) -> DataFrame:
    """All indicators as (indicator, value) rows."""
    month_end = L.overdue_at_month_ends(spark, plan, repayments, as_of, 6)
    parts = [
        month_end.select(F.concat(F.lit("yqjea"), F.col("months_back").cast("string")).alias("indicator"),
                         F.col("overdue_amount").cast("double").alias("value")),
        month_end.select(F.concat(F.lit("yqbsa"), F.col("months_back").cast("string")).alias("indicator"),
                         F.col("overdue_contracts").cast("double").alias("value")),
    ]
    code = F.create_map(*[x for k, v in BUCKET_CODES.items() for x in (F.lit(k), F.lit(v))])
    aging = L.aging_buckets(spark, plan, repayments, as_of, 2)
    parts.append(aging.select(F.concat(code[F.col("bucket")], F.col("months_back").cast("string")).alias("indicator"),
                              F.col("contracts").cast("double").alias("value")))
    parts.append(L.early_overdue_instalments(plan, repayments, as_of).select(
        F.lit("yqbs").alias("indicator"), F.col("instalments").cast("double").alias("value")))
    parts.append(L.overdue_daily_change(plan, repayments, as_of).select(F.lit("yqbshb").alias("indicator"), F.col("change").alias("value")))
    parts.append(L.severe_overdue_ratio(plan, repayments, as_of).select(F.lit("yqlb2").alias("indicator"), F.col("ratio").alias("value")))
    yesterday = K._day_before(as_of)
    parts.append(K.settled_on(claims, policies, yesterday).select(F.lit("pfje").alias("indicator"), F.col("settled").alias("value")))
    parts.append(K.settled_change(claims, policies, as_of).select(F.lit("pfjehb").alias("indicator"), F.col("change").alias("value")))
    parts.append(K.settled_to_date(claims, policies, as_of).select(F.lit("pfjeljze").alias("indicator"), F.col("total").alias("value")))
    parts.append(K.monthly_claims(spark, claims, policies, as_of).select(
        F.concat(F.lit("pfjea"), F.col("months_back").cast("string")).alias("indicator"), F.col("amount").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.to_date(F.lit(as_of)).alias("report_date"), "indicator", "value")


def run_indicator_job(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01") -> DataFrame:
    """Compute all indicators for the report date and store them, replacing that date's rows."""
    folder = job_folder(spark, "indicators")
    rows = indicator_rows(
        spark,
        read_table(spark, data_dir, "loan_plan"),
        read_table(spark, data_dir, "loan_repayments"),
        read_table(spark, data_dir, "claims"),
        read_table(spark, data_dir, "policies"),
        as_of,
    )
    rows.coalesce(1).write.mode("overwrite").partitionBy("report_date").parquet(f"{folder}/indicators")
    return spark.read.parquet(f"{folder}/indicators").select("report_date", "indicator", "value")
