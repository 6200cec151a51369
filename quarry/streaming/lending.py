"""Month-end aging buckets kept current while schedule and repayment rows stream in.

Both inputs arrive as file streams, unioned into one stream of tagged rows. The
stream's state holds each contract's instalments and which of them have a
repayment; a micro-batch updates the contracts it names and stores their
earliest unpaid due date, without reading any history. A repayment arriving late
therefore retracts the arrears it settles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.store import KeyedTable, newest
from quarry.plans import lending as L
from quarry.sources.tables import read_table_stream
from quarry.streaming.runner import each_batch, run_available
from quarry.workspace import job_folder


def tagged_inputs(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Schedule and repayment streams as one stream: a row has the instalment's due date or is ``paid``."""
    plan = read_table_stream(spark, data_dir, "loan_plan", max_files).select("loan_contract_id", "term", "maturity_date", F.lit(False).alias("paid"))
    rpy = read_table_stream(spark, data_dir, "loan_repayments", max_files)
    return plan.unionByName(rpy.select("loan_contract_id", "term", F.lit(None).cast("date").alias("maturity_date"), F.lit(True).alias("paid")))


def first_unpaid_dates(tagged: DataFrame) -> DataFrame:
    """Earliest due date without a repayment per contract, null when there is none; batch or stream."""
    due = F.collect_set(F.when(~F.col("paid"), F.struct("maturity_date", "term")))
    paid = F.collect_set(F.when(F.col("paid"), F.col("term")))
    per_contract = tagged.groupBy("loan_contract_id").agg(due.alias("due"), paid.alias("settled"))
    unpaid = F.filter("due", lambda d: ~F.coalesce(F.array_contains("settled", d["term"]), F.lit(False)))
    return per_contract.select("loan_contract_id", F.array_min(F.transform(unpaid, lambda d: d["maturity_date"])).alias("first_unpaid"))


def run_aging_stream(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01", months: int = 2,
                     max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream the inputs and return the final month-end aging buckets."""
    folder = folder or job_folder(spark, "loan-aging")
    first = KeyedTable(spark, f"{folder}/first_unpaid", "loan_contract_id string, first_unpaid date", newest("loan_contract_id"))
    dates = first_unpaid_dates(tagged_inputs(spark, data_dir, max_files))
    run_available(dates.writeStream.outputMode("update").foreachBatch(each_batch(first.change)), f"{folder}/checkpoint")
    aging = L.aging_from_first_unpaid(spark, first.read().where("first_unpaid is not null"), as_of, months)
    return aging.select("months_back", "bucket", "contracts")


AGING_STREAM_SQL = L.AGING_BUCKETS_SQL.replace(
    "SELECT c.months_back, c.cutoff, names.bucket,", "SELECT c.months_back, names.bucket,"
)
