"""Wide-column cell export and import.

A catalog maps table columns to (family, qualifier) pairs under a row key.
Export turns each non-NULL value into a cell ``(rowkey, family, qualifier,
value)``, sorted by row key for a bulk load; import pivots cells back into
typed rows. Both are single shuffles: an unpivot with a range sort, and a
group-by on the row key with conditional picks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# (column, family, qualifier, type) of the customer table's catalog.
CUSTOMER_CATALOG = [
    ("c_name", "info", "c_name", "string"),
    ("c_nationkey", "info", "c_nationkey", "int"),
    ("c_mktsegment", "info", "c_mktsegment", "string"),
    ("c_acctbal", "acct", "c_acctbal", "double"),
]


def rows_to_cells(df: DataFrame, key: str, catalog: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """One cell per non-NULL catalog value; numbers rendered as text."""
    entries = [
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(col).cast("string").alias("value"))
        for col, fam, qual, _ in catalog
    ]
    cells = df.select(F.col(key).cast("string").alias("rowkey"), F.explode(F.array(*entries)).alias("c"))
    return cells.select("rowkey", "c.family", "c.qualifier", "c.value").where(F.col("value").isNotNull())


def cells_to_rows(
    cells: DataFrame, key: str, key_type: str, catalog: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Typed rows rebuilt from cells; a missing cell gives NULL."""
    picks = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual), F.col("value"))).cast(kind).alias(col)
        for col, fam, qual, kind in catalog
    ]
    return cells.groupBy("rowkey").agg(*picks).select(F.col("rowkey").cast(key_type).alias(key), *[c[0] for c in catalog])


def _customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer")


def run_customer_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers as cells, written range-partitioned and sorted by row key."""
    from quarry.workspace import job_folder

    out = f"{job_folder(spark, 'customer-cells')}/cells"
    cells = rows_to_cells(_customer(spark, data_dir), "c_custkey", CUSTOMER_CATALOG)
    cells.repartitionByRange("rowkey").sortWithinPartitions("rowkey", "family", "qualifier").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


def run_cells_to_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild customers from their exported cells."""
    cells = rows_to_cells(_customer(spark, data_dir), "c_custkey", CUSTOMER_CATALOG)
    out = cells_to_rows(cells, "c_custkey", "bigint", CUSTOMER_CATALOG)
    return out.select("c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment")


CUSTOMER_TO_CELLS_SQL = """
SELECT * FROM (
  SELECT CAST(c_custkey AS VARCHAR) AS rowkey, 'info' AS family, 'c_name' AS qualifier, c_name AS value FROM customer
  UNION ALL SELECT CAST(c_custkey AS VARCHAR), 'info', 'c_nationkey', CAST(c_nationkey AS VARCHAR) FROM customer
  UNION ALL SELECT CAST(c_custkey AS VARCHAR), 'info', 'c_mktsegment', c_mktsegment FROM customer
  UNION ALL SELECT CAST(c_custkey AS VARCHAR), 'acct', 'c_acctbal', CAST(c_acctbal AS VARCHAR) FROM customer
) WHERE value IS NOT NULL
"""

CELLS_TO_CUSTOMER_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer
"""
