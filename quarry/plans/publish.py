"""Publishing raw JSON lines: as Parquet, as a catalog table and as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources import files


def publish(spark: SparkSession, source: str, folder: str, table: str, schema: str) -> DataFrame:
    """Convert the JSON lines in ``source`` and return the rows as read back from the exported CSV.

    ``folder``/parquet holds the stored copy, which ``table`` shows in the catalog, and ``folder``/csv the export. A
    further run replaces all three. NULL, empty text, line breaks and the precision of numbers come through every step.
    """
    files.convert_format(spark, source, f"{folder}/parquet", schema)
    files.write_csv(files.publish_table(spark, f"{folder}/parquet", table), f"{folder}/csv")
    return files.read_csv(spark, f"{folder}/csv", schema)
