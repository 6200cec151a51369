"""Global row numbering without funnelling a table through one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import stored


def global_row_number(df: DataFrame, order: Sequence[str], out: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows 1..N in ascending ``order``; returns (rows, N).

    ``Window.orderBy`` without a partition would pull every row into one task. Here
    rows are dealt to ``spark.sql.shuffle.partitions`` tasks by ranges of all ``order``
    columns, so many rows with one value in the first column still spread. Each task
    sorts its range and stores it with every row's place; the sizes of the ranges
    before it, one number per task, complete the place to a number. Rows equal in
    ``order`` may come in any order.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # The generated id holds the task in its upper bits and the row's place there in the lower 33.
    kept = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_id", 33).cast("int")
    sizes = {r["part"]: r["count"] for r in kept.groupBy(part.alias("part")).count().collect()}
    before, running = [], 0
    for i in range(max(sizes, default=-1) + 1):
        before.append(running)
        running += sizes.get(i, 0)
    offset = F.get(F.lit(before), part) if before else F.lit(0)
    place = F.col("_id").bitwiseAND(F.lit(2**33 - 1))
    return kept.withColumn(out, (offset + place + 1).cast("bigint")).drop("_id"), running
