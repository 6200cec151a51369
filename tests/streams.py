"""Helpers for stream tests: land a table as several files so a stream sees several micro-batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F


def land_in_parts(spark, data_dir: str, name: str, parts: int, order: str | None = None, newest_first: bool = False, mixed: bool = False) -> str:
    """Copy one table into a new folder as ``parts`` files; return the new data folder.

    Files hold ranges of ``order``, read oldest or newest first, or rows ``mixed`` at random.
    """
    out = tempfile.mkdtemp(prefix="quarry-landing-")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    key = F.hash(*df.columns) if mixed else F.col(order) if order else F.monotonically_increasing_id()
    folder = os.path.join(out, f"{name}.parquet")
    df.repartitionByRange(parts, key).write.parquet(folder)
    # A file stream takes files in modification-time order: make it the order of the parts.
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    if newest_first:
        files.reverse()
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return out
