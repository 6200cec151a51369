"""Hooks for a user's own logic, and metrics gathered while a job runs.

User functions run vectorised over Arrow batches (``pandas_udf``,
``mapInPandas``), never row by row, and each task sees only its own partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def register_function(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str) -> Callable:
    """Register a vectorised scalar function under ``name`` for SQL and return it for DataFrame use.

    Refuses names of built-in functions, which it would otherwise shadow.
    """
    builtins = {r.function.lower() for r in spark.sql("SHOW SYSTEM FUNCTIONS").collect()}
    if name.lower() in builtins:
        raise ValueError(f"{name} is a built-in function")
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Iterator-to-iterator transformation of each partition's Arrow batches."""
    return df.mapInPandas(fn, schema)


def for_each_partition(df: DataFrame, writer: Callable[[Iterator], None]) -> None:
    """Hand each partition's rows to a writer, for example a key-value store client."""
    df.foreachPartition(writer)


def with_metrics(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics computed while the frame is consumed by its action.

    Read them with ``observation.get`` after the action has run. In Spark 4.1
    an observed session can no longer serialise some ``pyspark.ml`` training
    closures, so keep observations out of sessions that train models.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in metrics.items()]), obs
