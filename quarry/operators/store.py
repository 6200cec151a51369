"""Keyed tables that take small changes and are merged when they are read.

A change set is written as files of its own and never rewrites stored rows, so a
micro-batch costs what it changes. Reading merges the stored sets by a rule: the
newest rows of each key, the rows greatest in some order, or sums. Every
``FAN`` change sets are merged into one, every ``FAN`` of those into one again,
so a row is rewritten a few times at most and a read meets few sets.

A stream numbers its change sets by micro-batch. A replayed batch replaces its
own set, and reads only sets of earlier batches, so an update is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.workspace import remove_own_folder

FAN = 16
VERSION = "_version"

Rule = Callable[[DataFrame], DataFrame]


def newest(*keys: str) -> Rule:
    """Of each key, all rows of its last change set; ``keys`` may name a group of rows that is replaced as a whole."""

    def merge(rows: DataFrame) -> DataFrame:
        last = F.max(VERSION).over(Window.partitionBy(*keys))
        return rows.withColumn("_last", last).where(F.col(VERSION) == F.col("_last")).drop("_last")

    return merge


def greatest(keys: Sequence[str], order: str) -> Rule:
    """Of each key, the row with the greatest ``order``, whenever it was stored."""

    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row")).select(*keys, "_row.*")

    return merge


def added(keys: Sequence[str], *values: str) -> Rule:
    """Of each key, the sums of ``values`` over all change sets."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in values]
        return rows.groupBy(*keys).agg(*sums, F.max(VERSION).alias(VERSION))

    return merge


class KeyedTable:
    """A keyed table stored as change sets below ``root`` and merged by ``rule``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, rule: Rule):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T._parse_datatype_string(schema)
        self.stored = T.StructType([*self.schema.fields, T.StructField(VERSION, T.LongType())])
        self.rule = rule
        self._written: set[str] = set()
        self._merged: list[str] = []

    def sets(self) -> list[tuple[int, int]]:
        """First and last version of every finished change set, in order."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = [s.getPath() for s in fs.listStatus(path)]
        return sorted(tuple(map(int, p.getName().split("-"))) for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))

    def path_of(self, first: int, last: int) -> str:
        return f"{self.root}/{first:010d}-{last:010d}"

    def _cover(self, first: int, last: int, widest: int | None = None) -> list[tuple[int, int]]:
        """The fewest change sets that hold all versions from ``first`` to ``last``."""
        found = []
        for a, b in sorted(self.sets(), key=lambda s: (-s[1], s[0])):
            if first <= a and b <= last and (widest is None or b - a < widest):
                found.append((a, b))
                last = a - 1
        return found

    def _rows(self, sets: list[tuple[int, int]], only: Column | None = None) -> DataFrame:
        if not sets:
            return self.spark.createDataFrame([], self.stored)
        rows = self.spark.read.schema(self.stored).parquet(*[self.path_of(*s) for s in sets])
        rows = rows if only is None else rows.where(only)
        return self.rule(rows).select(*self.stored.names) if len(sets) > 1 else rows

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        rows.write.mode("overwrite").parquet(self.path_of(first, last))
        self._written.add(self.path_of(first, last))

    def read(self, before: int | None = None, only: Column | None = None, changed_in: int | None = None) -> DataFrame:
        """The merged table, as it was before version ``before`` when given.

        ``only`` is a condition on key columns; it reaches the scan of every change set. With ``changed_in``, the
        latest version, a column ``changed`` tells the rows that it changed.
        """
        last = 2**62 if before is None else before - 1
        rows = self._rows(self._cover(0, last), only)
        rows = rows if changed_in is None else rows.withColumn("changed", F.col(VERSION) == changed_in)
        return rows.drop(VERSION)

    def change(self, rows: DataFrame, version: int) -> None:
        """Store ``rows`` as change set ``version``, replacing an unfinished or replayed one.

        ``rows`` must be merged themselves: one row per key, or whole groups for :func:`newest`.
        """
        self._write(rows.select(*self.schema.names, F.lit(version).cast("bigint").alias(VERSION)), version, version)
        width = FAN
        while (version + 1) % width == 0:
            first = version + 1 - width
            parts = self._cover(first, version, width - 1)
            self._write(self._rows(parts), first, version)
            # Sets merged last time go now: no replayed batch or open read needs them any more.
            old, self._merged = self._merged, [self.path_of(*p) for p in parts]
            for path in old:
                if path in self._written:
                    remove_own_folder(self.spark, path)
                    self._written.discard(path)
            width *= FAN


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is absent from ``updates``, plus all of ``updates``."""
    return target.join(updates.select(*keys).distinct(), list(keys), "left_anti").unionByName(updates)


def replace_groups(target: DataFrame, updates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Drop each group present in ``updates`` from ``target`` and add the updates' rows."""
    return upsert(target, updates, group_keys)


def span(rows: DataFrame, column: str, low: str = "0 seconds", high: str = "0 seconds") -> Column:
    """A condition that keeps the range of ``column`` (a date or time) that ``rows`` cover, widened by two intervals.

    It lets a batch read only the part of a stored table that it may touch; one row reaches the driver.
    """
    times = F.unix_micros(F.col(column).cast("timestamp"))
    r = rows.agg(F.min(times).alias("a"), F.max(times).alias("b")).first()
    if r["a"] is None:
        return F.lit(False)
    kind = rows.schema[column].dataType.simpleString()
    bound = lambda micros, sign, width: F.expr(f"cast(timestamp_micros({micros}) {sign} interval {width} as {kind})")
    return (F.col(column) >= bound(r["a"], "-", low)) & (F.col(column) <= bound(r["b"], "+", high))
