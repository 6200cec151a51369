"""General relational operators used by the domain jobs.

Each is a thin, declarative composition of DataFrame calls so that Catalyst can
push filters to the scan, prune columns and pick the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """First k rows in the given order (a take-ordered plan, no full sort)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most n rows per group, numbered 1..n in order.

    Filtering directly on ``row_number`` lets Spark insert a partial group limit
    before the shuffle, so a hot group is already cut to n rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, order: Sequence[ColumnLike], rank_col: str = "rank") -> DataFrame:
    """Number the rows of a small, already reduced table 1..n in order."""
    w = Window.orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows."""
    return df.distinct()


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing a key are copies of each other."""
    return df.dropDuplicates(list(keys))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """One row per key, the one with the smallest ``order`` values, so the survivor is fixed."""
    ordered = _cols(order)
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.struct(*ordered)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, "_row.*")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize(df: DataFrame, keys: Sequence[str], col: str, as_of: str | None = None) -> DataFrame:
    """Sum, mean, max, min, count and exact distinct count of a column per group."""
    aggs = [
        F.sum(col).alias("sum"),
        F.avg(col).alias("mean"),
        F.max(col).alias("max"),
        F.min(col).alias("min"),
        F.count(col).alias("count"),
        F.count_distinct(col).alias("distinct"),
    ]
    out = df.groupBy(*keys).agg(*aggs)
    if as_of is not None:
        out = out.withColumn("report_date", F.to_date(F.lit(as_of)))
    return out


def collect_by(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Sorted values per group, with repeats (``{col}_all``) and without (``{col}_distinct``)."""
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(col)).alias(f"{col}_all"),
        F.sort_array(F.collect_set(col)).alias(f"{col}_distinct"),
    )


def exclude_keys(df: DataFrame, other: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` without a match in ``other`` (anti join)."""
    return df.join(other, on, "left_anti")


def keep_keys(df: DataFrame, other: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (semi join)."""
    return df.join(other, on, "left_semi")


def join_with(a: DataFrame, b: DataFrame, on: Column | Sequence[str], how: str = "inner") -> DataFrame:
    """Both rows whole, as structs ``_1`` and ``_2``."""
    left = a.select(F.struct(*a.columns).alias("_1"))
    right = b.select(F.struct(*b.columns).alias("_2"))
    if isinstance(on, Column):
        raise TypeError("pass key names; they are resolved inside the structs")
    cond = None
    for k in on:
        c = F.col(f"_1.{k}") == F.col(f"_2.{k}")
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def period_ratio(current: Column, previous: Column) -> Column:
    """``current / previous - 1``; NULL when either is NULL or the base is 0."""
    return F.try_divide(current, F.when(previous != 0, previous)) - F.lit(1)


def pivot_with_total(
    df: DataFrame, rows: Sequence[str], pivot: str, values: Sequence, value: Column, names: Sequence[str], total: str = "total"
) -> DataFrame:
    """Pivot ``value`` (an aggregate) over fixed pivot values and add a row total.

    Absent cells stay NULL; the total adds the cells as shown, NULL counting 0.
    """
    out = df.groupBy(*rows).pivot(pivot, list(values)).agg(value)
    renamed = out.select(*rows, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
    return renamed.withColumn(total, sum((F.coalesce(F.col(n), F.lit(0)) for n in names[1:]), F.coalesce(F.col(names[0]), F.lit(0))))


def add_indicators(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Add a run-time list of SQL flag expressions, such as ``age >= 18``."""
    return df.withColumns({name: F.expr(e) for name, e in exprs.items()})


def derive_by_case(df: DataFrame, name: str, cases: Sequence[tuple[Column, Column]], default: Column) -> DataFrame:
    """Add a column whose value comes from the first matching case."""
    expr = None
    for cond, val in cases:
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return df.withColumn(name, default if expr is None else expr.otherwise(default))


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return a.unionByName(b)


def resize(df: DataFrame, n: int, shuffle: bool = False) -> DataFrame:
    """Change the partition count: join neighbouring partitions to at most ``n``, or deal all rows anew to exactly ``n``."""
    return df.repartition(n) if shuffle else df.coalesce(n)


def hash_fraction(cols: Sequence[ColumnLike], seed: int) -> Column:
    """A value in [0, 1) that depends only on the row's values and the seed.

    Unlike ``DataFrame.sample`` it does not depend on partitioning, so reruns
    and repartitioned inputs make the same choice, and identical rows agree.
    """
    h = F.xxhash64(F.lit(seed), *_cols(cols))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably."""
    return df.where(hash_fraction(df.columns, seed) < F.lit(fraction))


def random_split_column(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int, col: str = "split") -> DataFrame:
    """Label every row with one of ``names``, chosen by normalised weights and a row hash."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    u = hash_fraction(df.columns, seed)
    expr = None
    for b, n in zip(bounds, names[:-1]):
        expr = F.when(u < F.lit(b), F.lit(n)) if expr is None else expr.when(u < F.lit(b), F.lit(n))
    label = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(col, label)


def tokenize(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """One row per single-space-separated token, empty tokens dropped; other columns kept."""
    return df.withColumn(out, F.explode(F.split(F.col(col), " "))).where(F.col(out) != "")


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Case-sensitive token counts, most frequent first, ties by token."""
    words = tokenize(df.select(col), col)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "word")
