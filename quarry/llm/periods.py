"""Detection of periodic runs: stretches of words that repeat with a fixed period at least four times.

A run of period q with four repetitions holds a dyadic block, a stretch of 2^k words whose start is a multiple of 2^k,
with q < 2^k <= 2q, and the block's next or last occurrence before it lies exactly q words away. So every
block asks for its nearest occurrences in the windows beside it: all its occurrences are one range of the suffix array, and
a wavelet tree over that range answers which of them follows or precedes a place. Blocks of one run give the same distance one
after another; each such progression is a candidate, which is extended word by word to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPETITIONS = 4
LEAST = 6  # words in the shortest run
CHUNK = 2_000_000  # bytes of text looked at together
QUERIES = 1_000_000  # blocks that ask the tree together
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class WaveletTree:
    """Numbers in a fixed order; finds the k-th smallest of a range of them, and how many are below a limit."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])  # zeros before each place
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """For each query, how many numbers of the range from ``low`` to ``high`` are smaller than ``limit``."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            up = (limit >> bit) & 1 == 1
            found += np.where(up, b - a, 0)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """For each query, the number with ``k`` smaller ones in its range."""
        found = np.zeros(len(low), dtype=np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            up = k >= b - a
            found |= up.astype(np.int64) << bit
            k = np.where(up, k - (b - a), k)
            low, high = np.where(up, zeros[-1] + low - a, a), np.where(up, zeros[-1] + high - b, b)
        return found


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes that start with a repeated pair of words, and the dyadic blocks that occur more than once.

    A block is a row of (start, length, first, last): it occurs where the sorted suffixes from place ``first`` up
    to ``last`` start. Each step doubles the length compared, and sorts only suffixes that are equal so far.
    """
    n, width, blocks = len(words), 1, []
    order, pairs = np.zeros(n, dtype=np.int64), np.zeros(0, dtype=np.int64)
    rank = np.zeros(n + 1, dtype=np.int64)  # 0 stands for the end of the text
    active, places = np.argsort(words, kind="stable"), np.arange(n)
    key = words[active]
    while len(active):
        head = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(head, len(active)))
        order[places] = active
        first = np.repeat(places[head], size)
        rank[active] = first + 1
        size = np.repeat(size, size)
        if width > 1:
            block = (size > 1) & (active % width == 0)
            blocks.append(np.stack([active[block], np.full(block.sum(), width), first[block], first[block] + size[block]], axis=1))
        active, places = active[size > 1], places[size > 1]
        if width == 2:
            pairs = places
        key = rank[active] * (n + 2) + rank[np.minimum(active + width, n)]
        by_key = np.argsort(key, kind="stable")
        active, key = active[by_key], key[by_key]
        width *= 2
    found = np.concatenate([np.zeros((0, 4), dtype=np.int64), *blocks])
    found[:, 2:] = np.searchsorted(pairs, found[:, 2:])
    return order[pairs], found


def candidates(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches (start, end, period) that lie in a run each; every run with four repetitions holds one."""
    order, blocks = suffix_order(words)
    tree, found = WaveletTree(order), []
    for i in range(0, len(blocks), QUERIES):
        start, width, low, high = blocks[i : i + QUERIES].T
        before = tree.below(low, high, start)
        for k, after in ((before + 1, True), (before - 1, False)):
            some = (k >= 0) & (low + k < high)
            other = tree.smallest(low[some], high[some], k[some])
            apart = np.abs(other - start[some])
            near = (2 * apart >= width[some]) & (apart < width[some])
            found.append(np.stack([apart, start[some] if after else other, width[some]])[:, near])
    if not found:
        return []
    apart, start, width = np.concatenate(found, axis=1)
    by_place = np.lexsort([start, apart])
    apart, start, width = apart[by_place], start[by_place], width[by_place]
    head = np.concatenate([[True], (apart[1:] != apart[:-1]) | (start[1:] - start[:-1] > width[1:])])[: len(start)]
    tail = np.append(head[1:], True)[: len(start)]
    return list(zip(start[head].tolist(), (start + width + apart)[tail].tolist(), apart[head].tolist(), strict=True))


def agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays agree; looks little further than the first that doesn't."""
    size, done, step = min(len(a), len(b)), 0, 16
    while done < size:
        differ = a[done : min(size, done + step)] != b[done : min(size, done + step)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return size


def periodic_runs(words: np.ndarray, repetitions: int = REPETITIONS, least: int = LEAST) -> list[tuple[int, int, int]]:
    """All runs (start, end, period) of at least ``least`` words and ``repetitions`` (four or more) times their smallest period.

    ``words`` are non-negative numbers; a run reaches as far as the period lasts.
    """
    found: dict[tuple[int, int], int] = {}
    for a, b, q in candidates(words):
        if (a, b) in found and found[a, b] <= q:
            continue
        b += agree(words[b:], words[b - q :])
        a -= agree(words[:a][::-1], words[: a + q][::-1])
        if b - a >= max(least, repetitions * q):
            found[a, b] = min(q, found.get((a, b), q))
    return sorted((a, b, q) for (a, b), q in found.items())


def chunks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, for some megabytes of texts at a time."""
    some, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        some.append(data.split())  # at the ASCII white space that separates words
        size += len(data)
        if size >= CHUNK:
            yield some
            some, size = [], 0
    yield some


def search(texts: list[str | None], repetitions: int, least: int) -> Iterator[tuple[list[dict[str, int]], str]]:
    """For each text its runs and what is left of it when each run keeps one period."""
    for split in chunks(texts):
        numbers, base = [np.zeros(0, dtype=np.int64)], [0]
        for words in split:  # a word's number is its last place in the text, so texts share no number
            last = {w: i for i, w in enumerate(words, base[-1])}
            numbers.append(np.fromiter(map(last.__getitem__, words), dtype=np.int64, count=len(words)))
            base.append(base[-1] + len(words))
        runs = periodic_runs(np.concatenate(numbers), repetitions, least)
        at = np.searchsorted([a for a, _, _ in runs], base)
        for i, words in enumerate(split):
            own = runs[at[i] : at[i + 1]]
            if own:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for a, b, q in own:
                    edges[a + q - base[i]] += 1
                    edges[b - base[i]] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            yield [{"start": a - base[i], "length": b - a, "period": q} for a, b, q in own], b" ".join(words).decode("utf-8", "surrogatepass")


def find_runs(documents: DataFrame, columns: list[str], text: str = "text", repetitions: int = REPETITIONS, least: int = LEAST) -> DataFrame:
    """``columns`` of every row with ``runs`` and ``collapsed``.

    ``runs`` lists start, length and smallest period of every periodic run, in words from 0, by start and then period. ``collapsed`` is the
    text with only the first period of each run, its words joined by single spaces. Words are separated by ASCII
    white space; a null text has none. Runs may overlap.
    """
    rows = documents.select(F.col(text).alias("text"), F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]).alias("kept"))
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(search(batch.column(0).to_pylist(), repetitions, least))
            if found:
                runs, collapsed = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(runs, kinds), pa.array(collapsed, pa.string())], ["kept", "runs", "collapsed"])

    found = rows.mapInArrow(find, f"kept {rows.schema['kept'].dataType.simpleString()}, runs {RUNS}, collapsed string")
    return found.select(*[F.col(f"kept.c{i}").alias(c) for i, c in enumerate(columns)], "runs", "collapsed")


def longest(runs: str) -> Column:
    """The run with the most words, then the smallest start and period; null without runs."""
    return F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))


def report(found: DataFrame) -> DataFrame:
    """One row per document of :func:`find_runs`: how many runs, the longest one, and digests of all runs and of the collapsed text."""
    best = found.withColumn("best", longest("runs"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return best.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.before")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

