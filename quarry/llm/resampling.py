"""Importance resampling of documents towards a target distribution.

A feature is a run of one to three words, hashed to one of a fixed number of buckets. Each bucket
gains by how much more often it occurs in the target texts than in all documents, and a document weighs what its
features gain. Gumbel noise on the weights turns the highest scores into a draw without
replacement in proportion to importance.

The scores are ranked by regular sampling: every task sorts the rows it scored and stores them as one run; rows at
regular steps of all runs give the splitters; rows between the same splitters meet in one group, which sorts
itself; counts of the groups before it make its ranks exact. Groups after the last drawn row never move.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_documents
from quarry.workspace import job_folder

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
CHUNK = 4_000_000  # bytes of text looked at together
SAMPLES = 16  # regular samples for each splitter
GROUP = 1_000_000  # rows between two splitters in a large table
NO_ID = -(2**63)

BYTES = np.arange(256)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
IN_WORD = np.isin(LOWER, [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])

# CRC-32 is linear: the checksum of joined strings is the first one's, moved on by the second one's length, XOR the second
# one's. Words of up to LONG bytes are moved by table, longer ones by zlib.
LONG = 64
STEP = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)


def moved(values: np.ndarray) -> np.ndarray:
    """``values`` moved on by 0 to LONG bytes, one row for each length."""
    rows = [values.astype(np.uint32)]
    for _ in range(LONG):
        rows.append(STEP[rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.stack(rows)


LETTER = moved(STEP)
MOVE = [moved(BYTES << (8 * k)) for k in range(4)]
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(LONG + 1)], dtype=np.uint32)


class Words:
    """The words of several texts that lie one after another in ``data``, and the checksums of their runs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        inside = IN_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        self.letters = LOWER[data[inside]]
        self.first = (np.cumsum(inside) - 1)[starts]
        self.lengths = np.diff(np.append(self.first, len(self.letters)))
        self.bounds = np.searchsorted(starts, offsets)  # text i has the words from bounds[i] to bounds[i + 1]
        self.long = np.flatnonzero(self.lengths > LONG)

    def spelled(self, i: int) -> bytes:
        return self.letters[self.first[i] : self.first[i] + self.lengths[i]].tobytes()

    def checksums(self) -> np.ndarray:
        """CRC-32 of every word."""
        if not len(self.first):
            return np.zeros(0, dtype=np.uint32)
        after = np.repeat(self.first + self.lengths, self.lengths) - 1 - np.arange(len(self.letters))
        found = np.bitwise_xor.reduceat(LETTER[np.minimum(after, LONG), self.letters], self.first) ^ ZEROS[np.minimum(self.lengths, LONG)]
        for i in self.long:
            found[i] = zlib.crc32(self.spelled(i))
        return found

    def extended(self, runs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Checksums of runs of words, each with a space and the next word after it.

        ``runs`` are the checksums of the runs before each word from the last ``len(runs)`` on.
        """
        skip = len(words) - len(runs)
        spaced = ~runs
        spaced = ~(STEP[(spaced ^ 0x20) & 255] ^ (spaced >> 8))
        by = np.minimum(self.lengths[skip:], LONG)
        out = words[skip:].copy()
        for k in range(4):
            out ^= MOVE[k][by, (spaced >> (8 * k)) & 255]
        for i in self.long[self.long >= skip]:
            out[i - skip] = zlib.crc32(self.spelled(i), int(spaced[i - skip]))
        return out

    def buckets(self, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For runs of one, two and three words: the index of each run's last word, and its bucket."""
        words = self.checksums()
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        out, runs = [(np.arange(len(words)), words % count)], words
        for back in (1, 2):
            runs = self.extended(runs[:-1], words)
            whole = np.flatnonzero(text[back:] == text[: len(text) - back])
            out.append((whole + back, runs[whole] % count))
        return out


def word_chunks(column: pa.Array) -> Iterator[Words]:
    """The words of a text column, some megabytes at a time; a longer text is a chunk by itself."""
    column = column.fill_null("")
    size = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, dtype=size)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK)) - 1)
        yield Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        a = b


def feature_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; one number for each bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for words in word_chunks(batch.column(0)):
                for _, found in words.buckets(buckets):
                    total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some.astype(np.int32), "n": total[some]})

    out = np.zeros(buckets, dtype=np.int64)
    for r in texts.select(text).mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """What a feature of each bucket adds to a weight: 1000 times the logarithm of its smoothed share in the target over that in the source, rounded down."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist(), strict=True)]


def weigh(documents: DataFrame, gains: list[int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document; a null text has no words and weighs 0."""
    gain = np.array(gains, dtype=np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for words in word_chunks(batch.column(1)):
                worth = np.zeros(len(words.first) + 1, dtype=np.int64)
                for last, found in words.buckets(len(gain)):
                    worth[last + 1] += gain[found]
                worth = np.cumsum(worth)
                sizes.append(np.diff(words.bounds))
                weights.append(worth[words.bounds[1:]] - worth[words.bounds[:-1]])
            if sizes:
                n = np.concatenate(sizes).astype(np.int64)
                features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(features), pa.array(np.concatenate(weights))], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col(doc_id).cast("bigint"), text).mapInArrow(score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def with_score(weighed: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight with Gumbel noise that depends on ``seed`` and doc_id alone; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return weighed.withColumn("score", (F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))).cast("bigint"))


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3... by descending ``score`` and ascending doc_id for the highest ``percent`` of eligible rows, null for others.

    Null ids come first. Rows equal in both are ranked one after another. About SAMPLES splitter candidates a group of rows
    and one count for each group reach the driver.
    """
    spark = scored.sparkSession
    path = f"{job_folder(spark, 'ranks')}/runs"
    keyed = scored.withColumns({"_in": F.expr(eligible), "_id": F.coalesce("doc_id", F.lit(NO_ID))})
    keyed.sortWithinPartitions(F.desc("_in"), F.desc("score"), "_id").withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    runs = spark.read.schema(keyed.schema.add("_row", "long")).parquet(path)
    inside = runs.where("_in")
    n = inside.count()
    drawn = percent * n // 100
    if not drawn:
        return runs.select(*scored.columns, F.lit(None).cast("bigint").alias("rank"))

    # A row's number holds its run in the upper bits, and its place in the sorted run in the lower 33.
    n_groups = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // GROUP)
    step = max(1, n // (SAMPLES * n_groups))
    place = F.col("_row").bitwiseAND(2**33 - 1) + F.pmod(F.xxhash64(F.shiftright("_row", 33)), F.lit(step))
    samples = sorted((-r["score"], r["_id"], r["_row"]) for r in inside.where(place % step == 0).select("score", "_id", "_row").collect())
    splitters = samples[SAMPLES::SAMPLES]
    heads = np.array([s[0] for s in splitters], dtype=np.int64)

    @F.pandas_udf("int")
    def group_of(score: pd.Series, doc: pd.Series, row: pd.Series) -> pd.Series:
        low = -score.to_numpy()
        group, above = np.searchsorted(heads, low, "left"), np.searchsorted(heads, low, "right")
        for i in np.flatnonzero(group < above):  # a splitter has the same score
            group[i] = bisect_left(splitters, (low[i], doc[i], row[i]))
        return pd.Series(group)

    dealt = runs.withColumn("_group", F.when(F.col("_in"), group_of("score", "_id", "_row")))
    sizes = {r["_group"]: r["count"] for r in dealt.where("_in").groupBy("_group").count().collect()}
    before = [0]
    while before[-1] < drawn:
        before.append(before[-1] + sizes.get(len(before) - 1, 0))
    near = F.coalesce(F.col("_group") < len(before) - 1, F.lit(False))
    order = Window.partitionBy("_group").orderBy(F.desc("score"), "_id", "_row")
    ranked = dealt.where(near).withColumn("rank", F.get(F.lit(before), F.col("_group")) + F.row_number().over(order))
    first = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint"))
    return first.select(*scored.columns, "rank").unionByName(dealt.where(~near).select(*scored.columns, F.lit(None).cast("bigint").alias("rank")))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like the ``target`` texts preferred.

    Returns (doc_id, n_words, n_features, weight, score, rank) of every document; ``rank`` is null where it isn't drawn.
    """
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    return rank_highest(with_score(weigh(documents, gains), seed), f"n_words >= {least_words}", percent)


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the documents most like the benchmark's texts, five in a hundred."""
    benchmark = spark.read.schema("item_id bigint, text string").parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return resample(read_documents(spark, folder), benchmark).select("doc_id", "n_features", "weight", "score", "rank")
