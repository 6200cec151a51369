"""Similarity join of documents on sets of word shingles.

Each token order is a random permutation of all shingles, and a set's prefix under it
is its first shingle. Two documents become candidates only where they share the prefix under several
orders at once; that intersection of filters is taken for many independent choices of orders, so that
a pair at the threshold is missed with a chance below one in 10^11 and unlike documents
hardly ever meet. Candidates are then verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import DOCUMENT_COLUMNS, read_documents
from quarry.operators.graph import connected_components
from quarry.workspace import job_folder

SHINGLE = 5
ORDERS = 4  # prefixes that must agree at once
CHOICES = 50  # independent choices of that many orders; (1 - 0.8 ** 4) ** 50 is 4e-12
TILE = 1000  # sets on either side of one block of comparisons
CHUNK = 2_000_000
NO_ID = -(2**63)

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
RANDOM = np.random.default_rng(20)
BYTES = RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SLOPES = RANDOM.integers(1, 2**31, ORDERS * CHOICES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = RANDOM.integers(0, 2**32, ORDERS * CHOICES, dtype=np.uint32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of five words.

    A-Z count as a-z; a text with fewer words is one shingle, a text without words is an empty set.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    inside = ~SPACES[data]
    edges = np.diff(inside.astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = ends - starts
    if not len(starts):
        return [np.zeros(0, dtype=np.uint64)] * len(texts)
    powers = np.cumprod(np.full(lengths.max(), FACTOR))
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    words = mix(np.add.reduceat(BYTES[data[inside]] * powers[place], first))
    begins = np.searchsorted(starts, np.cumsum([0, *[len(e) + 1 for e in encoded]]))
    joined = words.copy()
    for k in range(1, SHINGLE):
        joined[: len(words) - k] = mix(joined[: len(words) - k] * FACTOR + words[k:])
    out = []
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        if b - a >= SHINGLE:
            out.append(np.unique(joined[a : b - SHINGLE + 1]))
        else:
            whole = np.array([b - a], dtype=np.uint64)
            for word in words[a:b]:
                whole = mix(whole * FACTOR + word)
            out.append(whole if b > a else whole[:0])
    return out


def prefixes(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key per set and choice of orders, from the first shingle under each of its orders."""
    full = [s for s in sets if len(s)]
    keys = np.zeros((len(full), CHOICES), dtype=np.uint64)
    if full:
        short = np.concatenate(full).astype(np.uint32)
        starts = np.cumsum([0, *map(len, full[:-1])])
        for i in range(ORDERS * CHOICES):
            least = np.minimum.reduceat((short ^ SHIFTS[i]) * SLOPES[i], starts)
            keys[:, i // ORDERS] = mix(keys[:, i // ORDERS] * FACTOR + least + np.uint64(i))
    return keys.view(np.int64)


def chunks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """A batch in parts of bounded text size; a longer text is a part by itself."""
    ends = batch["text"].str.len().fillna(0).cumsum() // CHUNK
    for _, part in batch.groupby(ends.to_numpy()):
        yield part


def signatures(rows: DataFrame) -> DataFrame:
    """(id, row_hash, n_shingles, set_key, prefixes) of rows with (id, row_hash, text); equal sets have equal keys."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                sets = shingle_sets(part["text"].tolist())
                keys = iter(prefixes(sets))
                whole = [int(mix(np.array([mix(s).sum() + np.uint64(len(s))]))[0].view(np.int64)) for s in sets]
                yield pd.DataFrame({"id": part["id"], "row_hash": part["row_hash"], "n_shingles": [len(s) for s in sets], "set_key": whole, "prefixes": [next(keys) if len(s) else np.zeros(0, dtype=np.int64) for s in sets]})

    return rows.mapInPandas(sign, "id bigint, row_hash bigint, n_shingles bigint, set_key bigint, prefixes array<bigint>")


def prefix_rows(signed: DataFrame) -> DataFrame:
    """(set_key, prefix) of every set once, however many rows of :func:`signatures` share it."""
    sets = signed.where("n_shingles > 0").select("set_key", "prefixes").dropDuplicates(["set_key"])
    return sets.select("set_key", F.explode("prefixes").alias("prefix"))


def linked(tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position of a set it is connected with, by links among these sets."""
    sizes = np.array([len(t) for t in tokens])
    values, column, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(tokens)), sizes)
    shared = count[column] > 1
    order = np.cumsum(count > 1) - 1
    row, column = row[shared], order[column[shared]]
    common = np.zeros((len(tokens), len(tokens)), dtype=np.float32)
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        block = np.zeros((len(tokens), 4096), dtype=np.float32)
        block[row[a:b], column[a:b] - low] = 1
        common += block @ block.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    label = np.arange(len(tokens))
    while True:
        smaller = np.where(near, label[None, :], len(tokens)).min(axis=1)
        smaller = smaller[smaller]
        if (smaller == label).all():
            return label
        label = smaller


def label_sets(documents: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, row_hash, n_shingles, component) of every row; rows that links join share ``component``, null for texts without words.

    Equal sets are compared once, and the sets of a large group of candidates in blocks of bounded size. ``id`` is
    the smallest bigint for null ids, ``row_hash`` the hash of the text.
    """
    spark = documents.sparkSession
    work = job_folder(spark, "similar")
    rows = documents.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("row_hash"), F.col(text).alias("text"))
    signatures(rows).write.parquet(f"{work}/signatures")
    signed = spark.read.schema("id bigint, row_hash bigint, n_shingles bigint, set_key bigint, prefixes array<bigint>").parquet(f"{work}/signatures")

    # All sets that share a prefix key with others form groups around the smallest of them.
    posted = prefix_rows(signed)
    alike = Window.partitionBy("prefix")
    met = posted.withColumns({"center": F.min("set_key").over(alike), "last": F.max("set_key").over(alike)}).where("center != last")
    met.select("center", "set_key").distinct().write.parquet(f"{work}/groups")
    groups = spark.read.schema("center bigint, set_key bigint").parquet(f"{work}/groups")

    # One document stands for each candidate set.
    chosen = signed.join(groups.select("set_key").distinct(), "set_key", "left_semi").groupBy("set_key").agg(F.min(F.struct("id", "row_hash")).alias("r"))
    texts = rows.join(chosen.select("set_key", "r.id", "r.row_hash"), ["id", "row_hash"]).select("set_key", "text")

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks(batch):
                yield pd.DataFrame({"set_key": part["set_key"], "tokens": [s.tobytes() for s in shingle_sets(part["text"].tolist())]})

    sets = texts.mapInPandas(tokenize, "set_key bigint, tokens binary")

    # A group of more than TILE sets is dealt to parts, and each pair of parts is one block.
    sizes = groups.groupBy("center").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    blocks = groups.join(sizes, "center").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = blocks.select("set_key", F.xxhash64("center", F.least("own", "other"), F.greatest("own", "other")).alias("block"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").sort_values("set_key")
        keys = group["set_key"].to_numpy()
        label = linked([np.frombuffer(t, dtype=np.uint64) for t in group["tokens"]], percent)
        return pd.DataFrame({"src": keys, "dst": keys[label]})[label != np.arange(len(keys))]

    blocks.join(sets, "set_key").groupBy("block").applyInPandas(compare, "src bigint, dst bigint").distinct().write.parquet(f"{work}/links")
    links = spark.read.schema("src bigint, dst bigint").parquet(f"{work}/links")
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    grouped = connected_components(ends, links).withColumnRenamed("id", "set_key")

    alone = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))  # equal sets belong together even where nothing else is like them
    return signed.select("id", "row_hash", "n_shingles", "set_key").join(grouped, "set_key", "left").select("id", "row_hash", "n_shingles", alone.alias("component"))


def components(documents: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets are alike; columns (doc_id, n_shingles, component_id).

    Two documents link when their intersection is at least ``percent`` of their union; a component holds all that
    links reach, and its id is its smallest non-null doc_id. Texts without words link with nothing, not even each other.
    """
    labelled = label_sets(documents, percent, doc_id, text)
    smallest = labelled.where("component is not null").groupBy("component").agg(F.coalesce(F.min(F.when(F.col("id") != NO_ID, F.col("id"))), F.lit(NO_ID)).alias("smallest"))
    found = labelled.join(smallest, "component", "left").withColumn("smallest", F.coalesce("smallest", "id"))
    return found.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_shingles", F.when(F.col("smallest") != NO_ID, F.col("smallest")).alias("component_id"))


def keep_one(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without near duplicates: of each component the one with the smallest doc_id stays, null ids first.

    Texts without words all stay. Rows that repeat doc_id and text are one document.
    """
    labelled = label_sets(documents, percent)
    first = labelled.where("component is not null").groupBy("component").agg(F.min(F.struct("id", "row_hash")).alias("r")).select("r.id", "r.row_hash")
    kept = first.unionByName(labelled.where("component is null").select("id", "row_hash").distinct())
    keyed = documents.select(*DOCUMENT_COLUMNS, F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("row_hash"))
    return keyed.join(kept, ["id", "row_hash"]).dropDuplicates(["id", "row_hash"]).select(*DOCUMENT_COLUMNS)


def run_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents at a Jaccard similarity of 0.8 on five-word shingles."""
    return components(read_documents(spark, folder))
