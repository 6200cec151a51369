"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents are cut only where they are longer than a sequence. Groups of pieces are
packed best fit decreasing, then a local search moves or exchanges pieces between
underfull sequences whenever that raises the sum of squared fills, which drains some
of them until they are empty.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from quarry.llm.common import read_documents
from quarry.workspace import job_folder

SEQUENCE = 2048
GROUP = 16_384
CACHED_WORDS = 700_000
TOGETHER = 4_000_000  # characters tokenised at a time
MARKS = "!\"#$%&()*+,./:;?"


class WordTokenizer:
    """Token ids of whole texts as bytes, with the ids of frequent words kept.

    For tokenizers whose tokens never span white space; a text's ids are then those of its words. If the
    tokenizer also splits between a letter and a mark, words are cut there, which leaves fewer different ones. Only
    after A-Z and a-z: other letters may turn into several characters, the last of which belongs to the mark.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        split = self.tokenizer.pre_tokenizer
        self.cut_marks = split is not None and all(len(split.pre_tokenize_str(f"a{mark}")) == 2 for mark in MARKS)

    def encode(self, texts: pd.Series) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; each different word is looked up once."""
        spaced = pc.replace_substring(pa.array(texts, pa.string()), "\n", " ")
        if self.cut_marks:
            spaced = pc.replace_substring_regex(spaced, f"([A-Za-z])([{re.escape(MARKS)}])", r"\1 \2")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        ids = self.look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        codes = coded.indices.to_numpy()
        return [b"".join(map(ids.__getitem__, codes[low:high].tolist())) for low, high in pairwise(words.offsets.to_pylist())]

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of different words; new ones are tokenised in short runs, which is faster than one by one or all at once."""
        ids = [self.known.get(word) for word in words]
        new = [at for at, found in enumerate(ids) if found is None]
        for run in batched(new, 64):
            some = [words[at] for at in run]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0, *[len(word) + 1 for word in some]])
            cuts = 4 * np.searchsorted([start for start, _ in found.offsets], begins)
            fresh = np.array(found.ids, dtype="<u4").tobytes()
            for at, (low, high) in zip(run, pairwise(cuts.tolist()), strict=True):
                ids[at] = fresh[low:high]
        self.known.update((words[at], ids[at]) for at in new[: max(0, CACHED_WORDS - len(self.known))])
        return ids


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; later tasks of a worker find the words that earlier ones met."""
    return WordTokenizer(path)


def cut_pieces(documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Tokenise whole texts, end each with id 0 and cut those longer than ``length``.

    Columns (doc_id, piece, start, length, ids_crc32). A null text is an empty one and gives the end id alone.
    """
    kind = documents.schema[doc_id].dataType.simpleString()

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // TOGETHER):
                rows = []
                for key, ids in zip(some["doc_id"], words.encode(some["text"]), strict=True):
                    ids += bytes(4)
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start : start + 4 * length]
                        rows.append((key, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    asked = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return asked.mapInPandas(tokenize, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each size, largest first, each into the fullest bin that still has room."""
    where, rooms = np.zeros(len(sizes), dtype=np.int64), [[] for _ in range(capacity + 1)]
    bins, widest = 0, 0
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        room = next((r for r in range(size, widest + 1) if rooms[r]), capacity)
        if room == capacity:
            at, bins = bins, bins + 1
        else:
            at = rooms[room].pop()
        where[item] = at
        rooms[room - size].append(at)
        widest = max(widest, room - size)
    return where


def pack(sizes: np.ndarray, capacity: int = SEQUENCE) -> np.ndarray:
    """Bin of each size: best fit decreasing, then a local search that empties the least full bins.

    Every item of an underfull bin may move to a bin at least as full, or change places there with one
    or two smaller items. Each exchange raises the sum of squared fills, so the search comes to an end: when no
    packing could need fewer bins, or when no exchange is left in any bin.
    """
    where = best_fit(sizes, capacity)
    free = capacity - np.bincount(where, weights=sizes).astype(np.int64) if len(sizes) else np.zeros(0, dtype=np.int64)
    fewest = max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))
    if len(free) > fewest:
        improve(sizes, where, free, capacity, fewest)
    return np.unique(where, return_inverse=True)[1]


def improve(sizes: np.ndarray, where: np.ndarray, free: np.ndarray, capacity: int, fewest: int) -> None:
    """Exchange items between underfull bins, in place, until ``fewest`` bins are left or nothing improves."""
    loose = np.flatnonzero(free > 0)  # a full bin can't take part
    full, room = len(free) - len(loose), free[loose]
    order = np.argsort(where, kind="stable")
    items = [order[a:b].tolist() for a, b in zip(*np.searchsorted(where[order], [loose, loose + 1]), strict=True)]
    gives = np.stack([totals(sizes[held], capacity) for held in items])
    rows, improved = np.arange(len(loose)), True
    while improved:
        improved = False
        for low in np.argsort(-room, kind="stable"):
            for item in sorted(items[low], key=lambda i: -sizes[i]):
                if full + (room < capacity).sum() <= fewest:
                    return
                size = int(sizes[item])
                # For every bin the least it can give back so that the item fits.
                gain = size - gives[rows, np.maximum(size - room, 0)].astype(np.int64)
                gain[(room > room[low]) | (rows == low)] = 0
                to = int(gain.argmax())
                if gain[to] <= 0:
                    continue
                back = making(size - int(gain[to]), items[to], sizes)
                items[low] = [i for i in items[low] if i != item] + back
                items[to] = [i for i in items[to] if i not in back] + [item]
                where[item], where[back] = loose[to], loose[low]
                room[low] += gain[to]
                room[to] -= gain[to]
                gives[low], gives[to] = totals(sizes[items[low]], capacity), totals(sizes[items[to]], capacity)
                improved = True


def totals(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """For each number up to ``capacity``, the smallest total of at most two of ``sizes`` that isn't below it.

    ``capacity + 1`` stands for none.
    """
    kinds, many = np.unique(sizes.astype(np.int64), return_counts=True)
    pairs = kinds[:, None] + kinds
    np.fill_diagonal(pairs, np.where(many > 1, 2 * kinds, kinds))
    table = np.full(capacity + 1, capacity + 1, dtype=np.min_scalar_type(capacity + 1))
    for some in (0, kinds, pairs):
        table[some] = some
    return np.minimum.accumulate(table[::-1])[::-1]


def making(total: int, items: list[int], sizes: np.ndarray) -> list[int]:
    """At most two of ``items`` whose sizes add up to ``total``."""
    if not total:
        return []
    seen: dict[int, list[int]] = {0: []}
    for item in items:
        size = int(sizes[item])
        if total - size in seen:
            return [*seen[total - size], item]
        seen.setdefault(size, [item])
    raise ValueError(f"no two items make {total}")


def pack_pieces(pieces: DataFrame, group: int = GROUP, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``length``.

    Pieces are dealt at random to groups of about ``group``, each packed by one task. A group
    wastes at most part of its last sequence, so the loss stays the same fraction at any size.
    """
    groups = max(1, pieces.count() // group)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group")
        at = pack(rows["length"].to_numpy(dtype=np.int64), capacity)
        rows["sequence_id"] = at * groups + key[0]
        rows["offset"] = rows.groupby(at)["length"].cumsum() - rows["length"]
        return rows

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(fill, schema)


def run_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer)


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``documents``; ``tokenizer`` defaults to the word tokenizer below TOKENIZER_DIR."""
    spark = documents.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = f"{job_folder(spark, 'pack')}/pieces"
    pieces = cut_pieces(documents, path)
    pieces.write.parquet(stored)
    return pack_pieces(spark.read.schema(pieces.schema).parquet(stored))
