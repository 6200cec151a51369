"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text accepts exactly the substrings of that text.
Parsing a document greedily into the longest phrases the automaton accepts needs
few phrases where the document's language is the automaton's, and many elsewhere;
the language with the fewest phrases per character wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import id_remainder, read_documents, sample_per_class

SEGMENT = 256
CHUNK_CHARS = 2_000_000
NOT_LETTERS = re.compile(r"[\W\d_]+")


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    step: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for ch in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and ch not in step[p]:
            step[p][ch] = new
            p = link[p]
        if p >= 0:
            q = step[p][ch]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and step[p].get(ch) == q:
                    step[p][ch] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return step


class CrossParser:
    """One automaton per language as a dense table, applied to many text segments in lockstep.

    A table entry holds the place of the next state's row, times two, plus one
    where the character could not extend the phrase and so began a new one.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        folded = {k: fold(samples[k]) for k in self.languages}
        self.letters = sorted(set().union(*folded.values()) | {" "})
        width = len(self.letters) + 1  # code 0: a character no sample holds
        code = {c: i + 1 for i, c in enumerate(self.letters)}
        self.tables = []
        for k in self.languages:
            steps = suffix_automaton(folded[k])
            table = np.full((len(steps), width), -1, dtype=np.int32)
            for state, out in enumerate(steps):
                for c, to in out.items():
                    table[state, code[c]] = 2 * to * width
            fresh = np.where(table[0] < 0, 0, table[0]) + 1
            self.tables.append(np.where(table < 0, fresh, table).ravel())

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character, one row per text and one column per language."""
        folded = [fold(t) for t in texts]
        sizes = np.array([len(t) for t in folded], dtype=np.int64)
        points = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.zeros(max(map(ord, self.letters)) + 2, dtype=np.int32)
        codes[[ord(c) for c in self.letters]] = np.arange(1, len(self.letters) + 1)
        symbols = codes[np.minimum(points, len(codes) - 1)]
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(sizes) - sizes)[owner] + nth * SEGMENT
        width = np.minimum(sizes[owner] - nth * SEGMENT, SEGMENT)
        order = np.argsort(-width, kind="stable")
        start, width, owner = start[order], width[order], owner[order]
        active = np.searchsorted(-width, -np.arange(SEGMENT), side="left")
        out = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            at = np.zeros(len(start), dtype=np.int32)
            count = np.ones(len(start), dtype=np.int32)
            for i in range(SEGMENT):
                n = active[i]
                if not n:
                    break
                entry = table[at[:n] + symbols[start[:n] + i]]
                count[:n] += entry & 1
                at[:n] = entry >> 1
            out[:, k] = np.bincount(owner, weights=count, minlength=len(texts)) / np.maximum(sizes, 1)
        return out


def fold(text: str) -> str:
    """Lower-case words with one space between them; symbols and digits say nothing about the language."""
    return NOT_LETTERS.sub(" ", text.lower())


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 64, chars_per_language: int = 24_000) -> CrossParser:
    """Build the automata from a bounded sample of labelled texts.

    The sample is spread over all labelled rows: at most ``texts_per_language``
    distinct texts sharing ``chars_per_language`` characters. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null and text != ''")
    keyed = rows.withColumn("pick", F.xxhash64("text"))
    picks = sample_per_class(keyed, "lang", F.col("pick"), texts_per_language)
    chosen = keyed.join(F.broadcast(picks), [F.col("lang") == F.col("label"), keyed.pick == picks.pick])
    excerpts = chosen.groupBy("lang", keyed.pick).agg(F.min(F.substring("text", 1, chars_per_language)).alias("text")).collect()
    by_language: dict[str, list[str]] = {}
    for row in sorted(excerpts, key=lambda r: (len(r["text"]), r["pick"])):
        by_language.setdefault(row["lang"], []).append(row["text"])
    samples = {}
    for name, texts in by_language.items():
        parts: list[str] = []
        for i, text_now in enumerate(texts):  # what short texts leave unused goes to the longer ones
            parts.append(text_now[: (chars_per_language - sum(map(len, parts))) // (len(texts) - i)])
        samples[name] = "\n".join(parts)
    return CrossParser(samples)


def identify(documents: DataFrame, parser: CrossParser, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text; columns (doc_id, lang_pred, score).

    ``score`` compares the best language's phrase count with the runner-up's: 0.5
    for a tie, towards 1 as the runner-up needs more phrases. A null text, a text without
    a letter and every text when nothing was learned get ``und`` and score 0; ties
    go to the alphabetically first language. Repeated rows are predicted each.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(parser)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            known = (batch["letters"] == True).to_numpy(dtype=bool) if model.languages else np.zeros(len(batch), dtype=bool)
            names, scores = np.full(len(batch), "und", dtype=object), np.zeros(len(batch))
            rows = np.flatnonzero(known)
            texts = batch["text"].to_numpy()[rows]
            ends = np.cumsum([len(t) for t in texts]) // CHUNK_CHARS if len(rows) else np.zeros(0)
            for part in np.unique(ends):
                own = ends == part
                need = model.phrases(list(texts[own]))
                best = need.argmin(axis=1)
                low = np.take_along_axis(need, best[:, None], 1)[:, 0]
                rest = need.copy()
                rest[np.arange(len(rest)), best] = np.inf
                second = rest.min(axis=1) if need.shape[1] > 1 else np.full(len(rest), np.inf)
                names[rows[own]] = np.array(model.languages, dtype=object)[best]
                scores[rows[own]] = 1 / (1 + low / second)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    asked = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(text).rlike(r"\p{L}").alias("letters"))
    kind = asked.schema["doc_id"].dataType.simpleString()
    return asked.mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double")


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the rest."""
    documents = read_documents(spark, folder)
    parser = learn(documents.where(id_remainder("doc_id", 4) != 2))
    return identify(documents, parser).select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
