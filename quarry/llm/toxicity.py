"""Toxicity scores from a weighted lexicon matched in one pass over each text.

Texts and lexicon are folded alike: lower case, look-alike letters of other
scripts and digits that stand for letters become one Latin letter. An Aho-Corasick
automaton then finds every word that begins with a lexicon stem; longer exception
phrases take a stem's weight back. The weight, normalised by length, gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import id_remainder, read_documents, sample_per_class

# Letters of other scripts that look like Latin ones, and the letters they pass for.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏкмтвνοαερικτυ", "aeopcyxijsdhlkmtbvoaepiktu", strict=True))
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
# l, i and 1 pass for each other, so all become i.
FOLDED = str.maketrans(LOOKALIKES | SUBSTITUTES | {"l": "i", "ӏ": "i", "​": None, "‍": None, "­": None})
SIGNS = {"@": "a", "$": "s", "!": "i"}

STEM = range(3, 13)


def fold(text: str) -> str:
    """Lower case with look-alikes and digits as the letters they stand for; signs only inside words."""
    text = text.lower().translate(FOLDED)
    for sign, letter in SIGNS.items():
        first, *rest = text.split(sign)
        text = first + "".join((letter if part[:1].isalpha() else sign) + part for part in rest)
    return text


@dataclass
class Lexicon:
    """Folded word stems and exception phrases with their weights, and the two numbers that turn a weight into a score."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    bias: float = -3.0
    scale: float = 2.0
    automaton: object = field(init=False, repr=False)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            self.automaton.add_word(stem, (len(stem), weight))
        for phrase in self.exceptions:
            held = max((s for s in self.weights if phrase.startswith(s)), key=len, default=None)
            if held is not None and phrase != held:
                self.automaton.add_word(phrase, (len(phrase), -self.weights[held]))
        if len(self.automaton):
            self.automaton.make_automaton()

    def measure(self, text: str) -> float:
        """Weight of all matches at word starts, normalised by the logarithm of the length."""
        if not text or not len(self.automaton):
            return 0.0
        folded, total = fold(text), 0.0
        for end, (size, weight) in self.automaton.iter(folded):
            start = end - size
            if start < 0 or not folded[start].isalpha():
                total += weight
        return max(0.0, total) / (1 + math.log1p(len(folded) / 1000))

    def score(self, measure: np.ndarray) -> np.ndarray:
        """Probability of the toxic label."""
        return 1 / (1 + np.exp(-(self.bias + self.scale * measure)))


def learn_stems(toxic: list[str], clean: list[str], support: float = 0.02, odds: float = 30.0) -> tuple[dict[str, float], frozenset[str]]:
    """Stems that mark toxic texts: the shortest word starts far more frequent there, weighted by log odds.

    Longer words that share such a stem and yet occur in clean texts become exceptions.
    """
    counts = Counter(), Counter()
    words = Counter(), Counter()
    for side, texts in enumerate((toxic, clean)):
        for text in texts:
            own = {w for w in "".join(c if c.isalpha() else " " for c in fold(text)).split()}
            words[side].update(own)
            counts[side].update({w[:k] for w in own for k in STEM if len(w) >= k})
    weights: dict[str, float] = {}
    least = max(3, support * len(toxic))
    for stem, n in sorted(counts[0].items(), key=lambda x: (len(x[0]), x[0])):
        ratio = (n + 0.5) / (len(toxic) + 1) / ((counts[1][stem] + 0.5) / (len(clean) + 1))
        if n >= least and ratio >= odds and not any(stem[:k] in weights for k in STEM if k < len(stem)):
            weights[stem] = math.log(ratio)
    spared = {w for w in words[1] if not words[0][w] and w not in weights and any(w[:k] in weights for k in STEM)}
    return weights, frozenset(spared)


def fit(measures: np.ndarray, toxic: np.ndarray, importance: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Bias and scale of a logistic regression on one measure, by Newton steps with a light penalty."""
    x = np.stack([np.ones_like(measures), measures], 1)
    w = np.array([-2.0, 0.1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (importance * (p - toxic)) + 0.01 * w
        w = w - np.linalg.solve((x * (importance * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient)
    return float(w[0]), float(max(w[1], 0.0))


def learn(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> Lexicon:
    """Lexicon and score from a bounded sample: at most ``per_class`` labelled documents of each class.

    ``labels`` has (doc_id, toxic); null labels and documents without text are left out. The
    class sizes of all labels weigh the sample.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picks = sample_per_class(known, "toxic", F.col("doc_id"), per_class)
    rows = documents.join(F.broadcast(picks), documents.doc_id == picks.pick).where("text is not null").select("text", "label").collect()
    sides = [[r["text"] for r in rows if r["label"] == side] for side in (1, 0)]
    if not all(sides):
        return Lexicon({})
    lexicon = Lexicon(*learn_stems(*sides))
    measures = np.array([lexicon.measure(t) for side in sides for t in side])
    toxic = np.repeat([1.0, 0.0], [len(s) for s in sides])
    share = np.repeat([sizes[1] / len(sides[0]), sizes[0] / len(sides[1])], [len(s) for s in sides])
    lexicon.bias, lexicon.scale = fit(measures, toxic, share / share.mean())
    return lexicon


def score(documents: DataFrame, lexicon: Lexicon, keep: list[str], text: str = "text") -> DataFrame:
    """Add the toxicity ``score`` of every whole text to the columns ``keep``; null and empty texts match nothing."""
    shared = documents.sparkSession.sparkContext.broadcast((lexicon.weights, lexicon.exceptions, lexicon.bias, lexicon.scale))

    @F.pandas_udf("double")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Lexicon(*shared.value)
        for batch in texts:
            yield pd.Series(model.score(np.array([model.measure(t) for t in batch], dtype=float)))

    return documents.select(*keep, rate(F.col(text)).alias("score"))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the four fifths of documents that may be learned from."""
    labels = spark.read.schema("doc_id bigint, quality int, toxic int").parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.where(id_remainder("doc_id", 5) != 0)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those never learned from."""
    documents = read_documents(spark, folder)
    scored = score(documents, learn(documents, training_rows(spark, folder)), ["doc_id"])
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
