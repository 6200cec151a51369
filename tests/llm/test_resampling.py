"""Importance resampling against a direct computation, on rows made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

from quarry.llm import resampling
from quarry.llm.common import DOCUMENTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target):
    rows = [(i, *features(t)) for i, t in docs]
    source = collections.Counter(b for _, _, found in rows for b in found)
    wanted = collections.Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(source.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))
    out = {}
    for i, n, found in rows:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    best = sorted((i for i in out if out[i][4] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(best[: 5 * len(best) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v[:4]) for i, v in out.items()}


def made_up(n, seed=1):
    rng = random.Random(seed)
    letters = ["ka", "To", "mi9", "ré", "SU", "ño", "la", "日本"]
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(1, 3)))
    return [rng.choice([" ", ", ", "\n\x00"]).join(word() for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_ranks_match_direct_computation(spark):
    texts = [*made_up(700), None, "", "...", "x", "x y", "É" * 70 + " b " + "w" * 200 + " " + "v" * 65, "z " * 30000, "w" * 100000]
    docs = list(enumerate(texts)) + [(None, "no id " * 12)]
    target = [*made_up(20, 2), None, "w" * 200]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in docs], DOCUMENTS).selectExpr("*", "1 as score", "'clash' as rank", "0 as _row").repartition(5)
    out = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    found = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in out.collect()}
    assert found == expected(docs, target)


def test_repeated_rows_share_the_ranks_between_them(spark):
    rows = [(7, "same words " * 15, None, None, None)] * 300 + [(i, t, None, None, None) for i, t in enumerate(made_up(100, 3), 10)]
    out = resampling.resample(spark.createDataFrame(rows, DOCUMENTS).repartition(4), spark.createDataFrame([("same words same",)], "text string"), percent=50)
    ranked = sorted((r["rank"], -r.score, r.doc_id) for r in out.where("rank is not null").collect())
    assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1)) and [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)
    assert len(ranked) == out.where("n_words >= 20").count() // 2 and out.count() == 400


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert resampling.resample(none, none).collect() == []
    few = spark.createDataFrame([(1, "too few words", None, None, None)], DOCUMENTS)
    assert [tuple(r)[:3] + (r["rank"],) for r in resampling.resample(few, none).collect()] == [(1, 3, 6, None)]
