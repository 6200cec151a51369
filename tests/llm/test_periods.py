"""Periodic runs against a direct search, on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np

from quarry.llm import periods
from quarry.llm.common import DOCUMENTS


def brute_runs(words):
    """Every maximal stretch with its smallest period, found by comparing words q apart for all q."""
    n, out = len(words), {}
    for q in range(1, n // 4 + 1):
        a = None
        for i in range(n - q + 1):
            same = i < n - q and words[i] == words[i + q]
            if same and a is None:
                a = i
            if not same and a is not None:
                if i + q - a >= max(6, 4 * q):
                    out.setdefault((a, i + q), q)
                a = None
    return sorted((a, b, q) for (a, b), q in out.items())


def test_runs_match_direct_search():
    rng = random.Random(4)
    for trial in range(400):
        words = []
        while len(words) < rng.choice([0, 5, 12, 60, 150]):
            part = [rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 7, 8, 9, 16, 17]))]
            words += (part * 9)[: rng.randrange(1, 7 * len(part) + 1)]
        assert periods.periodic_runs(np.array(words, dtype=np.int64)) == brute_runs(words), (trial, words)


def test_wavelet_tree_answers_match_sorting():
    rng = np.random.default_rng(1)
    values = rng.permutation(100)[:60]
    tree = periods.WaveletTree(values)
    low, high = np.sort(rng.integers(0, 61, (2, 500)), axis=0)
    low, high = low[low < high], high[low < high]
    limit, k = rng.integers(0, 120, len(low)), rng.integers(0, high - low)
    assert tree.below(low, high, np.minimum(limit, 127)).tolist() == [int((values[a:b] < x).sum()) for a, b, x in zip(low, high, limit)]
    assert tree.smallest(low, high, k).tolist() == [int(np.sort(values[a:b])[i]) for a, b, i in zip(low, high, k)]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_runs(words)
    dropped = {i for a, b, q in runs for i in range(a + q, b)}
    a, b, q = min(runs, key=lambda r: (r[0] - r[1], r[0], r[2]), default=(None, 0, None))
    best = (a, b - a, q, 1000 * (b - a) // q) if runs else (None,) * 4
    digests = "".join(f"{a},{b - a},{q}\n" for a, b, q in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)
    return len(runs), *best, *(hashlib.sha256(d.encode()).hexdigest() for d in digests)


def test_report_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "Ab c ab d " * 9 + "ab", "x\x1cy   z " * 5, "no no no no no no yes " * 5, "1 2 3 " * 4 + "3 " * 9, "a b c d e f g"]
    texts += ["tick tock " * 200, "end a a a", "a a a start"]  # neighbouring texts have no run in common
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(5, texts[5], None, None, None), (None, "b " * 7, None, None, None)]
    frame = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as runs", "2 as collapsed", "3 as kept").repartition(2)
    found = periods.report(periods.find_runs(frame, ["doc_id"])).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((i, *expected(t))) for i, t, *_ in rows)
    assert periods.find_runs(frame.limit(0), ["doc_id", "runs"]).collect() == []


def test_long_periodic_text_keeps_one_period(spark):
    unit = [f"w{i}" for i in range(5000)]
    frame = spark.createDataFrame([(1, " ".join(unit * 30)), (2, "z " * 200_000)], "doc_id int, text string")
    found = {r.doc_id: r for r in periods.find_runs(frame, ["doc_id"]).collect()}
    assert found[1].collapsed.split() == unit and [tuple(r) for r in found[1].runs] == [(0, 150_000, 5000)]
    assert found[2].collapsed == "z" and [tuple(r) for r in found[2].runs] == [(0, 200_000, 1)]
