"""Corpus operators against brute force, exact round trips and held-out rows, on rows made up for the tests."""

import collections
import itertools
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from quarry.llm import fingerprints, language, lines, mixing, packing, secrets, sharding, similar, toxicity, vectors
from quarry.llm.common import DOCUMENTS

ODD = [None, "", " \n\t", "12 34 ###", "x", "a b c d e", "A  b\nC d E"]


def texts(n, seed=1, low=20, high=60):
    """Made-up prose: random words of random syllables."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "to", "mi", "re", "su", "no", "la"]) for _ in range(rng.randint(2, 4)))
    return [" ".join(word() for _ in range(rng.randint(low, high))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = texts(60)
    rng = random.Random(3)
    near = []
    for text in rows[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    every = [*rows, *near, *rows[:5], *ODD, "x", None, "z " * 6000]
    data = [(i, t, "aa", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(every)]
    data += [data[0], data[0], (None, "no id", None, None, None), (None, None, None, None, None)]
    frame = spark.createDataFrame(data, DOCUMENTS)
    return frame.withColumns({"score": F.lit("clash"), "row": F.lit(1), "hash": F.lit("clash")}).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(docs, none):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.where("doc_id is not null").distinct().collect()]
    group = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = similar.components(docs).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in rows}
    assert len(found) == docs.where("doc_id is not null").count()
    kept = [r.doc_id for r in similar.keep_one(docs).where("doc_id is not null").collect()]
    assert sorted(kept) == sorted(set(group.values()))
    assert similar.components(none).count() == 0


def test_copies_share_one_set_of_prefixes(spark):
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts(1) * 30 + texts(2, 4) + [""])], "id bigint, row_hash bigint, text string")
    assert similar.prefix_rows(similar.signatures(rows)).count() == 3 * similar.CHOICES


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 8))
    points = np.concatenate([base, base[:15] + 0.05 * rng.normal(size=(15, 8)), base[:3]])
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] + [1.0] * 7), (104, [])]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors.units(points)
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(points))] == (near.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(near.astype(float), 30) > 0
    assert [found[i].component_id for i in range(len(points))] == reach.argmax(1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(100, 105))


def test_embedding_links_match_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    monkeypatch.setattr(vectors, "AT_ONCE", 100)
    rng = np.random.default_rng(8)
    wide, flat = rng.normal(size=(300, 16)), np.concatenate([rng.normal(size=(300, 2)) + [4, 0], np.zeros((300, 14))], axis=1)
    points = np.concatenate([wide, flat, wide[:60] + 0.1 * rng.normal(size=(60, 16)), np.repeat(wide[:1], 200, axis=0)])
    rows = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in vectors.link_vectors(rows.repartition(4), sample=200).collect()}
    unit = vectors.units(points)
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(points))] == (near.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(points))] == vectors.smallest_reached(len(points), *np.nonzero(near)).tolist()
    tree = vectors.cover_tree(unit)
    for level, radius in zip(tree, vectors.RADII):
        away = np.linalg.norm(unit - unit[level.centres[level.node]], axis=1)
        assert away.max() <= radius + 1e-6 and (away <= level.radius[level.node] + 1e-7).all()


def test_spread_vectors_are_not_compared_node_by_node(monkeypatch):
    rng = np.random.default_rng(6)
    points = vectors.units(rng.normal(size=(3000, 64)))
    others = vectors.units(np.concatenate([rng.normal(size=(2900, 64)), points[:100] + 0.03 * rng.normal(size=(100, 64))]))
    looked, einsum = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b: looked.append(len(a)) or einsum(how, a, b))
    x, y = vectors.near_pairs(points, vectors.cover_tree(points), others, vectors.cover_tree(others), 0.9)
    assert sorted(zip(x, y, strict=True)) == list(zip(*np.nonzero(points @ others.T >= 0.9), strict=True))
    assert len(x) >= 100 and sum(looked) < len(points)


def test_blocks_of_vectors_are_not_written_once_per_pair(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(np.random.default_rng(4).normal(size=(200, 8)))], "row bigint, v array<double>")
    plan = vectors._link_width(rows, 200, 0.9, 100, str(tmp_path / "work"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.partition("CartesianProduct")[0]


def test_packing_keeps_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(docs, path).toPandas()
    sizes = collections.Counter()
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
        assert rows["length"].sum() <= packing.SEQUENCE
    for r in packed.itertuples():
        sizes[r.doc_id] += r.length
    tokenizer = packing.Tokenizer.from_file(path)
    for r in docs.where("doc_id > 0").collect():
        assert sizes[r.doc_id] == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
    assert packing.pack_documents(none, path).count() == 0


class Listener:
    """Passes texts on to a tokenizer and keeps them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.heard = tokenizer, []

    def encode(self, text, **options):
        self.heard.append(text)
        return self.tokenizer.encode(text, **options)


def test_words_are_tokenised_once_and_many_at_a_time():
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.tokenizer = Listener(words.tokenizer)
    rows = [f"{word} and {word}, or {word}." for word in sorted({w for t in texts(40) for w in t.split()})]
    assert words.encode(pd.Series(rows)) == words.encode(pd.Series(rows))
    heard = [word for run in words.tokenizer.heard for word in run.split()]
    assert sorted(heard) == sorted({"and", "or", ",", ".", *(row.split()[0] for row in rows)})
    assert len(words.tokenizer.heard) < len(rows) / 30


@pytest.mark.parametrize("splits_marks", [True, False])
def test_words_have_the_ids_of_whole_texts(splits_marks, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    if not splits_marks:
        path = str(tmp_path / "words.json")
        tokenizer = Tokenizer(models.WordLevel({"?": 0, "end.": 1, "end": 2, ".": 3, "(end)": 4}, unk_token="?"))
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        tokenizer.save(path)
    # Made-up texts with marks, accents written as separate characters, and the tokenizer's own end mark.
    rows = ["", " \n\t", "end. end . (end) end", "It's x.'s, don't!", "e\u0301. x\u0301. \u0301.", "é.è,ß!! A.B.C 1.5 $x$$$", "a<|endoftext|>.b <|ENDOFTEXT|>", "İ. \u00a0a.\u2003b\r\nc", "z " * 300]
    found = packing.WordTokenizer(path).encode(pd.Series(rows))
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [whole.encode(row, add_special_tokens=False).ids for row in rows]


def test_local_search_needs_no_more_bins_than_best_fit():
    sizes = np.random.default_rng(2).integers(300, 900, 400)
    bins = packing.pack(sizes)
    assert np.bincount(bins, weights=sizes).max() <= packing.SEQUENCE
    assert bins.max() < packing.best_fit(sizes, packing.SEQUENCE).max()


@pytest.mark.parametrize("low, high", [(500, 900), (200, 700), (1, 2048), (683, 684)])
def test_local_search_leaves_no_exchange(low, high):
    sizes, capacity = np.random.default_rng(5).integers(low, high, 150), packing.SEQUENCE
    where = packing.pack(sizes)
    fills = np.bincount(where, weights=sizes)
    if len(fills) == max(-(-sizes.sum() // capacity), (2 * sizes > capacity).sum()):
        return
    for item, size in enumerate(sizes):
        for to in set(np.flatnonzero(fills >= fills[where[item]])) - {where[item]}:
            held = sizes[where == to].tolist()
            for back in (*itertools.combinations(held, 1), *itertools.combinations(held, 2), ()):
                assert sum(back) >= size or fills[to] + size - sum(back) > capacity


def test_shards_are_even_gapless_and_stable():
    size = np.random.default_rng(4).integers(1, 1000, 2000).tolist()
    first = sharding.assign(size, [1] * 2000, 10)
    assert max(first.loads.values()) - min(first.loads.values()) <= 1000
    grown = sharding.rebalance(first, size, [1] * 2000, 11)
    moved = [(a, b) for a, b in zip(first.shards, grown.shards, strict=True) if a != b]
    assert grown.version == 2 and {b for _, b in moved} == {10} and len(moved) < 500
    assert max(grown.loads.values()) - min(grown.loads.values()) <= 2000


def test_one_more_shard_moves_few_documents(spark, tmp_path):
    rows = [(i, t, None, None, len(t)) for i, t in enumerate(texts(3000, 19, 5, 9))]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    out = sharding.run_sharding(spark, str(tmp_path), 4).collect()
    loads = collections.Counter()
    for r in out:
        loads[r.next_shard] += r.size
    assert len(out) == 3000 and set(loads) == set(range(5)) and max(loads.values()) < 1.05 * min(loads.values())
    assert sum(r.shard != r.next_shard for r in out) < 0.25 * len(out)


def test_mixture_meets_targets_and_limits(docs):
    goal = mixing.targets({"a": 100, "b": 1000, None: 10})
    assert goal == {"a": 200, "b": 1445.0, None: 20} or sum(goal.values()) == pytest.approx(1665)
    assert all(goal[s] <= 2 * n for s, n in {"a": 100, "b": 1000, None: 10}.items())
    mixed = mixing.mix_documents(docs).groupBy("doc_id", "text").count().toPandas()
    assert mixed[mixed["doc_id"] > 0]["count"].max() <= 2


def test_only_taken_blocks_are_dealt_whatever_the_columns_are_called(spark, tmp_path):
    sized = spark.range(20_000).select(F.lit("a").alias("source"), F.lit(10).cast("bigint").alias("size"), F.xxhash64("id").alias("place"), "id")
    plan = mixing.plan_mix(sized, str(tmp_path), n_shards=8)
    row = plan.first()
    assert row.whole == 1 and 1024 + 480 < len(row.shards) < 1024 + 544
    assert max(collections.Counter(row.shards).values()) - min(collections.Counter(row.shards).values()) <= 3
    clashing = sized.withColumns({"whole": F.lit("w"), "cut": F.lit("c"), "extra": F.lit("e")})
    taken = mixing.draw(clashing, plan, F.col("place")).collect()
    assert {(r.whole, r.cut, r.extra) for r in taken} == {("w", "c", "e")}
    assert sum(len(r.shards) for r in taken) == 30_000 and None not in {s for r in taken for s in r.shards}


def test_quotas_are_dealt_exactly():
    dealt = mixing.split_quotas({0: 100, 1: 37, 2: 0}, 7, random.Random(1))
    assert [sum(d[s] for d in dealt) for s in (0, 1, 2)] == [100, 37, 0]
    assert max(sum(d.values()) for d in dealt) - min(sum(d.values()) for d in dealt) <= 2


def test_repeated_passages_stay_once(spark, none):
    passage = " ".join(texts(1, 9, 60, 70))
    own = texts(8, 11)
    rows = [(i, f"{t}\n{passage}\n{t[::-1]}", None, None, 0) for i, t in enumerate(own)] + [(20, own[0], None, None, 7), (21, None, None, None, None)]
    out = {r.doc_id: r for r in lines.remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert passage in out[0].text and not any(passage in out[i].text for i in range(1, 8))
    assert all(out[i].text == f"{t}\n{t[::-1]}" for i, t in enumerate(own) if i)
    assert out[20].text == own[0] and out[20].n_chars == 7 and out[21].text is None
    assert lines.remove_repeats(none).count() == 0


def test_repeated_passages_of_short_lines_go_whole(spark):
    rng = random.Random(12)
    passages = [texts(n, 30 + k, 60 // n + 1, 30) for k, n in enumerate([3, 4, 5, 6] * 5)]
    around = iter(texts(200, 13, 5, 45))
    data, left = [], {}
    for p in passages:
        for copy in range(3):
            before, after = [[next(around) for _ in range(rng.randint(1, 2))] for _ in range(2)]
            left[len(data)] = "\n".join([*before, *([] if copy else p), *after])
            data.append("\n".join([*before, *p, *after]))
    one, two = texts(2, 14, 30, 30)
    for text in (one, two, f"{one}\n{two}", "\n".join(["tick"] * 60)):  # no passage of 50 words occurs twice
        left[len(data)] = text
        data.append(text)
    left[len(data)] = "\n".join(["tock"] * 50)
    data.append("\n".join(["tock"] * 130))
    out = lines.remove_repeats(spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(data)], DOCUMENTS)).collect()
    assert {r.doc_id: r.text for r in out} == left
    assert all(r.n_removed == data[r.doc_id].count("\n") - r.text.count("\n") and r.n_chars == len(r.text) for r in out)


def test_copies_lose_their_passages_or_stay_alike(spark, tmp_path):
    long, short = "\n".join(texts(4, 15, 20, 25)), "a few words"
    rows = [(i, t, None, None, len(t)) for i, t in [(1, long), (2, long), (2, long), (3, short), (4, short), (5, f"{short}\n{long}")]]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r.doc_id, r.text, r.n_removed) for r in lines.run_line_dedup(spark, str(tmp_path)).collect())
    assert found == [(1, long, 0), (2, "", 4), (2, "", 4), (3, short, 0), (4, short, 0), (5, short, 4)]
    alike = lines.remove_repeats(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    assert sorted((r.doc_id, r.text) for r in alike) == [(1, long), (2, long), (2, long), (3, short), (4, short), (5, short)]


def test_secrets_are_found_by_pattern_and_by_randomness(spark, none):
    rng = random.Random(6)
    token = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))  # made up, no real credential
    made_up = [f"see {token(60)}7 here" for _ in range(20)]
    plain = ["the qqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqqq1 word", "é Password = 'abcdefgh12' AKIA" + "Z9" * 8, None, "secret=short"]
    rows = [(i, t) for i, t in enumerate(made_up + plain)]
    found = {r.doc_id: r for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"]).collect()}
    assert sum(any(s.kind == "random" for s in found[i].spans) for i in range(20)) >= 17
    assert [[(s.kind, s.start, s.end) for s in found[i].spans] for i in range(20, 24)] == [[], [("assign", 2, 24), ("access", 26, 46)], [], []]
    assert secrets.find_secrets(none, ["doc_id"]).count() == 0


def test_random_tokens_of_letters_alone_are_found(spark):
    rng = random.Random(8)
    made_up = ["".join(rng.choice(letters) for _ in range(100)) for letters in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") for _ in range(30)]  # no real credentials
    plain = ["".join(t.split())[:100] for t in texts(30, 17)]
    frame = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(made_up + plain)], "doc_id int, text string")
    found = {r.doc_id for r in secrets.find_secrets(frame, ["doc_id"]).collect() if any((s.kind, s.start, s.end) == ("random", 4, 104) for s in r.spans)}
    assert len(found & set(range(30))) >= 20 and len(found & set(range(30, 60))) >= 25 and not found & set(range(60, 90))


def test_fingerprints_estimate_overlap(spark):
    a, b = (" ".join(texts(1, s, 3000, 3000)) for s in (21, 22))
    rows = spark.createDataFrame([(a, a), (a, f"{a} {b}"), (a, b), ("", ""), ("", a), ("one two", "one two"), ("one " * 900, "two " * 900), ("one " * 900, "one " * 90_000)], "a string, b string")
    both = fingerprints.with_sketch(fingerprints.with_sketch(rows, "a", "x"), "b", "y")
    got = [tuple(r) for r in both.select(fingerprints.likeness("x", "y"), fingerprints.containment("x", "y")).collect()]
    assert got[0] == (1.0, 1.0) and got[1][0] == pytest.approx(0.5, abs=0.08) and got[1][1] == 1.0
    assert got[2][0] < 0.01 and got[3][0] == 1.0 and got[4][0] == 0.0 and got[5][0] == 1.0 and got[6][0] == 0.0 and got[7][0] == 1.0
    sizes = both.selectExpr("size(x.hashes) AS n", "x.limit AS top").collect()
    assert 256 <= sizes[0].n < 600 and sizes[6].n == 1 and sizes[6].top == fingerprints.ALL


def test_a_text_twice_as_long_takes_about_twice_the_time(spark, tmp_path):
    line = [" ".join(t.split()[:12]) for t in texts(4000, 23)]

    def seconds(run, n):
        begin = time.perf_counter()
        run(n)
        return time.perf_counter() - begin

    def dedup(n):
        text = "\n".join(line[i % 4000] + f" {i}" for i in range(n))
        rows = [(1, text, None, None, None), (2, text + "\nmore", None, None, None)]
        assert {r.doc_id: r.n_removed for r in lines.remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()} == {1: 0, 2: n}

    def scan(n):
        frame = spark.createDataFrame([(1, "password=abcdefgh12 é " * n)], "doc_id int, text string")  # made up, no real credential
        found = secrets.find_secrets(frame, ["doc_id"]).first().spans
        assert len(found) == n and (found[-1].start, found[-1].end) == (22 * n - 22, 22 * n - 3)

    lexicon = toxicity.Lexicon({"idiot": 5.0})
    for run, n in ((dedup, 10_000), (scan, 10_000), (lambda n: lexicon.measure("a!b @c $d " * n), 100_000)):
        run(n // 10)
        assert seconds(run, 4 * n) < 8 * seconds(run, n) + 2


def test_language_and_toxicity_on_held_out_rows(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = language.run_language(spark, sf001).where("held_out").join(documents, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.run_toxicity(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_language_of_odd_texts(docs):
    parser = language.CrossParser({"aa": " ".join(texts(5)), "bb": "the quick brown fox jumps over lazy dogs"})
    found = {r.doc_id: r for r in language.identify(docs, parser).collect()}
    assert found[0].lang_pred == "aa" and all(0 <= r.score <= 1 for r in found.values())
    empty = [r.doc_id for r in docs.where("doc_id is not null").where("text is null or not text rlike '[a-zA-Z]'").collect()]
    assert empty and all(found[i].lang_pred == "und" for i in empty)


def test_disguised_words_and_exceptions():
    lexicon = toxicity.Lexicon({toxicity.fold("idiot"): 5.0, toxicity.fold("trash"): 5.0}, frozenset({toxicity.fold("trashcan")}))
    assert lexicon.measure("you 1d10t") > 0 and lexicon.measure("you іdiоt") > 0 and lexicon.measure("tr@sh") > 0  # Cyrillic i and o
    assert lexicon.measure("the trashcan") == 0 and lexicon.measure("kidiot") == 0 and lexicon.measure(None) == 0
