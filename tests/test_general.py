import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import hooks as H
from quarry.operators import relational as R
from quarry.operators.ordering import global_row_number
from quarry.operators.store import FAN, KeyedTable, added, greatest, newest, replace_groups, span, upsert
from quarry.sources import files as S
from quarry.streaming import general as G
from quarry.streaming.runner import run_available

PEOPLE = [("Michael", 16), ("Michael", 46), ("Andy", 30), ("Justin", 19), ("Justin", 29)]


def test_summarize_people(spark):
    df = spark.createDataFrame(PEOPLE, "name string, age bigint")
    got = {r.name: (r["sum"], r.mean, r.max, r.min, r["count"]) for r in R.summarize(df, ["name"], "age", "2026-01-01").collect()}
    assert got == {"Michael": (62, 31.0, 46, 16, 2), "Andy": (30, 30.0, 30, 30, 1), "Justin": (48, 24.0, 29, 19, 2)}


def test_join_with_keeps_both_rows(spark):
    people = spark.createDataFrame(PEOPLE, "name string, age bigint")
    scores = spark.createDataFrame([("Michael", 88), ("Andy", 100), ("Justin", 89)], "name string, score bigint")
    rows = R.join_with(people, scores, ["name"]).collect()
    assert len(rows) == 5 and all(r._1.name == r._2.name for r in rows)


def test_pivot_with_total_rounds_cells_first(spark):
    df = spark.createDataFrame([("c", 2, 0.04), ("c", 4, 0.13), ("d", 1, 1.005)], "category string, quarter int, sales double")
    cell = F.round(F.sum(F.col("sales").cast("decimal(20,3)")), 2)
    out = {r.category: r for r in R.pivot_with_total(df, ["category"], "quarter", [1, 2, 3, 4], cell, ["q1", "q2", "q3", "q4"]).collect()}
    assert out["c"].q1 is None and float(out["c"].total) == pytest.approx(0.17)
    assert float(out["d"].q1) == pytest.approx(1.01)


def test_collect_and_flags(spark):
    df = spark.createDataFrame(PEOPLE + [("Andy", 30)], "name string, age bigint")
    got = {r.name: (r.age_all, r.age_distinct) for r in R.collect_by(df, ["name"], "age").collect()}
    assert got["Andy"] == ([30, 30], [30])
    flagged = R.add_indicators(df, {"adult": "age >= 18"})
    assert flagged.where("adult").count() == 5
    cased = R.derive_by_case(df, "bonus", [(F.col("name") == "Andy", F.col("age") + 70)], F.col("age") + 30)
    assert {r.bonus for r in cased.where("name = 'Andy'").collect()} == {100}


def test_dedupe_keep_first_is_fixed(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z")], "k string, t int, v string")
    got = {r.k: r.v for r in R.dedupe_keep_first(df, ["k"], ["t"]).collect()}
    assert got == {"a": "y", "b": "z"}


def test_global_row_number_with_a_hot_value(spark):
    # A third of the rows share one leading value.
    rows = [(5, i) for i in range(300)] + [(i, i) for i in range(600)]
    same = spark.createDataFrame([(1, (i * 7) % 500) for i in range(500)], "a bigint, b bigint")
    numbered, n = global_row_number(same, ["a", "b"])
    assert n == 500 and all(r.row_number == r.b + 1 for r in numbered.collect())
    assert numbered.select(F.input_file_name()).distinct().count() > 4  # one value in front, many tasks
    assert global_row_number(same.limit(0), ["a"])[0].collect() == []
    df = spark.createDataFrame(rows, "a bigint, b bigint").repartition(7)
    numbered, n = global_row_number(df, ["a", "b"])
    out = numbered.collect()
    assert n == 900
    expected = sorted(rows)
    got = sorted(out, key=lambda r: r.row_number)
    assert [r.row_number for r in got] == list(range(1, 901))
    assert [(r.a, r.b) for r in got] == expected


def test_upsert_and_group_replacement(spark):
    target = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "a", 3)], "g int, k string, v int")
    updates = spark.createDataFrame([(1, "b", 20), (3, "c", 30)], "g int, k string, v int")
    assert sorted(tuple(r) for r in upsert(target, updates, ["g", "k"]).collect()) == [(1, "a", 1), (1, "b", 20), (2, "a", 3), (3, "c", 30)]
    assert sorted(tuple(r) for r in replace_groups(target, updates, ["g"]).collect()) == [(1, "b", 20), (2, "a", 3), (3, "c", 30)]


def test_replayed_change_set_counts_once(spark, tmp_path):
    rows = lambda *data: spark.createDataFrame(data, "k string, v int")
    last, total = (KeyedTable(spark, f"{tmp_path}/{n}", "k string, v int", rule) for n, rule in (("a", newest("k")), ("b", added(["k"], "v"))))
    for version, data in [(0, [("a", 1), (None, 5)]), (1, [("a", 2), ("b", 1)]), (1, [("a", 2), ("b", 1)]), (2, [(None, 6)])]:
        last.change(rows(*data), version)
        total.change(rows(*data), version)
    assert {tuple(r) for r in last.read().collect()} == {("a", 2), ("b", 1), (None, 6)}
    assert {tuple(r) for r in total.read().collect()} == {("a", 3), ("b", 1), (None, 11)}
    assert {tuple(r) for r in last.read(before=1).collect()} == {("a", 1), (None, 5)}
    assert [tuple(r) for r in last.read(only=F.col("k") == "b").collect()] == [("b", 1)]
    assert last.read(before=0).collect() == []


def test_change_sets_are_merged_and_removed(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", "k int, part int, at int", greatest(["k"], "at"))
    groups = KeyedTable(spark, f"{tmp_path}/g", "k int, part int", newest("k"))
    want, whole = {}, {}
    for v in range(2 * FAN + 3):
        k, at = v % 7, (v * 5) % 11
        if (want.get(k, (0, -1))[1]) < at:
            want[k] = (v, at)
        table.change(spark.createDataFrame([(k, v, at)], "k int, part int, at int").coalesce(1), v)
        whole[k] = {(k, i) for i in range(v % 3 + 1)}
        groups.change(spark.createDataFrame(sorted(whole[k]), "k int, part int").coalesce(1), v)
    assert {r.k: (r.part, r.at) for r in table.read().collect()} == want
    assert {tuple(r) for r in groups.read().collect()} == set().union(*whole.values())
    assert (0, FAN - 1) in table.sets() and (0, 0) not in table.sets()  # merged twice ago, so gone
    assert (2 * FAN - 1, 2 * FAN - 1) in table.sets()  # a replay of the next batch still reads these


def test_span_covers_the_rows_of_a_batch(spark):
    times = spark.sql("SELECT explode(sequence(timestamp'2026-03-01 00:00', timestamp'2026-03-01 10:00', interval 1 hour)) AS t")
    near = span(times.where("hour(t) in (4, 6)"), "t", "1 hour", "2 hours")
    assert [r[0] for r in times.where(near).select(F.hour("t")).collect()] == [3, 4, 5, 6, 7, 8]
    assert times.where(span(times.limit(0), "t")).collect() == []


def test_hooks(spark):
    def plus_one(s: pd.Series) -> pd.Series:
        return s + 1

    with pytest.raises(ValueError):
        H.register_function(spark, "abs", plus_one, "long")
    H.register_function(spark, "plus_one_test", plus_one, "long")
    assert spark.sql("SELECT plus_one_test(41L) AS x").first().x == 42

    def double(batches):
        for b in batches:
            yield b.assign(age=b.age * 2)

    df = spark.createDataFrame(PEOPLE, "name string, age bigint")
    assert H.map_partitions(df, double, "name string, age bigint").agg(F.sum("age")).first()[0] == 280


def test_with_metrics_in_own_session():
    # Observations leave the session unable to serialise some ML closures, so
    # this runs in a separate process with its own session.
    import json
    import subprocess
    import sys

    script = """
import json
from pyspark.sql import SparkSession, functions as F
from quarry.operators import hooks as H
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
df = spark.createDataFrame([("a", 16), ("a", 46), ("b", 30)], "name string, age bigint")
observed, obs = H.with_metrics(df, "people", {"n": F.count(F.lit(1)), "total": F.sum("age")})
observed.write.format("noop").mode("overwrite").save()
print(json.dumps(obs.get))
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=root, timeout=300,
                         env={**os.environ, "PYTHONPATH": root})
    assert json.loads(out.stdout.strip().splitlines()[-1]) == {"n": 3, "total": 92}


def test_file_readers_and_writers(spark):
    d = tempfile.mkdtemp(prefix="quarry-files-")
    with open(os.path.join(d, "users.dat"), "w") as f:
        f.write("1::F::1::10::48067\n2::M::56::16::70072\n")
    users = S.read_delimited(spark, os.path.join(d, "users.dat"), "::", "user string, gender string, age int, occ int, zip string")
    assert [tuple(r) for r in users.collect()] == [("1", "F", 1, 10, "48067"), ("2", "M", 56, 16, "70072")]
    with open(os.path.join(d, "points.txt"), "w") as f:
        f.write("1,0.5 1.5\n0,2.0 3.0\n")
    pts = S.read_labeled_points(spark, os.path.join(d, "points.txt"))
    assert [r.label for r in pts.collect()] == [1.0, 0.0] and pts.first().features.size == 2
    with open(os.path.join(d, "sparse.txt"), "w") as f:
        f.write("1 1:0.5 3:2.0\n0 2:1.0\n")
    sparse = S.read_libsvm(spark, os.path.join(d, "sparse.txt"), 3)
    assert sparse.count() == 2
    out = os.path.join(d, "words")
    S.write_text(spark.createDataFrame([("a b",), ("c",)], "value string"), out, single_file=True)
    assert sorted(r.value for r in S.read_text(spark, out).collect()) == ["a b", "c"]
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_streaming_building_blocks(spark):
    import datetime as dt

    d = tempfile.mkdtemp(prefix="quarry-gen-")
    src = os.path.join(d, "in")
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    for i, batch in enumerate([[("a", t0), ("b", t0 + dt.timedelta(seconds=3))],
                               [("a", t0 + dt.timedelta(seconds=7)), ("a", t0 + dt.timedelta(seconds=7))]]):
        spark.createDataFrame(batch, "word string, ts timestamp").write.mode("append").parquet(src)
    stream = G.read_file_stream(spark, src, "word string, ts timestamp", fmt="parquet", max_files=1)
    counts = G.windowed_counts(stream, "ts", ["word"], "10 seconds", "5 seconds")
    seen = []
    writer = G.fan_out(counts, [lambda b, i: seen.append(i), lambda b, i: b.write.mode("append").parquet(os.path.join(d, f"out/{i}"))])
    run_available(writer.outputMode("update"), os.path.join(d, "ck"))
    assert seen
    total = spark.read.parquet(os.path.join(d, "out/*")).groupBy("window_start", "word").agg(F.max("count").alias("c"))
    got = {(r.window_start, r.word): r.c for r in total.collect()}
    assert got[(t0 - dt.timedelta(seconds=5), "a")] == 1 and got[(t0 + dt.timedelta(seconds=5), "a")] == 2
    sql = G.stream_sql(stream, "words_stream", "SELECT word, count(*) AS n FROM words_stream GROUP BY word")
    run_available(sql.writeStream.outputMode("complete").format("memory").queryName("words_sql"), os.path.join(d, "ck2"))
    assert {r.word: r.n for r in spark.table("words_sql").collect()} == {"a": 3, "b": 1}
    sessions = G.sessionize(stream, "word", "ts", "5 seconds")
    run_available(sessions.writeStream.outputMode("complete").format("memory").queryName("word_sessions"), os.path.join(d, "ck3"))
    assert spark.table("word_sessions").where("word = 'a'").count() == 2


def test_shift_time_and_sql(spark):
    import datetime as dt

    from quarry.functions.times import shift_time

    df = spark.createDataFrame([(dt.date(2026, 1, 31), dt.datetime(2026, 1, 31, 23, 59, 0))], "d date, t timestamp")
    row = df.select(shift_time("d", 1, "months").alias("m"), shift_time("t", 2, "minutes").alias("mi"),
                    shift_time("t", 1, "weeks").alias("w")).first()
    assert row.m == dt.date(2026, 2, 28)
    assert row.mi == dt.datetime(2026, 2, 1, 0, 1, 0) and row.w == dt.datetime(2026, 2, 7, 23, 59, 0)
    out = S.run_sql(spark, "SELECT count(*) AS n FROM people_view", {"people_view": spark.createDataFrame(PEOPLE, "name string, age bigint")})
    assert out.first().n == 5


def test_encoded_text(spark):
    d = tempfile.mkdtemp(prefix="quarry-enc-")
    with open(os.path.join(d, "log.txt"), "wb") as f:
        f.write("支付,成功\n第二行\n".encode("gbk"))
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    lines = S.read_encoded_text(spark, d, "GBK")
    assert [r.value for r in lines.collect()] == ["支付,成功", "第二行"]


def test_run_available_can_keep_running(spark):
    d = tempfile.mkdtemp(prefix="quarry-cont-")
    spark.range(5).write.parquet(os.path.join(d, "in"))
    stream = G.read_file_stream(spark, os.path.join(d, "in"), "id bigint", fmt="parquet")
    q = run_available(stream.writeStream.format("memory").queryName("kept_running"), os.path.join(d, "ck"), every="1 second")
    try:
        q.processAllAvailable()
        assert spark.table("kept_running").count() == 5
    finally:
        q.stop()


@pytest.mark.parametrize("asked", [None, "true"])
def test_streams_keep_their_stores_lean_unless_asked(spark, tmp_path, asked):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    found = []
    names = [f"spark.sql.streaming.stateStore.rocksdb.{x}" for x in ("trackTotalNumberOfRows", "allowFAllocate")]
    ids = spark.readStream.schema("id bigint").parquet(str(tmp_path / "in")).groupBy("id").count()
    see = lambda batch, _: found.append([batch.count(), *(batch.sparkSession.conf.get(n, None) for n in names)])
    try:
        for n in names if asked else []:
            spark.conf.set(n, asked)
        run_available(ids.writeStream.outputMode("update").foreachBatch(see), str(tmp_path / "checkpoint"))
        assert found == [[5, *[asked or "false"] * len(names)]]
        assert [spark.conf.get(n, None) for n in names] == [asked] * len(names)
    finally:
        for n in names:
            spark.conf.unset(n)
