"""File formats and catalog tables: exact round trips of rows made up for the tests."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, hooks, relational
from quarry.plans.publish import publish
from quarry.sources import files

SCHEMA = "log_id string, user_id bigint, time string, typed bigint, consumed double"
TEXTS = [None, "", " ", "  a b ", "0012", '"', 'say "hi"', "a,b", "\\", "\\N", "\\\\N", "\\n", "\\\\n", "a\nb", "a\r\nb\r", "\n", "\\\n\\", "null", "\u0000x", "#x", "É 日本  ", "'", '""', "\t"]
NUMBERS = [None, 0.1, 1 / 3, 1e300, -0.0, 123456789.123456789, 5e-324, float("inf")]


@pytest.fixture
def rows(spark):
    data = [(t, i - 2 if i % 5 else None, t and t[::-1], 2**62 + i, NUMBERS[i % len(NUMBERS)]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(data + data[:3], SCHEMA)


def test_published_values_come_back_unchanged(spark, rows, tmp_path):
    rows.write.json(f"{tmp_path}/landed")
    for _ in range(2):  # a second run replaces the first
        out = publish(spark, f"{tmp_path}/landed", f"{tmp_path}/out", "published_test", SCHEMA)
        assert sorted(map(repr, out.collect())) == sorted(map(repr, rows.collect()))
        assert files.read_catalog_table(spark, "published_test").count() == rows.count()
    rows.limit(0).write.json(f"{tmp_path}/none")
    empty = publish(spark, f"{tmp_path}/none", f"{tmp_path}/other", "published_test", SCHEMA)
    assert empty.collect() == [] and empty.columns == rows.columns and spark.table("published_test").count() == 0
    rows.select("log_id").write.parquet(f"{tmp_path}/narrow")
    with pytest.raises(ValueError):
        files.publish_table(spark, f"{tmp_path}/narrow", "published_test")
    spark.sql("DROP TABLE published_test")


def test_csv_keeps_times_and_infers_types(spark, tmp_path):
    row = (dt.datetime(2026, 3, 1, 2, 3, 4, 567891), dt.date(2026, 1, 2), 7, "x")
    files.write_csv(spark.createDataFrame([row], "t timestamp, d date, n int, s string"), f"{tmp_path}/csv")
    assert tuple(files.read_csv(spark, f"{tmp_path}/csv", "t timestamp, d date, n int, s string").first()) == row
    assert dict(files.read_csv(spark, f"{tmp_path}/csv").dtypes)["n"] == "int"


def test_tables_grow_by_appending(spark, tmp_path):
    frame = spark.createDataFrame([(1, "a")], "k int, v string")
    frame.write.parquet(f"{tmp_path}/t")
    files.publish_table(spark, f"{tmp_path}/t", "grown_test")
    files.load_table(frame, "grown_test")
    assert files.read_catalog_table(spark, "grown_test").count() == 2
    spark.sql("DROP TABLE grown_test")


def test_mask_and_joined_vertices(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 3)], "src bigint, dst bigint")
    v, e = graph.mask(vertices, edges, vertices.where("id < 3"), edges.where("dst = 2"))
    assert sorted(r.id for r in v.collect()) == [1, 2] and [tuple(r) for r in e.collect()] == [(1, 2)]
    news = spark.createDataFrame([(1, "new"), (2, None), (9, "x")], "id bigint, name string")
    assert {tuple(r) for r in graph.join_vertices(vertices, news, ["name"]).collect()} == {(1, "new"), (2, None), (3, "c")}
    assert {tuple(r) for r in graph.join_vertices(vertices, news, ["name"], outer=True).collect()} == {(1, "new"), (2, None), (3, None)}


def test_every_partition_is_visited_once(spark, tmp_path):
    folder = str(tmp_path)

    def note(rows):
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            out.write(str(sum(1 for _ in rows)))

    hooks.for_each_partition(spark.range(100).repartition(4), note)
    counts = [int(p.read_text()) for p in tmp_path.iterdir()]
    assert len(counts) == 4 and sum(counts) == 100


def test_words_and_partition_counts(spark):
    parts = lambda df: df.select(F.spark_partition_id()).distinct().count()
    rows = spark.range(0, 100, 1, 4)
    assert parts(relational.resize(rows, 2)) == 2 and parts(relational.resize(rows, 9)) == 4 and parts(relational.resize(rows, 9, shuffle=True)) == 9
    words = relational.tokenize(spark.createDataFrame([(1, "a  b a "), (2, "")], "id int, line string"), "line")
    assert sorted((r.id, r.word) for r in words.collect()) == [(1, "a"), (1, "a"), (1, "b")]
