"""Credentials in texts: known patterns, and tokens too random to be words.

Tokens that look encoded are tested for randomness in the alphabet of the encoding
they fit: chi-squared uniformity, runs above and below the middle, and serial
correlation. How unlikely an ordinary token of that length would look as uniform
gives a p-value; within each encoding and length class, the Benjamini-Hochberg rule
over the whole corpus keeps the expected share of false finds below a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_documents
from quarry.workspace import job_folder

# Kind, pattern, group that holds the secret, least length of that group.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# A whole token of 20 or more characters.
ENCODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Encodings from narrow to wide: the pattern a token must fit, its alphabet and how far ordinary text is from
# uniform in it (alphabet size times the chance that two letters agree, less one). Tokens without digits come first:
# long words and joined names are among them, and would raise the bar for the others.
ENCODINGS = (
    ("lower", r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.7),
    ("upper", r"^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.7),
    ("letters", r"^[A-Za-z+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", 1.5),
    ("base16", r"^[0-9a-f]+$", "0123456789abcdef", 0.6),
    ("base32", r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.1),
    ("base36", r"^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789", 1.3),
    ("base64", r"^[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.0),
)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def running_totals(values: Column) -> Column:
    """Sum of each element of an array of numbers and all before it.

    Each step adds the total that lies 1, 2, 4, 8... places before, so a long array takes few steps.
    """
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1))).cast("int"))
    return F.aggregate(steps, values, lambda so_far, k: F.transform(so_far, lambda x, i: x + F.coalesce(F.get(so_far, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))))


def matches(text: str, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of (start, end, value) in code points, end exclusive."""
    gaps, whole, value = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.zip_with(F.slice(gaps, 1, F.size(whole)), whole, lambda gap, found: F.char_length(gap) + F.char_length(found))
    rows = F.arrays_zip(running_totals(lengths).alias("end"), whole.alias("whole"), value.alias("value"))
    spans = F.transform(rows, lambda r: F.struct((r["end"] - F.char_length(r["whole"])).alias("start"), r["end"].alias("end"), r["value"].alias("value")))
    return F.when(F.col(text).rlike(pattern), spans)


def spans_of(text: str, rank: int) -> Column:
    """Spans of one known pattern."""
    kind, pattern, group, least = PATTERNS[rank]
    found = F.filter(matches(text, pattern, group), lambda m: F.char_length(m["value"]) >= least)
    spans = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(spans, F.array().cast(SPAN))


def known_secrets(text: str) -> Column:
    """Spans of the known patterns, by start and then kind."""
    return F.array_sort(F.concat(*[spans_of(text, rank) for rank in range(len(PATTERNS))]))


def count_of(kind: str) -> Column:
    """How many known spans are of ``kind``."""
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint")


def with_tests(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, ``size_class`` and ``surprise`` to rows with a ``token``.

    ``surprise`` is ten times the negative decimal logarithm of the chance that ordinary
    text of that length looks as uniform; 0 for a token that fails the test of
    uniformity, of runs or of serial correlation at three standard deviations.
    """
    fits = [(F.col("token").rlike(pattern), F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet"), F.lit(bias).alias("bias"))) for name, pattern, alphabet, bias in ENCODINGS]
    rows = tokens.withColumn("_as", F.coalesce(*[F.when(fit, encoding) for fit, encoding in fits]))
    rows = rows.withColumn("_v", F.transform(F.split("token", ""), lambda c: F.instr(F.col("_as.alphabet"), c) - F.lit(1)))
    n, k, v = F.size("_v").cast("double"), F.length("_as.alphabet").cast("double"), F.col("_v")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    squares = F.transform(F.array_distinct(v), lambda x: F.pow(F.size(F.filter("_v", lambda y: y == x)), F.lit(2.0)))
    neighbours = F.arrays_zip(F.slice("_v", 1, F.size("_v") - 1).alias("a"), F.slice("_v", 2, F.size("_v") - 1).alias("b"))
    rows = rows.withColumns({"_n": n, "_k": k, "_chi": k / n * total(squares) - n, "_mean": total(F.transform(v, lambda x: x.cast("double"))) / n, "_pairs": neighbours})
    high = total(F.transform(v, lambda x: F.when(x * 2 >= F.col("_k"), 1.0).otherwise(0.0)))
    turns = total(F.transform("_pairs", lambda p: F.when((p["a"] * 2 >= F.col("_k")) != (p["b"] * 2 >= F.col("_k")), 1.0).otherwise(0.0)))
    spread = total(F.transform(v, lambda x: F.pow(x - F.col("_mean"), F.lit(2.0))))
    lagged = total(F.transform("_pairs", lambda p: (p["a"] - F.col("_mean")) * (p["b"] - F.col("_mean"))))
    rows = rows.withColumns({"_high": high, "_runs": turns + 1, "_serial": F.try_divide(lagged, spread) * F.sqrt("_n")})
    rows = rows.withColumn("_expected", F.expr("2 * _high * (_n - _high) / _n"))
    runs = F.expr("try_divide(_runs - 1 - _expected, sqrt(greatest(_expected * (_expected - 1) / (_n - 1), 0)))")
    random = (F.expr("(_chi - _k + 1) / sqrt(2 * (_k - 1))") < 3) & (F.abs(runs) < 3) & (F.abs("_serial") < 3)
    rows = rows.withColumn("_z", F.expr("(_k - 1 + _n * _as.bias - _chi) / sqrt(2 * (_k - 1) + 4 * _n * _as.bias)"))
    tail = F.expr("exp(-_z * _z / 2) / 12 + exp(-2 * _z * _z / 3) / 4")  # of the normal distribution, for _z above 0
    surprise = F.when(random & (F.col("_z") > 0), F.floor(-10 * F.log10(F.greatest(tail, F.lit(1e-30))))).otherwise(0)
    return rows.select(*tokens.columns, F.col("_as.name").alias("encoding"), F.floor(F.log2("_n")).cast("int").alias("size_class"), surprise.cast("int").alias("surprise"))


def discoveries(tested: DataFrame, rate: float = 0.01) -> DataFrame:
    """Rows of :func:`with_tests` that the Benjamini-Hochberg rule accepts at false-discovery ``rate``.

    Each encoding and length class is judged by itself, from counts per value of ``surprise``; the counts have at most
    a few hundred rows for each.
    """
    group = Window.partitionBy("encoding", "size_class")
    counts = tested.groupBy("encoding", "size_class", "surprise").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumns({"all": F.sum("n").over(group), "rank": F.sum("n").over(group.orderBy(F.desc("surprise")))})
    passed = ranked.where(F.pow(F.lit(10.0), -F.col("surprise") / 10) * F.col("all") <= rate * F.col("rank"))
    least = passed.groupBy("encoding", "size_class").agg(F.min("surprise").alias("least"))
    return tested.join(F.broadcast(least), ["encoding", "size_class"]).where("surprise >= least").drop("least")


def find_secrets(documents: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every row with ``known`` and ``spans``, arrays of (start, rank, end, kind) by start.

    ``spans`` holds the known patterns and the random tokens that don't overlap them. A null text is an empty one.
    """
    spark, kept = documents.sparkSession, [F.col(c).alias(f"c{i}") for i, c in enumerate(columns)]
    texts = documents.select(*kept, F.coalesce(text, F.lit("")).alias("text"))
    found = texts.select("*", F.monotonically_increasing_id().alias("row"), known_secrets("text").alias("known"), matches("text", ENCODED).alias("tokens")).drop("text")
    path = f"{job_folder(spark, 'secrets')}/found"
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)

    tokens = found.select("row", "known", F.explode("tokens").alias("t")).select("row", "known", "t.start", "t.end", F.col("t.value").alias("token"))
    apart = tokens.where(~F.exists("known", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))).drop("known")
    span = F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit("random").alias("kind"))
    random = discoveries(with_tests(apart)).groupBy("row").agg(F.collect_list(span).alias("random"))
    spans = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(SPAN))))
    return found.join(random, "row", "left").select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(columns)], "known", spans.alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each known kind, and where all of them are."""
    found = find_secrets(read_documents(spark, folder), ["doc_id"])
    counts = [count_of(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
