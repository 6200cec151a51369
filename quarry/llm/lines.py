"""Removal of passages that repeat across documents, by content-defined runs of lines.

Any 50 successive words touch a run of lines, and the runs of a passage that long are the
same wherever it stands in a text and together hold all its lines. Shorter passages are
cut into chunks where a hash rolling over each pair of neighbouring lines says so. Of runs
and chunks that occur more than once in the corpus only the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import WORD, read_documents
from quarry.workspace import job_folder

EVERY = 3  # lines in a chunk, on average
PARAGRAPH = 50  # words of a passage that is found whatever its lines and neighbours
LEAST = 10  # words of the smallest chunk that is ever removed


def with_chunks(rows: DataFrame, text: str) -> DataFrame:
    """Add ``chunks``, an array of (first, n, hash): the runs of lines that 50 successive words touch, and shorter chunks of several lines."""
    rows = rows.withColumn("_lines", F.split(text, "\n"))
    rows = rows.withColumn("_facts", F.transform("_lines", lambda x: F.struct(F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words"))))

    def begins(fact: Column, i: Column) -> Column:
        before = F.get("_facts", i - 1)
        rolled = F.pmod(F.xxhash64(before["hash"], fact["hash"]), F.lit(EVERY)) == 0
        return F.when((i == 0) | (fact["words"] >= PARAGRAPH) | (before["words"] >= PARAGRAPH) | rolled, i)

    rows = rows.withColumn("_starts", F.filter(F.transform("_facts", begins), lambda i: i.isNotNull()))
    spans = F.transform("_starts", lambda first, k: F.struct(first.alias("first"), (F.coalesce(F.get("_starts", k + 1), F.size("_facts")) - first).alias("n")))

    def words(span: Column) -> Column:
        return F.aggregate(F.slice("_facts", span["first"] + 1, span["n"]), F.lit(0), lambda total, fact: total + fact["words"])

    short = F.filter(F.filter(spans, lambda c: c["n"] > 1), lambda c: words(c).between(LEAST, PARAGRAPH - 1))

    # The line of every word. A run is one number, its last line and how many lines before that it begins: only arrays of plain
    # values lose their duplicates in linear time, and only if the halves of these numbers differ.
    rows = rows.withColumn("_line_of", F.flatten(F.transform("_facts", lambda fact, i: F.array_repeat(i, fact["words"]))))
    froms = F.slice("_line_of", 1, F.greatest(F.size("_line_of") - (PARAGRAPH - 1), F.lit(0)))
    touched = F.array_distinct(F.transform(froms, lambda line, w: F.shiftleft(F.get("_line_of", w + (PARAGRAPH - 1)).cast("bigint"), 32) + F.get("_line_of", w + (PARAGRAPH - 1)) - line))

    def run(code: Column) -> Column:
        before = code.bitwiseAND(F.lit(2**32 - 1)).cast("int")
        return F.struct((F.shiftright(code, 32).cast("int") - before).alias("first"), (before + 1).alias("n"))

    rows = rows.withColumn("_found", F.concat(short, F.transform(touched, run)))
    hashes = lambda c: F.transform(F.slice("_facts", c["first"] + 1, c["n"]), lambda fact: fact["hash"])
    hashed = F.transform("_found", lambda c: F.struct(c["first"].alias("first"), c["n"].alias("n"), F.xxhash64(hashes(c)).alias("hash")))
    return rows.withColumn("chunks", hashed).drop("_lines", "_facts", "_starts", "_line_of", "_found")


def chunk_digest(lines: Column, chunk: Column) -> Column:
    """SHA-256 of a chunk's lines; it stands for their text, which overlapping runs would hold many times over."""
    return F.unhex(F.sha2(F.array_join(F.slice(lines, chunk["first"] + 1, chunk["n"]), "\n"), 256))


def remove_repeats(documents: DataFrame, copies_alike: bool = True) -> DataFrame:
    """``documents`` without repeated chunks; adds ``n_removed``, the lines taken out.

    Expects the columns of the documents table and ignores others. The first occurrence is
    the one in the smallest doc_id. Documents with the very same text count as one, so exact copies stay alike
    and a later step can still link them; without ``copies_alike`` only rows that also share doc_id count as one.
    A null text stays null. Equal hashes are only a hint: a chunk goes if its SHA-256 equals the first one's. A chunk
    that overlaps its own first occurrence is no repeat.
    """
    spark, work = documents.sparkSession, job_folder(documents.sparkSession, "lines")
    same_text = F.xxhash64("text") if copies_alike else F.xxhash64("doc_id", "text")
    keyed = documents.select("doc_id", F.split("text", "\n").alias("_lines"), "lang", "source", "n_chars", same_text.alias("_text"))
    found = with_chunks(documents.select("doc_id", "text", same_text.alias("_text")), "text")
    # explode() would make Spark filter on the chunks before it, and so work them out twice.
    found = found.select("doc_id", "_text", F.explode_outer("chunks").alias("c")).where("c is not null")
    found.select("doc_id", "_text", "c.first", "c.n", "c.hash").write.parquet(f"{work}/chunks")
    chunks = spark.read.schema("doc_id bigint, _text bigint, first int, n int, hash bigint").parquet(f"{work}/chunks")

    place = F.xxhash64("_text", "first")
    repeated = chunks.groupBy("hash").agg(F.min(F.struct("doc_id", "_text", "first", "n")).alias("kept"), F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("hash", "kept")
    repeated.write.parquet(f"{work}/repeated")
    repeated = spark.read.schema("hash bigint, kept struct<doc_id:bigint,_text:bigint,first:int,n:int>").parquet(f"{work}/repeated")

    # The digest of each first occurrence, to compare the later ones with.
    wanted = repeated.groupBy("kept._text").agg(F.collect_list(F.struct("hash", "kept.first", "kept.n")).alias("wanted"))
    holders = keyed.select("_text", "_lines").join(wanted, "_text")
    digests = holders.select(F.explode_outer(F.transform("wanted", lambda c: F.struct(c["hash"].alias("hash"), chunk_digest(F.col("_lines"), c).alias("digest")))).alias("t"))
    first_digests = digests.groupBy("t.hash").agg(F.first("t.digest").alias("digest"))

    later = chunks.join(repeated, "hash").where((F.col("_text") != F.col("kept._text")) | (F.col("first") >= F.col("kept.first") + F.col("kept.n")))
    later = later.select("_text", "first", "n", "hash").distinct().join(first_digests, "hash")
    by_text = later.groupBy("_text").agg(F.collect_list(F.struct("first", "n", "digest")).alias("_later"))

    rows = keyed.join(by_text, "_text", "left")
    same = F.filter("_later", lambda c: chunk_digest(F.col("_lines"), c) == c["digest"])
    rows = rows.withColumn("_gone", F.array_distinct(F.flatten(F.transform(same, lambda c: F.sequence(c["first"], c["first"] + c["n"] - 1)))))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    left = F.when(F.size("_gone") > 0, F.transform(places, lambda i: F.get("_lines", i))).otherwise(F.col("_lines"))
    rows = rows.withColumn("text", F.array_join(left, "\n"))
    n_chars = F.when(F.size("_gone") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return rows.select("doc_id", "text", "lang", "source", n_chars.alias("n_chars"), F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"))


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds; a copy of a long text ends up empty."""
    return remove_repeats(read_documents(spark, folder), copies_alike=False)
