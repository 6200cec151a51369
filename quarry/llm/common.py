"""What the corpus operators share: the documents table, word rules and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table below a data folder."""
    return spark.read.schema(DOCUMENTS).parquet(f"{folder.rstrip('/')}/documents.parquet")


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id written as text, modulo ``modulus``; null ids count as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def sample_per_class(rows: DataFrame, label: str, value: Column, per_class: int) -> DataFrame:
    """At most ``per_class`` values per label, spread evenly over all rows; columns (label, pick).

    Values are hashed into ``per_class`` buckets and each bucket keeps the value
    with the smallest hash, so one partial aggregation finds the sample and
    repeated values count once. The result has at most labels x ``per_class`` rows.
    """
    hashed = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), value.cast("bigint").alias("pick"))
    return hashed.groupBy("label", F.pmod(F.xxhash64("pick"), F.lit(per_class)).alias("bucket")).agg(F.min("pick").alias("pick")).select("label", "pick")
