"""From raw documents to packed training sequences.

``run`` drops toxic documents, removes passages that repeat across documents, keeps one document of
each group of near duplicates, mixes the sources to their target weights and packs the
result into sequences. Every stage reads the Parquet table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import lines, mixing, packing, similar, toxicity
from quarry.llm.common import DOCUMENT_COLUMNS, read_documents
from quarry.workspace import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, by a lexicon learned from the labels below ``sf_dir``."""
    lexicon = toxicity.learn(docs, toxicity.training_rows(spark, sf_dir))
    return toxicity.score(docs, lexicon, DOCUMENT_COLUMNS).where("score < 0.5").select(*DOCUMENT_COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; one that held nothing else goes."""
    return lines.remove_repeats(docs).where("n_removed = 0 or text != ''").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them, shuffled within its output shards."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; returns the packed pieces."""
    folder, docs = job_folder(spark, "corpus"), read_documents(spark, sf_dir)
    for name, stage in STAGES:
        out = stage(spark, docs, sf_dir)
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{name}")
    return docs
