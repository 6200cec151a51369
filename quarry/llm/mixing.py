"""Mixing sources to target weights with exact block quotas per output shard.

Each source's records hash into blocks in a random but repeatable order. A source
that must give ``t`` words gives whole passes over its blocks and then the first
blocks of one more pass, cut at the record that meets ``t``; one later record fills the gap. A splitting tree deals
the blocks that are taken to output shards: at every node the left half's share of each source is
drawn from a multivariate hypergeometric distribution. Every shard gets equally many blocks, give or take
one for each level of the tree, and no block is lost or dealt twice.
"""

from __future__ import annotations

import json
import random
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import DOCUMENT_COLUMNS, WORD, read_documents
from quarry.workspace import job_folder

BLOCKS = 1024
SHIFT = 64 - (BLOCKS - 1).bit_length()
SEED = 17
WEIGHTS = (3.0, 1.0, 2.0)
PLAN = "source:string,source_size:bigint,target:double,whole:int,cut:bigint,extra:bigint,shards:array<int>"


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words each source gives: ``share`` of all words by weight, none above ``most`` times its own.

    Weights repeat over the sources in code-point order, null last. What a source
    can't give goes to the others by weight until none is above its limit.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, out = share * sum(sizes.values()), {}
    for s in sorted(names, key=lambda s: most * sizes[s] / weight[s]):
        free = sum(weight[x] for x in names if x not in out)
        out[s] = min(most * sizes[s], left * weight[s] / free)
        left -= out[s]
    return out


def split_quotas(quotas: dict[int, int], n_shards: int, rng: random.Random) -> list[dict[int, int]]:
    """Deal each source's number of blocks to the shards, halving shards and blocks at every node."""
    if n_shards == 1:
        return [quotas]
    left = n_shards // 2
    names = list(quotas)
    drawn = Counter(rng.sample(names, k=sum(quotas.values()) * left // n_shards, counts=[quotas[s] for s in names])) if sum(quotas.values()) else Counter()
    return split_quotas({s: drawn[s] for s in names}, left, rng) + split_quotas({s: quotas[s] - drawn[s] for s in names}, n_shards - left, rng)


def block_of(place: Column) -> Column:
    """The block holding a place of the random order; blocks follow one another in that order."""
    return F.shiftrightunsigned(place.bitwiseXOR(F.lit(-(2**63))), SHIFT).cast("int")


def plan_mix(sized: DataFrame, folder: str, n_shards: int = 64, seed: int = SEED, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how often each record is taken and to which shards its copies go.

    ``sized`` has (source, size, place), where ``place`` is a random 64-bit order that repeats
    on every run. The plan has one row per source: a record is taken ``whole`` times, and
    once more if its place is at most ``cut`` or is ``extra``; ``shards[pass * BLOCKS + block]`` is where that
    copy goes. The last pass ends with the block that meets the target, where ``extra`` goes too. Only values per source reach the driver.
    """
    spark = sized.sparkSession
    blocks = sized.groupBy("source", block_of(F.col("place")).alias("block")).agg(F.sum("size").alias("size"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema("source string, block int, size bigint").parquet(f"{folder}/blocks")
    sizes = {r["source"]: r["size"] for r in blocks.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = targets(sizes, weights, share, most)
    whole = {s: int(target[s] // sizes[s]) if sizes[s] else 0 for s in names}
    rest = [{"source": s, "rest": target[s] - whole[s] * sizes[s]} for s in names]
    rests = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rest)), "array<struct<source:string,rest:double>>")))

    # The block in which one more pass meets the target, then the record in that block.
    before = F.sum("size").over(Window.partitionBy("source").orderBy("block")) - F.col("size")
    met = blocks.withColumn("before", before).join(F.broadcast(rests.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
    edge = met.where("before < rest and before + size >= rest").select("s", "block", "before", "rest")
    inside = sized.withColumn("block", block_of(F.col("place"))).join(F.broadcast(edge.withColumnRenamed("block", "b")), (F.col("block") == F.col("b")) & F.col("source").eqNullSafe(F.col("s")))
    by_place = inside.groupBy("s", "block", "before", "rest", "place").agg(F.sum("size").alias("size"))
    running = F.col("before") + F.sum("size").over(Window.partitionBy("s").orderBy("place"))
    fits = by_place.withColumn("upto", running).where("upto <= rest").groupBy("s").agg(F.max("place").alias("cut"), F.max("upto").alias("upto"))
    ends, fit = {r["s"]: r for r in edge.collect()}, {r["s"]: r for r in fits.collect()}
    cuts = {s: fit[s]["cut"] if s in fit else max(-(2**63), -(2**63) + (r["block"] << SHIFT) - 1) for s, r in ends.items()}

    # One record after the cut, the nearest in size to what is still missing, closes the gap.
    gaps = [{"s": s, "cut": cuts[s], "gap": r["rest"] - (fit[s]["upto"] if s in fit else r["before"])} for s, r in ends.items()]
    missing = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(gaps)), "array<struct<s:string,cut:bigint,gap:double>>")))
    later = sized.join(F.broadcast(missing), F.col("source").eqNullSafe(F.col("s")) & (F.col("place") > F.col("cut")) & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
    extra = {r["s"]: r["place"] for r in later.groupBy("s").agg(F.min_by("place", F.struct(F.abs(F.col("size") - F.col("gap")), "place")).alias("place")).collect()}

    quotas = {i: whole[s] * BLOCKS + (ends[s]["block"] + 1 if s in ends else 0) for i, s in enumerate(names)}
    rng, plan = random.Random(seed), []
    dealt = split_quotas(quotas, n_shards, rng)
    for i, s in enumerate(names):
        to = [shard for shard, quota in enumerate(dealt) for _ in range(quota[i])]
        rng.shuffle(to)
        plan.append({"source": s, "source_size": sizes[s], "target": target[s], "whole": whole[s], "cut": cuts.get(s), "extra": extra.get(s), "shards": to})
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), f"array<struct<{PLAN}>>")))


def draw(records: DataFrame, plan: DataFrame, place: Column, source: str = "source") -> DataFrame:
    """Add each record's plan: its source's ``source_size`` and ``target``, and ``shards``, one output shard per copy taken."""
    plan = F.broadcast(plan.withColumnsRenamed({"source": "_source", "shards": "_dealt", "whole": "_whole", "cut": "_cut", "extra": "_extra"}))
    joined = records.join(plan, F.col(source).eqNullSafe(F.col("_source")))
    copies = F.col("_whole") + F.when((place <= F.col("_cut")) | (place == F.col("_extra")), 1).otherwise(0)
    passes = F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>"))
    dealt = F.transform(passes, lambda k: F.get("_dealt", F.least(k * BLOCKS + block_of(place), F.size("_dealt") - 1)))
    return joined.withColumn("shards", dealt).drop("_source", "_dealt", "_whole", "_cut", "_extra")


def words(text: str = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_place(seed: int = SEED) -> Column:
    """The random order of documents; rows that repeat id and text share a place."""
    return F.xxhash64(F.lit(seed), "doc_id", F.length("text"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, in its output shards, shuffled in each shard."""
    work = job_folder(documents.sparkSession, "mix")
    documents.select("source", words().alias("size"), document_place().alias("place")).write.parquet(f"{work}/sized")
    plan = plan_mix(documents.sparkSession.read.schema("source string, size bigint, place bigint").parquet(f"{work}/sized"), work)
    taken = draw(documents.select(*DOCUMENT_COLUMNS), plan, document_place()).select(*DOCUMENT_COLUMNS, F.posexplode("shards").alias("_pass", "_shard"))
    spread = F.pmod(F.xxhash64("doc_id", "_pass"), F.lit(16))  # a shard may be written by several tasks
    return taken.repartition("_shard", spread).sortWithinPartitions("_shard", F.xxhash64(F.lit(SEED), "_pass", "doc_id")).select(*DOCUMENT_COLUMNS)


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """What a mixture of half again the corpus's words takes from every document."""
    work = job_folder(spark, "mix")
    sized = read_documents(spark, folder).select("doc_id", "source", words().alias("size"), document_place().alias("place"))
    sized.write.parquet(f"{work}/sized")
    sized = spark.read.schema("doc_id bigint, source string, size bigint, place bigint").parquet(f"{work}/sized")
    drawn = draw(sized, plan_mix(sized, work), F.col("place"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).alias("taken"), "shards")
