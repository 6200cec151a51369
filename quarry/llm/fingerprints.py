"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Whether a hash is kept depends on the hash alone, so the fingerprint of two joined
collections follows from their fingerprints, and the overlap of two fingerprints
estimates containment even where one document is far longer than the other. A text
with few shingles below the fraction keeps its smallest ones, at least ``LEAST`` or all it has. A fingerprint
therefore states up to which hash it is complete, and two are compared up to the lower of their limits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
SCALE = 8
LEAST = 256
ALL = 2**63 - 1


def with_sketch(rows: DataFrame, text: str, out: str, scale: int = SCALE, least: int = LEAST) -> DataFrame:
    """Add ``out``: struct(limit, hashes) with all distinct shingle hashes up to ``limit``, sorted.

    A shingle is five lower-case words; a text with fewer is one shingle, a text without words has none.
    The limit is a ``scale``-th of the hash range, or more where fewer than ``least`` hashes lie below it.
    """
    split = F.split(F.lower(text), r"[\x20\x09-\x0D]+")
    words = F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w))
    rows = rows.withColumn("_words", words)
    rows = rows.withColumn("_hashes", F.transform("_words", lambda w, i: F.shiftrightunsigned(F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, SHINGLE)]), 1)))
    rows = rows.withColumn("_shingles", F.slice("_hashes", 1, F.greatest(F.size("_words") - SHINGLE + 1, F.lit(1))))
    rows = rows.withColumn("_low", F.array_distinct(F.filter("_shingles", lambda h: h < 2**63 // scale)))
    # Only texts with few low hashes are sorted as a whole.
    rows = rows.withColumn("_whole", F.when(F.size("_low") < least, F.array_sort(F.array_distinct("_shingles"))))
    limit = F.when(F.col("_whole").isNull(), F.lit(2**63 // scale - 1)).when(F.size("_whole") <= least, F.lit(ALL)).otherwise(F.get("_whole", F.lit(least - 1)))
    kept = F.when(F.col("_whole").isNull(), F.array_sort("_low")).otherwise(F.slice("_whole", 1, least))
    return rows.withColumn(out, F.struct(limit.alias("limit"), kept.alias("hashes"))).drop("_words", "_hashes", "_shingles", "_low", "_whole")


def common(a: str, b: str) -> tuple[Column, Column]:
    """The hashes of two sketches up to the limit that both are complete to."""
    limit = F.least(F.col(a)["limit"], F.col(b)["limit"])
    return tuple(F.filter(F.col(s)["hashes"], lambda h: h <= limit) for s in (a, b))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two sketches; 1 for two without words, 0 for one without."""
    left, right = common(a, b)
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def containment(a: str, b: str) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` holds; null where none of ``a``'s lies up to the common limit."""
    left, right = common(a, b)
    return F.try_divide(F.size(F.array_intersect(left, right)), F.size(left))


def as_text(sketch: str) -> Column:
    """A sketch as text: its limit, then each hash, as 16 hexadecimal digits each."""
    digits = F.array_join(F.transform(F.col(sketch)["hashes"], lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.concat_ws(":", F.lpad(F.hex(F.col(sketch)["limit"]), 16, "0"), digits)
