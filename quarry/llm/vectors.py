"""All pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine bound is a distance bound. Vectors go to their nearest centre, large
cells are split among centres of their own, and each part becomes one block of bounded size. A block is arranged once as a tree
of nested levels whose radii halve. Blocks whose centres lie too far apart for any link are never compared. For each other
pair the two trees are walked together: pairs of nodes that their covering radii keep apart go, the children of
the others are looked at, and what is left at the bottom is compared exactly, in double precision.

Blocks are dealt out once. Each task then reads two small groups of them and pairs them itself, so
what is written grows with the vectors, not with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.graph import connected_components
from quarry.workspace import job_folder

BLOCK = 4096
MOST_CELLS = 1024
GROUP = 4  # blocks that a task reads from either side
RADII = (1.0, 0.5, 0.25)
AT_ONCE = 200_000  # pairs of nodes looked at together
SLACK = 1e-9  # for rounding in the distance bounds; links themselves are decided on cosines


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, in double precision; scaled first so that no square overflows."""
    vectors = np.asarray(vectors, dtype=np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0.0, 2 - 2 * (a @ b.T)))


class Level(NamedTuple):
    """One level of a cover tree over some points."""

    centres: np.ndarray  # position of each node's centre
    node: np.ndarray  # node of each point
    radius: np.ndarray  # covering radius of each node


def members(group: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by their group, and where each of ``n`` groups starts among them."""
    order = np.argsort(group, kind="stable")
    return order, np.searchsorted(group[order], np.arange(n + 1))


def cover(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres that leave no point farther than ``radius`` from its own, and the centre's number for each point."""
    owner, centres = np.full(len(points), -1, dtype=np.int32), []
    for first in range(0, len(points), 512):
        near = points[first : first + 512] @ points.T >= 1 - radius * radius / 2
        for i in range(first, min(first + 512, len(points))):
            if owner[i] < 0:
                owner[near[i - first] & (owner < 0)] = owner[i] = len(centres)
                centres.append(i)
    return np.array(centres, dtype=np.int32), owner


def cover_tree(points: np.ndarray) -> list[Level]:
    """Nested levels, widest first: each point lies within a level's radius of its node's centre, and nodes keep their parent."""
    out, owner, nodes = [], np.zeros(len(points), dtype=np.int32), 1
    for radius in RADII:
        order, start = members(owner, nodes)
        size = np.diff(start)
        alone = order[start[:-1][size == 1]]  # nodes of one point stay as they are
        centres, nodes = [alone], len(alone)
        owner = np.empty_like(owner)
        owner[alone] = np.arange(nodes)
        for parent in np.flatnonzero(size > 1):
            own = order[start[parent] : start[parent + 1]]
            chosen, child = cover(points[own], radius)
            owner[own] = nodes + child
            centres.append(own[chosen])
            nodes += len(chosen)
        centres = np.concatenate(centres).astype(np.int32)
        away = np.sqrt(np.maximum(0.0, 2 - 2 * (points * points[centres[owner]]).sum(axis=1)))
        widest = np.zeros(nodes)
        np.maximum.at(widest, owner, away)
        out.append(Level(centres, owner, widest))
    return out


def near_centres(a: np.ndarray, x: Level, b: np.ndarray, y: Level, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes of two levels that may hold points within ``reach`` of each other; a few more may be among them.

    Centres p and q of radii r and s are near if p.q + (reach + r + s)^2 / 2 >= 1. The square is a sum of products of
    a part from either node, so three more columns make the whole test one product of matrices. It is taken in
    single precision, with room for its rounding.
    """
    r, s = x.radius[:, None], y.radius[:, None]
    one = np.ones_like
    p = np.hstack([a[x.centres], reach * reach / 2 + reach * r + r * r / 2, one(r), r]).astype(np.float32)
    q = np.hstack([b[y.centres], one(s), reach * s + s * s / 2, s]).astype(np.float32).T
    least = np.float32(1 - 8 * len(q) * np.finfo(np.float32).eps)
    found = [np.flatnonzero(p[i : i + 512] @ q >= least) + i * len(s) for i in range(0, len(p), 512)]
    return np.divmod(np.concatenate(found), len(s))


def near_nodes(a: np.ndarray, left: list[Level], b: np.ndarray, right: list[Level], reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes at the lowest level that may hold points within ``reach`` of each other.

    The walk starts below levels that have nearly as many nodes as the next one: they are wider, so they part less.
    """
    pairs = [len(x.centres) * len(y.centres) for x, y in zip(left, right, strict=True)]
    top = len(pairs) - 1
    while top and 4 * pairs[top - 1] <= pairs[top]:
        top -= 1
    left, right = left[top:], right[top:]
    i, j = near_centres(a, left[0], b, right[0], reach)
    for upper_x, x, upper_y, y in zip(left, left[1:], right, right[1:], strict=False):
        kids_x, start_x = members(upper_x.node[x.centres], len(upper_x.centres))
        kids_y, start_y = members(upper_y.node[y.centres], len(upper_y.centres))
        many_y = np.diff(start_y)[j]
        ends = np.cumsum(np.diff(start_x)[i] * many_y)
        kept = [(i[:0], j[:0])]
        for low in range(0, int(ends[-1]) if len(ends) else 0, AT_ONCE):
            child = np.arange(low, min(low + AT_ONCE, ends[-1]))
            pair = np.searchsorted(ends, child, "right")
            place = child - np.concatenate([[0], ends])[pair]
            u, v = kids_x[start_x[i[pair]] + place // many_y[pair]], kids_y[start_y[j[pair]] + place % many_y[pair]]
            apart = np.sqrt(np.maximum(0.0, 2 - 2 * np.einsum("ij,ij->i", a[x.centres[u]], b[y.centres[v]])))
            close = apart <= reach + x.radius[u] + y.radius[v]
            kept.append((u[close], v[close]))
        i, j = (np.concatenate(k) for k in zip(*kept, strict=True))
    return i, j


def near_pairs(a: np.ndarray, left: list[Level], b: np.ndarray, right: list[Level], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``a`` and ``b`` whose cosine is at least ``cosine``, by their trees."""
    i, j = near_nodes(a, left, b, right, np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK)
    by_a, start_a = members(left[-1].node, len(left[-1].centres))
    by_b, start_b = members(right[-1].node, len(right[-1].centres))
    order, start = members(i, len(left[-1].centres))
    rows, columns = [i[:0]], [j[:0]]
    for node in np.flatnonzero(np.diff(start)):
        own = by_a[start_a[node] : start_a[node + 1]]
        others = np.concatenate([by_b[start_b[k] : start_b[k + 1]] for k in j[order[start[node] : start[node + 1]]]])
        x, y = np.nonzero(a[own] @ b[others].T >= cosine)
        rows.append(own[x])
        columns.append(others[y])
    return np.concatenate(rows), np.concatenate(columns)


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the links (a, b) reach."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def top_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Up to ``cells`` vectors spread over the sample, each the farthest from those before it."""
    chosen, away = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(cells, len(sample)):
        away = np.minimum(away, 2 - 2 * (sample @ sample[chosen[-1]]))
        if away.max() <= 1e-12:
            break
        chosen.append(int(away.argmax()))
    return sample[chosen]


def link_vectors(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding", sample: int = 4096) -> DataFrame:
    """Links of every vector: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other vectors at ``cosine`` or above, ``component_id`` is the smallest
    id that links reach. Vectors that are null, empty, zero or hold a null or non-finite component link with
    nothing, as do vectors of different lengths. Repeated rows are vectors of their own; null ids are kept.
    The top-level centres come from at most ``sample`` vectors; they affect speed, not results.
    """
    spark = vectors.sparkSession
    work = job_folder(spark, "vectors")
    kind = "array<float>" if vectors.schema[embedding].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"), F.col(embedding).cast(kind).alias("v")).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    sound = rows.where(F.col("v").isNotNull() & usable)
    widths = {r["w"]: r["n"] for r in sound.groupBy(F.size("v").alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()}
    found = [_link_width(sound.where(F.size("v") == w), n, cosine, sample, f"{work}/{w}") for w, n in widths.items()]
    empty = spark.range(0).select(F.col("id").alias("row"), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("reached"))
    parts = empty
    for part in found:
        parts = parts.unionByName(part)
    parts.write.parquet(f"{work}/links")
    parts = spark.read.schema("row bigint, n_links bigint, reached bigint").parquet(f"{work}/links")

    counts = parts.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    links = parts.where("row != reached").select(F.col("row").alias("src"), F.col("reached").alias("dst")).distinct()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    grouped = connected_components(ends, links).withColumnRenamed("id", "row")
    joined = rows.select("row", "id").join(counts, "row", "left").join(grouped, "row", "left")
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    whole = joined.join(smallest, "component", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return whole.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


class Cells(NamedTuple):
    """Centres in two levels: a vector belongs to the nearest child of its nearest centre."""

    centres: np.ndarray
    children: list[np.ndarray]

    def of(self, points: np.ndarray) -> np.ndarray:
        """Number of the child that each point belongs to."""
        top = distances(points, self.centres).argmin(axis=1)
        first = np.cumsum([0, *map(len, self.children)])
        out = first[top]
        for cell in np.unique(top):
            own = top == cell
            out[own] += distances(points[own], self.children[cell]).argmin(axis=1)
        return out


def choose_cells(sample: np.ndarray, n: int) -> Cells:
    """Cells for ``n`` vectors: where the sample is dense, a centre gets as many children as blocks."""
    centres = top_centres(sample, min(MOST_CELLS, -(-n // BLOCK)))
    top = distances(sample, centres).argmin(axis=1)
    blocks = np.ceil(np.bincount(top, minlength=len(centres)) / len(sample) * n / BLOCK).astype(int)
    return Cells(centres, [top_centres(sample[top == c], k) if k > 1 else centres[c : c + 1] for c, k in enumerate(blocks)])


TREE = "ids binary, vectors binary, centres array<binary>, nodes array<binary>, radii array<binary>"
BLOCKS = f"centre array<double>, radius double, {TREE}"


def unpack(tree: Row, dtype: str) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    """Row numbers, points and levels of a stored block whose vectors have components of type ``dtype``."""
    ids = np.frombuffer(tree["ids"], dtype="<i8")
    kinds = (("centres", "<i4"), ("nodes", "<i4"), ("radii", "<f8"))
    return ids, units(np.frombuffer(tree["vectors"], dtype=dtype).reshape(len(ids), -1)), [Level(*x) for x in zip(*[[np.frombuffer(d, dtype=t) for d in tree[k]] for k, t in kinds], strict=True)]


def _link_width(rows: DataFrame, n: int, cosine: float, sample: int, work: str) -> DataFrame:
    """Partial link counts and reached rows of vectors that share one length: (row, n_links, reached)."""
    spark = rows.sparkSession
    picked = rows.groupBy(F.pmod(F.xxhash64("row"), F.lit(sample)).alias("b")).agg(F.min("row").alias("row")) if n > sample else rows.select("row")
    seen = rows.join(F.broadcast(picked.select("row")), "row").select("v").collect()
    cells = spark.sparkContext.broadcast(choose_cells(units(np.array([r["v"] for r in seen])), n))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "v": batch["v"], "cell": cells.value.of(units(np.stack(batch["v"]))).astype(np.int32)})

    kind = rows.schema["v"].dataType.simpleString()
    dtype = "<f4" if kind == "array<float>" else "<f8"
    rows.select("row", "v").mapInPandas(place, f"row bigint, v {kind}, cell int").write.parquet(f"{work}/cells")
    placed = spark.read.schema(f"row bigint, v {kind}, cell int").parquet(f"{work}/cells")
    parts = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    dealt = placed.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))

    def bundle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["v"]).astype(dtype)
        points, centre = units(vectors), np.concatenate(cells.value.children)[key[0]]
        tree = {k: [[x.tobytes() for x in level]] for k, level in zip(("centres", "nodes", "radii"), zip(*cover_tree(points), strict=True), strict=True)}
        away = float(distances(points, centre[None, :]).max())
        return pd.DataFrame({"centre": [centre], "radius": [away], "ids": [group["row"].to_numpy(dtype="<i8").tobytes()], "vectors": [vectors.tobytes()], **tree})

    dealt.groupBy("cell", "part").applyInPandas(bundle, BLOCKS).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{work}/blocks")
    blocks = spark.read.schema(f"{BLOCKS}, block bigint").parquet(f"{work}/blocks")

    # Whether two blocks can hold a link is decided on their centres and radii, before they leave the join.
    many = blocks.count()
    tree = F.struct(*[c.split()[0] for c in TREE.split(", ")])
    shared = blocks.select("block", "centre", "radius", tree.alias("tree")).repartition(max(1, -(-many // GROUP), min(many, 8)))
    left, right = (shared.select(*[F.col(c).alias(f"{side}_{c}") for c in shared.columns]) for side in "ab")
    dot = F.aggregate(F.zip_with("a_centre", "b_centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    reach = F.lit(float(np.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK)) + F.col("a_radius") + F.col("b_radius")
    close = (F.col("a_block") <= F.col("b_block")) & (F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot)) <= reach)
    met = left.join(right.hint("shuffle_replicate_nl"), close).select(F.col("a_block").alias("a"), F.col("b_block").alias("b"), F.col("a_tree").alias("x"), F.col("b_tree").alias("y"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                (ids, *left), (other_ids, *right) = unpack(r.x, dtype), unpack(r.y, dtype)
                x, y = near_pairs(*left, *right, cosine)
                if r.a == r.b:
                    keep = x != y
                    x, y = x[keep], y[keep]
                    both, reached = ids, smallest_reached(len(ids), x, y)
                    count = np.bincount(x, minlength=len(both))
                else:
                    both, reached = np.concatenate([ids, other_ids]), smallest_reached(len(ids) + len(other_ids), x, y + len(ids))
                    count = np.bincount(np.concatenate([x, y + len(ids)]), minlength=len(both))
                linked = count > 0
                yield pd.DataFrame({"row": both[linked], "n_links": count[linked], "reached": both[reached[linked]]})

    return met.mapInPandas(compare, "row bigint, n_links bigint, reached bigint")


def run_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings at a cosine of 0.9."""
    return link_vectors(spark.read.schema("vec_id bigint, embedding array<float>, label int").parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
