"""Property-graph operators on DataFrames.

A graph is a vertex table ``(id, ...)`` and an edge table ``(src, dst, ...)``.
Iterative algorithms run one join-and-aggregate per round, cut lineage with a
reliable checkpoint every few rounds, test for a fixed point with a single
scalar aggregate, and raise an error when none is reached.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.workspace import ensure_checkpoint_dir, job_folder, remove_own_folder, stored


class NoFixedPoint(RuntimeError):
    """An iterative graph algorithm did not converge within its round limit."""


def _cut(df: DataFrame, round_no: int, every: int = 4) -> DataFrame:
    """Materialize a round's result; every ``every`` rounds also truncate its lineage.

    Rounds that use the previous result more than once must cut every round,
    or the plan would double in size with each round.
    """
    if round_no % every == 0:
        ensure_checkpoint_dir(df.sparkSession)
        out = df.checkpoint(eager=True)
    else:
        out = df.persist()
    # Fresh column identities, so the result can be joined with its own ancestors.
    return out.select(*[F.col(c).alias(c) for c in out.columns])


def build_graph(vertices: DataFrame, edges: DataFrame, defaults: dict) -> DataFrame:
    """Vertex table extended with edge endpoints it lacks, given default attributes and ``is_default``."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    extra = missing.select(
        "id", *[F.lit(defaults.get(c)).cast(vertices.schema[c].dataType).alias(c) for c in vertices.columns if c != "id"]
    )
    return vertices.withColumn("is_default", F.lit(False)).unionByName(extra.withColumn("is_default", F.lit(True)))


def vertex_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """All vertex ids: the vertex table's plus any edge endpoint it lacks."""
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    return vertices.select("id").union(ends).distinct()


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str]) -> DataFrame:
    """Edges with both endpoints' attributes as ``src_<attr>`` and ``dst_<attr>``."""
    s = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src", "left").join(d, "dst", "left")


def degrees(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """In-, out- and total degree per vertex, zeros included."""
    out_d = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    res = ids.join(in_d, "id", "left").join(out_d, "id", "left").fillna(0, ["in_degree", "out_degree"])
    return res.select("id", "in_degree", "out_degree", (F.col("in_degree") + F.col("out_degree")).alias("degree"))


def graph_counts(vertices: DataFrame, edges: DataFrame, vertex_pred=None, edge_pred=None) -> DataFrame:
    """One row: vertex and edge counts, and those passing the optional predicates."""
    yes = F.lit(True)
    v = vertices.select(F.lit("v").alias("_t"), (vertex_pred if vertex_pred is not None else yes).alias("_m"))
    e = edges.select(F.lit("e").alias("_t"), (edge_pred if edge_pred is not None else yes).alias("_m"))
    both = v.unionByName(e)
    is_v, is_e = F.col("_t") == "v", F.col("_t") == "e"
    return both.agg(
        F.count_if(is_v).alias("vertices"),
        F.count_if(is_v & F.col("_m")).alias("matching_vertices"),
        F.count_if(is_e).alias("edges"),
        F.count_if(is_e & F.col("_m")).alias("matching_edges"),
    )


def map_attributes(df: DataFrame, exprs: dict) -> DataFrame:
    """Change vertex, edge or triplet attributes only; ids and structure stay."""
    protected = {"id", "src", "dst"} & set(exprs)
    if protected:
        raise ValueError(f"cannot change structural columns {sorted(protected)}")
    return df.withColumns(exprs)


def reverse(edges: DataFrame) -> DataFrame:
    """Every edge flipped."""
    swapped = {"src": F.col("dst").alias("src"), "dst": F.col("src").alias("dst")}
    return edges.select(*[swapped.get(c, F.col(c)) for c in edges.columns])


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred, edge_pred=None) -> tuple[DataFrame, DataFrame]:
    """Vertices passing ``vertex_pred`` and the passing edges between two kept vertices."""
    kept = vertices.where(vertex_pred)
    e = edges if edge_pred is None else edges.where(edge_pred)
    ids = kept.select("id")
    e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return kept, e


def mask(vertices: DataFrame, edges: DataFrame, other_vertices: DataFrame, other_edges: DataFrame):
    """Keep vertices and edges that also appear in another graph."""
    v = vertices.join(other_vertices.select("id"), "id", "left_semi")
    e = edges.join(other_edges.select("src", "dst").distinct(), ["src", "dst"], "left_semi")
    return v, e


def group_edges(edges: DataFrame, relation: str = "relation") -> DataFrame:
    """One edge per ordered pair: number of merged edges and sorted distinct relations."""
    return edges.groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("edges"), F.sort_array(F.collect_set(relation)).alias("relations")
    )


def join_vertices(vertices: DataFrame, table: DataFrame, cols: list[str], outer: bool = False) -> DataFrame:
    """Take attributes from the table's row of each vertex, NULL ones too; others keep theirs, or get NULL when ``outer``."""
    found = table.select("id", F.struct(*cols).alias("_new"))
    taken = {c: F.when(F.col("_new").isNotNull() | F.lit(outer), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in cols}
    return vertices.join(found, "id", "left").withColumns(taken).drop("_new")


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as (src, dst) rows; a loop appears twice."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def neighbors(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Sorted distinct neighbour ids of every vertex, ignoring direction; empty when isolated."""
    pairs = undirected(edges).distinct()
    lists = pairs.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
    return ids.join(lists, "id", "left").select(
        "id", F.coalesce(F.col("neighbors"), F.array().cast("array<bigint>")).alias("neighbors")
    )


def aggregate_messages(edges: DataFrame, vertices: DataFrame, value: str) -> DataFrame:
    """Each edge sends its source's ``value`` to its destination; count and maximum per receiver."""
    sent = edges.select("src", "dst").join(vertices.select(F.col("id").alias("src"), F.col(value).alias("_v")), "src", "left")
    return sent.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("_v").alias(f"max_{value}")
    )


def page_rank(
    ids: DataFrame,
    edges: DataFrame,
    reset: float = 0.15,
    tol: float = 1e-6,
    max_iter: int = 100,
    rounds_per_job: int = 8,
    targets_per_task: int = 1_000_000,
) -> DataFrame:
    """Ranks from ``reset + (1 - reset) * sum(rank(u) / out_degree(u))``, rescaled to sum to the vertex count.

    Iteration stops at the first round in which no rank changes by more than
    ``tol``. Parallel edges are folded into one weighted edge per pair, and
    every vertex gets a weight-0 self entry, so one join with the ranks and
    one aggregation by destination give each vertex its new rank and its old
    one. Several rounds run in one job: each round's ranks and changes are
    carried as plain columns, the block is written as a table below the
    checkpoint folder (cutting lineage), and one aggregate then finds the first
    round of the block that converged.

    A source with more than ``targets_per_task`` targets has its edges dealt
    over several parts, each of which gets a copy of the source's rank, so
    that no task holds all of them.
    """
    spark = edges.sparkSession
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_k"))
    sources = pairs.groupBy("src").agg(
        F.sum("_k").alias("_out"), F.ceil(F.count(F.lit(1)) / F.lit(targets_per_task)).alias("_parts")
    )
    weighted = pairs.join(sources, "src").select(
        "src", "_parts", F.pmod(F.xxhash64("dst"), F.col("_parts")).alias("_part"),
        "dst", (F.col("_k") / F.col("_out")).alias("_w"), F.lit(False).alias("_self"),
    )
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    carriers = ids.select(
        F.col("id").alias("src"), one.alias("_parts"), none.alias("_part"),
        F.col("id").alias("dst"), F.lit(0.0).alias("_w"), F.lit(True).alias("_self"),
    )
    root = job_folder(spark, "page-rank")
    weighted.unionByName(carriers).write.mode("overwrite").parquet(f"{root}/edges")
    # Partitioned by source once and kept: the ranks come out of each round's
    # aggregation partitioned the same way, so no round moves the edges again.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.read.parquet(f"{root}/edges")
    split = stored(table.where("_parts > 1").select("src", "_parts").distinct(), "page-rank-split")
    keys = ["src"] if split.isEmpty() else ["src", "_part"]
    table = table.select(*keys, "dst", "_w", "_self").repartition(parts, *keys).persist()
    ranks = ids.select("id", F.lit(1.0).alias("rank"))
    done_rounds, block, previous = 0, 0, None
    while done_rounds < max_iter:
        k = min(rounds_per_job, max_iter - done_rounds)
        state, carried = ranks, []
        for r in range(1, k + 1):
            own = F.col("_self")
            sent = state.withColumnRenamed("id", "src")
            if len(keys) > 1:
                copies = F.explode(F.sequence(none, F.coalesce("_parts", one) - 1)).alias("_part")
                sent = sent.join(split, "src", "left").select(*sent.columns, copies)
            sums = table.join(sent, keys).groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("rank") * F.col("_w")).alias("_s"),
                F.max(F.when(own, F.col("rank"))).alias("_old"),
                *[F.max(F.when(own, F.col(c))).alias(c) for c in carried],
            )
            new_rank = F.lit(reset) + F.lit(1 - reset) * F.col("_s")
            state = sums.select(
                "id", new_rank.alias("rank"), *carried,
                new_rank.alias(f"_r{r}"), F.abs(new_rank - F.col("_old")).alias(f"_d{r}"),
            )
            carried = carried + [f"_r{r}", f"_d{r}"]
        block += 1
        path = f"{root}/block={block}"
        state.write.mode("overwrite").parquet(path)
        states = spark.read.parquet(path)
        deltas = states.agg(*[F.max(f"_d{r}").alias(f"_d{r}") for r in range(1, k + 1)]).first()
        if previous:
            remove_own_folder(spark, previous)
        previous = path
        for r in range(1, k + 1):
            if deltas[f"_d{r}"] is None or deltas[f"_d{r}"] <= tol:
                final = states.select("id", F.col(f"_r{r}").alias("rank"))
                table.unpersist()
                total = final.agg(F.sum("rank"), F.count(F.lit(1))).first()
                scale = (total[1] / total[0]) if total[0] else 1.0
                return final.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))
        done_rounds += k
        ranks = states.select("id", "rank")
    table.unpersist()
    raise NoFixedPoint(f"PageRank did not converge to {tol} within {max_iter} rounds")


def connected_components(ids: DataFrame, edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """Label each vertex with the smallest id of its weakly connected component.

    Rounds alternate two steps. In the large step each vertex hands its larger
    neighbours to its smallest one; in the small step it does so with its smaller
    neighbours. Components turn into stars around their smallest vertex in a number
    of rounds that grows with the logarithm of their size. A vertex's
    neighbours only ever meet one row, its minimum, so a hub's edges can be split over tasks.
    """
    links = _cut(edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct(), 0)
    before = None
    for _ in range(max_iter):
        links = _cut(_to_smallest(undirected(links), larger=True), 0)
        links = _cut(_to_smallest(links, larger=False), 0)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            stars = links.select(F.col("src").alias("id"), F.col("dst").alias("_smallest"))
            return ids.select("id").join(stars, "id", "left").select("id", F.coalesce("_smallest", "id").alias("component"))
        before = now
    raise NoFixedPoint(f"connected components did not settle within {max_iter} rounds")


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link every vertex's (larger or all) neighbours, and the vertex unless it is the smallest, to its smallest neighbour."""
    smallest = links.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_m"))
    near = links.join(smallest, "src")
    moved = near.where(F.col("dst") > F.col("src")) if larger else near
    moved = moved.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    if not larger:
        moved = moved.unionByName(smallest.select("src", F.col("_m").alias("dst")))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def triangle_counts(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph.

    Edges are oriented from the lower- to the higher-degree endpoint (ties by
    id). Every triangle is then found exactly once as a path a->b->c closed by
    a->c, and no vertex has more than about sqrt(2E) out-neighbours, which
    bounds the work of the path join.
    """
    simple = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    simple = _cut(simple, 0)
    deg = simple.select(F.col("a").alias("v")).union(simple.select(F.col("b").alias("v"))).groupBy("v").agg(
        F.count(F.lit(1)).alias("d")
    )
    da = deg.select(F.col("v").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("v").alias("b"), F.col("d").alias("db"))
    ranked = simple.join(da, "a").join(db, "b")
    forward = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = _cut(
        ranked.select(
            F.when(forward, F.col("a")).otherwise(F.col("b")).alias("u"),
            F.when(forward, F.col("b")).otherwise(F.col("a")).alias("v"),
        ),
        0,
    )
    paths = oriented.alias("x").join(oriented.alias("y"), F.col("x.v") == F.col("y.u")).select(
        F.col("x.u").alias("u"), F.col("x.v").alias("v"), F.col("y.v").alias("w")
    )
    closed = paths.join(oriented.select(F.col("u"), F.col("v").alias("w")), ["u", "w"], "left_semi")
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return ids.join(counts, "id", "left").select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def _propagate_min(live: DataFrame, arcs: DataFrame, start: DataFrame) -> DataFrame:
    """Minimum label reachable along ``arcs`` (src -> dst), starting from ``start(id, label)``."""
    labels = start
    for i in itertools.count(1):
        pushed = arcs.join(labels.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("_n")
        )
        new = labels.join(pushed, "id", "left").select("id", F.least("label", F.coalesce("_n", "label")).alias("label"))
        new = _cut(new, i, every=1)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def _on_no_cycle(arcs: DataFrame, live: DataFrame) -> DataFrame:
    """Vertices that no cycle leads to, or that lead to none, as far as single arcs tell.

    These are the vertices without an incoming arc and all that lead back to one through
    vertices with one incoming arc each; the same holds along the reversed arcs.
    Every vertex with one incoming arc points to where it comes from. Following
    the pointers of pointers doubles the distance each time, so a chain
    takes a number of steps that grows with the logarithm of its length.
    """
    sides = F.explode(F.array(F.lit(False), F.lit(True))).alias("_back")
    ends = arcs.select("src", "dst", sides).select(
        "_back", F.when(F.col("_back"), F.col("src")).otherwise(F.col("dst")).alias("id"),
        F.when(F.col("_back"), F.col("dst")).otherwise(F.col("src")).alias("_from"),
    )
    entered = ends.groupBy("_back", "id").agg(F.count(F.lit(1)).alias("_n"), F.min("_from").alias("_from"))
    # A pointer is null once it has passed an open end; a vertex with several incoming arcs points to itself.
    jumps = _cut(live.select("id", sides).join(entered, ["_back", "id"], "left").select(
        "_back", "id", F.when(F.col("_n") > 1, F.col("id")).otherwise(F.col("_from")).alias("_to")), 0)
    ended = jumps.where("_to IS NULL").count()
    while ended:
        further = jumps.select("_back", F.col("id").alias("_to"), F.col("_to").alias("_next"))
        moved = jumps.where("_to IS NOT NULL").join(further, ["_back", "_to"]).select("_back", "id", F.col("_next").alias("_to"))
        jumps = _cut(moved.unionByName(jumps.where("_to IS NULL")), 0)
        now = jumps.where("_to IS NULL").count()
        if now == ended:
            break
        ended = now
    return jumps.where("_to IS NULL").select("id").distinct()


def _without(arcs: DataFrame, gone: DataFrame) -> DataFrame:
    """The arcs that touch none of the vertices ``gone(id)``."""
    return arcs.join(gone.withColumnRenamed("id", "src"), "src", "left_anti").join(
        gone.withColumnRenamed("id", "dst"), "dst", "left_anti").select("src", "dst")


def _trim(live: DataFrame, arcs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Take out vertices that lie on no cycle, until none shows: (those taken out, the rest, arcs of the rest)."""
    taken = live.limit(0)
    while True:
        gone = _cut(_on_no_cycle(arcs, live), 0)
        if gone.isEmpty():
            return taken, live, arcs
        taken = _cut(taken.union(gone), 0)
        live = _cut(live.join(gone, "id", "left_anti"), 0)
        arcs = _cut(_without(arcs, gone), 0)


def strong_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest id of its strongly connected component.

    Vertices that no cycle leads to, or that lead to none, are components of
    their own. They are taken out first, whole chains at a time, and again after each phase.
    Each phase colours the remaining vertices with the smallest id that
    reaches them (forward propagation); a colour's root is the vertex whose id
    is the colour. The vertices that reach their root backwards inside the
    same colour form the root's component, labelled by the root's id. Those
    are removed and the next phase runs on the rest, until none is left.
    """
    arcs_all = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    alone, remaining, arcs = _trim(_cut(ids.select("id"), 0), _cut(arcs_all, 0))
    done = alone.select("id", F.col("id").alias("component"))
    while remaining.limit(1).count():
        colour = _propagate_min(remaining, arcs, remaining.select("id", F.col("id").alias("label")))
        c_src = colour.select(F.col("id").alias("src"), F.col("label").alias("_cs"))
        c_dst = colour.select(F.col("id").alias("dst"), F.col("label").alias("_cd"))
        inside = arcs.join(c_src, "src").join(c_dst, "dst").where(F.col("_cs") == F.col("_cd")).select("src", "dst")
        back = reverse(inside)
        # Backward reachability from each root: a vertex is reached when its label equals its colour.
        seed = colour.select("id", F.when(F.col("id") == F.col("label"), F.col("label")).alias("_r"), "label")
        reach = seed
        for i in itertools.count(1):
            pushed = back.join(reach.where(F.col("_r").isNotNull()).select(F.col("id").alias("src"), "_r"), "src").groupBy(
                F.col("dst").alias("id")
            ).agg(F.min("_r").alias("_p"))
            new = reach.join(pushed, "id", "left").select(
                "id", "label", F.when(F.col("_p") == F.col("label"), F.col("label")).otherwise(F.col("_r")).alias("_r")
            )
            new = _cut(new, i, every=1)
            changed = new.join(reach.select("id", F.col("_r").alias("_o")), "id").where(
                F.col("_r").isNotNull() & F.col("_o").isNull()
            ).limit(1).count()
            reach = new
            if changed == 0:
                break
        found = _cut(reach.where(F.col("_r").isNotNull()).select("id", F.col("_r").alias("component")), 0)
        gone = found.select("id")
        alone, remaining, arcs = _trim(_cut(remaining.join(gone, "id", "left_anti"), 0), _cut(_without(arcs, gone), 0))
        done = _cut(done.unionByName(found).unionByName(alone.select("id", F.col("id").alias("component"))), 0)
    return done


def propagate_labels(ids: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Synchronous majority-vote label propagation; ties go to the lowest label."""
    labels = ids.select("id", F.col("id").alias("label"))
    ends = edges.select("src", "dst")
    for i in range(1, rounds + 1):
        to_dst = ends.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
        to_src = ends.join(labels.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "label")
        votes = to_dst.unionByName(to_src).groupBy("id", "label").agg(F.count(F.lit(1)).alias("_n"))
        best = votes.groupBy("id").agg(F.min_by("label", F.struct(-F.col("_n"), F.col("label"))).alias("_best"))
        new = labels.join(best, "id", "left").select("id", F.coalesce("_best", "label").alias("label"))
        labels = _cut(new, i, every=1)
    return labels
