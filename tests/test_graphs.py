import os

import pytest

from quarry.operators import graph as G
from tests.oracle import assert_matches


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _ids(spark, n):
    return spark.range(1, n + 1).withColumnRenamed("id", "id")


def test_page_rank_matches_plain_python(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 1), (4, 3), (5, 5), (1, 6)]
    ranks = {r.id: r.rank for r in G.page_rank(_ids(spark, 7), _edges(spark, pairs)).collect()}
    n = 7
    out = {v: sum(1 for s, _ in pairs if s == v) for v in range(1, n + 1)}
    r = {v: 1.0 for v in range(1, n + 1)}
    for _ in range(1000):
        new = {v: 0.15 + 0.85 * sum(r[s] / out[s] for s, d in pairs if d == v) for v in r}
        done = max(abs(new[v] - r[v]) for v in r) <= 1e-6
        r = new
        if done:
            break
    scale = n / sum(r.values())
    assert all(abs(ranks[v] - r[v] * scale) < 1e-5 for v in r)
    assert abs(sum(ranks.values()) - n) < 1e-9


def test_page_rank_splits_the_edges_of_a_heavy_source(spark):
    pairs = [(1, d) for d in range(2, 12)] + [(d, 1) for d in range(2, 8)] + [(3, 4), (3, 4), (5, 1)]
    whole, split = ({r.id: r.rank for r in G.page_rank(_ids(spark, 12), _edges(spark, pairs), tol=1e-3, targets_per_task=n).collect()}
                    for n in (1_000_000, 3))
    assert len(split) == 12 and all(abs(whole[v] - split[v]) < 1e-9 for v in whole)


def test_page_rank_raises_without_fixed_point(spark):
    with pytest.raises(G.NoFixedPoint):
        G.page_rank(_ids(spark, 3), _edges(spark, [(1, 2), (2, 3)]), tol=1e-12, max_iter=2)


def test_components_on_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(50, 51)]
    comp = {r.id: r.component for r in G.connected_components(_ids(spark, 52), _edges(spark, pairs)).collect()}
    assert all(comp[i] == 1 for i in range(1, 41)) and comp[51] == 50 and comp[52] == 52


def test_strong_components_cycle_and_tail(spark):
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 6)]
    comp = {r.id: r.component for r in G.strong_components(_ids(spark, 7), _edges(spark, pairs)).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7}


def test_strong_components_of_chains_around_a_cycle(spark):
    chain = [(i, i + 1) for i in range(1, 300)]
    pairs = chain + [(300, 301), (301, 302), (302, 301), (302, 303), (303, 304), (302, 304), (304, 305)]
    comp = {r.id: r.component for r in G.strong_components(_ids(spark, 306), _edges(spark, pairs)).collect()}
    assert comp == {**{i: i for i in range(1, 307)}, 302: 301}


def test_strong_components_without_edges_or_vertices(spark):
    none = _edges(spark, [])
    assert [tuple(r) for r in G.strong_components(_ids(spark, 1), none).collect()] == [(1, 1)]
    assert G.strong_components(_ids(spark, 0), none).count() == 0


def test_triangles_ignore_direction_loops_and_repeats(spark):
    pairs = [(1, 2), (2, 1), (2, 3), (3, 1), (1, 1), (3, 4), (4, 1)]
    got = {r.id: r.triangles for r in G.triangle_counts(_ids(spark, 5), _edges(spark, pairs)).collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: 1, 5: 0}


def test_cells_round_trip(spark, sf001):
    from quarry.plans import cells as C

    assert_matches(C.run_customer_to_cells(spark, sf001), C.CUSTOMER_TO_CELLS_SQL, sf001)
    assert_matches(C.run_cells_to_customer(spark, sf001), C.CELLS_TO_CUSTOMER_SQL, sf001)


def test_cells_skip_nulls(spark):
    from quarry.plans import cells as C

    df = spark.createDataFrame([(1, None, 3, 1.5, "A"), (2, "b", None, None, None)],
                               "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    cells = C.rows_to_cells(df, "c_custkey", C.CUSTOMER_CATALOG)
    assert cells.count() == 4
    back = C.cells_to_rows(cells, "c_custkey", "bigint", C.CUSTOMER_CATALOG).select(*df.columns)
    assert sorted(back.collect()) == sorted(df.collect())


def test_graph_counts_and_attribute_maps(spark):
    from pyspark.sql import functions as F

    v = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    e = spark.createDataFrame([(1, 2, 5), (2, 3, 1)], "src bigint, dst bigint, w int")
    row = G.graph_counts(v, e, F.col("name") != "a", F.col("w") > 2).first()
    assert (row.vertices, row.matching_vertices, row.edges, row.matching_edges) == (3, 2, 2, 1)
    assert G.map_attributes(e, {"w": F.col("w") * 2}).agg(F.sum("w")).first()[0] == 12
    with pytest.raises(ValueError):
        G.map_attributes(e, {"src": F.lit(0)})
