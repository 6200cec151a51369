"""Recommendations against all pairs, and their laws on the small tables."""

import numpy as np
from pyspark.sql import functions as F

from quarry.plans import recommend as R
from quarry.sources.tables import read_table


def test_best_unseen_movies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 7)
    rng = np.random.default_rng(3)
    factors = lambda ids: spark.createDataFrame([(int(i), [float(x)]) for i, x in zip(ids, rng.choice([-1, 0, 0.5, 2], len(ids)))], "id int, features array<float>")
    raters, movies = factors(range(30)), factors(range(100, 125))
    pairs = {(int(u), int(m)) for u, m in zip(rng.integers(0, 30, 300), rng.integers(100, 125, 300)) if u} | {(5, m) for m in range(100, 122)}
    ratings = spark.createDataFrame([(*p, 3) for p in sorted(pairs)] * 2, "user_id bigint, movie_id bigint, rating int")
    found = sorted(tuple(r) for r in R.recommend(ratings, raters, movies, 4).collect())
    u, m = ({r.id: r.features[0] for r in f.collect()} for f in (raters, movies))
    want = []
    for i in u:
        open_ = sorted((-u[i] * m[j], j) for j in m if (i, j) not in pairs)
        want += [(i, n, j, -s) for n, (s, j) in enumerate(open_[:4], 1)]
    assert found == want


def test_recommendations_keep_their_laws(spark, sf0001):
    rows = R.run_movie_recommendations(spark, sf0001).toPandas()
    ratings = read_table(spark, sf0001, "ratings").toPandas()
    assert rows["user_id"].nunique() == ratings["user_id"].nunique() and np.isfinite(rows["prediction"]).all()
    assert not rows.duplicated(["user_id", "movie_id"]).any()
    assert not len(rows.merge(ratings, on=["user_id", "movie_id"]))
    assert all(g.sort_values("place")["prediction"].is_monotonic_decreasing and sorted(g["place"]) == list(range(1, len(g) + 1)) for _, g in rows.groupby("user_id"))
    means = ratings.drop_duplicates().groupby("movie_id")["rating"].mean()
    assert means[rows["movie_id"]].mean() >= means.mean()


def test_cross_validation_beats_or_nears_movie_means(spark, sf0001):
    ratings = read_table(spark, sf0001, "ratings")
    n, rows = ratings.distinct().count(), R.cross_validate(ratings, 3).collect()
    assert [r.fold for r in rows] == [1, 2, 3] and sum(r.test_rows for r in rows) == n
    assert all(r.train_rows + r.test_rows == n and 0 < r.scored_rows <= r.test_rows for r in rows)
    assert n < 1000 or all(r.model_rmse <= 1.1 * r.baseline_rmse + 0.05 for r in rows)
    one = [tuple(r) for r in R.cross_validate(ratings.limit(1)).collect()]
    assert one == [(5, 0, 1, 0, None, None)] and R.cross_validate(ratings.limit(0)).collect() == []
