import pytest
from pyspark.sql import functions as F

from quarry.plans import ratings as R
from tests.oracle import assert_matches

ORACLES = [
    (R.run_movie_audience, R.MOVIE_AUDIENCE_SQL),
    (R.run_audience_breakdown, R.AUDIENCE_BREAKDOWN_SQL),
    (R.run_top_rated, R.TOP_RATED_SQL),
    (R.run_most_rated, R.MOST_RATED_SQL),
    (R.run_top_rated_by_gender, R.TOP_RATED_BY_GENDER_SQL),
    (R.run_most_rated_in_cohort, R.MOST_RATED_IN_COHORT_SQL),
    (R.run_latest_ratings, R.LATEST_RATINGS_SQL),
    (R.run_rater_age_bands, R.RATER_AGE_BANDS_SQL),
    (R.run_kfold_split, R.KFOLD_SPLIT_SQL),
    (R.run_holdout_per_user, R.HOLDOUT_PER_USER_SQL),
    (R.run_rater_movie_lists, R.RATER_MOVIE_LISTS_SQL),
    (R.run_ratings_load, R.RATINGS_LOAD_SQL),
    (R.run_rater_rating_summary, R.RATER_RATING_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"


def test_age_band_boundaries(spark):
    raters = spark.createDataFrame(
        [(i, a) for i, a in enumerate([None, 0, -3, 1, 17, 18, 24, 25, 34, 35, 44, 45, 49, 50, 55, 56, 90])],
        "user_id bigint, age bigint",
    )
    got = [r.age_band for r in R.rater_age_bands(raters).orderBy("user_id").collect()]
    assert got == [None, None, None, 1, 1, 18, 18, 25, 25, 35, 35, 45, 45, 50, 50, 56, 56]


def test_kfold_sizes_and_remainder(spark):
    rows = [(u, m, 3, 1000 + u * 10 + m) for u in range(7) for m in range(3)]  # 21 rows
    rows += rows[:2]  # exact repeats count once
    df = spark.createDataFrame(rows, SCHEMA)
    folds = R.kfold_split(df, k=5).groupBy("fold").count().orderBy("fold").collect()
    assert [(r.fold, r["count"]) for r in folds] == [(1, 4), (2, 4), (3, 4), (4, 4), (5, 5)]


def test_kfold_fewer_rows_than_folds(spark):
    df = spark.createDataFrame([(1, 1, 5, 10), (1, 2, 4, 11)], SCHEMA)
    assert {r.fold for r in R.kfold_split(df, k=5).collect()} == {5}


def test_holdout_with_cap(spark):
    rows = [(1, m, 4, 100 + m) for m in range(12)] + [(2, m, 2, 50 + m) for m in range(3)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {(r.user_id, r.movie_id): r.split for r in R.holdout_per_user(df).collect()}
    assert sum(1 for k, v in out.items() if k[0] == 1 and v == "test") == 10
    assert out[(1, 10)] == "train" and out[(1, 11)] == "train"
    assert all(v == "test" for k, v in out.items() if k[0] == 2)
    capped = R.holdout_per_user(df, max_test=4).where("split = 'test'").collect()
    assert sorted((r.user_id, r.movie_id) for r in capped) == [(1, 0), (1, 1), (1, 2), (1, 3)]


def test_random_split_repeatable(spark, sf001):
    from quarry.sources.tables import read_table

    ratings = read_table(spark, sf001, "ratings")
    a = R.random_split(ratings)
    b = R.random_split(ratings.repartition(5))
    diff = a.exceptAll(b).count()
    assert diff == 0
    share = a.where("split = 'train'").count() / a.count()
    assert abs(share - 0.7) < 0.01


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_matches_sql_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, odd), sql, odd)


def test_latest_ratings_secondary_sort(spark):
    rows = [(1, 1, 4, 2), (1, 2, 10, 2), (1, 3, 6, 3), (1, 4, 5, 1)]  # (user, movie, rating, rated_at)
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r.rated_at, r.rating) for r in R.latest_ratings(df, 4).collect()]
    assert got == [(3, 6), (2, 10), (2, 4), (1, 5)]
