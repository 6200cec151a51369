"""Movie-rating analyses: loading, audience profiles, rankings and data splits.

Ratings arrive with exact repeats; every analysis counts identical rows once,
while a pair rated twice with different values or times keeps both rows.
Rankings fix ties with a unique key so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.bands import age_band
from quarry.operators.ordering import global_row_number
from quarry.operators.relational import collect_by, random_split_column, top_k, top_n_per_group
from quarry.sources.tables import read_table

RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]
SPLIT_SEED = 25


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with identical rows counted once."""
    return ratings.select(*RATING_COLS).distinct()


def most_rated_item(ratings: DataFrame) -> DataFrame:
    """One-row table holding the movie with the most distinct rating rows (lowest id on ties)."""
    counts = distinct_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("movie_id")], 1).select(F.col("movie_id").alias("item"))


def _item_ratings(ratings: DataFrame, item: int | None) -> DataFrame:
    rows = distinct_ratings(ratings)
    if item is not None:
        return rows.where(F.col("movie_id") == item)
    # The chosen item is a one-row table, so this join is a broadcast filter.
    return rows.join(F.broadcast(most_rated_item(ratings)), F.col("movie_id") == F.col("item"), "left_semi")


def movie_audience(ratings: DataFrame, raters: DataFrame, item: int | None = None) -> DataFrame:
    """Distinct raters of one movie with their gender, age and occupation."""
    users = _item_ratings(ratings, item).select("user_id").distinct()
    return users.join(raters.select("user_id", "gender", "age", "occupation_id"), "user_id", "inner")


def clean_gender(col: str = "gender"):
    return F.upper(F.trim(F.col(col)))


def audience_breakdown(ratings: DataFrame, raters: DataFrame, item: int | None = None) -> DataFrame:
    """Ratings of one movie counted by rater gender and age band."""
    rows = _item_ratings(ratings, item).join(raters.select("user_id", "gender", "age"), "user_id", "inner")
    return rows.groupBy(clean_gender().alias("gender"), age_band("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("ratings")
    )


def _with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    return df.join(movies.select("movie_id", "title"), "movie_id", "left")


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Movies with the highest mean rating; no minimum vote count."""
    stats = distinct_ratings(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("ratings")
    )
    best = top_k(stats, [F.desc("mean_rating"), F.asc("movie_id")], k)
    return _with_titles(best, movies).select("movie_id", "title", "mean_rating", "ratings")


def most_rated(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Movies with the most rating rows."""
    counts = distinct_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    best = top_k(counts, [F.desc("ratings"), F.asc("movie_id")], k)
    return _with_titles(best, movies).select("movie_id", "title", "ratings")


def top_rated_by_gender(ratings: DataFrame, raters: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Top k movies by mean rating within each rater gender, ties to the higher movie id."""
    rows = distinct_ratings(ratings).join(raters.select("user_id", "gender"), "user_id", "inner")
    rows = rows.withColumn("gender", clean_gender()).where(F.col("gender").isNotNull())
    stats = rows.groupBy("gender", "movie_id").agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("ratings"))
    ranked = top_n_per_group(stats, ["gender"], [F.desc("mean_rating"), F.desc("movie_id")], k)
    return _with_titles(ranked, movies).select("gender", "movie_id", "title", "mean_rating", "ratings", "rank")


def most_rated_in_cohort(
    ratings: DataFrame, raters: DataFrame, movies: DataFrame, bands: tuple[int, ...] = (18, 25), k: int = 10
) -> DataFrame:
    """Most rated movies among raters in the given age bands."""
    cohort = raters.where(age_band("age").isin(list(bands))).select("user_id")
    rows = distinct_ratings(ratings).join(cohort, "user_id", "left_semi")
    counts = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    best = top_k(counts, [F.desc("ratings"), F.asc("movie_id")], k)
    return _with_titles(best, movies).select("movie_id", "title", "ratings")


def latest_ratings(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Most recent ratings: by time, then rating, both descending."""
    return top_k(
        distinct_ratings(ratings), [F.desc("rated_at"), F.desc("rating"), F.asc("user_id"), F.asc("movie_id")], k
    ).select(*RATING_COLS)


def rater_age_bands(raters: DataFrame) -> DataFrame:
    """Raters' ages mapped to band codes."""
    return raters.select("user_id", "age", age_band("age").alias("age_band"))


def kfold_split(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Consecutive folds of floor(N/k) rows in (rated_at, user, movie, rating) order; the remainder joins fold k."""
    rows = distinct_ratings(ratings)
    numbered, n = global_row_number(rows, ["rated_at", "user_id", "movie_id", "rating"], out="_p")
    size = n // k
    fold = F.least(F.lit(k).cast("bigint"), F.ceil(F.col("_p") / F.lit(size))) if size > 0 else F.lit(k)
    return numbered.select(*RATING_COLS, fold.cast("int").alias("fold"))


def holdout_per_user(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Each user's rows numbered start..stop by (rated_at, movie, rating) are 'test', the rest 'train'.

    The cut-off keys come from a per-user top-``stop`` (limited before the
    shuffle, so a heavy user costs no more than a light one); all rows are
    then labelled by comparing with their user's cut-offs.
    """
    rows = distinct_ratings(ratings)
    key = F.struct("rated_at", "movie_id", "rating")
    first = top_n_per_group(rows, ["user_id"], ["rated_at", "movie_id", "rating"], stop, rank_col="_n")
    bounds = first.groupBy("user_id").agg(
        F.min(F.when(F.col("_n") == start, key)).alias("_lo"), F.max(key).alias("_hi")
    )
    labelled = rows.join(bounds, "user_id", "left").withColumn("_key", key)
    is_test = F.col("_lo").isNotNull() & (F.col("_key") >= F.col("_lo")) & (F.col("_key") <= F.col("_hi"))
    out = labelled.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
    if max_test > 0:
        tests = out.where(F.col("split") == "test").select(*RATING_COLS)
        numbered, _ = global_row_number(tests, ["user_id", "rated_at", "movie_id", "rating"], out="_t")
        keep = numbered.where(F.col("_t") <= max_test).select(*RATING_COLS).withColumn("_keep", F.lit(True))
        out = out.join(keep, RATING_COLS, "left").withColumn(
            "split", F.when((F.col("split") == "test") & F.col("_keep").isNotNull(), "test").otherwise("train")
        )
    return out.select(*RATING_COLS, "split")


def random_split(ratings: DataFrame, weights=(0.7, 0.3), seed: int = SPLIT_SEED) -> DataFrame:
    """Repeatable weighted split by a hash of each row's values and the seed."""
    return random_split_column(distinct_ratings(ratings), list(weights), ["train", "test"], seed)


def rater_movie_lists(ratings: DataFrame) -> DataFrame:
    """Per rater, sorted movie ids with repeats and without."""
    out = collect_by(distinct_ratings(ratings), ["user_id"], "movie_id")
    return out.select("user_id", F.col("movie_id_all").alias("movies_all"), F.col("movie_id_distinct").alias("movies_distinct"))


def rater_rating_summary(ratings: DataFrame, as_of: str) -> DataFrame:
    """Per rater: sum, mean, max, min and count of ratings, distinct movies rated, and the report date."""
    from quarry.operators.relational import summarize

    rows = distinct_ratings(ratings)
    stats = summarize(rows, ["user_id"], "rating", as_of)
    movies = rows.groupBy("user_id").agg(F.count_distinct("movie_id").alias("movies"))
    return stats.join(movies, "user_id").select(
        "user_id", F.col("sum").cast("bigint").alias("total"), "mean", "max", "min", "count", "movies", "report_date"
    )


def validated_ratings(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ratings that pass the checks, and the quarantine with the failed rule.

    Rules, first failure wins: ``rating_range`` (1..5), ``unknown_user``,
    ``unknown_movie``.
    """
    rows = distinct_ratings(ratings)
    users = raters.select(F.col("user_id").alias("_u")).distinct()
    items = movies.select(F.col("movie_id").alias("_m")).distinct()
    checked = rows.join(users, F.col("user_id") == F.col("_u"), "left").join(
        items, F.col("movie_id") == F.col("_m"), "left"
    )
    rule = (
        F.when(~F.col("rating").between(1, 5), F.lit("rating_range"))
        .when(F.col("_u").isNull(), F.lit("unknown_user"))
        .when(F.col("_m").isNull(), F.lit("unknown_movie"))
    )
    checked = checked.withColumn("rule", rule)
    good = checked.where(F.col("rule").isNull()).select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("rated_at")
    )
    bad = checked.where(F.col("rule").isNotNull()).select(*RATING_COLS, "rule")
    return good, bad


# ---------------------------------------------------------------- jobs


def _t(spark, d, name):
    return read_table(spark, d, name)


def run_movie_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters of the most rated movie."""
    return movie_audience(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "raters"))


def run_audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of the most rated movie by gender and age band."""
    return audience_breakdown(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "raters"))


def run_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best mean ratings."""
    return top_rated(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def run_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most rated movies."""
    return most_rated(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def run_top_rated_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best mean ratings per gender."""
    return top_rated_by_gender(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "raters"), _t(spark, data_dir, "movies"))


def run_most_rated_in_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most rated movies among raters aged 18 to 34."""
    return most_rated_in_cohort(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "raters"), _t(spark, data_dir, "movies"))


def run_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most recent ratings."""
    return latest_ratings(_t(spark, data_dir, "ratings"))


def run_rater_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age band of every rater."""
    return rater_age_bands(_t(spark, data_dir, "raters"))


def run_kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five consecutive folds."""
    return kfold_split(_t(spark, data_dir, "ratings"))


def run_holdout_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first ten ratings held out."""
    return holdout_per_user(_t(spark, data_dir, "ratings"))


def run_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split."""
    return random_split(_t(spark, data_dir, "ratings"))


def run_rater_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies rated per rater."""
    return rater_movie_lists(_t(spark, data_dir, "ratings"))


def run_rater_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-rater rating statistics as of 2026-01-01."""
    return rater_rating_summary(_t(spark, data_dir, "ratings"), "2026-01-01")


def run_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ratings, store the clean table and the quarantine, return the stored table."""
    from quarry.workspace import job_folder

    out = job_folder(spark, "ratings-load")
    good, bad = validated_ratings(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "raters"), _t(spark, data_dir, "movies"))
    good.write.mode("overwrite").parquet(f"{out}/ratings")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_DISTINCT = "r AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings)"
_ITEM = """item AS (SELECT movie_id FROM (SELECT movie_id, count(*) n FROM r GROUP BY movie_id)
                ORDER BY n DESC, movie_id LIMIT 1)"""
_BAND = """CASE WHEN {a} IS NULL OR {a} <= 0 THEN NULL WHEN {a} >= 56 THEN 56 WHEN {a} >= 50 THEN 50
 WHEN {a} >= 45 THEN 45 WHEN {a} >= 35 THEN 35 WHEN {a} >= 25 THEN 25 WHEN {a} >= 18 THEN 18 ELSE 1 END"""

MOVIE_AUDIENCE_SQL = f"""
WITH {_DISTINCT}, {_ITEM}
SELECT u.user_id, u.gender, u.age, u.occupation_id FROM raters u
WHERE u.user_id IN (SELECT user_id FROM r WHERE movie_id = (SELECT movie_id FROM item))
"""

AUDIENCE_BREAKDOWN_SQL = f"""
WITH {_DISTINCT}, {_ITEM}
SELECT upper(trim(u.gender)) AS gender, CAST({_BAND.format(a="u.age")} AS INTEGER) AS age_band, count(*) AS ratings
FROM r JOIN raters u ON r.user_id = u.user_id
WHERE r.movie_id = (SELECT movie_id FROM item)
GROUP BY 1, 2
"""

TOP_RATED_SQL = f"""
WITH {_DISTINCT}
SELECT s.movie_id, m.title, s.mean_rating, s.ratings FROM
 (SELECT movie_id, avg(rating) AS mean_rating, count(*) AS ratings FROM r GROUP BY movie_id
  ORDER BY mean_rating DESC, movie_id LIMIT 10) s
LEFT JOIN movies m ON m.movie_id = s.movie_id
"""

MOST_RATED_SQL = f"""
WITH {_DISTINCT}
SELECT s.movie_id, m.title, s.ratings FROM
 (SELECT movie_id, count(*) AS ratings FROM r GROUP BY movie_id ORDER BY ratings DESC, movie_id LIMIT 10) s
LEFT JOIN movies m ON m.movie_id = s.movie_id
"""

TOP_RATED_BY_GENDER_SQL = f"""
WITH {_DISTINCT},
g AS (SELECT upper(trim(u.gender)) AS gender, r.movie_id, avg(r.rating) AS mean_rating, count(*) AS ratings
      FROM r JOIN raters u ON u.user_id = r.user_id WHERE upper(trim(u.gender)) IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY gender ORDER BY mean_rating DESC, movie_id DESC) AS INTEGER) AS rank FROM g)
SELECT k.gender, k.movie_id, m.title, k.mean_rating, k.ratings, k.rank
FROM k LEFT JOIN movies m ON m.movie_id = k.movie_id WHERE rank <= 10
"""

MOST_RATED_IN_COHORT_SQL = f"""
WITH {_DISTINCT}
SELECT s.movie_id, m.title, s.ratings FROM
 (SELECT movie_id, count(*) AS ratings FROM r
  WHERE user_id IN (SELECT user_id FROM raters WHERE age >= 18 AND age < 35)
  GROUP BY movie_id ORDER BY ratings DESC, movie_id LIMIT 10) s
LEFT JOIN movies m ON m.movie_id = s.movie_id
"""

LATEST_RATINGS_SQL = f"""
WITH {_DISTINCT}
SELECT user_id, movie_id, rating, rated_at FROM r
ORDER BY rated_at DESC, rating DESC, user_id, movie_id LIMIT 10
"""

RATER_AGE_BANDS_SQL = f"""
SELECT user_id, age, CAST({_BAND.format(a="age")} AS INTEGER) AS age_band FROM raters
"""

KFOLD_SPLIT_SQL = f"""
WITH {_DISTINCT},
n AS (SELECT floor(count(*) / 5) AS size FROM r),
p AS (SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id, rating) AS pos FROM r)
SELECT user_id, movie_id, rating, rated_at,
       CAST(CASE WHEN size > 0 THEN least(5, ceil(pos / size)) ELSE 5 END AS INTEGER) AS fold
FROM p, n
"""

HOLDOUT_PER_USER_SQL = f"""
WITH {_DISTINCT}
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) BETWEEN 1 AND 10
            THEN 'test' ELSE 'train' END AS split
FROM r
"""

RATER_MOVIE_LISTS_SQL = f"""
WITH {_DISTINCT}
SELECT user_id, list_sort(list(movie_id)) AS movies_all, list_sort(list(DISTINCT movie_id)) AS movies_distinct
FROM r GROUP BY user_id
"""

RATINGS_LOAD_SQL = f"""
WITH {_DISTINCT}
SELECT user_id, movie_id, rating, make_timestamp(rated_at * 1000000) AS rated_at FROM r
WHERE rating BETWEEN 1 AND 5
  AND user_id IN (SELECT user_id FROM raters) AND movie_id IN (SELECT movie_id FROM movies)
"""

RATER_RATING_SUMMARY_SQL = f"""
WITH {_DISTINCT}
SELECT user_id, CAST(sum(rating) AS BIGINT) AS total, avg(rating) AS mean, max(rating) AS max, min(rating) AS min,
       count(rating) AS count, count(DISTINCT movie_id) AS movies, DATE '2026-01-01' AS report_date
FROM r GROUP BY user_id
"""
