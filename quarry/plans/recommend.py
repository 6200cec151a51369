"""Movies to recommend to every rater, from a factorisation of their ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.ratings import distinct_ratings, kfold_split
from quarry.sources.tables import read_table
from quarry.workspace import stored

BLOCK = 4096  # movies, and at most that many raters, whose products are formed together
SEED = 42


def train_factors(ratings: DataFrame, rank: int = 1, iters: int = 20, reg: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Explicit factorisation of ratings; returns (id, features) of the raters and of the movies."""
    als = ALS(rank=rank, maxIter=iters, regParam=reg, userCol="user_id", itemCol="movie_id", ratingCol="rating", seed=SEED)
    model = als.fit(ratings.withColumn("rating", F.col("rating").cast("float")))
    return model.userFactors, model.itemFactors


def best_of_block(raters: pd.DataFrame, movies: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest products of each rater among one block of movies, without those the rater has seen.

    Ties go to the lower movie id.
    """
    out = [pd.DataFrame({"user_id": [], "movie_id": [], "prediction": []})]
    if len(raters) and len(movies):
        movies = movies.sort_values("movie_id", ignore_index=True)
        ids, items = movies["movie_id"].to_numpy(), np.stack(movies["features"]).astype(float)
        for i in range(0, len(raters), 1000):
            some = raters.iloc[i : i + 1000]
            scores = np.stack(some["features"]).astype(float) @ items.T
            seen = some["seen"].map(lambda s: np.zeros(0, int) if s is None else np.asarray(s))
            scores[np.repeat(np.arange(len(some)), seen.map(len)), np.searchsorted(ids, np.concatenate(seen.tolist()).astype(ids.dtype))] = -np.inf
            least = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort([column, -scores[row, column], row])
            row, column = row[order], column[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            row, column = row[place < k], column[place < k]
            out.append(pd.DataFrame({"user_id": some["user_id"].to_numpy()[row], "movie_id": ids[column], "prediction": scores[row, column]}))
    return pd.concat(out).astype({"user_id": "int64", "movie_id": "int64", "prediction": "float64"})


def recommend(ratings: DataFrame, raters: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, place, movie_id, prediction): each rater's ``k`` unseen movies with the highest predicted rating.

    Blocks of raters meet blocks of movies, and only the best ``k`` of each pair of blocks leave it, so the
    table of all pairs never exists. ``raters`` and ``movies`` are (id, features) of a factorisation.
    """
    sizes = raters.agg(F.count(F.lit(1))).first()[0], movies.agg(F.count(F.lit(1))).first()[0]
    parts, blocks = (n // BLOCK + 1 for n in sizes)
    part_of, block_of = (lambda c, n=n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int") for n in (parts, blocks))
    seen = ratings.groupBy("user_id", block_of(F.col("movie_id").cast("int")).alias("block")).agg(F.collect_set("movie_id").alias("seen"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = raters.select(F.col("id").cast("bigint").alias("user_id"), "features", part_of("id").alias("part"), every(blocks).alias("block")).join(seen, ["user_id", "block"], "left")
    right = movies.select(F.col("id").cast("bigint").alias("movie_id"), "features", block_of("id").alias("block"), every(parts).alias("part"))

    def best(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return best_of_block(a, b, k)

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(best, "user_id bigint, movie_id bigint, prediction double")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("prediction"), "movie_id"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("user_id", "place", "movie_id", "prediction")


def run_movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten unseen movies for every rater, with titles."""
    ratings = stored(distinct_ratings(read_table(spark, data_dir, "ratings")), "ratings")
    best = recommend(ratings, *train_factors(ratings), k)
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    return best.join(titles, "movie_id", "left").select("user_id", "place", "movie_id", "title", "prediction")


def cross_validate(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Prediction error of the factorisation in each of ``k`` folds, beside that of predicting each movie's mean rating.

    ``scored_rows`` are those whose user and movie also occur outside the fold; both errors are taken over them
    and are null without any. Only one row per fold reaches the driver.
    """
    folds = stored(kfold_split(ratings, k), "folds")
    sizes, reports = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}, []
    for fold, held in sorted(sizes.items()):
        train, test = folds.where(F.col("fold") != fold), folds.where(F.col("fold") == fold)
        n = sum(sizes.values()) - held
        scored, baseline, error = 0, None, None
        if n:
            raters, movies = train_factors(train)
            means = train.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
            known = test.join(raters.select(F.col("id").cast("bigint").alias("user_id"), F.col("features").alias("u")), "user_id")
            known = known.join(movies.select(F.col("id").cast("bigint").alias("movie_id"), F.col("features").alias("m")), "movie_id").join(means, "movie_id")
            predicted = F.aggregate(F.zip_with("u", "m", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda total, x: total + x)
            rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("rating") - guess, F.lit(2.0))))
            scored, baseline, error = known.agg(F.count(F.lit(1)), rmse(F.col("mean")), rmse(predicted)).first()
        reports.append((fold, n, held, scored, baseline, error))
    return ratings.sparkSession.createDataFrame(reports, "fold int, train_rows bigint, test_rows bigint, scored_rows bigint, baseline_rmse double, model_rmse double")


def run_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the recommender over five folds of all ratings."""
    return cross_validate(read_table(spark, data_dir, "ratings"))
