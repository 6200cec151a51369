"""Streaming rating jobs: enrichment with the static catalogue, a stream-stream
join with rater profiles, and running per-movie summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.store import KeyedTable, newest
from quarry.sources.tables import read_table, read_table_stream
from quarry.streaming.runner import each_batch, run_available
from quarry.workspace import job_folder


def _append_to_folder(spark: SparkSession, df: DataFrame, name: str, folder: str | None) -> DataFrame:
    folder = folder or job_folder(spark, name)
    run_available(df.writeStream.format("parquet").option("path", f"{folder}/out").outputMode("append"), f"{folder}/checkpoint")
    return spark.read.schema(df.schema).parquet(f"{folder}/out")


def run_with_titles(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Ratings stream left-joined to the movie catalogue, appended to a folder sink."""
    ratings = read_table_stream(spark, data_dir, "ratings", max_files)
    movies = read_table(spark, data_dir, "movies").select("movie_id", "title", "genres")
    enriched = ratings.join(movies, "movie_id", "left").select(
        "user_id", "movie_id", "rating", F.timestamp_seconds("rated_at").alias("rated_at"), "title", "genres"
    )
    return _append_to_folder(spark, enriched, "ratings-titles", folder)


def run_rater_join(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Inner join of the raters stream and the ratings stream on user id.

    Neither side has an event time that bounds matches, so both sides stay in
    the join state; the result is complete whatever the arrival order.
    """
    raters = read_table_stream(spark, data_dir, "raters", max_files).select("user_id", "gender", "age")
    ratings = read_table_stream(spark, data_dir, "ratings", max_files)
    joined = raters.join(ratings, "user_id", "inner").select("user_id", "gender", "age", "movie_id", "rating", "rated_at")
    return _append_to_folder(spark, joined, "rater-join", folder)


def run_running_summary(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Running count and mean rating per movie, upserted into a stored table each batch."""
    ratings = read_table_stream(spark, data_dir, "ratings", max_files)
    summary = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))
    folder = folder or job_folder(spark, "movie-summary")
    table = KeyedTable(spark, f"{folder}/table", "movie_id bigint, ratings bigint, mean_rating double", newest("movie_id"))
    run_available(summary.writeStream.outputMode("update").foreachBatch(each_batch(table.change)), f"{folder}/checkpoint")
    return table.read()


WITH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, make_timestamp(r.rated_at * 1000000) AS rated_at, m.title, m.genres
FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id
"""

RATER_JOIN_SQL = """
SELECT u.user_id, u.gender, u.age, r.movie_id, r.rating, r.rated_at FROM raters u JOIN ratings r ON r.user_id = u.user_id
"""

RUNNING_SUMMARY_SQL = """
SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id
"""
