"""Running word counts over log files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import tokenize
from quarry.operators.store import KeyedTable, newest
from quarry.sources.tables import read_table_stream
from quarry.streaming.general import windowed_counts
from quarry.streaming.runner import each_batch, run_available
from quarry.workspace import job_folder


def running_word_count(lines: DataFrame, min_count: int = 1) -> DataFrame:
    """Counts of single-space-separated tokens, keeping those seen at least ``min_count`` times."""
    words = tokenize(lines.select("line"), "line")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= min_count)


def run_word_count_stream(spark: SparkSession, data_dir: str, min_count: int = 100, prefix: str = "payment-",
                          max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Keep the counts of words seen at least ``min_count`` times; each batch stores only the counts it changes."""
    lines = read_table_stream(spark, data_dir, "text_lines", max_files).where(F.col("file_name").startswith(prefix))
    counts = running_word_count(lines, min_count)
    folder = folder or job_folder(spark, "word-count")
    table = KeyedTable(spark, f"{folder}/table", "word string, count bigint", newest("word"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(each_batch(table.change)), f"{folder}/checkpoint")
    return table.read()


def run_word_windows_stream(spark: SparkSession, data_dir: str, prefix: str = "payment-",
                            max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Words per ten-minute window, one starting every five minutes, by the time each line begins with.

    No line is too late: there is no watermark, and a batch stores only the windows it changes.
    """
    lines = read_table_stream(spark, data_dir, "text_lines", max_files).where(F.col("file_name").startswith(prefix))
    stamp = F.regexp_extract("line", r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}", 0)
    arrived = F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss,SSS Z"))
    words = lines.select(arrived.alias("arrived"), F.explode(F.split("line", " ")).alias("word")).where("arrived is not null and word != ''")
    counts = windowed_counts(words, "arrived", ["word"], "10 minutes", "5 minutes")
    folder = folder or job_folder(spark, "word-windows")
    schema = "window_start timestamp, window_end timestamp, word string, count bigint"
    table = KeyedTable(spark, f"{folder}/table", schema, newest("window_start", "word"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(each_batch(table.change)), f"{folder}/checkpoint")
    return table.read()


WORD_WINDOWS_STREAM_SQL = r"""
WITH l AS (SELECT line, try_strptime(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}'), '%Y-%m-%d %H:%M:%S,%g') AS t
           FROM text_lines WHERE starts_with(file_name, 'payment-')),
w AS (SELECT CAST(floor(epoch_ms(t) / 300000) AS BIGINT) AS slot, unnest(string_split(line, ' ')) AS word FROM l WHERE t IS NOT NULL)
SELECT make_timestamp((slot - i) * 300000000) AS window_start, make_timestamp((slot - i + 2) * 300000000) AS window_end,
       word, count(*) AS count
FROM w, range(0, 2) r(i) WHERE word <> '' GROUP BY ALL
"""

WORD_COUNT_STREAM_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE starts_with(file_name, 'payment-'))
WHERE word <> '' GROUP BY word HAVING count(*) >= 100
"""
