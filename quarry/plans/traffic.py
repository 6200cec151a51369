"""Optical-port traffic enrichment: parse traffic CSV lines, attach port
locations and project them to Web Mercator heat-map points.

Traffic and location lines arrive as text files. The port key joins them:
device name without spaces, then ``|0`` + slot and ``|0`` + port (a literal 0,
not padding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.geo import mercator_x, mercator_y
from quarry.plans.logs import lines_of
from quarry.sources.tables import read_table

PORT_PATTERN = r"^EPON 0/(\d+)/(\d+)$"
RANGE_PATTERN = r"^(\d{12})-(\d{12})$"
LOCATION_PATTERN = r"^([^\t]*)\t\s*([-+]?\d+(?:\.\d+)?):([-+]?\d+(?:\.\d+)?)\s*$"


def _minute_time(text: Column) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyyMMddHHmm Z"))


def parse_port_traffic(lines: DataFrame) -> DataFrame:
    """Typed traffic rows; lines with a wrong field count or unparsable values are dropped."""
    f = F.transform(F.split("line", ","), lambda x: F.trim(x))
    port = F.get(f, 3)
    span = F.get(f, 4)
    cols = lines.select(
        "file_name",
        "line_no",
        F.size(f).alias("_n"),
        F.get(f, 0).alias("port_type"),
        F.get(f, 1).alias("district"),
        F.concat(
            F.regexp_replace(F.get(f, 2), " ", ""),
            F.lit("|0"),
            F.regexp_extract(port, PORT_PATTERN, 1),
            F.lit("|0"),
            F.regexp_extract(port, PORT_PATTERN, 2),
        ).alias("port_key"),
        port.rlike(PORT_PATTERN).alias("_port_ok"),
        _minute_time(F.regexp_extract(span, RANGE_PATTERN, 1)).alias("start_time"),
        _minute_time(F.regexp_extract(span, RANGE_PATTERN, 2)).alias("end_time"),
        *[F.get(f, i).try_cast("double").alias(n) for i, n in zip(range(5, 9), ["in_peak", "in_mean", "out_peak", "out_mean"])],
    )
    ok = (
        (F.col("_n") == 9)
        & F.col("_port_ok")
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & F.col("in_peak").isNotNull()
        & F.col("in_mean").isNotNull()
        & F.col("out_peak").isNotNull()
        & F.col("out_mean").isNotNull()
    )
    return cols.where(ok).drop("_n", "_port_ok")


def parse_port_locations(lines: DataFrame) -> DataFrame:
    """Port key with longitude and latitude; lines without both numbers are dropped."""
    return lines.where(F.col("line").rlike(LOCATION_PATTERN)).select(
        F.regexp_extract("line", LOCATION_PATTERN, 1).alias("port_key"),
        F.regexp_extract("line", LOCATION_PATTERN, 2).cast("double").alias("lon"),
        F.regexp_extract("line", LOCATION_PATTERN, 3).cast("double").alias("lat"),
    )


def locate_traffic(traffic: DataFrame, locations: DataFrame) -> DataFrame:
    """Traffic rows joined to their port's location(s), with the site name."""
    joined = traffic.join(locations, "port_key", "inner")
    return joined.select(
        "file_name",
        "line_no",
        "port_key",
        F.substring_index("port_key", "/", 1).alias("site"),
        "start_time",
        "lon",
        "lat",
        "in_mean",
        "out_mean",
    )


def heatmap_points(located: DataFrame) -> DataFrame:
    """Web Mercator points rounded half up to seven places."""
    return located.select(
        "port_key",
        "start_time",
        F.round(mercator_x(F.col("lon")), 7).alias("x"),
        F.round(mercator_y(F.col("lat")), 7).alias("y"),
        "in_mean",
        "out_mean",
    )


# ---------------------------------------------------------------- jobs


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    text = read_table(spark, data_dir, "text_lines")
    return parse_port_traffic(lines_of(text, "ponport-")), parse_port_locations(lines_of(text, "oltport_location"))


def run_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed traffic rows."""
    return parse_port_traffic(lines_of(read_table(spark, data_dir, "text_lines"), "ponport-"))


def run_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows with port coordinates."""
    return locate_traffic(*_parts(spark, data_dir))


def run_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map points, appended to a stored points table and read back.

    The store is a Parquet table below the checkpoint root; ``append_jdbc`` in
    ``quarry.sources.files`` writes the same rows to a database table in batches.
    """
    from quarry.workspace import job_folder

    points = heatmap_points(locate_traffic(*_parts(spark, data_dir)))
    out = f"{job_folder(spark, 'heatmap')}/points"
    points.write.mode("append").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_TRAFFIC = f"""t AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM text_lines
  WHERE starts_with(file_name, 'ponport-')),
tp AS (
  SELECT file_name, line_no, f[1] AS port_type, f[2] AS district,
         replace(f[3], ' ', '') || '|0' || regexp_extract(f[4], '{PORT_PATTERN}', 1) || '|0' || regexp_extract(f[4], '{PORT_PATTERN}', 2) AS port_key,
         try_strptime(regexp_extract(f[5], '{RANGE_PATTERN}', 1), '%Y%m%d%H%M') AS start_time,
         try_strptime(regexp_extract(f[5], '{RANGE_PATTERN}', 2), '%Y%m%d%H%M') AS end_time,
         TRY_CAST(f[6] AS DOUBLE) AS in_peak, TRY_CAST(f[7] AS DOUBLE) AS in_mean,
         TRY_CAST(f[8] AS DOUBLE) AS out_peak, TRY_CAST(f[9] AS DOUBLE) AS out_mean
  FROM t WHERE len(f) = 9 AND regexp_matches(f[4], '{PORT_PATTERN}')),
tr AS (SELECT * FROM tp WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND in_peak IS NOT NULL
         AND in_mean IS NOT NULL AND out_peak IS NOT NULL AND out_mean IS NOT NULL),
loc AS (
  SELECT regexp_extract(line, '{LOCATION_PATTERN}', 1) AS port_key,
         CAST(regexp_extract(line, '{LOCATION_PATTERN}', 2) AS DOUBLE) AS lon,
         CAST(regexp_extract(line, '{LOCATION_PATTERN}', 3) AS DOUBLE) AS lat
  FROM text_lines WHERE starts_with(file_name, 'oltport_location') AND regexp_matches(line, '{LOCATION_PATTERN}'))"""

PARSE_SQL = f"""
WITH {_TRAFFIC}
SELECT * FROM tr
"""

LOCATE_SQL = f"""
WITH {_TRAFFIC}
SELECT tr.file_name, tr.line_no, tr.port_key, split_part(tr.port_key, '/', 1) AS site, tr.start_time,
       loc.lon, loc.lat, tr.in_mean, tr.out_mean
FROM tr JOIN loc ON loc.port_key = tr.port_key
"""

HEATMAP_SQL = f"""
WITH {_TRAFFIC}
SELECT tr.port_key, tr.start_time, round(loc.lon * 20037508.34 / 180, 7) AS x,
       round(ln(tan((90 + loc.lat) * pi() / 360)) * 20037508.34 / pi(), 7) AS y, tr.in_mean, tr.out_mean
FROM tr JOIN loc ON loc.port_key = tr.port_key
"""
