"""Player season statistics: cleaning raw season-total CSV lines, per-season
profiles, z-scores and scaled scores.

Statistics are per season with the population standard deviation. Season-level
aggregates are one row per season and measure, so they are joined back as a
broadcast: the number of seasons is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.logs import lines_of
from quarry.sources.tables import read_table
from quarry.workspace import stored

# Column names of a season-total line, in file order.
FIELDS = [
    "rk", "player", "pos", "age", "team", "g", "gs", "mp", "fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct",
    "fg2", "fg2a", "fg2_pct", "efg_pct", "ft", "fta", "ft_pct", "orb", "drb", "trb", "ast", "stl", "blk",
    "tov", "pf", "pts",
]
TEXT_FIELDS = {"player", "pos", "team"}
INT_FIELDS = {"rk", "age"}
# The nine scoring measures, and the one whose z-score is negated.
MEASURES = ["fg_pct", "ft_pct", "fg3", "trb", "ast", "stl", "blk", "tov", "pts"]
SCORES = ["fg", "ft", "fg3", "trb", "ast", "stl", "blk", "tov", "pts"]
NEGATED = {"tov"}
PREFIX = "season_totals_"


def clean_season_lines(lines: DataFrame) -> DataFrame:
    """Typed player rows tagged with the season from the file name.

    Header and comma-less lines are dropped, as are lines without 30 fields;
    '*' is removed from names and empty numbers become 0.
    """
    f = F.split("line", ",")
    rows = lines.where(F.col("line").contains(",")).withColumn("_f", f)
    rows = rows.where((F.size("_f") == 30) & (F.get(F.col("_f"), 1) != "Player"))
    cols: list[Column] = [
        "file_name",
        "line_no",
        F.regexp_extract("file_name", PREFIX + r"(\d{4})", 1).cast("int").alias("season"),
    ]
    for i, name in enumerate(FIELDS):
        raw = F.get(F.col("_f"), i)
        if name == "player":
            cols.append(F.replace(raw, F.lit("*"), F.lit("")).alias(name))
        elif name in TEXT_FIELDS:
            cols.append(raw.alias(name))
        else:
            kind = "int" if name in INT_FIELDS else "double"
            cols.append(F.when(F.trim(raw) == "", F.lit(0).cast(kind)).otherwise(raw.try_cast(kind)).alias(name))
    return rows.select(*cols)


def _num(c: str) -> Column:
    """A measure with NaN read as missing."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def season_profile(stats: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Count, mean, population deviation, max and min per season and measure."""
    long = stats.select(
        "season",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _num(m).alias("value")) for m in measures])).alias("_m"),
    ).select("season", "_m.measure", "_m.value")
    return long.groupBy("season", "measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sd"),
        F.max("value").alias("max"),
        F.min("value").alias("min"),
    )


def _z(x: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd != 0, (x - mean) / sd)


def z_scores(stats: DataFrame) -> DataFrame:
    """Nine per-season z-scores: shooting weighted by attempts, turnovers negated, and their sum."""
    pct_means = stats.groupBy("season").agg(F.avg(_num("fg_pct")).alias("_m_fg"), F.avg(_num("ft_pct")).alias("_m_ft"))
    rows = stats.join(F.broadcast(pct_means), "season").withColumns(
        {
            "_x_fg": (_num("fg_pct") - F.col("_m_fg")) * F.col("fga"),
            "_x_ft": (_num("ft_pct") - F.col("_m_ft")) * F.col("fta"),
            **{f"_x_{m}": _num(m) for m in SCORES[2:]},
        }
    )
    aggs = []
    for s in SCORES:
        aggs += [F.avg(f"_x_{s}").alias(f"_mu_{s}"), F.stddev_pop(f"_x_{s}").alias(f"_sd_{s}")]
    season_stats = rows.groupBy("season").agg(*aggs)
    joined = rows.join(F.broadcast(season_stats), "season")
    zs = {}
    for s in SCORES:
        z = _z(F.col(f"_x_{s}"), F.col(f"_mu_{s}"), F.col(f"_sd_{s}"))
        zs[f"z_{s}"] = -z if s in NEGATED else z
    out = joined.select("file_name", "line_no", "season", "player", "team", *[v.alias(k) for k, v in zs.items()])
    total = sum((F.col(f"z_{s}") for s in SCORES[1:]), F.col("z_fg"))
    return out.withColumn("z_total", total)


def normalized_scores(zscores: DataFrame) -> DataFrame:
    """Each z-score over the season's largest absolute z of that measure (-1..1), and their sum."""
    scale = zscores.groupBy("season").agg(
        *[F.greatest(F.abs(F.max(f"z_{s}")), F.abs(F.min(f"z_{s}"))).alias(f"_s_{s}") for s in SCORES]
    )
    joined = zscores.join(F.broadcast(scale), "season")
    ns = {f"n_{s}": F.when(F.col(f"_s_{s}") != 0, F.col(f"z_{s}") / F.col(f"_s_{s}")) for s in SCORES}
    out = joined.select("file_name", "line_no", "season", "player", *[v.alias(k) for k, v in ns.items()])
    return out.withColumn("n_total", sum((F.col(f"n_{s}") for s in SCORES[1:]), F.col("n_fg")))


def player_experience(stats: DataFrame) -> DataFrame:
    """Age minus the player's lowest recorded age, per row."""
    first = stats.groupBy("player").agg(F.min("age").alias("_min_age"))
    return stats.join(first, "player", "left").select(
        "file_name", "line_no", "season", "player", "age", (F.col("age") - F.col("_min_age")).cast("int").alias("experience")
    )


def player_progress(stats: DataFrame) -> DataFrame:
    """One row per season and player: experience, summed z and scaled scores, and their change since the player's season before.

    A traded player has a row for each team; their total row counts, or else the first row.
    """
    scores = z_scores(stats)
    totals = scores.select("file_name", "line_no", "season", "player", "team", "z_total")
    scaled = normalized_scores(scores).select("file_name", "line_no", "n_total")
    ages = player_experience(stats).select("file_name", "line_no", "age", "experience")
    rows = totals.join(scaled, ["file_name", "line_no"]).join(ages, ["file_name", "line_no"])
    first = F.struct(F.coalesce(F.col("team") != "TOT", F.lit(True)), "file_name", "line_no")
    chosen = rows.groupBy("player", "season").agg(F.min_by(F.struct("age", "experience", "z_total", "n_total"), first).alias("_r")).select("player", "season", "_r.*")
    earlier = Window.partitionBy("player").orderBy("season")
    return chosen.withColumns({f"{s}_change": F.col(f"{s}_total") - F.lag(f"{s}_total").over(earlier) for s in ("z", "n")})


def season_lines(text: DataFrame) -> DataFrame:
    """Raw season-file lines tagged with the year from the file name."""
    return lines_of(text, PREFIX).withColumn(
        "year", F.regexp_extract("file_name", PREFIX + r"(\d{4})", 1).cast("int")
    )


def files_by_year(staged: DataFrame) -> DataFrame:
    """Lines and distinct files per year of staged season lines."""
    return staged.groupBy("year").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))


# ---------------------------------------------------------------- jobs


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_season_lines(lines_of(read_table(spark, data_dir, "text_lines"), PREFIX))


def run_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed season rows."""
    return _clean(spark, data_dir)


def run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season profile of the nine measures."""
    return season_profile(_clean(spark, data_dir))


def run_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season z-scores."""
    return z_scores(stored(_clean(spark, data_dir), "seasons"))


def run_normalized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled per-season scores."""
    return normalized_scores(z_scores(stored(_clean(spark, data_dir), "seasons")))


def run_player_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years of experience per player season."""
    return player_experience(_clean(spark, data_dir))


def run_player_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress of every player from raw season files, as a stored table."""
    return stored(player_progress(stored(_clean(spark, data_dir), "seasons")), "player-progress")


def run_files_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage season lines into year folders, read them back through the partition column and count."""
    from quarry.sources.files import stage_by_year
    from quarry.workspace import job_folder

    out = f"{job_folder(spark, 'seasons-by-year')}/lines"
    stage_by_year(season_lines(read_table(spark, data_dir, "text_lines")), out)
    return files_by_year(spark.read.parquet(out))


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)


def _clean_sql() -> str:
    cols = []
    for i, name in enumerate(FIELDS, start=1):
        raw = f"f[{i}]"
        if name == "player":
            cols.append(f"replace({raw}, '*', '') AS player")
        elif name in TEXT_FIELDS:
            cols.append(f"{raw} AS {name}")
        else:
            kind = "INTEGER" if name in INT_FIELDS else "DOUBLE"
            cols.append(f"CASE WHEN trim({raw}) = '' THEN 0 ELSE TRY_CAST({raw} AS {kind}) END::{kind} AS {name}")
    return (
        "clean AS (SELECT file_name, line_no, CAST(regexp_extract(file_name, 'season_totals_(\\d{4})', 1) AS INTEGER) AS season, "
        + ", ".join(cols)
        + " FROM (SELECT file_name, line_no, string_split(line, ',') AS f FROM text_lines "
        "WHERE starts_with(file_name, 'season_totals_') AND contains(line, ',')) WHERE len(f) = 30 AND f[2] <> 'Player')"
    )


CLEAN_SQL = f"WITH {_clean_sql()} SELECT * FROM clean"

PROFILE_SQL = f"""
WITH {_clean_sql()},
l AS (SELECT season, unnest([{", ".join(f"'{m}'" for m in MEASURES)}]) AS measure,
             unnest([{", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END" for m in MEASURES)}]) AS value FROM clean)
SELECT season, measure, count(value) AS n, avg(value) AS mean, stddev_pop(value) AS sd, max(value) AS max, min(value) AS min
FROM l GROUP BY season, measure
"""

_Z_SQL = f"""
{_clean_sql()},
pm AS (SELECT season, avg(fg_pct) AS m_fg, avg(ft_pct) AS m_ft FROM clean GROUP BY season),
x AS (SELECT c.*, (fg_pct - m_fg) * fga AS x_fg, (ft_pct - m_ft) * fta AS x_ft,
             {", ".join(f"{m} AS x_{m}" for m in SCORES[2:])}
      FROM clean c JOIN pm USING (season)),
st AS (SELECT season, {", ".join(f"avg(x_{s}) AS mu_{s}, stddev_pop(x_{s}) AS sd_{s}" for s in SCORES)} FROM x GROUP BY season),
z AS (SELECT file_name, line_no, season, player, team,
             {", ".join(("-" if s in NEGATED else "") + f"CASE WHEN sd_{s} <> 0 THEN (x_{s} - mu_{s}) / sd_{s} END AS z_{s}" for s in SCORES)}
      FROM x JOIN st USING (season))"""

Z_SCORES_SQL = f"""
WITH {_Z_SQL}
SELECT *, {" + ".join(f"z_{s}" for s in SCORES)} AS z_total FROM z
"""

NORMALIZED_SCORES_SQL = f"""
WITH {_Z_SQL},
sc AS (SELECT season, {", ".join(f"greatest(abs(max(z_{s})), abs(min(z_{s}))) AS s_{s}" for s in SCORES)} FROM z GROUP BY season),
n AS (SELECT file_name, line_no, season, player,
             {", ".join(f"CASE WHEN s_{s} <> 0 THEN z_{s} / s_{s} END AS n_{s}" for s in SCORES)}
      FROM z JOIN sc USING (season))
SELECT *, {" + ".join(f"n_{s}" for s in SCORES)} AS n_total FROM n
"""

PLAYER_EXPERIENCE_SQL = f"""
WITH {_clean_sql()}
SELECT file_name, line_no, season, player, age, CAST(age - min(age) OVER (PARTITION BY player) AS INTEGER) AS experience
FROM clean
"""

PLAYER_PROGRESS_SQL = f"""
WITH {_Z_SQL},
sc AS (SELECT season, {", ".join(f"greatest(abs(max(z_{s})), abs(min(z_{s}))) AS s_{s}" for s in SCORES)} FROM z GROUP BY season),
n AS (SELECT z.*, {" + ".join(f"z_{s}" for s in SCORES)} AS z_total, {" + ".join(f"CASE WHEN s_{s} <> 0 THEN z_{s} / s_{s} END" for s in SCORES)} AS n_total FROM z JOIN sc USING (season)),
a AS (SELECT file_name, line_no, age, CAST(age - min(age) OVER (PARTITION BY player) AS INTEGER) AS experience FROM clean),
p AS (SELECT player, season, age, experience, z_total, n_total FROM n JOIN a USING (file_name, line_no)
      QUALIFY row_number() OVER (PARTITION BY player, season ORDER BY team <> 'TOT', file_name, line_no) = 1)
SELECT *, z_total - lag(z_total) OVER w AS z_change, n_total - lag(n_total) OVER w AS n_change FROM p WINDOW w AS (PARTITION BY player ORDER BY season)
"""

FILES_BY_YEAR_SQL = """
SELECT CAST(regexp_extract(file_name, 'season_totals_(\\d{4})', 1) AS INTEGER) AS year, count(*) AS lines,
       count(DISTINCT file_name) AS files
FROM text_lines WHERE starts_with(file_name, 'season_totals_') GROUP BY 1
"""
