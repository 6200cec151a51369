import os

import pytest

from quarry.plans import logs as G
from quarry.plans import seasons as S
from quarry.plans import traffic as T
from tests.oracle import assert_matches

ORACLES = [
    (G.run_access_log_parse, G.ACCESS_LOG_PARSE_SQL),
    (G.run_access_log_usage, G.ACCESS_LOG_USAGE_SQL),
    (G.run_payment_log_filter, G.PAYMENT_LOG_FILTER_SQL),
    (G.run_service_log_report, G.SERVICE_LOG_REPORT_SQL),
    (G.run_word_count, G.WORD_COUNT_SQL),
    (G.run_file_line_stats, G.FILE_LINE_STATS_SQL),
    (T.run_parse, T.PARSE_SQL),
    (T.run_locate, T.LOCATE_SQL),
    (T.run_heatmap, T.HEATMAP_SQL),
    (S.run_clean, S.CLEAN_SQL),
    (S.run_profile, S.PROFILE_SQL),
    (S.run_z_scores, S.Z_SCORES_SQL),
    (S.run_normalized_scores, S.NORMALIZED_SCORES_SQL),
    (S.run_player_experience, S.PLAYER_EXPERIENCE_SQL),
    (S.run_files_by_year, S.FILES_BY_YEAR_SQL),
    (S.run_player_progress, S.PLAYER_PROGRESS_SQL),
]
IDS = [j.__module__.split(".")[-1] + "." + j.__name__ for j, _ in ORACLES]


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert assert_matches(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", ORACLES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches(job(spark, odd), sql, odd)


TEXT = "file_name string, line_no bigint, line string"


def test_access_log_usage_keys(spark):
    lines = spark.createDataFrame(
        [
            ("access-x", 1, '1.2.3.4 - bob [02/Mar/2026:08:02:40 +0800] "GET / HTTP/1.1" 200 315 "-" "a"'),
            ("access-x", 2, '1.2.3.4 - bob [02/Mar/2026:08:02:41 +0800] "GET / HTTP/1.1" 200 306 "-" "a" "-"'),
            ("access-x", 3, '1.2.3.4 - - [02/Mar/2026:08:02:42 +0800] "GET / HTTP/1.1" 304 - "-" "a"'),
            ("access-x", 4, "-- rotated --"),
            ("access-x", 5, '1.2.3.5 - ann [02/Mar/2026:08:02:43 +0800] "GET /b HTTP/1.1" 200 315 "-" "a"'),
        ],
        TEXT,
    )
    got = {(r.ip, r.user, r.request): (r.requests, r.bytes) for r in G.access_log_usage(lines).collect()}
    assert got == {
        ("1.2.3.4", "bob", "GET / HTTP/1.1"): (2, 621),
        (None, None, None): (2, 0),
        ("1.2.3.5", "ann", "GET /b HTTP/1.1"): (1, 315),
    }
    parsed, bad = G.access_log_table(lines)
    assert [r.line_no for r in bad.collect()] == [4]
    assert str(parsed.where("line_no = 1").first().ts) == "2026-03-02 00:02:40"


def test_payment_rules(spark):
    # Log lines made up for the test.
    lines = spark.createDataFrame(
        [
            ("payment-x", 1, "2026-03-02 00:01:47,486 [INFO] [A.java] : 40 -- no:1；t: >>> Payment >>> [248]ms"),
            ("payment-x", 2, "2026-03-02 00:16:27,909 [DEBUG] [H.java] : 12 -- heartbeat ok"),
            ("payment-x", 3, "2026-03-02 00:34:02,971 [WARN] [B.java] : 94 -- no:4,queryAccountNo response:"
             "<head><errCode>0002</errCode><errDesc>not bound"),
        ],
        TEXT,
    )
    got = {r.line_no: (r.rule, r.operation, r.latency_ms, r.err_code, r.err_desc) for r in G.filter_payment_log(lines).collect()}
    assert got == {1: ("latency", "Payment", 248, None, None), 3: ("error", "queryAccountNo", None, "0002", "not bound")}


def test_word_count_drops_empty_tokens(spark):
    from quarry.operators.relational import word_count

    df = spark.createDataFrame([("Hello Spark Hello Scala",), ("Hello  Hadoop ",), ("Hello Flink",), ("Spark is Awesome",)], "line string")
    got = {r.word: r["count"] for r in word_count(df, "line").collect()}
    assert got == {"Hello": 4, "Spark": 2, "Scala": 1, "Hadoop": 1, "Flink": 1, "is": 1, "Awesome": 1}


def test_z_score_constant_measure_is_null(spark):
    header = ",".join(["Rk", "Player"] + ["x"] * 28)
    def row(rk, name, pts):
        return ",".join([str(rk), name, "C", "22", "T"] + ["1"] * 5 + [".5"] + ["1"] * 18 + [str(pts)])

    lines = spark.createDataFrame(
        [("season_totals_2016.n", 1, header), ("season_totals_2016.n", 2, row(1, "A*", 10)),
         ("season_totals_2016.n", 3, row(2, "B", 20)), ("season_totals_2016.n", 4, "")],
        TEXT,
    )
    z = S.z_scores(S.clean_season_lines(lines)).orderBy("line_no").collect()
    assert [r.player for r in z] == ["A", "B"]
    assert [r.z_pts for r in z] == [-1.0, 1.0]
    assert z[0].z_trb is None and z[0].z_total is None


def test_z_score_worked_value(spark):
    from pyspark.sql import functions as F

    from quarry.plans.seasons import _z

    row = spark.range(1).select(_z(F.lit(7.1), F.lit(4.5), F.lit(1.3)).alias("z")).first()
    assert row.z == pytest.approx(2.0)
