"""Log mining over landed text files: web access logs and payment-service logs.

Lines are matched with anchored regular expressions evaluated inside Spark;
lines that do not match are set aside, never guessed at.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import word_count
from quarry.sources.tables import read_table

# Combined log format: ip ident user [time] "request" status bytes "referrer" "agent", then anything.
ACCESS_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"([^"]*)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"(.*)$'
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Payment-service line: 'yyyy-MM-dd HH:mm:ss,SSS [LEVEL] [Class.java] : N -- message'.
PAYMENT_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) \[([A-Za-z]+)\] \[([^\]]*)\] : (\d+) -- (.*)$"
LATENCY_PATTERN = r">>> ([A-Za-z]+) >>> \[(\d+)\]ms"
ERROR_CODE_PATTERN = r"<errCode>([^<]*)</errCode>"
ERROR_DESC_PATTERN = r"<errDesc>([^<]*)"
ERROR_OPERATION_PATTERN = r"(\w+) response:"


def lines_of(text: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix``."""
    return text.where(F.col("file_name").startswith(prefix))


def match_groups(line: str, pattern: str) -> Column:
    """All groups of a pattern that spans a whole line, by one match: an array with group i at i, only the line without a match.

    The groups are joined by line breaks, which a line can't hold.
    """
    groups = "".join(f"\n${i}" for i in range(1, re.compile(pattern).groups + 1))
    return F.split(F.regexp_replace(line, F.lit(pattern), F.lit(groups)), "\n")


def access_log_columns(lines: DataFrame) -> DataFrame:
    """Add parsed access-log columns and a ``parsed`` flag."""
    lines = lines.withColumn("_g", match_groups("line", ACCESS_PATTERN))
    matched = F.size("_g") > 1

    def g(i: int) -> Column:
        return F.when(matched, F.get("_g", i)).otherwise("")

    ts = F.try_to_timestamp(g(4), F.lit(ACCESS_TIME_FORMAT))
    parsed = matched & ts.isNotNull()
    bytes_ = F.when(g(7) == "-", F.lit(0)).otherwise(g(7).try_cast("bigint"))
    return lines.withColumns(
        {
            "parsed": F.coalesce(parsed, F.lit(False)),
            "ip": g(1),
            "ident": g(2),
            "user": g(3),
            "ts": ts,
            "request": g(5),
            "status": g(6).try_cast("int"),
            "bytes": bytes_,
            "referrer": g(8),
            "agent": g(9),
        }
    ).drop("_g")


ACCESS_COLUMNS = ["file_name", "line_no", "ip", "ident", "user", "ts", "request", "status", "bytes", "referrer", "agent"]


def access_log_table(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed access-log rows and the quarantine of lines that do not parse."""
    cols = access_log_columns(lines)
    good = cols.where("parsed").select(*ACCESS_COLUMNS)
    bad = cols.where(~F.col("parsed")).select("file_name", "line_no", "line")
    return good, bad


def access_log_usage(lines: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unparsed lines share the all-NULL key."""
    cols = access_log_columns(lines)
    keyed = F.col("parsed") & (F.col("user") != "-")
    null = F.lit(None).cast("string")
    k = {name: F.when(keyed, F.col(name)).otherwise(null) for name in ("ip", "user", "request")}
    return cols.groupBy(k["ip"].alias("ip"), k["user"].alias("user"), k["request"].alias("request")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("parsed"), F.col("bytes")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def payment_columns(lines: DataFrame) -> DataFrame:
    """Add header fields, the matched rule and the rule's fields to payment-log lines."""
    lines = lines.withColumn("_h", match_groups("line", PAYMENT_PATTERN))
    has_header = F.size("_h") > 1
    h = lambda i: F.when(has_header, F.get("_h", i))
    message = h(5)
    is_latency = message.rlike(LATENCY_PATTERN)
    is_error = message.rlike(ERROR_CODE_PATTERN) & message.contains("<errDesc>")
    rule = F.when(is_latency, F.lit("latency")).when(is_error, F.lit("error"))
    latency = F.col("rule") == "latency"
    error = F.col("rule") == "error"
    out = lines.withColumns(
        {
            "log_time": F.try_to_timestamp(F.concat(h(1), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss,SSS Z")),
            "level": h(2),
            "message": message,
            "rule": rule,
        }
    ).drop("_h")
    m = F.col("message")
    return out.withColumns(
        {
            "operation": F.when(latency, F.regexp_extract(m, LATENCY_PATTERN, 1)).when(
                error, F.nullif(F.regexp_extract(m, ERROR_OPERATION_PATTERN, 1), F.lit(""))
            ),
            "latency_ms": F.when(latency, F.regexp_extract(m, LATENCY_PATTERN, 2).try_cast("bigint")),
            "err_code": F.when(error, F.regexp_extract(m, ERROR_CODE_PATTERN, 1)),
            "err_desc": F.when(error, F.regexp_extract(m, ERROR_DESC_PATTERN, 1)),
        }
    )


def filter_payment_log(lines: DataFrame) -> DataFrame:
    """Payment-log lines reporting a latency or an error code, with the rule and operation named."""
    return payment_columns(lines).where(F.col("rule").isNotNull() & F.col("log_time").isNotNull())


def service_log_report(lines: DataFrame, slow_ms: int = 500) -> DataFrame:
    """Per-operation latency statistics, slow-call count, error count and error codes."""
    cols = payment_columns(lines).where(F.col("rule").isNotNull() & F.col("operation").isNotNull())
    latency = F.col("rule") == "latency"
    return cols.groupBy("operation").agg(
        F.count_if(latency).alias("latency_lines"),
        F.avg(F.when(latency, F.col("latency_ms"))).alias("avg_ms"),
        F.max(F.when(latency, F.col("latency_ms"))).alias("max_ms"),
        F.count_if(latency & (F.col("latency_ms") > slow_ms)).alias("slow_lines"),
        F.count_if(F.col("rule") == "error").alias("error_lines"),
        F.sort_array(F.collect_set(F.when(F.col("rule") == "error", F.col("err_code")))).alias("codes"),
    )


def file_line_stats(text: DataFrame) -> DataFrame:
    """Line count, characters, longest line and empty lines per file."""
    n = F.length("line")
    return text.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("chars"),
        F.max(n).alias("longest"),
        F.count_if(n == 0).alias("empty_lines"),
    )


# ---------------------------------------------------------------- jobs


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def run_access_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed access-log lines; the rest go to a quarantine folder."""
    from quarry.workspace import job_folder

    good, bad = access_log_table(lines_of(_text(spark, data_dir), "access-"))
    bad.write.mode("overwrite").parquet(f"{job_folder(spark, 'access-quarantine')}/quarantine")
    return good


def run_access_log_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per client, user and request."""
    return access_log_usage(lines_of(_text(spark, data_dir), "access-"))


def run_payment_log_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency and error lines of the payment service, also written as text to a fresh folder."""
    from quarry.workspace import job_folder

    kept = filter_payment_log(lines_of(_text(spark, data_dir), "payment-"))
    kept.select("line").write.mode("overwrite").text(f"{job_folder(spark, 'payment-kept')}/lines")
    return kept.select("file_name", "line_no", "log_time", "level", "rule", "operation", "latency_ms", "err_code", "err_desc")


def run_service_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-operation latency and error report."""
    return service_log_report(lines_of(_text(spark, data_dir), "payment-"))


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the payment-service logs."""
    return word_count(lines_of(_text(spark, data_dir), "payment-"), "line")


def run_file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file line statistics."""
    return file_line_stats(_text(spark, data_dir))


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_ACCESS_SQL_PATTERN = ACCESS_PATTERN.replace("'", "''")
_ACCESS = f"""a AS (
  SELECT file_name, line_no, line,
         regexp_matches(line, '{_ACCESS_SQL_PATTERN}')
           AND try_strptime(regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 4), '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AS parsed,
         regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 1) AS ip,
         regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 2) AS ident,
         regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 3) AS "user",
         CAST(try_strptime(regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 4), '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts,
         regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 5) AS request,
         TRY_CAST(regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 6) AS INTEGER) AS status,
         CASE WHEN regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 7) = '-' THEN 0
              ELSE TRY_CAST(regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 7) AS BIGINT) END AS bytes,
         regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 8) AS referrer,
         regexp_extract(line, '{_ACCESS_SQL_PATTERN}', 9) AS agent
  FROM text_lines WHERE starts_with(file_name, 'access-'))"""

ACCESS_LOG_PARSE_SQL = f"""
WITH {_ACCESS}
SELECT file_name, line_no, ip, ident, "user", ts, request, status, bytes, referrer, agent FROM a WHERE parsed
"""

ACCESS_LOG_USAGE_SQL = f"""
WITH {_ACCESS}
SELECT CASE WHEN parsed AND "user" <> '-' THEN ip END AS ip,
       CASE WHEN parsed AND "user" <> '-' THEN "user" END AS "user",
       CASE WHEN parsed AND "user" <> '-' THEN request END AS request,
       count(*) AS requests, CAST(coalesce(sum(CASE WHEN parsed THEN bytes ELSE 0 END), 0) AS BIGINT) AS bytes
FROM a GROUP BY 1, 2, 3
"""

_PAY = f"""h AS (
  SELECT file_name, line_no, line,
         regexp_extract(line, '{PAYMENT_PATTERN}', 1) AS t, regexp_extract(line, '{PAYMENT_PATTERN}', 2) AS level,
         regexp_extract(line, '{PAYMENT_PATTERN}', 5) AS msg
  FROM text_lines WHERE starts_with(file_name, 'payment-') AND regexp_matches(line, '{PAYMENT_PATTERN}')),
r AS (
  SELECT *, CASE WHEN regexp_matches(msg, '{LATENCY_PATTERN}') THEN 'latency'
                 WHEN regexp_matches(msg, '{ERROR_CODE_PATTERN}') AND contains(msg, '<errDesc>') THEN 'error' END AS rule
  FROM h),
p AS (
  SELECT file_name, line_no, strptime(t, '%Y-%m-%d %H:%M:%S,%g') AS log_time, level, rule,
         CASE WHEN rule = 'latency' THEN regexp_extract(msg, '{LATENCY_PATTERN}', 1)
              ELSE nullif(regexp_extract(msg, '([A-Za-z0-9_]+) response:', 1), '') END AS operation,
         CASE WHEN rule = 'latency' THEN CAST(regexp_extract(msg, '{LATENCY_PATTERN}', 2) AS BIGINT) END AS latency_ms,
         CASE WHEN rule = 'error' THEN regexp_extract(msg, '{ERROR_CODE_PATTERN}', 1) END AS err_code,
         CASE WHEN rule = 'error' THEN regexp_extract(msg, '{ERROR_DESC_PATTERN}', 1) END AS err_desc
  FROM r WHERE rule IS NOT NULL)"""

PAYMENT_LOG_FILTER_SQL = f"""
WITH {_PAY}
SELECT * FROM p
"""

SERVICE_LOG_REPORT_SQL = f"""
WITH {_PAY}
SELECT operation, count(*) FILTER (WHERE rule = 'latency') AS latency_lines,
       avg(latency_ms) FILTER (WHERE rule = 'latency') AS avg_ms,
       max(latency_ms) FILTER (WHERE rule = 'latency') AS max_ms,
       count(*) FILTER (WHERE rule = 'latency' AND latency_ms > 500) AS slow_lines,
       count(*) FILTER (WHERE rule = 'error') AS error_lines,
       coalesce(list_sort(list(DISTINCT err_code) FILTER (WHERE rule = 'error' AND err_code IS NOT NULL)), []) AS codes
FROM p WHERE operation IS NOT NULL GROUP BY operation
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(line, ' ')) AS word FROM text_lines WHERE starts_with(file_name, 'payment-'))
WHERE word <> '' GROUP BY word
"""

FILE_LINE_STATS_SQL = """
SELECT file_name, count(*) AS lines, CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS chars,
       CAST(max(length(line)) AS INTEGER) AS longest, count(*) FILTER (WHERE length(line) = 0) AS empty_lines
FROM text_lines GROUP BY file_name
"""
