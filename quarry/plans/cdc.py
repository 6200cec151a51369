"""Change-data-capture of the policy-credit table.

Messages are binlog change envelopes in JSON: ``data`` holds the new rows,
``old`` the previous values of the changed columns only, plus ``database``,
``table``, ``type`` (INSERT, UPDATE, DELETE, ALTER), and the source time ``es``
and sequence ``id``. A redelivered message repeats its offset and is handled
once. Payloads that are not valid JSON are set aside.

From these envelopes the module derives the flattened change rows, a
per-column audit, the current state of the table and rate-risk alerts; the
stream jobs run the same functions on each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, read_table_stream
from quarry.streaming.runner import each_batch, run_available
from quarry.workspace import job_folder

ENVELOPE_SCHEMA = (
    "data array<map<string,string>>, old array<map<string,string>>, database string, `table` string, "
    "type string, sql string, es bigint, ts bigint, id bigint, isDdl boolean, "
    "mysqlType map<string,string>, sqlType map<string,int>, _corrupt string"
)
RATE = "decimal(20,4)"
SOURCE_DB, SOURCE_TABLE = "credit_src", "policy_credit"
# Rate bands: R1 is [0.75, 0.80), R2 is [0.80, 1]; anything else, above 1 included, is G1.
R1_LOW, R2_LOW, R2_HIGH = "0.75", "0.80", "1"


def envelopes(messages: DataFrame) -> DataFrame:
    """Parsed envelopes with a ``valid`` flag; invalid JSON yields ``valid = false``."""
    j = F.from_json("payload", ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = messages.withColumn("m", j)
    valid = F.col("m").isNotNull() & F.col("m._corrupt").isNull()
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One message per offset.

    Redelivered copies are whole-row repeats, so a distinct removes them as a
    hash aggregation on the row itself.
    """
    return messages.select("msg_offset", "received_ts", "payload").distinct()


def _source_rows(env: DataFrame, types: list[str]) -> DataFrame:
    kept = env.where(
        F.col("valid")
        & (F.col("m.database") == SOURCE_DB)
        & (F.col("m.table") == SOURCE_TABLE)
        & F.col("m.type").isin(types)
    )
    return kept.select("msg_offset", "m.*").select(
        "msg_offset", "type", "es", "id", "old", F.posexplode("data").alias("row_pos", "row")
    )


def _load_time(c: Column) -> Column:
    return F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))


def _old(key: str) -> Column:
    return F.try_element_at(F.get(F.col("old"), F.col("row_pos")), F.lit(key))


def _has_old(key: str) -> Column:
    return F.coalesce(F.map_contains_key(F.get(F.col("old"), F.col("row_pos")), F.lit(key)), F.lit(False))


def _new(key: str) -> Column:
    return F.try_element_at(F.col("row"), F.lit(key))


def change_rows(messages: DataFrame) -> DataFrame:
    """One row per changed record, new values paired with old ones."""
    rows = _source_rows(envelopes(distinct_messages(messages)), ["INSERT", "UPDATE", "DELETE"])
    return rows.select(
        "msg_offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.col("type").alias("change_type"),
        F.timestamp_millis("es").alias("change_ts"),
        _new("p_num").alias("p_num"),
        _new("policy_status").alias("policy_status"),
        _new("mor_rate").try_cast(RATE).alias("mor_rate"),
        _load_time(_new("load_time")).alias("load_time"),
        _old("policy_status").alias("old_policy_status"),
        _old("mor_rate").try_cast(RATE).alias("old_mor_rate"),
        _has_old("mor_rate").alias("has_old_rate"),
    )


def rate_history(messages: DataFrame) -> DataFrame:
    """Every rate of each policy with the time it held; ``valid_to`` is NULL for a rate still in force.

    Changes count in source order, whatever order the messages arrive in. Repeating a rate extends its row; a
    delete or a change without a readable rate ends it.
    """
    rows = _source_rows(envelopes(distinct_messages(messages)), ["INSERT", "UPDATE", "DELETE"])
    rate = F.when(F.col("type") != "DELETE", _new("mor_rate").try_cast(RATE))
    changes = rows.select(_new("p_num").alias("p_num"), "es", "id", "msg_offset", "row_pos", rate.alias("mor_rate")).where("p_num is not null")
    in_order = Window.partitionBy("p_num").orderBy("es", "id", "msg_offset", "row_pos")
    turns = changes.withColumn("before", F.lag("mor_rate").over(in_order)).where(~F.col("mor_rate").eqNullSafe(F.col("before")))
    held = turns.withColumn("until", F.lead("es").over(in_order)).where("mor_rate is not null")
    return held.select(
        "p_num",
        F.row_number().over(in_order).alias("version"),
        "mor_rate",
        F.timestamp_millis("es").alias("valid_from"),
        F.timestamp_millis("until").alias("valid_to"),
    )


def column_audit(messages: DataFrame) -> DataFrame:
    """Before and after value per changed column of every row change, deletes included."""
    env = envelopes(distinct_messages(messages)).where(F.col("valid") & F.col("m.data").isNotNull())
    rows = env.select(
        "msg_offset",
        F.col("m.database").alias("database_name"),
        F.col("m.table").alias("table_name"),
        F.col("m.type").alias("change_type"),
        F.col("m.old").alias("old"),
        F.posexplode("m.data").alias("row_pos", "row"),
    )
    old_row = F.get(F.col("old"), F.col("row_pos"))
    listed = F.when(F.col("change_type") == "UPDATE", F.map_keys(old_row)).when(
        F.col("change_type").isin("INSERT", "DELETE"), F.map_keys("row")
    )
    cells = rows.select("*", F.explode(listed).alias("column_name"))
    before = F.when(F.col("change_type") == "UPDATE", F.try_element_at(old_row, F.col("column_name"))).when(
        F.col("change_type") == "DELETE", F.try_element_at("row", F.col("column_name"))
    )
    after = F.when(F.col("change_type").isin("INSERT", "UPDATE"), F.try_element_at("row", F.col("column_name")))
    return cells.select(
        "msg_offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        "database_name",
        "table_name",
        "change_type",
        "column_name",
        before.alias("before_value"),
        after.alias("after_value"),
    )


CHANGE_SCHEMA = (
    "p_num string, deleted boolean, policy_status string, mor_rate decimal(20,4), load_time timestamp, "
    "last_change_id bigint, change_order struct<es: bigint, id: bigint, row_pos: int>"
)


def latest_changes(messages: DataFrame) -> DataFrame:
    """The last change per policy among these messages, deletes kept as tombstones."""
    rows = _source_rows(envelopes(messages), ["INSERT", "UPDATE", "DELETE"])
    order = F.struct(F.col("es"), F.col("id"), F.col("row_pos").cast("int").alias("row_pos"))
    changes = rows.select(
        _new("p_num").alias("p_num"),
        (F.col("type") == "DELETE").alias("deleted"),
        _new("policy_status").alias("policy_status"),
        _new("mor_rate").try_cast(RATE).alias("mor_rate"),
        _load_time(_new("load_time")).alias("load_time"),
        F.col("id").alias("last_change_id"),
        order.alias("change_order"),
    ).where(F.col("p_num").isNotNull())
    cols = [c for c in changes.columns if c != "p_num"]
    latest = changes.groupBy("p_num").agg(F.max_by(F.struct(*cols), F.col("change_order")).alias("_r"))
    return latest.select("p_num", "_r.*")


def current_state(changes: DataFrame) -> DataFrame:
    """Visible rows of the table: the latest change per key unless it is a delete."""
    return changes.where(~F.col("deleted")).select("p_num", "policy_status", "mor_rate", "load_time", "last_change_id")


def risk_alerts(messages: DataFrame) -> DataFrame:
    """Active policies whose rate changed, with the rate band and the change."""
    rows = _source_rows(envelopes(messages), ["INSERT", "UPDATE"])
    rate = _new("mor_rate").try_cast(RATE)
    old_rate = F.when(F.col("type") == "INSERT", F.lit(0).cast(RATE)).otherwise(_old("mor_rate").try_cast(RATE))
    keep = (_new("policy_status") == "1") & rate.isNotNull() & ((F.col("type") == "INSERT") | _has_old("mor_rate"))
    band = (
        F.when((rate >= F.lit(R1_LOW).cast(RATE)) & (rate < F.lit(R2_LOW).cast(RATE)), F.lit("R1"))
        .when((rate >= F.lit(R2_LOW).cast(RATE)) & (rate <= F.lit(R2_HIGH).cast(RATE)), F.lit("R2"))
        .otherwise(F.lit("G1"))
    )
    return rows.where(keep).select(
        "msg_offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        _new("p_num").alias("p_num"),
        band.alias("risk_rank"),
        rate.alias("mor_rate"),
        (rate - old_rate).cast(RATE).alias("ch_mor_rate"),
        _load_time(_new("load_time")).alias("load_time"),
    )


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not valid JSON."""
    return envelopes(messages).where(~F.col("valid")).select("msg_offset", "received_ts", "payload")


# ---------------------------------------------------------------- jobs


def run_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened policy-credit changes."""
    return change_rows(read_table(spark, data_dir, "change_messages"))


def run_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates of all policies with their validity intervals."""
    return rate_history(read_table(spark, data_dir, "change_messages"))


def run_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column before/after audit of all captured changes."""
    return column_audit(read_table(spark, data_dir, "change_messages"))


def run_current_state(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream the change messages, merge each batch into the stored table by key, return the visible rows.

    The stored table keeps deletes as tombstones with their change order, so a
    change that arrives late cannot resurrect or overwrite a newer one.
    """
    from quarry.operators.store import KeyedTable, greatest

    folder = folder or job_folder(spark, "policy-state")
    table = KeyedTable(spark, f"{folder}/table", CHANGE_SCHEMA, greatest(["p_num"], "change_order"))
    # The merge keeps the latest change of a key, so redelivered copies need no state of their own.
    stream = read_table_stream(spark, data_dir, "change_messages", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.change(latest_changes(batch), batch_id)

    run_available(stream.writeStream.foreachBatch(each_batch(merge)), f"{folder}/checkpoint")
    return current_state(table.read())


def run_risk_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream change messages, quarantine malformed payloads and store alerts once per message.

    Each micro-batch writes its alerts and quarantine into a folder named by
    the batch id, replaced on replay, so a restart never duplicates an alert.
    """
    folder = folder or job_folder(spark, "risk-alerts")
    stream = read_table_stream(spark, data_dir, "change_messages", max_files).dropDuplicates(["msg_offset"])

    def store(batch: DataFrame, batch_id: int) -> None:
        risk_alerts(batch).write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")
        quarantined(batch).write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")

    run_available(stream.writeStream.foreachBatch(each_batch(store)), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/alerts").drop("batch")


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_ELEMENTS = """
m AS (SELECT DISTINCT msg_offset, payload FROM change_messages WHERE json_valid(payload)),
j AS (SELECT msg_offset, json_extract_string(payload, '$.type') AS type, json_extract_string(payload, '$.database') AS db,
             json_extract_string(payload, '$.table') AS tb, CAST(json_extract(payload, '$.es') AS BIGINT) AS es,
             CAST(json_extract(payload, '$.id') AS BIGINT) AS id,
             json_extract(payload, '$.data') AS data, json_extract(payload, '$.old') AS old
      FROM m),
e AS (SELECT *, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS i FROM j WHERE json_type(data) = 'ARRAY'),
x AS (SELECT *, json_extract(data, '$[' || i || ']') AS r,
             CASE WHEN json_type(old) = 'ARRAY' THEN json_extract(old, '$[' || i || ']') END AS o FROM e)"""

CHANGE_ROWS_SQL = f"""
WITH {_ELEMENTS}
SELECT msg_offset, CAST(i AS INTEGER) AS row_pos, type AS change_type, make_timestamp(es * 1000) AS change_ts,
       json_extract_string(r, '$.p_num') AS p_num, json_extract_string(r, '$.policy_status') AS policy_status,
       TRY_CAST(json_extract_string(r, '$.mor_rate') AS DECIMAL(20,4)) AS mor_rate,
       try_strptime(json_extract_string(r, '$.load_time'), '%Y-%m-%d %H:%M:%S') AS load_time,
       json_extract_string(o, '$.policy_status') AS old_policy_status,
       TRY_CAST(json_extract_string(o, '$.mor_rate') AS DECIMAL(20,4)) AS old_mor_rate,
       coalesce(list_contains(json_keys(o), 'mor_rate'), false) AS has_old_rate
FROM x WHERE db = 'credit_src' AND tb = 'policy_credit' AND type IN ('INSERT', 'UPDATE', 'DELETE')
"""

RATE_HISTORY_SQL = f"""
WITH {_ELEMENTS},
c AS (SELECT json_extract_string(r, '$.p_num') AS p, es, id, msg_offset, i,
             CASE WHEN type != 'DELETE' THEN TRY_CAST(json_extract_string(r, '$.mor_rate') AS DECIMAL(20,4)) END AS rate
      FROM x WHERE db = 'credit_src' AND tb = 'policy_credit' AND type IN ('INSERT', 'UPDATE', 'DELETE')),
l AS (SELECT *, lag(rate) OVER (PARTITION BY p ORDER BY es, id, msg_offset, i) AS before FROM c WHERE p IS NOT NULL),
t AS (SELECT *, lead(es) OVER (PARTITION BY p ORDER BY es, id, msg_offset, i) AS until FROM l WHERE rate IS DISTINCT FROM before)
SELECT p AS p_num, CAST(row_number() OVER (PARTITION BY p ORDER BY es, id, msg_offset, i) AS INTEGER) AS version,
       rate AS mor_rate, make_timestamp(es * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM t WHERE rate IS NOT NULL
"""

COLUMN_AUDIT_SQL = f"""
WITH {_ELEMENTS},
k AS (SELECT *, unnest(CASE WHEN type = 'UPDATE' THEN json_keys(o) WHEN type IN ('INSERT', 'DELETE') THEN json_keys(r) END) AS col
      FROM x)
SELECT msg_offset, CAST(i AS INTEGER) AS row_pos, db AS database_name, tb AS table_name, type AS change_type,
       col AS column_name,
       CASE WHEN type = 'UPDATE' THEN json_extract_string(o, '$."' || col || '"')
            WHEN type = 'DELETE' THEN json_extract_string(r, '$."' || col || '"') END AS before_value,
       CASE WHEN type IN ('INSERT', 'UPDATE') THEN json_extract_string(r, '$."' || col || '"') END AS after_value
FROM k
"""

CURRENT_STATE_SQL = f"""
WITH {_ELEMENTS},
c AS (SELECT json_extract_string(r, '$.p_num') AS p_num, type, json_extract_string(r, '$.policy_status') AS policy_status,
             TRY_CAST(json_extract_string(r, '$.mor_rate') AS DECIMAL(20,4)) AS mor_rate,
             try_strptime(json_extract_string(r, '$.load_time'), '%Y-%m-%d %H:%M:%S') AS load_time, id AS last_change_id,
             row_number() OVER (PARTITION BY json_extract_string(r, '$.p_num') ORDER BY es DESC, id DESC, i DESC) AS rn
      FROM x WHERE db = 'credit_src' AND tb = 'policy_credit' AND type IN ('INSERT', 'UPDATE', 'DELETE')
        AND json_extract_string(r, '$.p_num') IS NOT NULL)
SELECT p_num, policy_status, mor_rate, load_time, last_change_id FROM c WHERE rn = 1 AND type <> 'DELETE'
"""

RISK_ALERTS_SQL = f"""
WITH {_ELEMENTS},
c AS (SELECT msg_offset, CAST(i AS INTEGER) AS row_pos, json_extract_string(r, '$.p_num') AS p_num,
             TRY_CAST(json_extract_string(r, '$.mor_rate') AS DECIMAL(20,4)) AS rate,
             CASE WHEN type = 'INSERT' THEN CAST(0 AS DECIMAL(20,4))
                  ELSE TRY_CAST(json_extract_string(o, '$.mor_rate') AS DECIMAL(20,4)) END AS old_rate,
             try_strptime(json_extract_string(r, '$.load_time'), '%Y-%m-%d %H:%M:%S') AS load_time
      FROM x WHERE db = 'credit_src' AND tb = 'policy_credit' AND type IN ('INSERT', 'UPDATE')
        AND json_extract_string(r, '$.policy_status') = '1'
        AND TRY_CAST(json_extract_string(r, '$.mor_rate') AS DECIMAL(20,4)) IS NOT NULL
        AND (type = 'INSERT' OR coalesce(list_contains(json_keys(o), 'mor_rate'), false)))
SELECT msg_offset, row_pos, p_num,
       CASE WHEN rate >= 0.75 AND rate < 0.80 THEN 'R1' WHEN rate >= 0.80 AND rate <= 1 THEN 'R2' ELSE 'G1' END AS risk_rank,
       rate AS mor_rate, CAST(rate - old_rate AS DECIMAL(20,4)) AS ch_mor_rate, load_time
FROM c
"""
