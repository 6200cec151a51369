"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared, never inferred, so that a change in an upstream file fails
loudly at the scan instead of silently retyping a column. Reading only the
columns a job names lets the Parquet scan prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "ad_click_messages": "msg_partition int, msg_offset bigint, broker_ts timestamp, msg_value string",
    "shop_users": "user_id bigint, name string, registered_time string",
    "shop_log": "log_id string, user_id bigint, time string, typed bigint, consumed double",
    "raters": "user_id bigint, gender string, age bigint, occupation_id int, zip string",
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "change_messages": "msg_offset bigint, received_ts timestamp, payload string",
    "loan_plan": "loan_contract_id string, term string, maturity_date date, inte double, balance double",
    "loan_repayments": "loan_contract_id string, term string, rpy_date date",
    "policies": "policyno string, systemsource string, event_time timestamp",
    "claims": "policyno string, sumclaim double, endcasedate date",
    "text_lines": "file_name string, line_no bigint, line string",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderpriority string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of a table as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of one table below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    The table may be a folder of Parquet files or a single ``<name>.parquet``
    file inside ``data_dir``; new files landing there are picked up by later
    micro-batches.
    """
    import os

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path.replace("file:", "")
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
