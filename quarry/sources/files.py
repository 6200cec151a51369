"""File, catalog and JDBC readers and writers.

These wrap Spark's own sources with the options the jobs rely on: declared
schemas, no quoting for delimiter-separated text, explicit write modes, and
batched, per-partition JDBC transactions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, path: str | list[str], with_file: bool = False) -> DataFrame:
    """One row per line (column ``value``); globs and lists of paths are accepted.

    ``with_file`` adds the source file's name, taken from the scan metadata.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_name").alias("file_name"))
    return df


def read_delimited(spark: SparkSession, path: str, sep: str, schema: str) -> DataFrame:
    """Split lines on a separator (multi-character separators such as ``::`` work), trim and cast."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


# CSV that comes back unchanged: NULL is \\N, backslashes and line breaks in text are escaped, so a file splits at its lines.
EXACT_CSV = {
    "header": True, "nullValue": "\\N", "emptyValue": "", "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
ESCAPES = [("\n", "\\n"), ("\r", "\\r")]


def _text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`") for f in df.schema])


def _escaped(text: Column) -> Column:
    for plain, code in [("\\", "\\\\"), *ESCAPES]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescaped(text: Column) -> Column:
    def part(piece: Column) -> Column:
        for plain, code in ESCAPES:
            piece = F.replace(piece, F.lit(code), F.lit(plain))
        return piece

    return F.when(text.contains("\\"), F.array_join(F.transform(F.split(text, r"\\\\"), part), "\\")).otherwise(text)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a folder with CSV files that have a header line and keep every value for :func:`read_csv`."""
    _text_columns(df, _escaped).write.mode("overwrite").options(**EXACT_CSV, quoteAll=True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header line, as :func:`write_csv` writes it; types are inferred only when no schema is given.

    In text from elsewhere, a backslash before another one, n or r is an escape too.
    """
    reader = spark.read.options(**EXACT_CSV)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return _text_columns(reader.csv(path), _unescaped)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse ``label index:value`` lines (1-based indexes) as label and feature vector."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_labeled_points(spark: SparkSession, path: str, label_sep: str | None = ",") -> DataFrame:
    """Dense feature lines ``label<sep>f1 f2 ...``; with ``label_sep=None`` there is no label."""
    from pyspark.ml.functions import array_to_vector

    lines = spark.read.text(path).where(F.trim("value") != "")
    if label_sep is None:
        label, feats = F.lit(None).cast("double"), F.col("value")
    else:
        label = F.split("value", label_sep).getItem(0).cast("double")
        feats = F.substring_index("value", label_sep, -1)
    values = F.transform(F.split(F.trim(feats), r"\s+"), lambda x: x.cast("double"))
    return lines.select(label.alias("label"), array_to_vector(values).alias("features"))


def write_text(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace a folder with the rows of a one-string-column frame as text lines."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").text(path)


def convert_format(spark: SparkSession, src: str, dst: str, schema: str, mode: str = "overwrite") -> None:
    """JSON lines to Parquet with an explicit save mode (overwrite, append, ignore, error)."""
    read_json(spark, src, schema).write.mode(mode).parquet(dst)


def stage_by_year(lines: DataFrame, out: str, year_col: str = "year") -> None:
    """Write lines into one folder per year (``year=YYYY``) for partition pruning on read."""
    lines.write.mode("overwrite").partitionBy(year_col).parquet(out)


def load_table(df: DataFrame, name: str) -> None:
    """Create a catalog table if absent and append the rows to it."""
    df.write.mode("append").saveAsTable(name)


def publish_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Let the catalog table ``name`` show the Parquet files in ``path``, and return it.

    An existing table is pointed there at once and keeps its old files; its columns must be the same.
    """
    schema = spark.read.parquet(path).schema
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", schema)
    elif [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in schema]:
        raise ValueError(f"table {name} has other columns than the files in {path}")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    custom_schema: str | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Database scan, split by a numeric column when bounds are given; strips ``table.`` prefixes."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column and bounds and partitions:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    df = reader.load()
    return df.withColumnsRenamed({c: c.split(".", 1)[1] for c in df.columns if "." in c})


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to a database table; each partition inserts in batches inside one transaction."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    writer = writer.option("isolationLevel", "READ_COMMITTED")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the session catalog (for example a Hive table)."""
    return spark.table(name)


def read_encoded_text(spark: SparkSession, path: str, charset: str = "GBK") -> DataFrame:
    """Lines of text files in a legacy character set, decoded to Unicode (column ``value``).

    Some charsets need ``spark.sql.legacy.javaCharsets=true`` on the session.
    """
    return (
        spark.read.option("encoding", charset)
        .option("sep", "\u0001")
        .option("quote", "")
        .option("escape", "")
        .schema("value string")
        .csv(path)
    )


def run_sql(spark: SparkSession, text: str, views: dict[str, DataFrame], global_views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Register frames as temporary (and global temporary) views and run a query over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, df in (global_views or {}).items():
        df.createOrReplaceGlobalTempView(name)
    return spark.sql(text)
