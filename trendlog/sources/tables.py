"""Declared schemas of the stored tables and a reader that applies them.

Schemas are declared, never inferred: a file whose columns do not fit fails
the read instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

FEED_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("lang", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

REDUCER_KEYS = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

LOG_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("logger", T.StringType()),
        T.StructField("message_template", T.StringType()),
        T.StructField("args_json", T.StringType()),
        T.StructField("exception", T.StringType()),
    ]
)

LOG_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("level", T.StringType()),
        T.StructField("message_template", T.StringType()),
        T.StructField("exception", T.StringType()),
        T.StructField("properties_json", T.StringType()),
        T.StructField("scopes_json", T.StringType()),
    ]
)

CAPTURE_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField(
            "app_user",
            T.StructType([T.StructField("userId", T.IntegerType()), T.StructField("userName", T.StringType())]),
        ),
        T.StructField("blob", T.BinaryType()),
        T.StructField("nested", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.LongType())),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("happened_on", T.DateType()),
        T.StructField("seen_at", T.TimestampType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("flag", T.BooleanType()),
        T.StructField("status", T.StringType()),
    ]
)

ARCHIVE_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

ARCHIVE_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LEVEL_CHANGES = T.StructType(
    [
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("min_level", T.StringType()),
        T.StructField("changed_by", T.StringType()),
    ]
)

CLUSTER_NODES = T.StructType(
    [
        T.StructField("node", T.StringType()),
        T.StructField("rack", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("cores", T.IntegerType()),
        T.StructField("memory_gb", T.IntegerType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

CLICK_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
    ]
)

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "feed_posts": FEED_POSTS,
    "surge_posts": FEED_POSTS,
    "reducer_keys": REDUCER_KEYS,
    "log_calls": LOG_CALLS,
    "log_events": LOG_EVENTS,
    "capture_records": CAPTURE_RECORDS,
    "archive_files": ARCHIVE_FILES,
    "archive_lines": ARCHIVE_LINES,
    "level_changes": LEVEL_CHANGES,
    "cluster_nodes": CLUSTER_NODES,
    "events": CLICK_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet data of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Raise ``ValueError`` when the Parquet data at ``path`` lacks one of ``columns``.

    A declared schema alone reads a missing column as nulls. Spark looks at one file's footer here;
    ``required`` notices files of a later, different layout.
    """
    missing = sorted(set(columns) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")


def required(column: str) -> Column:
    """``column``, failing the query at a row without a value, as in a file that lacks the column."""
    missing = F.raise_error(F.concat(F.lit(f"no value of {column} in a row of "), F.col("_metadata.file_path")))
    return F.coalesce(F.col(column), missing).alias(column)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a folder on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_reader(spark: SparkSession, schema: T.StructType, data_dir: str, name: str,
                  max_files_per_trigger: int | None = None):
    """A file-stream reader of table ``name`` and the path to load.

    A table stored as a folder streams that folder: new files landing in it
    become new micro-batches. A table stored as a single file streams the
    data folder restricted to that file's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader, path
    return reader.option("pathGlobFilter", f"{name}.parquet"), data_dir.rstrip("/")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored table ``name`` as a file stream with its declared schema."""
    reader, path = stream_reader(spark, SCHEMAS[name], data_dir, name, max_files_per_trigger)
    return reader.parquet(path)
