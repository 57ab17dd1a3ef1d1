"""Jobs that capture typed records as log properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlog.functions.json import json_string
from trendlog.operators import capture as ops
from trendlog.sources.tables import read_table

# Capture modes of the record columns: the user is destructured and the
# amount kept as its exact decimal text.
RECORD_MODES = {"app_user": "destructure", "amount": "stringify"}
USER_FIELDS = ["userName"]
USER_TAG = "User"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_records")


def capture_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record as a property object, columns captured by mode."""
    records = _records(spark, data_dir)
    return ops.capture_properties(records, RECORD_MODES, exclude=["record_id"]).select("record_id", "properties_json")


def redact_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users cut down to their name and tagged as User."""
    records = _records(spark, data_dir)
    return records.select("record_id", ops.redact_struct(F.col("app_user"), USER_FIELDS, USER_TAG).alias("app_user"))


def limit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested integer arrays limited to depth 2."""
    records = _records(spark, data_dir)
    dtype = records.schema["nested"].dataType
    return records.select("record_id", ops.limit_depth(F.col("nested"), dtype, 2).alias("nested"))


def summarize_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blobs over 1,024 bytes replaced by a hex summary."""
    records = _records(spark, data_dir).select("record_id", "blob")
    return ops.summarize_binary(records, "blob", 1024).select("record_id", "kept", "summary")


def capture_records_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records captured with redaction, a depth limit and binary summaries applied."""
    records = _records(spark, data_dir)
    nested_type = records.schema["nested"].dataType
    safe = records.withColumn("app_user", ops.redact_struct(F.col("app_user"), USER_FIELDS, USER_TAG)).withColumn(
        "nested", ops.limit_depth(F.col("nested"), nested_type, 2)
    )
    # Blobs over the limit are logged as their summary text; the rest as base64.
    summary = ops.binary_summary(F.col("blob"), 1024)
    blob = F.when(summary.isNotNull(), json_string(summary)).otherwise(ops.value_json(F.col("blob"), T.BinaryType()))
    captured = ops.capture_properties(safe, RECORD_MODES, exclude=["record_id"], overrides={"blob": blob})
    return captured.select("record_id", "properties_json")
