"""Capture typed columns as log properties, with the safety policies.

A record's columns become one JSON object of properties. How each column is
captured is chosen from its Spark type and a per-column mode:

* ``default``: scalars as JSON scalars, arrays as arrays, maps as objects,
  binary as base64 text, dates as ``yyyy-MM-dd``, timestamps as ISO text in
  UTC, NaN and infinities as strings;
* ``stringify``: the value's text, as a JSON string;
* ``destructure``: a struct as an object of its fields, nulls kept.

The policies are column rewrites built from the schema: ``redact_struct``
keeps allowed fields and tags the type, ``limit_depth`` nulls values nested
too deep, ``summarize_binary`` shortens large blobs. All of it is JVM
expressions; nothing leaves the executor's row pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlog.functions.json import json_string
from trendlog.functions.times import utc_text

MODES = ("default", "stringify", "destructure")


def _utc_iso_micros(ts: Column) -> Column:
    return F.concat(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+0000"))


def base64_text(b: Column) -> Column:
    """Standard padded base64 of a binary column, on one line.

    Spark may break long base64 output into MIME lines; those breaks are
    removed so the text is plain base64.
    """
    return F.replace(F.base64(b), F.lit("\r\n"), F.lit(""))


def _number_json(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        special = F.when(F.isnan(c), F.lit('"NaN"')).when(c == F.lit(float("inf")), F.lit('"Infinity"')).when(
            c == F.lit(float("-inf")), F.lit('"-Infinity"')
        )
        return F.coalesce(special, c.cast("string"))
    return c.cast("string")


def value_json(c: Column, dtype: T.DataType, mode: str = "default") -> Column:
    """JSON text of column ``c`` of type ``dtype`` captured in ``mode``; 'null' for null."""
    if mode not in MODES:
        raise ValueError(f"unknown capture mode {mode!r}; expected one of {MODES}")
    if mode == "stringify":
        text = base64_text(c) if isinstance(dtype, T.BinaryType) else c.cast("string")
        out = json_string(text)
    elif isinstance(dtype, T.StructType):
        if mode == "destructure":
            parts = []
            for i, f in enumerate(dtype.fields):
                parts += [F.lit(("," if i else "") + '"'), F.lit(f.name), F.lit('":')]
                parts.append(value_json(c[f.name], f.dataType, "destructure"))
            body = F.concat(F.lit("{"), *parts, F.lit("}")) if parts else F.lit("{}")
            out = F.when(c.isNotNull(), body)
        else:
            out = json_string(F.to_json(c, {"ignoreNullFields": "false"}))
    elif isinstance(dtype, T.ArrayType):
        items = F.transform(c, lambda x: value_json(x, dtype.elementType, "default"))
        out = F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))
    elif isinstance(dtype, T.MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.concat(json_string(e["key"].cast("string")), F.lit(":"), value_json(e["value"], dtype.valueType)),
        )
        out = F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
    elif isinstance(dtype, T.BinaryType):
        out = json_string(base64_text(c))
    elif isinstance(dtype, T.BooleanType):
        out = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    elif isinstance(dtype, T.DateType):
        out = json_string(F.date_format(c, "yyyy-MM-dd"))
    elif isinstance(dtype, T.TimestampType):
        out = json_string(_utc_iso_micros(c))
    elif isinstance(dtype, T.TimestampNTZType):
        out = json_string(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType,
                            T.DoubleType)):
        out = _number_json(c, dtype)
    else:
        out = json_string(c.cast("string"))
    return F.coalesce(out, F.lit("null"))


def capture_properties(df: DataFrame, modes: dict | None = None, exclude: list[str] | None = None,
                       out: str = "properties_json", overrides: dict | None = None) -> DataFrame:
    """Add ``out``: one JSON object with a key per column (less ``exclude``).

    A null column gives its key with JSON null. ``modes`` maps column names
    to ``default``, ``stringify`` or ``destructure``; ``overrides`` maps a
    column name to a Column of ready JSON text used instead.
    """
    modes = modes or {}
    exclude = set(exclude or [])
    overrides = overrides or {}
    parts = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        value = overrides.get(f.name)
        if value is None:
            value = value_json(F.col(f.name), f.dataType, modes.get(f.name, "default"))
        parts.append(F.concat(json_string(F.lit(f.name)), F.lit(":"), value))
    body = F.concat_ws(",", *parts) if parts else F.lit("")
    return df.withColumn(out, F.concat(F.lit("{"), body, F.lit("}")))


def redact_struct(c: Column, keep: list[str], type_tag: str | None = None) -> Column:
    """Cut a struct down to ``keep`` fields, tagged with ``_typeTag``; null stays null."""
    fields = ([F.lit(type_tag).alias("_typeTag")] if type_tag else []) + [c[k].alias(k) for k in keep]
    return F.when(c.isNotNull(), F.struct(*fields))


def limit_depth(c: Column, dtype: T.DataType, max_depth: int, depth: int = 1) -> Column:
    """Null values nested deeper than ``max_depth``; the column itself is depth 1.

    Containers keep their length and keys. Built from the schema, so it is a
    fixed expression, not a per-row recursion.
    """
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    if depth > max_depth:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: limit_depth(x, dtype.elementType, max_depth, depth + 1))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: limit_depth(v, dtype.valueType, max_depth, depth + 1))
    if isinstance(dtype, T.StructType):
        return F.when(
            c.isNotNull(),
            F.struct(*[limit_depth(c[f.name], f.dataType, max_depth, depth + 1).alias(f.name) for f in dtype.fields]),
        )
    return c


def binary_summary(b: Column, limit: int = 1024) -> Column:
    """For a blob longer than ``limit``: its first 16 bytes in hex and its size; else null."""
    return F.when(
        F.octet_length(b) > F.lit(limit),
        F.concat(F.upper(F.hex(F.substring(b, 1, 16))), F.lit("... ("), F.octet_length(b).cast("string"),
                 F.lit(" bytes)")),
    )


def summarize_binary(df: DataFrame, col: str = "blob", limit: int = 1024) -> DataFrame:
    """Split ``col`` into ``kept`` (at most ``limit`` bytes) and ``summary`` (longer)."""
    b = F.col(col)
    return df.withColumn("kept", F.when(F.octet_length(b) <= F.lit(limit), b)).withColumn(
        "summary", binary_summary(b, limit)
    )
