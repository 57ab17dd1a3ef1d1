"""Export log events as JSON lines or as text in a chosen layout.

JSON export follows the log server's key order: Timestamp, Level,
MessageTemplate, Message (on request), Exception (when present), Properties
(when not empty). The envelope is built with JVM string functions; only the
property object goes through a Python UDF, because its exact text (keys
sorted at every depth, numbers spelled as written) needs the original JSON.

Text layouts use the template grammar: ``{Timestamp:format}``, ``{Level}``
(a width picks an abbreviation, format ``u``/``w`` picks the case),
``{Message}``, ``{NewLine}``, ``{Exception}`` and any property name. The
layout is a parameter, compiled once on the driver into a single ``concat``.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.functions import templates as TM
from trendlog.functions.json import export_json, json_kind, json_string, props_or_empty
from trendlog.functions.levels import level_label
from trendlog.functions.times import utc_text
from trendlog.operators.templates import render_messages

# The default layout of archived log files, and the console's.
FILE_LAYOUT = "{Timestamp:yyyy-MM-dd HH:mm:ss.SSS zzz} [{Level}] {Message}{NewLine}{Exception}"
CONSOLE_LAYOUT = "{Timestamp:yyyy-MM-dd HH:mm:ss} [{Level}] {Message}"

_TOKEN = regex.compile(TM.TOKEN_PATTERN)
_HOLE = regex.compile(TM.HOLE_PATTERN)


def timestamp_json_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS+0000`` in UTC, milliseconds truncated."""
    return F.concat(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+0000"))


def event_json(
    ts: Column, level: Column, template: Column, exception: Column, props_text: Column, message: Column | None = None
) -> Column:
    """One compact JSON object per event in the log server's key order."""
    props = export_json(props_text)
    parts = [
        F.lit('{"Timestamp":"'),
        timestamp_json_text(ts),
        F.lit('","Level":'),
        F.coalesce(json_string(level), F.lit("null")),
        F.lit(',"MessageTemplate":'),
        F.coalesce(json_string(template), F.lit("null")),
    ]
    if message is not None:
        parts += [F.lit(',"Message":'), F.coalesce(json_string(message), F.lit("null"))]
    parts += [
        F.when(exception.isNotNull(), F.concat(F.lit(',"Exception":'), json_string(exception))).otherwise(F.lit("")),
        F.when(props.isNotNull() & (props != F.lit("{}")), F.concat(F.lit(',"Properties":'), props)).otherwise(
            F.lit("")
        ),
        F.lit("}"),
    ]
    return F.concat(*parts)


def to_json_events(events: DataFrame, with_message: bool = False, out: str = "json") -> DataFrame:
    """Add ``json``: each event as one JSON line (with its message on request)."""
    if with_message:
        events = render_messages(events, out="_message")
    msg = F.col("_message") if with_message else None
    out_df = events.withColumn(
        out,
        event_json(F.col("ts"), F.col("level"), F.col("message_template"), F.col("exception"),
                   F.col("properties_json"), msg),
    )
    return out_df.drop("_message") if with_message else out_df


def _java_pattern(fmt: str) -> str:
    # Zone letters print the fixed zone of the export, UTC.
    fmt = regex.sub(r"z+", "'UTC'", fmt)
    return regex.sub(r"Z+", "'+0000'", fmt)


def _casing(text: Column, fmt: str | None) -> Column:
    if fmt == "u":
        return F.upper(text)
    if fmt == "w":
        return F.lower(text)
    return text


def compile_layout(layout: str) -> list:
    """Split a layout into ``(kind, value)`` pieces on the driver."""
    pieces = []
    for tok in _TOKEN.findall(layout):
        m = _HOLE.fullmatch(tok)
        if not m:
            pieces.append(("text", "}" if tok == "}}" else tok))
            continue
        width = int(m.group(3)) if m.group(3) else None
        pieces.append(("hole", (m.group(2), width, m.group(4))))
    return pieces


def layout_line(layout: str, message: Column, props: Column) -> Column:
    """One ``concat`` expression rendering ``layout`` for each event.

    ``message`` is the rendered message; ``props`` the properties map. The
    built-in names hide properties of the same name. Unlike in messages, an
    absent property prints nothing and strings print unquoted.
    """
    parts = []
    for kind, value in compile_layout(layout):
        if kind == "text":
            parts.append(F.lit(value))
            continue
        name, width, fmt = value
        width_c = F.lit(width) if width is not None else F.lit(None).cast("int")
        if name == "Timestamp":
            text = utc_text(F.col("ts"), _java_pattern(fmt or "yyyy-MM-dd HH:mm:ss.SSS zzz"))
            parts.append(TM.pad(text, width_c))
        elif name == "Level":
            label = level_label(F.col("level"), abs(width) if width else None, left_align=bool(width and width < 0))
            parts.append(_casing(label, fmt))
        elif name == "Message":
            parts.append(TM.pad(message, width_c))
        elif name == "NewLine":
            parts.append(F.lit("\n"))
        elif name == "Exception":
            parts.append(F.coalesce(F.col("exception"), F.lit("")))
        else:
            v = F.try_element_at(props, F.lit(name))
            s = F.when(json_kind(v) == F.lit("string"), F.try_variant_get(v, "$", "string")).otherwise(
                TM.render_value(v, F.lit("l"))
            )
            parts.append(F.when(F.map_contains_key(props, F.lit(name)), TM.pad(_casing(s, fmt), width_c)).otherwise(
                F.lit("")
            ))
    return F.concat(*parts) if parts else F.lit("")


def format_log_lines(events: DataFrame, layout: str = FILE_LAYOUT, out: str = "line",
                     strip_final_newline: bool = True) -> DataFrame:
    """Add ``line``: each event rendered with ``layout``.

    Text writers add their own line end, so one final newline is removed by
    default.
    """
    staged = render_messages(events, out="_message").withColumn("_props", props_or_empty(F.col("properties_json")))
    line = layout_line(layout, F.col("_message"), F.col("_props"))
    if strip_final_newline:
        line = F.regexp_replace(line, r"\n\z", "")
    return staged.withColumn(out, line).drop("_message", "_props")
