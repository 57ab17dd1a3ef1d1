"""What happened to a request, and which faults recur: logs grouped by cause instead of by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.functions.json import json_kind, last_value, top_level_values
from trendlog.functions.levels import LEVELS, level_ordinal
from trendlog.operators.events import dedupe_events
from trendlog.session import cut_lineage


def resolved_text(name: str, props_col: str = "properties_json", scopes_col: str = "scopes_json") -> Column:
    """The text of a property after the event's scopes are applied; null if absent or no string.

    The event's own property wins, then the innermost scope that has it; a
    JSON null counts as present. Only this property is looked up.
    """
    if "'" in name:
        raise ValueError("property names with quotes are not supported")
    path = f"$['{name}']"
    own = F.try_variant_get(F.try_parse_json(F.col(props_col)), path, "variant")
    scopes = F.try_variant_get(F.try_parse_json(F.col(scopes_col)), "$", "array<variant>")
    held = F.filter(F.transform(scopes, lambda s: F.try_variant_get(s, path, "variant")), lambda v: v.isNotNull())
    found = F.coalesce(own, F.try_element_at(held, F.lit(-1)))
    return F.when(json_kind(found) == F.lit("string"), F.try_variant_get(found, "$", "string"))


def request_timelines(events: DataFrame, id_property: str = "RequestId", node_property: str = "node") -> DataFrame:
    """One row per request: its events, start, end, nodes and worst level.

    A request is named by a property that may come from a scope; events
    without one are left out. Rows that share ``event_id`` are copies and count
    once. Events are reduced by request and id first and by request last, each time
    within tasks before the shuffle, so a request with a third of all events is spread.
    """
    told = events.select(
        resolved_text(id_property).alias("request_id"), resolved_text(node_property).alias("node"),
        "event_id", "ts", level_ordinal("level").alias("_level"),
    ).where(F.col("request_id").isNotNull())
    grouped = told.groupBy("request_id").agg(
        F.countDistinct(F.struct("event_id")).alias("n_events"), F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.array_sort(F.collect_set("node")).alias("nodes"), F.max("_level").alias("_worst"),
    )
    length = F.unix_micros("ended_at") - F.unix_micros("started_at")
    return grouped.select(
        "request_id", "n_events", "started_at", "ended_at", F.floor(length / F.lit(1000)).cast("long").alias("duration_ms"),
        "nodes", F.get(F.array(*map(F.lit, LEVELS)), F.col("_worst")).alias("worst_level"),
    )


def fault_signature(exception: str = "exception") -> list[Column]:
    """``error_type``, ``root_type`` and ``top_frame`` of a stack trace.

    The error is the first line up to its first colon. The root is that of the last
    ``Caused by:`` line, or the error itself; the frame is the first ``at`` line, or null.
    """
    trace = F.concat(F.lit("\n"), F.col(exception))
    cause, frame = "\nCaused by: ", "\n\tat "
    name = lambda text: F.substring_index(F.substring_index(text, "\n", 1), ":", 1)
    error = name(F.col(exception))
    at = F.instr(trace, frame)
    from_frame = F.substring(trace, at + F.lit(len(frame)), F.length(trace))
    return [
        error.alias("error_type"),
        F.when(trace.contains(cause), name(F.substring_index(trace, cause, -1))).otherwise(error).alias("root_type"),
        F.when(at > 0, F.substring_index(from_frame, "\n", 1)).alias("top_frame"),
    ]


def failure_groups(events: DataFrame) -> DataFrame:
    """Distinct faults by error, root cause and top frame: events, templates, first and last sighting.

    Rows that share ``event_id`` are copies and count once. Stack traces are cut
    to their signature before the shuffle, and a fault's events are counted by id and
    template first, so one fault in a third of all events is spread over tasks.
    """
    signature = ["error_type", "root_type", "top_frame"]
    failed = events.where(F.col("exception").isNotNull()).select(*fault_signature(), "event_id", "message_template", "ts")
    once = failed.groupBy(*signature, "message_template", "event_id").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    by_template = once.groupBy(*signature, "message_template").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    return by_template.groupBy(*signature).agg(
        F.sum("_n").alias("n_events"), F.count("message_template").alias("n_templates"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
    )


def failure_precursors(events: DataFrame, minutes: int = 10, min_events: int = 10) -> DataFrame:
    """Per template with more than ``min_events`` events: how often a failure follows on the same node.

    An event is followed if its node has an Error or Fatal event later than it, at most ``minutes``
    later. Time is cut into spans of that length: such a failure lies in the event's own span,
    after it, or early enough in the next one. So the latest failure of the own span and the
    first of the next decide, and events meet one row per node and span instead of all failures.
    ``lift`` compares the template's share of followed events with that of all events. Events without a text in
    their own ``node`` property are left out; rows that share ``event_id`` count once.
    """
    length = minutes * 60 * 1_000_000
    # Exploding an array of one keeps Spark from parsing the text again wherever the node is used.
    node = F.explode(F.array(last_value(top_level_values("properties_json"), "node")))
    told = events.select("event_id", "message_template", "ts", "level", node.alias("_node")).select(
        "event_id", "message_template", F.unix_micros("ts").alias("at"), F.col("level").isin("Error", "Fatal").alias("failed"),
        F.when(json_kind(F.col("_node")) == "string", F.try_variant_get("_node", "$", "string")).alias("node"),
    ).where(F.col("node").isNotNull())
    placed = cut_lineage(dedupe_events(told).withColumn("span", F.floor(F.col("at") / F.lit(length))))

    spans = placed.where("failed").groupBy("node", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    unknown = F.lit(None).cast("long")
    own = spans.select("node", "span", "last", unknown.alias("next"))
    before = spans.select("node", (F.col("span") - 1).alias("span"), unknown.alias("last"), F.col("first").alias("next"))
    failures = own.unionByName(before).groupBy("node", "span").agg(F.max("last").alias("last"), F.max("next").alias("next"))

    follows = F.coalesce(F.col("last") > F.col("at"), F.lit(False)) | F.coalesce(F.col("next") - F.col("at") <= length, F.lit(False))
    counted = placed.join(failures, ["node", "span"], "left").groupBy("message_template").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(follows).alias("n_followed")
    )
    counted = cut_lineage(counted)
    total, followed = counted.agg(F.sum("n_events"), F.sum("n_followed")).first()
    share = F.col("n_followed") / F.col("n_events")
    usual = F.lit(followed / total if followed else None).cast("double")
    return counted.where(F.col("n_events") > min_events).select(
        "message_template", "n_events", "n_followed", share.alias("followed_share"), (share / usual).alias("lift")
    )
