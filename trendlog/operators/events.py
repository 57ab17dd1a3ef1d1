"""Operators over tables (or streams) of log events.

Events carry ``properties_json``, a JSON object of named values. Filters read
typed property values, enrichers add properties only where absent, editors
overwrite or drop them. Most operators are column expressions per row, so
they run the same on a batch table and inside a streaming query, with no
shuffle; the node enrichment and the live level filter join small side
tables, broadcast behind a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.functions import json as J
from trendlog.functions.levels import LEVELS, at_least, level_label, level_ordinal
from trendlog.functions.templates import property_texts
from trendlog.operators.joins import broadcast_if_small
from trendlog.operators.ranking import row_numbers

def filter_min_level(events: DataFrame, minimum: str = "Information", level_col: str = "level") -> DataFrame:
    """Events whose level is an exact name at or above ``minimum``."""
    return events.where(at_least(level_col, minimum))


def level_in(levels: list[str], level_col: str = "level") -> Column:
    """Predicate: the level is one of ``levels``."""
    return F.col(level_col).isin(levels)


def property_is_string(name: str, value: str, props_col: str = "properties_json") -> Column:
    """Predicate: property ``name`` holds the JSON string ``value`` exactly."""
    if "'" in name:
        raise ValueError("property names with quotes are not supported in predicates")
    got = F.try_variant_get(F.try_parse_json(F.col(props_col)), f"$['{name}']", "variant")
    return F.coalesce(J.is_json_string(got, value), F.lit(False))


def filter_events(events: DataFrame, *predicates: Column) -> DataFrame:
    """Events that pass every predicate (a null predicate counts as failed)."""
    if not predicates:
        return events
    both = reduce(lambda a, b: a & b, [F.coalesce(p, F.lit(False)) for p in predicates])
    return events.where(both)


def _with_props(events: DataFrame, fn, props_col: str = "properties_json") -> DataFrame:
    """Apply ``fn`` to the properties map; text that cannot be read as one stays as it is."""
    text = F.col(props_col)
    changed = J.props_json(fn(J.parse_props(F.coalesce(text, F.lit("{}")))))
    return events.withColumn(props_col, F.coalesce(changed, text))


def enrich_events(events: DataFrame, props: dict, props_col: str = "properties_json") -> DataFrame:
    """Add fixed properties where the event lacks them; present keys win."""
    extra = J.fixed_props(props)
    return _with_props(events, lambda p: J.add_absent(p, extra), props_col)


def edit_properties(
    events: DataFrame, set_props: dict | None = None, drop: list[str] | None = None, props_col: str = "properties_json"
) -> DataFrame:
    """Overwrite the properties in ``set_props`` and remove those in ``drop``."""
    set_props = set_props or {}
    removed = list(drop or []) + list(set_props)

    def edit(p: Column) -> Column:
        kept = F.map_filter(p, lambda k, _v: ~k.isin(removed)) if removed else p
        return F.map_concat(kept, J.fixed_props(set_props)) if set_props else kept

    return _with_props(events, edit, props_col)


def enrich_scoped(events: DataFrame, scopes_col: str = "scopes_json", props_col: str = "properties_json") -> DataFrame:
    """Merge each event's context scopes (outermost first) into its properties.

    The event's own properties win, then the innermost scope that has a key;
    a key holding JSON null counts as present. Scopes that cannot be read, or
    repeat a key, add nothing.
    """
    listed = F.try_variant_get(F.try_parse_json(F.col(scopes_col)), "$", "array<variant>")
    scopes = F.coalesce(
        F.transform(listed, lambda s: F.try_variant_get(s, "$", J.PROPS_TYPE)), F.array().cast(f"array<{J.PROPS_TYPE}>")
    )

    def merge(p: Column) -> Column:
        inner_first = F.reverse(F.filter(scopes, lambda s: s.isNotNull()))
        return F.aggregate(inner_first, p, lambda acc, s: J.add_absent(acc, s))

    return _with_props(events, merge, props_col)


def enrich_node_context(
    events: DataFrame, nodes: DataFrame, fields=("rack", "zone"), props_col: str = "properties_json"
) -> DataFrame:
    """Add the registry's fields for the node an event names, where absent.

    The registry has one row per worker, so it is broadcast after a size
    check; a registry beyond the limit is joined by shuffle instead.
    """
    props = J.parse_props(F.coalesce(F.col(props_col), F.lit("{}")))
    node_v = F.try_element_at(props, F.lit("node"))
    node_name = F.when(J.json_kind(node_v) == F.lit("string"), F.try_variant_get(node_v, "$", "string"))
    registry = nodes.select(
        F.col("node").alias("_node"), F.lit(True).alias("_hit"), *[F.col(f).alias(f"_{f}") for f in fields]
    )
    registry = broadcast_if_small(registry)
    joined = events.withColumn("_node", node_name).join(registry, "_node", "left")
    extra = F.map_filter(
        F.create_map(*[x for f in fields for x in (F.lit(f), J.variant_of(F.col(f"_{f}")))]),
        lambda _k, v: v.isNotNull(),
    )
    enriched = F.when(F.col("_hit"), J.add_absent(props, extra)).otherwise(props)
    return joined.withColumn(props_col, F.coalesce(J.props_json(enriched), F.col(props_col))).drop("_node", "_hit", *[f"_{f}" for f in fields])


def expand_properties(events: DataFrame, keep: list[str], props_col: str = "properties_json") -> DataFrame:
    """One row per event and property: the columns ``keep``, ``name`` and a readable ``value``.

    Values are written as in messages, at every depth, with numbers as they came
    in. Of a repeated key the last value counts; text that is no JSON object gives no rows.
    """
    return events.select(*keep, F.explode(property_texts(F.col(props_col))).alias("name", "value"))


def dedupe_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id; rows sharing an id are copies, so any one is kept."""
    return events.dropDuplicates([key])


def level_counts(events: DataFrame) -> DataFrame:
    """Rows per level with the level's ordinal (null for unknown spellings)."""
    return (
        events.groupBy("level")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select("level", level_ordinal("level").alias("ordinal"), "n_events")
    )


def level_abbreviations(levels: DataFrame) -> DataFrame:
    """The fixed-width labels of each exact level name in ``levels``."""
    known = levels.select("level").where(F.col("level").isin(LEVELS)).distinct()
    lv = F.col("level")
    return known.select(
        "level",
        *[level_label(lv, w).alias(f"w{w}") for w in (1, 2, 3, 4)],
        F.upper(level_label(lv, 3)).alias("w3_upper"),
        F.lower(level_label(lv, 4)).alias("w4_lower"),
        level_label(lv, 8).alias("w8"),
    )


def property_catalog(events: DataFrame, props_col: str = "properties_json") -> DataFrame:
    """Per property name: rows holding it, rows where it is null, and its JSON kinds."""
    entries = events.select(F.explode(J.parse_props(F.col(props_col))).alias("name", "value"))
    kinds = entries.select("name", J.json_kind(F.col("value")).alias("kind"))
    return kinds.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("kind") == F.lit("null"), F.lit(1))).alias("n_null"),
        F.array_sort(F.collect_set("kind")).alias("kinds"),
    )


def limit_property_depth(events: DataFrame, max_depth: int = 10, props_col: str = "properties_json") -> DataFrame:
    """Null property values nested deeper than ``max_depth`` (top-level values are depth 1).

    A value can only be deeper than ``max_depth`` when the text opens more
    than ``max_depth`` brackets (the object itself included), so only those
    rows go through the Python walker; every other row is already within the
    limit and passes unchanged.
    """
    text = F.col(props_col)
    opened = F.length(text) - F.length(F.regexp_replace(text, r"[\[{]", ""))
    deep = opened > F.lit(max_depth)
    capped = J.limit_json_depth(max_depth)(F.when(deep, text))
    return events.withColumn(props_col, F.when(deep, capped).otherwise(text))


# Reasons an ingested row is quarantined, in the order they are checked.
INGEST_REASONS = ["bad_level", "bad_template", "bad_properties", "bad_scopes"]


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: the first failed check, or null."""
    props_ok = F.col("properties_json").isNull() | (
        J.is_json_object("properties_json") & J.without_blank_keys("properties_json")
    )
    scopes = F.try_variant_get(F.try_parse_json(F.col("scopes_json")), "$", "array<variant>")
    scopes_ok = F.col("scopes_json").isNull() | (
        scopes.isNotNull()
        & F.forall(scopes, lambda s: F.coalesce(J.json_kind(s) == F.lit("object"), F.lit(False)))
    )
    reason = (
        F.when(~F.coalesce(F.col("level").isin(LEVELS), F.lit(False)), F.lit("bad_level"))
        .when(F.col("message_template").isNull(), F.lit("bad_template"))
        .when(~F.coalesce(props_ok, F.lit(False)), F.lit("bad_properties"))
        .when(~F.coalesce(scopes_ok, F.lit(False)), F.lit("bad_scopes"))
    )
    return events.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def level_in_force(events: DataFrame, changes: DataFrame, default: str = "Information") -> DataFrame:
    """Add ``min_level``: the level set by the latest change at or before ``ts``.

    An as-of join. Each change holds until the next; those intervals are cut
    at day boundaries, so the join is an equality on the day plus a range
    check inside it, never a comparison of every event with every change.
    Events before the first change get ``default``; events after the last
    change's day take the last change. A service's change log is small, so
    the day table is broadcast behind a size check and shuffled otherwise.
    """
    # Each change is paired with the next one by numbering the changes in
    # time order (range-partitioned, never one task) and joining number n to
    # n + 1, so a long change log is spread like any other table.
    numbered = row_numbers(
        changes.where(F.col("changed_at").isNotNull()).select("changed_at", "min_level"),
        [], [F.col("changed_at"), F.col("min_level")], "_n",
    )
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col("changed_at").alias("_to"))
    closed = numbered.join(following, "_n", "left").select(
        F.col("changed_at").alias("_from"), "_to", "min_level",
    ).withColumn("_to", F.coalesce("_to", F.date_add(F.to_date("_from"), 1).cast("timestamp")))
    by_day = closed.withColumn(
        "_day", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"), F.expr("INTERVAL 1 DAY")))
    ).withColumnRenamed("min_level", "_level")
    by_day = broadcast_if_small(by_day)
    last = changes.orderBy(F.col("changed_at").desc_nulls_last(), F.col("min_level").desc()).limit(1).collect()
    keyed = events.withColumn("_day", F.to_date("ts"))
    cond = (keyed["_day"] == by_day["_day"]) & (keyed["ts"] >= by_day["_from"]) & (keyed["ts"] < by_day["_to"])
    joined = keyed.join(by_day, cond, "left")
    if last:
        after_last = F.when(F.col("ts") >= F.lit(last[0]["changed_at"]), F.lit(last[0]["min_level"]))
    else:
        after_last = F.lit(None).cast("string")
    min_level = F.coalesce(F.col("_level"), after_last, F.lit(default))
    return joined.withColumn("min_level", min_level).drop(by_day["_day"]).drop(
        "_day", "_from", "_to", "_level"
    )


def live_level_filter(events: DataFrame, changes: DataFrame, default: str = "Information") -> DataFrame:
    """Events at or above the minimum level in force at their timestamp."""
    with_min = level_in_force(events, changes, default)
    return with_min.where(level_ordinal("level") >= level_ordinal("min_level"))


__all__ = [
    "filter_min_level",
    "filter_events",
    "enrich_events",
    "edit_properties",
    "enrich_scoped",
    "enrich_node_context",
    "dedupe_events",
    "level_counts",
    "level_abbreviations",
    "property_catalog",
    "limit_property_depth",
    "validate_events",
    "level_in_force",
    "live_level_filter",
]
