"""Operators over message templates: catalogs, binding, audits and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.functions import templates as TM
from trendlog.functions.json import json_kind, last_value, props_json, props_or_empty, top_level_values
from trendlog.operators.events import dedupe_events

ARGS_TYPE = "array<variant>"


def template_catalog(events: DataFrame, template_col: str = "message_template") -> DataFrame:
    """Per distinct template: its volume, hole names, hole count and style.

    Templates are counted first (partial aggregation before the shuffle),
    so each distinct template is parsed once.
    """
    counted = events.groupBy(template_col).agg(F.count(F.lit(1)).alias("n_events"))
    names = TM.hole_names(TM.tokens(F.col(template_col)))
    return counted.select(
        template_col,
        "n_events",
        names.alias("names"),
        F.size(names).cast("int").alias("n_holes"),
        TM.is_positional(names).alias("positional"),
    )


def call_args(args_json_col: str = "args_json"):
    """The argument array of a call; a null column means no arguments."""
    return F.coalesce(F.from_json(F.col(args_json_col), ARGS_TYPE), F.array().cast(ARGS_TYPE))


def bind_events(calls: DataFrame, template_col: str = "message_template", args_col: str = "args_json") -> DataFrame:
    """Turn raw calls (template plus argument list) into events with properties.

    Calls without a template give no event. Each call is bound on its own,
    so the same expression serves a table and a stream.
    """
    kept = calls.where(F.col(template_col).isNotNull())
    staged = (
        kept.withColumn("_toks", TM.tokens(F.col(template_col)))
        .withColumn("_args", call_args(args_col))
        .withColumn("_args_text", F.from_json(F.col(args_col), "array<string>"))
    )
    steps, temporary = TM.bind_steps("_toks", "_args", "_props", "_args_text")
    for name, column in steps:
        staged = staged.withColumn(name, column)
    return staged.withColumn("properties_json", props_json(F.col("_props"))).drop(
        "_toks", "_args", "_args_text", "_props", *temporary
    )


def audit_templates(calls: DataFrame, template_col: str = "message_template", args_col: str = "args_json") -> DataFrame:
    """Count faulty calls per template and issue."""
    kept = calls.where(F.col(template_col).isNotNull()).withColumn(
        "_names", TM.hole_names(TM.tokens(F.col(template_col)))
    ).withColumn("_n_args", F.coalesce(F.json_array_length(F.col(args_col)), F.lit(0)))
    names = F.col("_names")
    n_args = F.col("_n_args")
    n_holes = F.size(names)
    positional = TM.is_positional(names)
    digit = F.exists(names, lambda n: n.rlike(TM.DIGITS))
    other = F.exists(names, lambda n: ~n.rlike(TM.DIGITS))
    out_of_range = F.exists(names, lambda n: F.coalesce(n.try_cast("long") >= n_args, F.lit(True)))
    issues = F.filter(
        F.array(
            F.when((n_holes > 0) & (n_args == 0), F.lit("no_args")),
            F.when((n_args > 0) & (n_holes > 0) & (n_args != n_holes), F.lit("count_mismatch")),
            F.when(positional & (n_args > 0) & out_of_range, F.lit("position_out_of_range")),
            F.when(digit & other, F.lit("mixed_holes")),
        ),
        lambda x: x.isNotNull(),
    )
    flagged = kept.select(template_col, F.explode(issues).alias("issue"))
    return flagged.groupBy(template_col, "issue").agg(F.count(F.lit(1)).alias("n_calls"))


def render_messages(events: DataFrame, template_col: str = "message_template",
                    props_col: str = "properties_json", out: str = "message") -> DataFrame:
    """Add ``message``: the template with its holes filled from the properties."""
    staged = events.withColumn("_props", props_or_empty(F.col(props_col))).withColumn(
        "_toks", TM.tokens(F.col(template_col))
    ).withColumn("_nested", TM.nested_texts(F.col("_props")))
    message = TM.render(F.col("_toks"), F.col("_props"), F.col("_nested"))
    return staged.withColumn(out, message).drop("_props", "_toks", "_nested")


# A word, between spaces, that holds a digit.
VALUE_WORD = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def unstructured_messages(events: DataFrame) -> DataFrame:
    """Patterns of messages with values baked into their text, which at least two messages share.

    Only templates without holes count. Each of their words with a digit is
    replaced by ``<*>``. Rows sharing an id are copies. Events are reduced to
    distinct templates before any is split or masked.
    """
    suspects = events.where(F.col("message_template").rlike("[0-9]"))
    counted = suspects.groupBy("message_template").agg(F.countDistinct(F.struct("event_id")).alias("n_events"))
    plain = counted.where(F.size(TM.hole_names(TM.tokens(F.col("message_template")))) == 0)
    masked = plain.withColumn("pattern", F.regexp_replace("message_template", VALUE_WORD, "<*>"))
    grouped = masked.groupBy("pattern").agg(
        F.sum("n_events").alias("n_events"), F.count(F.lit(1)).alias("n_messages"), F.min("message_template").alias("example")
    )
    return grouped.where(F.col("n_messages") >= 2)


def log_metrics(events: DataFrame) -> DataFrame:
    """Daily volume, range, mean and 95th percentile of each number that a template's holes carry.

    Only top-level JSON numbers within the range of a double count, once per event and name; of a
    repeated key the last value counts. Rows sharing an id are copies. Events are cut to their
    numbers before the shuffle, and one template in most events is reduced within tasks.
    """
    # Exploding an array of one keeps Spark from parsing the text again wherever the members are used.
    staged = events.select("*", F.explode(F.array(top_level_values("properties_json"))).alias("_members")).withColumn(
        "_names", F.array_distinct(TM.hole_names(TM.tokens(F.col("message_template"))))
    )

    def number(name):
        value = last_value(F.col("_members"), name)
        return F.struct(name.alias("name"), F.when(json_kind(value) == "number", F.try_variant_get(value, "$", "double")).alias("value"))

    numbers = F.filter(F.transform("_names", number), lambda n: n["value"].isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / F.lit(86400)).cast("int"))
    carried = staged.select("event_id", "message_template", day.alias("day"), numbers.alias("numbers")).where(F.size("numbers") > 0)
    values = dedupe_events(carried).select("message_template", "day", F.inline("numbers"))
    return values.groupBy("message_template", "name", "day").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.percentile_approx("value", 0.95, 1000).alias("p95"),
    )
