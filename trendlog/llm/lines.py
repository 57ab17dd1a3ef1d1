"""Delete repeated runs of lines, keeping the first copy of each.

A run of lines of any length with at least ``min_words`` words that started earlier is deleted as a
whole. Every line of such a run is also in a shortest one: the shortest run with enough words from
some line on, or up to some line. So comparing these runs finds all lines to delete.

The lines of all documents form sequences of line hashes, and every line starts a suffix. Suffixes
are classed by their first line, then by prefix doubling: the class of a suffix over 2n lines is the
pair of the classes over n lines at its start and n lines on. A run of n to 2n - 1 lines is told by
its length and the classes over n lines at its start and before its end, which overlap. Of equal runs
the one with the smallest document id and line is the first copy and all others are later ones. A
suffix alone in its class repeats nothing longer and takes no part in further rounds, nor do
documents without longer runs to compare.

Documents keep their rows; one that only repeats others keeps an empty text. Null and empty texts
and texts without an id stay as they are. Repeated rows of one id count as one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlog.llm.storage import stored

MIN_WORDS = 8

_WORD = r"[^\x20\x09-\x0D]+"


def _lines(text: str) -> F.Column:
    return F.split(text, "\n", -1)


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, version, line, n_lines) of the shortest runs with ``min_words`` words from each line on and up to each line."""
    if min_words < 1:
        return lines.select("doc_id", "version", "line", F.lit(1).alias("n_lines"))
    own = Window.partitionBy("doc_id", "version")
    upto = F.sum("n_words").over(own.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    lines = lines.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n_words"))

    def nearest(bound: str, wanted: F.Column, order: F.Column, pick) -> DataFrame:
        """Each line with the nearest one whose ``bound`` reaches what the line wants."""
        entry = lambda at, asks: F.struct(at.alias("at"), F.lit(asks).alias("asks"), "line")
        rows = lines.select("doc_id", "version", F.inline(F.array(entry(F.col(bound), False), entry(wanted, True))))
        so_far = own.orderBy(order, "asks").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("other", pick(F.when(~F.col("asks"), F.col("line"))).over(so_far)).where("asks and other is not null")

    onward = nearest("upto", F.col("before") + min_words, F.desc("at"), F.min)
    back = nearest("before", F.col("upto") - min_words, F.asc("at"), F.max)
    n_lines = (F.abs(F.col("other") - F.col("line")) + 1).alias("n_lines")
    return onward.select("doc_id", "version", "line", n_lines).union(back.select("doc_id", "version", F.col("other").alias("line"), n_lines)).distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line, n_lines, first_doc, first_line) of every later copy of a shortest run; lines count from zero."""
    place = ["doc_id", "version", "line"]
    lines = (
        docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines("text")).alias("line", "content"))
        .select(*place, F.xxhash64("content").alias("run"), F.regexp_count("content", F.lit(_WORD)).alias("n_words"))
        .distinct()
    )
    lines = stored(lines, "lines")
    wanted, runs = stored(shortest_runs(lines, min_words), "shortest-runs"), lines.select(*place, "run")
    length, copies = 1, []
    while not wanted.isEmpty():
        classes = stored(runs.groupBy("run").count().where("count > 1").select("run"), "line-classes")
        members = stored(runs.join(classes, "run"), "line-runs")
        tails = members.select("doc_id", "version", F.col("line").alias("tail_line"), F.col("run").alias("tail"))
        whole = (
            wanted.where(F.col("n_lines") < 2 * length).withColumn("tail_line", F.col("line") + F.col("n_lines") - length)
            .join(members, place).join(tails, ["doc_id", "version", "tail_line"])
            .select("doc_id", "line", "n_lines", F.xxhash64("n_lines", "run", "tail").alias("whole"))
        )
        whole = stored(whole, "whole-runs")
        firsts = whole.groupBy("whole").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
        copies.append(
            whole.join(stored(firsts, "first-runs"), "whole").where(F.struct("doc_id", "line") != F.col("first"))
            .select("doc_id", "line", "n_lines", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"))
        )
        wanted = stored(wanted.where(F.col("n_lines") >= 2 * length).join(members.select(*place), place, "left_semi"), "longer-runs")
        left = members.join(wanted.select("doc_id", "version").distinct(), ["doc_id", "version"], "left_semi")
        right = left.select("doc_id", "version", (F.col("line") - length).alias("line"), F.col("run").alias("next_run"))
        runs = stored(left.join(right, place).select(*place, F.xxhash64("run", "next_run").alias("run")), "line-pairs")
        length *= 2
    if not copies:
        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"doc_id {kind}, line int, n_lines int, first_doc {kind}, first_line int")
    return reduce(DataFrame.unionAll, copies)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated runs of lines cut out of ``text``."""
    deleted = (
        repeated_runs(docs, min_words)
        .select(F.col("doc_id").alias("__id"), F.explode(F.sequence("line", F.col("line") + F.col("n_lines") - 1)).alias("line"))
        .groupBy("__id").agg(F.collect_set("line").alias("__deleted"))
    )
    joined = docs.join(stored(deleted, "deleted-lines").hint("shuffle_hash"), F.col("doc_id") == F.col("__id"), "left")
    lines = _lines("text")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "__deleted")
    text = F.when(F.col("__deleted").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))
