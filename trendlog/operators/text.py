"""Word and hashtag counting over tables of text.

Counting is one aggregation on the token: Spark combines counts inside each
map task before the shuffle (the combiner of the batch job), so a very
frequent word costs one row per task on the wire, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.functions.tokens import hashtags, tokenizer
from trendlog.operators.ranking import global_rank, top_k, top_k_per_group


def tokenize(df: DataFrame, text_col: str = "text", how: str = "delimiters", keep: list[str] | None = None,
             token_col: str = "token") -> DataFrame:
    """One row per token occurrence with its 0-based ``pos`` in the line.

    ``how`` picks the tokenizer (``delimiters``, ``space`` or ``whitespace``);
    ``keep`` lists columns carried along (for example the line id).
    """
    split = tokenizer(how)
    keep = keep or []
    return df.select(*keep, F.posexplode(split(F.col(text_col))).alias("pos", token_col)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def word_count(df: DataFrame, text_col: str = "text", how: str = "delimiters") -> DataFrame:
    """``word, count`` for every distinct token; counts sum to the token count."""
    split = tokenizer(how)
    words = df.select(F.explode(split(F.col(text_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def extract_hashtags(posts: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per hashtag occurrence: whitespace tokens starting with '#'.

    Tokens are taken unchanged (no case folding or punctuation stripping); a
    bare '#' counts; repeats in one post all count. ``pos`` is the token's
    position among all whitespace tokens of the post.
    """
    keep = keep or []
    tokens = tokenize(posts, text_col, "whitespace", keep, token_col="hashtag")
    return tokens.where(F.col("hashtag").startswith("#"))


def hashtag_counts(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """``hashtag, count`` totals over every post."""
    tags = posts.select(F.explode(hashtags(F.col(text_col))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def by_count(key: str, count_col: str = "count") -> list[Column]:
    """Count descending, ties by key ascending (code-point order)."""
    return [F.col(count_col).desc(), F.col(key).asc()]


def sort_by_count(counts: DataFrame, key: str = "word") -> DataFrame:
    """Every row of ``counts`` with its rank by count, then key."""
    return global_rank(counts, by_count(key))


def top_counts(counts: DataFrame, key: str = "word", k: int = 10) -> DataFrame:
    """The ``k`` largest counts, ties by key, ranked 1..k."""
    return top_k(counts, by_count(key), k)


def leaderboard(counts: DataFrame, key: str = "hashtag", threshold: int = 10, k: int = 10) -> DataFrame:
    """Counts strictly above ``threshold``, the ``k`` largest, ranked."""
    return top_k(counts.where(F.col("count") > F.lit(threshold)), by_count(key), k)


def distinct_estimate(tokens: DataFrame, token_col: str = "token", lg_k: int = 16) -> DataFrame:
    """Exact token count and a HyperLogLog estimate of distinct tokens.

    The sketch has ``2 ** lg_k`` registers (64 KiB at most for ``lg_k = 16``),
    whatever the data size, and its relative standard error is about
    ``1.04 / sqrt(2 ** lg_k)`` = 0.4%, so a 2% error is five standard errors
    away. Sketches merge per task, so row order does not change the estimate;
    stored sketches (``hll_sketch_agg``) can also be unioned across runs.
    """
    return tokens.agg(
        F.count(F.lit(1)).alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(token_col), lg_k)).cast("long").alias("n_distinct_est"),
    )


def distinctive_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that set it apart: frequent in it, and in few other files.

    The score is the word's count times the logarithm of all files over those that hold it.
    Words of every file, the most frequent ones, are left out before the counts meet the
    number of files, so no word brings a row for every file to the join.
    """
    words = lines.select("file_name", F.explode(tokenizer("delimiters")(F.col("text"))).alias("word"))
    counted = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))
    files = lines.select("file_name").distinct().count()
    spread = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_files")).where(F.col("n_files") < files)
    score = F.round(F.col("count") * F.ln(F.lit(float(files)) / F.col("n_files")), 6)
    scored = counted.join(spread, "word").select("file_name", "word", "count", "n_files", score.alias("score"))
    return top_k_per_group(scored, ["file_name"], [F.desc("score"), F.asc("word")], k)
