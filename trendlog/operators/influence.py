"""Who counts in a feed: people are influential if influential people mention them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlog.functions.tokens import whitespace_tokens
from trendlog.session import cut_lineage


def mentions(posts: DataFrame) -> DataFrame:
    """``author, handle`` of every mention: a token of '@' and the handle, taken unchanged."""
    marked = F.filter(whitespace_tokens("text"), lambda t: t.startswith("@") & (t != "@"))
    return posts.select("author", F.explode(marked).alias("token")).select("author", F.expr("substring(token, 2)").alias("handle"))


def influential_authors(posts: DataFrame, damping: float = 0.85, error: float = 1e-6) -> DataFrame:
    """``handle, n_mentioned_by, influence`` of all authors and mentioned people; influences add up to 1.

    A person passes ``damping`` of their influence on, in equal parts, to all others they mention. What
    is not passed on is shared by all people alike. Rounds of one join and one sum per person
    go on until no influence can be off by more than ``error`` of the smallest possible one. Repeated
    posts and mentions change nothing. Sums are made within tasks first, so a person whom
    a third of all people mention is no burden to one task.
    """
    named = mentions(posts)
    links = cut_lineage(named.where(F.col("author") != F.col("handle")).distinct())
    people = posts.select(F.col("author").alias("handle")).where(F.col("handle").isNotNull()).union(named.select("handle")).distinct()
    people = cut_lineage(people.join(links.groupBy("handle").agg(F.count(F.lit(1)).alias("n_mentioned_by")), "handle", "left").na.fill(0))
    n = people.count()
    if n == 0:
        return people.withColumn("influence", F.lit(0.0))
    shares = links.groupBy("author").agg((F.lit(1.0) / F.count(F.lit(1))).alias("part"))
    links = cut_lineage(links.join(shares, "author"))

    state, off = people.withColumn("influence", F.lit(1.0 / n)), 1.0
    while off > error * (1 - damping) / n:
        heard = links.join(state.select(F.col("handle").alias("author"), "influence"), "author").groupBy("handle").agg(
            F.sum(F.col("influence") * F.col("part")).alias("heard")
        )
        told = cut_lineage(state.join(heard, "handle", "left").na.fill(0.0, ["heard"]))
        passed = damping * told.agg(F.sum("heard")).first()[0]
        new = damping * F.col("heard") + (1 - passed) / n
        # A round brings the solution nearer by the factor ``damping`` at least.
        off = told.agg(F.sum(F.abs(new - F.col("influence")))).first()[0] * damping / (1 - damping)
        state = told.select("handle", "n_mentioned_by", new.alias("influence"))
    return state
