"""Deal documents into shards of equal row counts, keeping linked documents together.

Documents with equal text are linked. Linked documents start in shards given by a hash, their label, and
then move by balanced label propagation. In every round, a join brings each document the labels of its
neighbours, and it moves to the shard of most of them, up to the quota of that shard. As all members of a
group are linked to each other, they hear the same votes and move together; labels are therefore kept as
counts per group and shard. Shards without room for the group get no vote. Rounds go on until every
group that fits somewhere is in one shard. Large groups go first, and the last few are fitted in one by
one. A group larger than a shard fills as few shards as can hold it.
Only groups too large for the room left in any shard are cut, and into as few parts as possible.

Documents without links cut nothing wherever they go, so they fill up what the others leave free.
This makes counts exactly even: at most one row apart. Null and empty texts count as equal. Rows are
told apart by id; repeated rows each get a place of their own.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlog.llm.storage import stored

# As soon as no more groups than this are left without a shard, they are fitted in one by one.
FEW_GROUPS = 2_000

# Groups are let into a shard by ranges of their hash.
RANGES = 1024

# Rows numbered in one task, and groups above this size are spread by row when numbered.
SLICE_ROWS = 50_000


def numbered(df: DataFrame, key: str, order: str, rows: int, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``df`` with ``place``, counting from zero within each ``key`` along the 64-bit hash ``order``.

    The hashes are cut into ranges of bounded size; rows are counted per range first, so each task
    numbers one range only.
    """
    bits = max(1, int(rows // slice_rows).bit_length())
    df = df.withColumn("slice", F.shiftrightunsigned(order, 64 - bits))
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(key, "slice").count().select(key, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy(key, "slice").orderBy(order, "doc_id")) - 1
    return df.withColumn("own", own).join(offsets, [key, "slice"]).withColumn("place", F.col("own") + F.col("offset")).drop("own", "offset", "slice")


def _chance(*parts: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def _lookup(values: list, index: Column) -> Column:
    return F.get(F.array(*(F.lit(v) for v in values)), index)


def fit_groups(groups: list, room: list[int], largest: int, cut: bool = False) -> tuple[dict, list]:
    """Place groups (link, n, home), the largest first, and lower ``room`` by what they take.

    Returns the (shard, rows) parts of each placed group, and the groups that fit in no shard now.
    Those are placed in parts if ``cut``, as are groups above ``largest``, which no shard can hold.
    """
    parts, left = {}, []
    for link, n, home in sorted(groups, key=lambda g: (-g[1], g[0])):
        if max(room) < n <= largest and not cut:
            left.append((link, n, home))
            continue
        parts[link] = []
        while n:
            fitting = [k for k, free in enumerate(room) if free >= n]
            if fitting:
                k = home if home in fitting else min(fitting, key=room.__getitem__)
            else:
                k = max(range(len(room)), key=room.__getitem__)
            taken = min(n, room[k])
            parts[link].append((k, taken))
            room[k] -= taken
            n -= taken
    return parts, left


def vote(groups: DataFrame, labels: DataFrame, room: list[int], turn: int, heard: bool = True) -> DataFrame:
    """``groups`` (link, n) with ``home``: the shard of most neighbours, among those with room for the group.

    ``labels`` (link, shard, held) counts the members of each group by shard. Where none of a group's
    shards has room, or neighbours are not ``heard``, the home is drawn by free room.
    """
    bounds = F.array(*(F.lit(b) for b in accumulate(room)))
    place = F.floor(_chance("link", F.lit(-turn - 1)) * sum(room))
    drawn = F.least(F.size(F.filter(bounds, lambda b: b <= place)), F.lit(len(room) - 1))
    if not heard:
        return groups.select("link", "n", drawn.alias("home"))
    welcome = labels.join(groups, "link").where(_lookup(room, F.col("shard")) >= F.col("n"))
    most = F.max(F.struct("held", F.xxhash64("link", "shard").alias("tie"), "shard"))["shard"]
    votes = welcome.groupBy("link").agg(most.alias("vote"))
    return groups.join(votes, "link", "left").select("link", "n", F.coalesce("vote", drawn).alias("home"))


def propagate(groups: DataFrame, labels: DataFrame, capacity: list[int], few: int = FEW_GROUPS) -> DataFrame:
    """(link, homes, ends) of ``groups`` (link, n): the shards of each group, and the number of its rows up to each.

    Each round joins the groups still cut with the labels of their members, and lets them into the
    shard of most neighbours up to its quota, the room it has left.
    """
    shards, room, largest = len(capacity), list(capacity), max(capacity)
    light = F.col("n") <= largest // 10
    parts, late = fit_groups([tuple(r) for r in vote(groups.where(~light), labels, room, 0).collect()], room, largest)
    settled, left, turn, heard = [], groups.where(light), 0, True
    while left.count() > max(few, 10 * shards):
        voted = stored(vote(left, labels, room, turn, heard), "shard-votes")
        at = F.floor(_chance("link", F.lit(turn)) * RANGES)
        wanted = voted.groupBy("home", at.alias("at")).agg(F.sum("n").alias("n")).collect()
        ends, full, before = [RANGES] * shards, set(), list(room)
        for r in sorted(wanted, key=lambda r: r["at"]):
            k = r["home"]
            if k not in full and r["n"] <= room[k]:
                room[k] -= r["n"]
            elif k not in full:
                full.add(k)
                ends[k] = r["at"]
        let_in = at < _lookup(ends, F.col("home"))
        settled.append(voted.where(let_in))
        left, turn = voted.where(~let_in).select("link", "n"), turn + 1
        # Neighbours may all name shards that are nearly full; the next round then spreads the groups.
        heard = room != before
    late += [tuple(r) for r in vote(left, labels, room, turn).collect()]
    for cut in (False, True):
        more, late = fit_groups(late, room, largest, cut)
        parts |= more
    fitted = [{"link": link, "homes": [k for k, _ in p], "ends": list(accumulate(n for _, n in p))} for link, p in parts.items()]
    kind = "array<struct<link: bigint, homes: array<int>, ends: array<bigint>>>"
    homes = groups.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(fitted)), kind)))
    for whole in settled:
        homes = homes.unionByName(whole.select("link", F.array("home").alias("homes"), F.array("n").alias("ends")))
    return homes


def shard_documents(docs: DataFrame, shards: int, few: int = FEW_GROUPS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; slots count from zero within a shard.

    ``size`` is the text's UTF-8 bytes plus 8.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link")
    )
    rows = stored(rows, "document-sizes")
    total = rows.count()
    capacity = [total // shards + (k < total % shards) for k in range(shards)]
    start = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")
    groups = stored(rows.groupBy("link").agg(F.count("*").alias("n")).where("n > 1"), "document-groups")
    linked = rows.select("link", start.alias("shard")).join(groups.select("link"), "link")
    labels = stored(linked.groupBy("link", "shard").agg(F.count("*").alias("held")), "shard-labels")
    homes = stored(propagate(groups, labels, capacity, few), "group-homes")
    rows = stored(rows.join(homes, "link", "left"), "document-homes")

    cut = numbered(rows.where(F.size("homes") > 1).withColumn("order", F.xxhash64("doc_id")), "link", "order", total)
    part = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    cut = cut.withColumn("shard", F.get("homes", part)).drop("place", "order")
    linked = rows.where(F.size("homes") == 1).withColumn("shard", F.get("homes", F.lit(0))).unionByName(cut)
    small = F.element_at("ends", -1) <= min(SLICE_ROWS, max(1, total // shards // 10))
    linked = linked.withColumn("order", F.when(small, F.xxhash64("link")).otherwise(F.xxhash64("doc_id", "link")))
    kept = stored(numbered(stored(linked.drop("homes", "ends"), "settled"), "shard", "order", total // shards), "placed")

    taken = {r["shard"]: r["count"] for r in kept.groupBy("shard").count().collect()}
    starts, at = [], 0
    for k in range(shards):
        starts.append(at)
        at += capacity[k] - taken.get(k, 0)
    free = rows.where("homes is null").drop("homes", "ends").withColumn("order", F.xxhash64("link")).withColumn("all", F.lit(0))
    free = numbered(stored(free, "unplaced"), "all", "order", total)
    open_shards = [k for k in range(shards) if capacity[k] > taken.get(k, 0)] or [0]
    index = F.size(F.filter(F.array(*(F.lit(starts[k]) for k in open_shards)), lambda s: s <= F.col("place"))) - 1
    free = free.withColumn("shard", _lookup(open_shards, index))
    free = free.withColumn("place", F.col("place") - _lookup(starts, F.col("shard")) + _lookup([taken.get(k, 0) for k in range(shards)], F.col("shard")))
    columns = ["doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("place").cast("long").alias("slot")]
    return kept.select(*columns).unionAll(free.select(*columns))
