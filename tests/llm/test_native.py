"""Operations made of DataFrame functions only: sharding and pseudonyms."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from trendlog.llm import pseudonyms, sharding


@pytest.mark.parametrize("shards", [1, 5, 24, 200])
def test_shards_are_even_and_slots_have_no_gaps(odd_documents, shards):
    rows = sharding.shard_documents(odd_documents, shards).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd_documents.collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[k]) for k in range(shards)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("few", [0, 2_000])
def test_equal_texts_stay_together(spark, few):
    """Made-up texts: one in a third of the rows, many in five rows each, the rest alone."""
    texts = ["hot"] * 1000 + [f"copied {i % 300}" for i in range(1500)] + [f"single {i}" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(set)
    for r in sharding.shard_documents(docs, 9, few).collect():
        groups[texts[r["doc_id"]]].add(r["shard"])
    assert len(groups["hot"]) == 3
    assert all(len(groups[f"copied {i}"]) == 1 for i in range(300))


def test_groups_vote_for_the_shard_of_most_neighbours_with_room(spark):
    """Compared with a plain count over made-up labels; ties may go either way."""
    rng, room = random.Random(3), [4, 9, 0, 30, 7]
    held = {link: Counter(rng.choices(range(5), k=rng.randint(2, 12))) for link in range(300)}
    groups = spark.createDataFrame([(link, c.total()) for link, c in held.items()], "link long, n long")
    labels = spark.createDataFrame([(link, k, n) for link, c in held.items() for k, n in c.items()], "link long, shard int, held long")
    got = {r["link"]: r["home"] for r in sharding.vote(groups, labels, room, 0).collect()}
    assert got.keys() == held.keys()
    for link, counts in held.items():
        open_shards = {k: n for k, n in counts.items() if room[k] >= counts.total()}
        assert open_shards.get(got[link], 0) == max(open_shards.values(), default=0) and room[got[link]]


def test_groups_are_cut_only_where_no_shard_has_room():
    room = [10, 10, 10]
    parts, left = sharding.fit_groups([(1, 14, 0), (2, 6, 0), (3, 7, 1), (4, 3, 1)], room, 10)
    assert not left and room == [0, 0, 0]
    assert sorted(map(len, parts.values())) == [1, 1, 1, 2]
    room = [3, 3]
    assert sharding.fit_groups([(5, 4, 0), (6, 2, 0)], room, 10) == ({6: [(0, 2)]}, [(5, 4, 0)])
    assert sharding.fit_groups([(5, 4, 0)], room, 10, cut=True) == ({5: [(1, 3), (0, 1)]}, [])


def changed(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "id long, text string, found string")
    return [r["text"] for r in pseudonyms.replace_personal_data(docs, key).orderBy("id").collect()]


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10


# Personal data made up for the tests.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "5500-0000-0000-0004": r"\d{4}-\d{4}-\d{4}-\d{4}",
    "9807915762804495": r"\d{16}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "142.250.1.99": r"\d{1,3}(\.\d{1,3}){3}",
    "1984-02-29": r"(19|20)\d\d-\d\d-\d\d",
    "31.12.1999": r"\d\d\.\d\d\.(19|20)\d\d",
    "ann.34@mail7.example.com": r"[a-p]{16}@mail7\.example\.com",
    "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde": r"[0-9a-f]{40}",
}


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    first = changed(spark, [f"see {v}, or {v}." for v in VALUES])
    for (value, pattern), text in zip(VALUES.items(), first):
        new = re.fullmatch(rf"see ({pattern}), or \1\.", text, re.A) if "(" not in pattern else re.fullmatch(r"see (.*), or \1\.", text)
        assert new and re.fullmatch(pattern, new[1]) and value not in text, (value, text)
    assert [luhn(t.split(",")[0]) for t in first[:3]] == [luhn(v) for v in list(VALUES)[:3]]
    assert changed(spark, ["4111111111111111"])[0] == re.sub(r"\D", "", first[0].split(",")[0])
    assert all(a != b for a, b in zip(first, changed(spark, [f"see {v}, or {v}." for v in VALUES], "other")))


def test_other_text_stays(spark):
    texts = [None, "", "version 3.5", "on 2023-02-31 at 300.1.1.1", "in 1999 for 12,000", "a@b", "@", "x" * 100_000 + " 7", "日本 12"]
    assert changed(spark, texts) == texts


def test_only_numbers_with_a_right_checksum_are_replaced(spark):
    """Made-up order numbers, times in milliseconds and card numbers among other numbers."""
    stay = ["order 4111-1111-1111-1112", "order 9807915762804496", "at 1700000000001 ms", "1 2 3 4 5 6 7 8 9 10 11 12 13 14", "7 " * 9000, "7" * 9000]
    assert [luhn(t) for t in stay[:3]].count(0) == 0
    assert changed(spark, stay) == stay
    card = changed(spark, ["4111 1111 1111 1111"])[0]
    around = ["12 %s", "1234 %s", "%s 12", "%s 123 4", "%s 12/27", "%s, 5th", "%s 5th", "1999 2000 %s 7 7 7"]
    assert changed(spark, [t % "4111 1111 1111 1111" for t in around]) == [t % card for t in around]
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4} (?!078-05-1120)\d{3}-\d\d-\d{4}", changed(spark, ["4111 1111 1111 1111 078-05-1120"])[0])
    phone = changed(spark, ["+491 512 345 6789"])[0]
    assert phone != "+491 512 345 6789" and changed(spark, ["+4915123456789"])[0] == phone.replace(" ", "")


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(17 * 31).select((F.col("id") / 31).cast("long").alias("l"), (F.col("id") % 31).alias("r"))
    left, right = pseudonyms.feistel(F.col("l"), F.col("r"), F.lit(17), F.lit(31), "k", "t")
    got = Counter(tuple(r) for r in pairs.select(left, right).collect())
    assert len(got) == 17 * 31 and all(0 <= a < 17 and 0 <= b < 31 for a, b in got)


def test_each_pseudonym_is_permuted_once(spark):
    """Each form of personal data has one permutation, of two digests a round; cards may also stand among other numbers."""
    forms = ["card", "card", "phone", "social", "address", "date", "date", "date"]
    by_digest = ["mail", "secret"]
    assert str(pseudonyms.pseudonym(F.col("value"), "k")).count("sha2(") == 2 * len(forms) + len(by_digest)
