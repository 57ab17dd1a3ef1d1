"""Fingerprints of documents by consistent weighted sampling.

A text is a bag of words, each weighted by its count. For every word and every place of the signature
a hash of the two gives the draws r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1). With the weight w,

    t = floor(ln w / r + b),    ln a = ln c - r (t + 1 - b),

and the word with the least ``a`` is the text's sample. A word whose weight differs between two texts
keeps its sample as long as ``t`` stays the same, so two texts agree in a place with a probability of
exactly their generalised Jaccard similarity: the sum of the lesser weights over that of the greater.
The fingerprint holds 32 bits of every sample's ``a`` as hexadecimal digits.

Words are separated by blanks and case-sensitive. A null text counts as empty; all texts without words
share one fingerprint. Equal texts have equal fingerprints, whatever their ids.

``compare_edited`` measures how fingerprints follow an edit: it swaps the end of each text for the
beginning of the next document's. Documents are ordered by id, rows without one first, rows of equal id
by a hash of their text; repeated rows count as one document there and all get its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlog.llm.storage import stored
from trendlog.operators.ranking import neighbour_values

SAMPLES = 32

_BLANKS = r"[\x20\x09-\x0D]"
_KEY = ["key1", "key2"]


def _uniform(bits: Column, shift: int) -> Column:
    """A number between 0 and 1 from 21 of the 64 bits."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(2**21 - 1)) + F.lit(0.5)) / F.lit(2.0**21)


def _sample(word: Column, weight: Column, place: int) -> Column:
    """ln a of a word in one place of the signature; null where the weight is 0."""
    first, second = F.xxhash64(word, F.lit(2 * place)), F.xxhash64(word, F.lit(2 * place + 1))
    r = -F.log(_uniform(first, 0) * _uniform(first, 21))
    b = _uniform(first, 42)
    ln_c = F.log(-F.log(_uniform(second, 0) * _uniform(second, 21)))
    return ln_c - r * (F.floor(F.log(weight) / r + b) + F.lit(1) - b)


def _words(text: str) -> Column:
    """The hashes of a text's words, in their order."""
    return F.transform(F.array_remove(F.split(text, _BLANKS + "+"), ""), lambda word: F.xxhash64(word))


def count_words(texts: DataFrame) -> DataFrame:
    """One row per key and ``word``, with its count in each of the lists ``own`` and ``new``.

    Words are counted inside their row, so that a task holds those of one document at a time. Each list is
    sorted together with one more copy of every word; both then have one run of equal words for each of them.
    """
    sides = ("own", "new")

    def borders(run: str) -> Column:
        """Where the runs begin, and where the last one ends."""
        return F.filter(F.sequence(F.lit(0), F.size(run)), lambda i: ~F.get(run, i - 1).eqNullSafe(F.get(run, i))).alias(run)

    listed = texts.select(*_KEY, *sides, F.sort_array(F.array_union(*sides)).alias("word"))
    runs = listed.select(*_KEY, "word", *(F.sort_array(F.concat(side, "word")).alias(side) for side in sides))
    found = runs.select(*_KEY, "word", *map(borders, sides))
    spans = {f"{side}_{end}": F.slice(side, at, F.size("word")) for side in sides for at, end in ((1, "from"), (2, "to"))}
    rows = found.withColumns(spans).select(*_KEY, F.inline(F.arrays_zip("word", *spans)))
    return rows.select(*_KEY, "word", *((F.col(f"{side}_to") - F.col(f"{side}_from") - 1).alias(side) for side in sides))


def _signatures(words: DataFrame, weights: dict[str, str], samples: int) -> DataFrame:
    """A column of ``samples`` codes per key for each of the ``weights``, null where no word has one.

    ``words`` has one row for each key and ``word`` (its hash).
    """
    least = [F.min(_sample(F.col("word"), F.col(w), k)).alias(f"{w}{k}") for k in range(samples) for w in weights]
    return words.groupBy(*_KEY).agg(*least).select(
        *_KEY,
        *(F.when(F.col(f"{w}0").isNotNull(), F.array(*(F.xxhash64(f"{w}{k}").bitwiseAND(F.lit(2**32 - 1)) for k in range(samples)))).alias(name)
          for w, name in weights.items()),
    )


def fingerprint(codes: Column) -> Column:
    """Eight hexadecimal digits for each code."""
    return F.array_join(F.transform(codes, lambda c: F.lower(F.lpad(F.hex(c), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of places in which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def _with_neighbours(docs: DataFrame) -> DataFrame:
    """Each different document with its text, length, edited text and the key of the document before it."""
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key1"), F.xxhash64(text, "doc_id").alias("key2"))
    keyed = keyed.groupBy(*_KEY).agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"))
    row = F.struct(*_KEY, F.length("text").alias("n_chars"))
    order = keyed.select("doc_id", *_KEY, row.alias("row"))
    links = stored(neighbour_values(order, [], ["doc_id", *_KEY], F.col("row"), "before"), "document-order")
    last = links.agg(F.max_by("row", F.struct("doc_id", *_KEY)).alias("row")).select("row.*").first()
    around = F.struct(*(F.lit(v).cast(links.schema["row"].dataType[c].dataType).alias(c) for c, v in last.asDict().items()))
    links = links.select(*_KEY, F.coalesce("before", around).alias("before"))
    keyed = keyed.join(links, _KEY)
    half = F.floor(F.col("before.n_chars") / F.lit(2)).cast("int")
    starts = keyed.select(F.col("before.key1").alias("key1"), F.col("before.key2").alias("key2"), F.substring("text", F.lit(1), half).alias("start"))
    return keyed.join(starts, _KEY)


def compare_edited(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Each row's ``doc_id``, fingerprint and edited text's fingerprint, and how alike they and the next document's are.

    The last half of the characters of each text (rounded down) is replaced by as many from the start of
    the next document, or by all of it; the first document follows the last. Also returned are the text's
    ``n_chars`` and the digest of the edited text.
    """
    both = _with_neighbours(docs)
    n = F.length("text")
    kept = F.substring("text", F.lit(1), n - F.floor(n / F.lit(2)).cast("int"))
    both = both.select(*_KEY, "before", n.cast("long").alias("n_chars"), "text", F.concat(kept, "start").alias("edited"))
    counted = count_words(both.select(*_KEY, _words("text").alias("own"), _words("edited").alias("new")))
    signed = _signatures(counted, {"own": "codes", "new": "edited_codes"}, samples)
    no_words = F.array_repeat(F.lit(0).cast("long"), samples)
    edited = both.select(*_KEY, "before", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    results = stored(edited.join(signed, _KEY, "left").withColumns({c: F.coalesce(c, no_words) for c in ("codes", "edited_codes")}), "signatures")
    following = results.select(F.col("before.key1").alias("key1"), F.col("before.key2").alias("key2"), F.col("codes").alias("next_codes"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key1"), F.xxhash64(text, "doc_id").alias("key2"))
    return rows.join(results.join(following, _KEY), _KEY).select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("codes")).alias("fingerprint"), fingerprint(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"), likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
    )
