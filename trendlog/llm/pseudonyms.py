"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers and dates are checked, read as whole numbers and permuted by a keyed Feistel network over
all values of their format, so a card number stays a number with the same checksum, an address stays
an address and a date a date. Under one key equal values have equal pseudonyms in every document,
however they are punctuated, and different values have different ones. Letters and hexadecimal
digits of mail addresses and access keys come from a keyed digest.

Replaced are: card and account numbers of 13 to 19 digits whose Luhn sum is right, telephone numbers,
social security numbers, IPv4 addresses, dates from 1900 to 2099, mail addresses and hexadecimal keys
of 32 to 64 digits. Whatever fails its check (an order number with another Luhn sum, a date on a 31st
of February, an address with a part above 255) stays as it is, and so do null and empty texts.

Other numbers may stand right before or after a card number. Where all of them together are no card
number, one is looked for among them, in groups of four digits or more of which the last may be
shorter. A plus sign before 13 to 15 digits makes them a telephone number, with no checksum to hold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAIL = r"[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"
_SECRET = r"[0-9a-fA-F]{32,64}"
_DATE = r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}"
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
_SOCIAL = r"\d{3}-\d\d-\d{4}"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_ABROAD = r"\+\d(?:[ -]?\d){12,14}"
_END = r"(?![\w-]|\.\d)"
_OTHER = rf"(?:{_DATE}|{_ADDRESS}|{_SOCIAL}|{_PHONE}|{_ABROAD}){_END}"

# Groups of digits, 13 digits or more from the start, up to where another form begins.
_GROUP = r"\d++(?!\w|\.\d|-(?!\d))"
_NUMBERS = rf"\+?(?=\d(?:[ -]?\d){{12}}){_GROUP}(?:[ -](?!{_OTHER}){_GROUP})*+"

# Longer forms come first, so that a part of one is never taken for another.
PERSONAL = rf"(?<![\w+.-])(?:{_MAIL}|{_SECRET}(?!\w)|{_OTHER}|{_NUMBERS})"

# From 1900-01-01 to 2099-12-31 there are 17 * 4297 days.
_FIRST_DAY, _DAY_PARTS = "1900-01-01", (17, 4297)
_ROUNDS = 4


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _digest(key: str, kind: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts)), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(
    left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str, use: Callable[[Column, Column], Column] | None = None
) -> tuple[Column, Column] | Column:
    """A keyed permutation of all pairs below (left_size, right_size).

    Each round adds to one half a keyed digest of the other, modulo its size, which can be undone.
    With ``use`` the result is ``use(left, right)`` of the new pair, which is then computed once.
    """

    def turn(state: Column, n: Column) -> Column:
        new = F.pmod(state["l"] + F.pmod(_number(_digest(key, kind, n, state["r"], left_size)), left_size), left_size)
        return F.struct(new.alias("l"), state["r"].alias("r"))

    def back(state: Column, n: Column) -> Column:
        new = F.pmod(state["r"] + F.pmod(_number(_digest(key, kind + "'", n, state["l"], right_size)), right_size), right_size)
        return F.struct(state["l"].alias("l"), new.alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    steps = F.sequence(F.lit(1), F.lit(2 * _ROUNDS))
    out = F.aggregate(steps, start, lambda s, n: F.when(n % 2 == 1, turn(s, n)).otherwise(back(s, n)))
    return _once(out, lambda pair: use(pair["l"], pair["r"])) if use else (out["l"], out["r"])


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""

    def permuted(digits: Column) -> Column:
        n = F.length(digits)
        half = F.floor(n / 2).cast("int")
        joined = lambda left, right: F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), n - half, "0"))
        return feistel(digits.substr(F.lit(1), half), digits.substr(half + 1, n), _power(half), _power(n - half), key, kind, joined)

    return _once(digits, permuted)


def _checksum(digits: Column) -> Column:
    """The Luhn sum modulo 10: every second digit from the right, the last left out, counts double."""
    double = lambda d: 2 * d - F.when(d > 4, 9).otherwise(0)

    def total(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            d = digits.substr(F.length(digits) - i + 1, F.lit(1)).cast("int")
            return total + F.when(i % 2 == 0, double(d)).otherwise(d)

        return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)

    return _once(digits, total) % 10


def _card(digits: Column, key: str) -> Column:
    """All digits but the last are permuted; the last keeps the checksum what it was."""
    last = lambda payload: F.pmod(_checksum(digits) - _checksum(F.concat(payload, F.lit("0"))), F.lit(10))
    payload = _permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    return _once(payload, lambda payload: F.concat(payload, last(payload).cast("string")))


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_checksum(digits) == 0)


def _into_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def filled(digits: Column) -> Column:
        def put(state: Column, c: Column) -> Column:
            digit = c.between("0", "9")
            return F.struct(
                F.concat(state["text"], F.when(digit, digits.substr(state["at"], F.lit(1))).otherwise(c)).alias("text"),
                (state["at"] + digit.cast("int")).alias("at"),
            )

        return F.aggregate(F.split(value, ""), start, put)["text"]

    return _once(digits, filled)


def _cards(value: Column, key: str) -> Column:
    """``value``, groups of digits, with its card numbers replaced."""
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    replaced = lambda text: _once(digits(text), lambda d: _into_format(text, _card(d, key)))

    def among(groups: Column) -> Column:
        joined = lambda i, n: F.array_join(F.slice(groups, i, n), "")
        is_card = lambda text: text.rlike(r"^\D?\d{4,}(?:\D\d{4,}){0,3}(?:\D\d+)?$") & _once(digits(text), _is_card)

        def put(state: Column, i: Column) -> Column:
            counts = F.sequence(F.lit(1), F.least(F.lit(5), F.size(groups) - i + 1))
            found = F.coalesce(F.get(F.filter(counts, lambda n: is_card(joined(i, n))), F.lit(0)), F.lit(0))
            add = lambda n: F.struct(
                F.concat(state["text"], F.when(n > 0, replaced(joined(i, n))).otherwise(F.get(groups, i - 1))).alias("text"),
                F.greatest(n - 1, F.lit(0)).alias("skip"),
            )
            return F.when(state["skip"] > 0, F.struct(state["text"].alias("text"), (state["skip"] - 1).alias("skip"))).otherwise(_once(found, add))

        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("skip"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, put)["text"]

    whole = _once(digits(value), _is_card)
    return F.when(whole, replaced(value)).when(value.rlike("[ -]"), _once(F.split(value, "(?=[ -])"), among)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    formats = {r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.": "dd.MM.yyyy", r"^\d\d/": "MM/dd/yyyy"}
    out = F.lit(None).cast("string")
    for pattern, form in formats.items():
        day = F.datediff(F.try_to_date(value, form), F.lit(_FIRST_DAY).cast("date"))
        number = lambda left, right: (left * _DAY_PARTS[1] + right).cast("int")
        moved = feistel(F.floor(day / _DAY_PARTS[1]), day % _DAY_PARTS[1], F.lit(_DAY_PARTS[0]), F.lit(_DAY_PARTS[1]), key, "date", number)
        moved = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), moved), form)
        out = F.when(value.rlike(pattern), F.when(day.between(0, _DAY_PARTS[0] * _DAY_PARTS[1] - 1), moved)).otherwise(out)
    return out


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    joined = lambda *halves: F.concat_ws(".", *(x.cast("string") for half in halves for x in (F.floor(half / 256), half % 256)))
    moved = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address", joined)
    return F.when(F.array_max(parts) < 256, moved)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data, or the value itself if it fails its check."""
    digits = F.regexp_replace(value, r"\D", "")
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    mail = F.concat(F.translate(F.substring(_digest(key, "mail", F.lower(value)), 1, 16), "0123456789", "ghijklmnop"), F.regexp_extract(value, "@.*$", 0))
    country = F.length(digits) - 10
    phone = F.concat(digits.substr(F.lit(1), country), _permute_digits(digits.substr(country + 1, F.lit(10)), key, "phone"))
    return F.coalesce(
        F.when(value.contains("@"), mail)
        .when(whole(_SECRET) & (F.length(value) >= 32), F.substring(_digest(key, "secret", F.lower(value)), 1, 64).substr(F.lit(1), F.length(value)))
        .when(whole(_DATE), _date(value, key))
        .when(whole(_ADDRESS), _address(value, key))
        .when(whole(_SOCIAL), _into_format(value, _permute_digits(digits, key, "social")))
        .when(whole(_PHONE) | whole(_ABROAD), _into_format(value, phone))
        .otherwise(_cards(value, key)),
        value,
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by pseudonyms under ``key``."""
    between, found = F.split("text", PERSONAL, -1), F.regexp_extract_all("text", F.lit(PERSONAL), 0)
    pieces = F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(pseudonym(b, key), F.lit(""))))
    text = F.when(F.col("text").rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(F.col("text"))
    return docs.withColumn("text", text)
