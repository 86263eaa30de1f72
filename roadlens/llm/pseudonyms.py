"""Format-preserving pseudonyms for personal numbers and dates in texts.

Card numbers, phone numbers, network addresses, calendar dates and mail
addresses are found by pattern and validated. Each is then read as a number
in the range that its format allows and permuted within that range by a keyed
Feistel network. A pseudonym thus looks like what it replaces, equal values
get equal pseudonyms in all documents, and different values never meet. Mail
addresses have no fixed range, so theirs are numbers drawn by a keyed hash: among
a million addresses, two meet with a probability of one in two million. Text
around the values stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What is looked for, in this order. Possessive quantifiers keep the search linear in long runs of characters.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{2,}+",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
}
#: Holds for every text with something to replace, and for some others.
MAYBE = "|".join((PATTERNS | {"card": r"(?<![\d-])\d(?:[ -]?\d){12}"}).values())

#: How card numbers are usually grouped, the most common way first. Other digits may follow after a space, such as
#: an expiry date. The number of the separator's group counts the one around the whole card.
GROUPINGS = (
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}",
    r"\d{4}([ -])\d{6}\2\d{4,5}",
    r"\d{13,19}",
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{1,3}",
    r"\d{4}([ -])\d{4}\2\d{4}\2\d{1,3}",
)
#: Where they begin. Among other numbers, what looks like a year or begins with 0 does not begin a card.
CARD_BEGINS = r"(?<![\d-])(?:(?<!\d )|(?![01]|2[01]))"

#: Days of the 400-year calendar cycle that begins with this date: 189 * 773, so a Feistel network fits it exactly.
FIRST_DAY = "1800-01-01"
CYCLE = (189, 773)


def feistel(left: Column, right: Column, left_size: Column | int, right_size: Column | int, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (0 .. left_size - 1, 0 .. right_size - 1), as a struct ``l``, ``r``."""
    left_size, right_size = (F.lit(s).cast("bigint") if isinstance(s, int) else s for s in (left_size, right_size))

    def hashed(turn: Column, half: Column, side: str) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind + side), turn, left_size, right_size, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def turn(s: Column, i: Column) -> Column:
        moved = F.pmod(s["l"] + F.pmod(hashed(i, s["r"], "l"), left_size), left_size)
        return F.transform(
            F.array(moved),
            lambda l: F.struct(l.alias("l"), F.pmod(s["r"] + F.pmod(hashed(i, l, "r"), right_size), right_size).alias("r")),
        )[0]

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """As many other digits; numbers of equal length are permuted among themselves."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.pow(F.lit(10), k).cast("bigint")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), power(half), power(n - half), key, kind)
    return F.transform(
        F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0"))
    )[0]


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of digits that a check digit will follow."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when((F.length(digits) - at) % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(places, F.lit(0), add)


def _without_last(digits: Column) -> Column:
    return F.substring(digits, F.lit(1), F.length(digits) - 1)


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one."""
    places = F.sequence(F.lit(1), F.length(value))

    def put(at: Column) -> Column:
        char = F.substring(value, at, F.lit(1))
        nth = F.length(_digits(F.substring(value, F.lit(1), at)))
        return F.when(char.rlike(r"\d"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(places, put), "")


def _card(value: Column, key: str) -> Column:
    body = _permuted_digits(_without_last(_digits(value)), key, "card")
    return F.transform(
        F.array(body), lambda b: _in_format(value, F.concat(b, F.pmod(-_luhn_sum(b), F.lit(10)).cast("string")))
    )[0]


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return (_luhn_sum(_without_last(digits)) + F.substring(digits, F.length(digits), F.lit(1)).cast("int")) % 10 == 0


def _one_of(cards: Column) -> Column:
    """A pattern for these card numbers; for none, one that never matches."""
    return F.concat(F.lit(r"(?<![\d-])(?:"), F.array_join(F.array_append(cards, "(?!)"), "|"), F.lit(r")(?!\d)"))


def _cards(text: Column) -> Column:
    """The card numbers in a text whose check digit is right: first in usual groupings, then in any other."""
    valid = lambda found: F.array_distinct(F.filter(found, _valid_card))
    usual = [F.regexp_extract_all(text, F.lit(rf"{CARD_BEGINS}(?=({g})(?!\d))"), F.lit(1)) for g in GROUPINGS]

    def with_others(cards: Column) -> Column:
        rest = F.regexp_replace(text, _one_of(cards), F.lit("#"))
        return F.array_union(cards, valid(F.regexp_extract_all(rest, F.lit(f"({PATTERNS['card']})"), F.lit(1))))

    return F.transform(F.array(valid(F.concat(*usual))), with_others)[0]


def _any_with(cards: Column) -> Column:
    """A pattern for all kinds, with these cards only, so that other digits are free for phone numbers and dates."""
    before, last = PATTERNS["phone"].rsplit(r"\d{4}", 1)
    card = _one_of(cards)
    others = "|".join(PATTERNS[kind] for kind in ("mail", "address", "date"))
    # The last digits of a phone number are not the first ones of a card.
    return F.concat(F.lit(f"{others}|"), card, F.lit(f"|{before}(?!"), card, F.lit(rf")\d{{4}}{last}"))


def _address(value: Column, key: str) -> Column:
    part = [F.split(value, r"\.")[i].cast("int") for i in range(4)]
    pair = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key, "address")
    halves = lambda p: [F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256]
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *(h.cast("string") for h in halves(p))))[0]


def _date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    pair = feistel(F.floor(day / CYCLE[1]), day % CYCLE[1], *CYCLE, key, "date")
    return F.transform(
        F.array(pair),
        lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * CYCLE[1] + p["r"]).cast("int")), "yyyy-MM-dd"),
    )[0]


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the other digits are permuted."""
    country = F.regexp_extract(value, r"^\+\d{1,3}[ .-]?", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    return F.concat(country, _in_format(number, _permuted_digits(_digits(number), key, "phone")))


def _mail(value: Column, key: str) -> Column:
    """A number of 18 digits for the whole address, whatever its case, at a host reserved for examples."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("mail"), F.lower(value)), 256)
    number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % 10**18
    return F.concat(F.lit("user"), _permuted_digits(F.lpad(number.cast("string"), 18, "0"), key, "mail"), F.lit("@example.com"))


#: For each kind, whether a match is what it looks like, and its pseudonym.
_KINDS: dict[str, tuple[Callable[[Column], Column], Callable[[Column, str], Column]]] = {
    "mail": (lambda v: F.lit(True), _mail),
    "address": (lambda v: F.forall(F.split(v, r"\."), lambda p: p.cast("int") <= 255), _address),
    "date": (
        lambda v: F.coalesce(F.try_to_date(v, "yyyy-MM-dd").between("1800-01-01", "2199-12-31"), F.lit(False)),
        _date,
    ),
    "card": (_valid_card, _card),
    "phone": (lambda v: F.lit(True), _phone),
}


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``replaced``, the number of values of each kind.

    ``replaced`` is a map from kind (``card``, ``phone``, ``address``,
    ``date``, ``mail``) to a count, empty where nothing was found. What
    matches a pattern but fails its validation, such as a number with a wrong
    check digit or the 30th of February, stays. NULL and empty texts stay as
    they are. Whoever holds the key can link values, so keep it secret. A
    column named ``replaced`` is overwritten.
    """
    whole = {kind: f"^(?:{pattern})$" for kind, pattern in PATTERNS.items()}

    def replace(match: Column) -> Column:
        """The kind of a match and its pseudonym, or no kind and the match itself."""
        found = F.struct(F.lit(None).cast("string").alias("kind"), match.alias("value"))
        for kind, (valid, pseudonym) in reversed(_KINDS.items()):
            new = F.struct(F.lit(kind).alias("kind"), pseudonym(match, key).alias("value"))
            found = F.when(F.when(match.rlike(whole[kind]), valid(match)).otherwise(False), new).otherwise(found)
        return found

    text = F.col("text").cast("string")

    def replaced(pattern: Column) -> Column:
        found = F.transform(F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1)), replace)
        return F.transform(F.array(found), lambda values: joined(values, F.split(text, pattern, -1)))[0]

    def joined(values: Column, rest: Column) -> Column:
        kinds = F.filter(F.transform(values, lambda v: v["kind"]), lambda k: k.isNotNull())
        counted = F.transform(F.array_distinct(kinds), lambda k: F.struct(k, F.size(F.filter(kinds, lambda x: x == k))))
        pieces = F.transform(rest, lambda piece, i: F.concat(piece, F.coalesce(F.get(values, i)["value"], F.lit(""))))
        return F.struct(F.array_join(pieces, "").alias("text"), F.map_from_entries(counted).alias("replaced"))

    hit = F.coalesce(text.rlike(MAYBE), F.lit(False))
    none = F.struct(text.alias("text"), F.expr("cast(map() as map<string,int>)").alias("replaced"))
    new = F.transform(F.array(_any_with(_cards(text))), replaced)[0]
    column = max(docs.columns, key=len) + "_new"
    changed = docs.drop("replaced").withColumn(column, F.when(hit, new).otherwise(none))
    return changed.withColumns({"text": F.col(column)["text"], "replaced": F.col(column)["replaced"]}).drop(column)
