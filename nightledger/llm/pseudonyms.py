"""Personal data: format-preserving pseudonyms from keyed Feistel networks.

Card numbers, phone numbers, IPv4 addresses, dates, e-mail addresses and long
hexadecimal keys are found in the text and replaced by another value of the same
format.  Numbers and dates are validated first: a card number must have a right
check digit, an address four octets, a date must exist.  The replacement is a
permutation of the format's values that depends on a secret key, so equal values
get equal pseudonyms in all documents and stay linked, however their digits are grouped,
and different values never meet.  Card pseudonyms have a right check digit, dates stay in their century.

Everything is DataFrame expressions on one row at a time: no shuffle, and no key
can become hot.

Defined results for odd rows: a null text stays null and an empty one empty, with
no replacements; repeated rows get the same result; an empty table stays empty;
all other columns are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = "0123456789"
LETTERS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
ROUNDS = 6
#: Characters that are permuted together.
PIECE = 1024

EMAIL = r"[\w.%+-]++@[A-Za-z0-9-]+\.[A-Za-z0-9.-]+"
#: With a country code, in any grouping; or an area code in brackets, with a leading zero or of three digits.
PHONE = (
    r"(?:\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]\d{3}[ -]?\d{4}"
    r"|\+\d(?:(?![ -]\d{4}-\d\d-\d\d)[ ./-]?\(?\d\)?){7,14}"
    r"|(?:\(\d{2,5}\)[ -]?|0\d{1,4}[ /-])\d{3,4}[ -]?\d{3,5}(?![ -]?\d)"
    r"|\d{3}([ .-])\d{3}\1\d{4}(?![ -]?\d))"
)
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
DAY_FIRST_DATE = r"\d{2}([./])\d{2}\1\d{4}"
#: Digit groups among which a card number may stand.
CARD = r"\d(?:[ -]?\d){12,255}"
HEX_KEY = r"[0-9a-f]{32,}"
#: Any of the formats, not within a longer word or number.
FORMATS = (
    r"(?<![\w.%+-])(?:" + "|".join([EMAIL, PHONE, HEX_KEY, ADDRESS, ISO_DATE, r"\d{2}[./]\d{2}[./]\d{4}", CARD]) + r")(?![\w@])"
)


def _number(key: str, *parts: Column | str) -> Column:
    """A keyed 48-bit number that depends on all the parts."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p if isinstance(p, Column) else F.lit(p) for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _let(value: Column, body) -> Column:
    return F.transform(F.array(value), body)[0]


def permuted_characters(value: Column, key: str, alphabets: list[str]) -> Column:
    """The text with each character moved within its alphabet; others stay in place.

    A Feistel network: in turn, the characters at even and at odd places move by
    keyed amounts that depend on all characters at the other places, which are hashed
    once a turn.  Very long texts are permuted piece by piece.
    """
    pieces = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.array_join(F.transform(pieces, lambda piece: _permuted_piece(piece, key, alphabets)), "")


def _permuted_piece(value: Column, key: str, alphabets: list[str]) -> Column:

    def moved(char: Column, by: Column) -> Column:
        places = [(F.position(char, F.lit(alphabet)), alphabet) for alphabet in alphabets]
        options = [
            F.when(place > 0, F.substring(F.lit(alphabet), ((place - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1)))
            for place, alphabet in places
        ]
        return F.coalesce(*options, char)

    chars = F.split(value, "")
    for turn in range(ROUNDS):

        def one_round(now: Column) -> Column:
            others = F.array_join(F.filter(now, lambda c, i: i % 2 != turn % 2), "")

            def by(seed: Column, i: Column) -> Column:
                return F.shiftrightunsigned(F.xxhash64(seed, i), 16)

            return _let(
                _number(key, str(turn), others),
                lambda seed: F.transform(now, lambda c, i: F.when(i % 2 == turn % 2, moved(c, by(seed, i))).otherwise(c)),
            )

        chars = _let(chars, one_round)
    return F.array_join(chars, "")


def permuted_pair(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str) -> Column:
    """A keyed permutation of the pairs (left, right) below the two sizes, as ``struct<l, r>``."""
    pair = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    for turn in range(ROUNDS):

        def one_round(now: Column) -> Column:
            l, r = now["l"], now["r"]
            if turn % 2:
                r = (r + _number(key, str(turn), l.cast("string"))) % sizes[1]
            else:
                l = (l + _number(key, str(turn), r.cast("string"))) % sizes[0]
            return F.struct(l.alias("l"), r.alias("r"))

        pair = _let(pair, one_round)
    return pair


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _grouped_like(value: Column, digits: Column) -> Column:
    """The digits, with the marks of ``value`` between them."""

    def at(char: Column, i: Column) -> Column:
        return F.when(char.rlike("[0-9]"), digits.substr(F.length(_digits(value.substr(F.lit(1), i + 1))), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), at), "")


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another phone number in the same grouping; a country code's digits or a leading zero stay."""
    digits = _digits(value)
    stay = F.when(value.startswith("+"), 2).when(digits.startswith("0"), 1).otherwise(0)
    other = F.concat(
        digits.substr(F.lit(1), stay), permuted_characters(digits.substr(stay + 1, F.length(digits)), key, [DIGITS])
    )
    return _let(other, lambda moved: _grouped_like(value, moved))


def _luhn_sum(digits: Column, first_doubled: int) -> Column:
    """The check sum of a digit string, doubling every second digit from the right."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    doubled = F.transform(numbers, lambda d, i: F.when(i % 2 == first_doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d)


def card_pseudonym(value: Column, key: str) -> Column:
    """Another card number in the same grouping; null if the check digit is wrong."""
    digits = _digits(value)
    body = permuted_characters(digits.substr(F.lit(1), F.length(digits) - 1), key, [DIGITS])
    whole = _let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _let(whole, lambda other: _grouped_like(value, other)))


def cards_replaced(value: Column, key: str) -> Column:
    """The digit groups with every card number among them replaced.

    Other numbers may stand beside a card, such as an order number or its expiry date.
    Of overlapping groups with a right check digit, those nearest to 16 digits are the card.
    """

    def begins(char: Column, i: Column) -> Column:
        """The texts from this place on that have the length of a card and end with a group."""
        rest = value.substr(i + 1, F.lit(40))
        whole = F.array(*[F.regexp_extract(rest, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0) for n in range(13, 20)])
        texts = F.filter(whole, lambda text: text != "")
        found = F.transform(texts, lambda text: F.struct(
            F.abs(F.length(_digits(text)) - 16).alias("unlike"), (i + 1).alias("begin"), text.alias("text")
        ))
        first = (i == 0) | value.substr(i, F.lit(1)).isin(" ", "-")
        return F.when(first & char.rlike("[0-9]"), found)

    parts = F.flatten(F.array_compact(F.transform(F.split(value, ""), begins)))
    likely = F.array_sort(F.filter(parts, lambda p: _luhn_sum(_digits(p["text"]), 1) % 10 == 0))

    def replaced(now: Column, p: Column) -> Column:
        free = now.substr(p["begin"], F.length(p["text"])) == p["text"]
        return F.when(free, F.overlay(now, F.coalesce(card_pseudonym(p["text"], key), p["text"]), p["begin"])).otherwise(now)

    return F.aggregate(likely, value, replaced)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another date of the same century, written alike; null if the date does not exist."""
    mark = F.regexp_extract(value, r"([./])", 1)
    parts = r"(\d\d)[./](\d\d)[./](\d{4})"
    read = F.try_to_date(F.regexp_replace(value, parts, "$3-$2-$1"), "yyyy-MM-dd")
    # What is no date with the day first may be one with the month first.
    month_first = F.try_to_date(F.regexp_replace(value, parts, "$3-$1-$2"), "yyyy-MM-dd")

    def other(day: Column) -> Column:
        century = F.floor((F.year(day) - 1) / 100).cast("int")
        start = F.make_date(century * 100 + 1, F.lit(1), F.lit(1))
        # A century has 75 * 487 or 92 * 397 days, so every pair below stands for one day.
        long = F.datediff(F.make_date(century * 100 + 101, F.lit(1), F.lit(1)), start) == 36525
        rows, columns = F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397)
        place = F.datediff(day, start)
        pair = permuted_pair(F.floor(place / columns), place % columns, (rows, columns), key)
        return _let(pair, lambda p: F.date_add(start, (p["l"] * columns + p["r"]).cast("int")))

    moved = _let(F.coalesce(read, month_first), lambda day: F.when(day.isNotNull() & (F.year(day) > 0), other(day)))
    text = F.date_format(moved, "yyyy-MM-dd")
    day_first = F.concat(text.substr(9, 2), mark, text.substr(6, 2), mark, text.substr(1, 4))
    other_order = F.concat(text.substr(6, 2), mark, text.substr(9, 2), mark, text.substr(1, 4))
    return F.when(mark == "", text).when(read.isNull(), other_order).otherwise(day_first)


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address; null if a part exceeds 255."""
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))

    def half(p: Column, i: int) -> Column:
        return p[i] * 256 + p[i + 1]

    def written(pair: Column) -> Column:
        numbers = [F.floor(pair["l"] / 256), pair["l"] % 256, F.floor(pair["r"] / 256), pair["r"] % 256]
        return F.concat_ws(".", *[n.cast("string") for n in numbers])

    return _let(
        parts,
        lambda p: F.when(
            F.array_max(p) < 256, _let(permuted_pair(half(p, 0), half(p, 2), (65536, 65536), key), written)
        ),
    )


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one found value, or the value itself if it is not valid."""
    at = F.instr(value, "@")
    known = (
        F.when(
            at > 0,
            F.concat(permuted_characters(value.substr(F.lit(1), at - 1), key, [DIGITS, *LETTERS]), value.substr(at, F.length(value))),
        )
        .when(value.rlike(f"^{PHONE}$"), phone_pseudonym(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), address_pseudonym(value, key))
        .when(value.rlike(f"^(?:{ISO_DATE}|{DAY_FIRST_DATE})$"), date_pseudonym(value, key))
        .when(value.rlike(f"^{CARD}$"), cards_replaced(value, key))
        .when(value.rlike(f"^{HEX_KEY}$"), permuted_characters(value, key, ["0123456789abcdef"]))
    )
    return F.coalesce(known, value)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """The table with personal data in ``text`` replaced, and ``n_replaced`` added.

    ``key`` is the secret that the permutations depend on; the same key gives the
    same pseudonyms in every run.  It is part of the query's plan, so whoever reads the
    plans or event logs of the job can read it.
    """
    text = F.col("text")
    found = docs.select("*", F.regexp_extract_all(text, F.lit(FORMATS), F.lit(0)).alias("_found"))
    new = found.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, key)))
    between = F.split(text, FORMATS)
    joined = F.array_join(F.zip_with(between, F.col("_new"), lambda b, n: F.concat(b, F.coalesce(n, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("_found", "_new"), lambda p: p["_found"] != p["_new"]))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    return new.select(
        *others,
        F.when(F.size("_new") > 0, joined).otherwise(text).alias("text"),
        F.coalesce(changed, F.lit(0)).alias("n_replaced"),
    )
