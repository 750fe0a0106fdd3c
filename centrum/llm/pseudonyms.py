"""Format-preserving pseudonyms for personal data, made of Spark's own functions only.

Each value found is replaced by another of the same format through a keyed
Feistel network: the halves of the value take turns at being shifted by a
hash of the key and the other half.  That is a permutation of all values of
the format, so equal values stay equal across documents and different ones
stay different.  Whoever holds the key can undo it.

Replaced: e-mail names, phone numbers, card numbers with a valid check
digit, social security numbers, IPv4 addresses, dates that exist (years 1900
to 2099) and long hexadecimal secrets.  Numbers that fail their check stay.
"""

from __future__ import annotations

import functools
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.sources.tables import table

KEY_SETTING = "spark.centrum.pseudonymKey"
GAP = r"[^0-9A-Za-z\n]"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*+\.)+[A-Za-z]{2,24}",
    "phone": rf"(?<![0-9])(?:\+[0-9]{{1,3}}{GAP}{{0,6}})?\([0-9]{{2,4}}\){GAP}{{0,6}}[0-9]{{3,4}}{GAP}[0-9]{{3,4}}(?![0-9])"
    r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])|(?<![0-9.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "secret": r"(?<![0-9A-Za-z])(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])",
}
OTHERS = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Digits in groups, up to where another value begins; card numbers are looked for inside.
ANY = rf"{OTHERS}|(?<![0-9])[0-9](?:[ -]?(?!{OTHERS})[0-9]){{12,}}+"
ROUNDS = 8
DIGITS, HEXADECIMAL = ("0123456789",), ("0123456789", "abcdef", "ABCDEF")
WORDS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def keyed_hash(key: str, turn: Column, half: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the turn and one half."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string"), F.lit(key)), 512)


def shifted(text: Column, by: Column, alphabets: tuple[str, ...]) -> Column:
    """Every character of an alphabet moved on within it by two hexadecimal digits of ``by``; others stay."""

    def move(char: Column, i: Column) -> Column:
        step = F.conv(F.substring(by, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        out = char
        for letters in alphabets:
            at = F.instr(F.lit(letters), char)
            out = F.when(at > 0, F.substring(F.lit(letters), (at - 1 + step) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permuted_text(text: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """A permutation of all texts with the same characters of each kind at the same places."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))

    def turn(s: Column, i: Column) -> Column:
        first = i % 2 == 0
        moved = shifted(F.when(first, s["a"]).otherwise(s["b"]), keyed_hash(key, i, F.when(first, s["b"]).otherwise(s["a"])), alphabets)
        return F.struct(F.when(first, moved).otherwise(s["a"]).alias("a"), F.when(first, s["b"]).otherwise(moved).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(number: Column, key: str, high: int, low: int) -> Column:
    """A permutation of the numbers from 0 to high * low - 1."""

    def turn(s: Column, i: Column) -> Column:
        by = lambda half: F.conv(F.substring(keyed_hash(key, i, half), 1, 12), 16, 10).cast("long")
        first = i % 2 == 0
        return F.struct(
            F.when(first, (s["a"] + by(s["b"])) % high).otherwise(s["a"]).alias("a"),
            F.when(first, s["b"]).otherwise((s["b"] + by(s["a"])) % low).alias("b"),
        )

    start = F.struct(F.floor(number / low).cast("long").alias("a"), (number % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * low + s["b"])


def check_sum(digits: Column, doubled: int) -> Column:
    """The Luhn sum of a digit string, where every second digit counts double; ``doubled`` is 0 if the last one does."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == doubled, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda s, v: s + v)


def refilled(format_: Column, digits: Column) -> Column:
    """The digits of ``format_`` replaced in order."""
    step = lambda s, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(s["out"], F.substring(digits, s["n"], F.lit(1))).alias("out"), (s["n"] + 1).alias("n"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["n"].alias("n")))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("n"))
    return F.aggregate(F.split(format_, ""), start, step, lambda s: s["out"])


def card_pseudonym(value: Column, key: str) -> Column:
    """Another number with a right check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, DIGITS)
    check = (10 - check_sum(payload, 0) % 10) % 10
    return refilled(value, F.concat(payload, check.cast("string")))


def is_card(value: Column) -> Column:
    """Whether a text has 13 to 19 digits and the last one is the right check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(F.length(digits).between(13, 19), check_sum(digits, 1) % 10 == 0).otherwise(False)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def cards_replaced(run: Column, key: str) -> Column:
    """Groups of digits with a pseudonym for every card number among them.

    A security code or an expiry date can stand beside a card number, so it
    may begin and end at any group.  From each group on, the longest one counts.
    """

    def replaced(groups: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            sizes = F.sequence(F.least(F.lit(19), F.size(groups) - i), F.lit(1), F.lit(-1))
            tries = F.transform(sizes, lambda n: F.array_join(F.slice(groups, i + 1, n), ""))
            card = lambda c: F.when(c.isNull(), F.struct(F.concat(s["out"], groups[i]).alias("out"), F.lit(0).alias("done"))).otherwise(
                F.struct(F.concat(s["out"], card_pseudonym(c, key)).alias("out"), (F.size(F.split(c, "[ -](?=[0-9])")) - 1).alias("done"))
            )
            inside = F.struct(s["out"].alias("out"), (s["done"] - 1).alias("done"))
            return F.when(s["done"] > 0, inside).otherwise(bound(F.get(F.filter(tries, is_card), F.lit(0)), card))

        start = F.struct(F.lit("").alias("out"), F.lit(0).alias("done"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, lambda s: s["out"])

    return bound(F.regexp_extract_all(run, F.lit("[0-9]+[ -]?"), F.lit(0)), replaced)


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address, or the same text if a part is over 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    other = permuted_number(number, key, 1 << 16, 1 << 16)
    text = F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda k: F.call_function("shiftright", other, k) % 256), ".")
    return F.when(F.forall(parts, lambda p: p < 256), text).otherwise(value)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099 (73,049 days), or the same text if there is no such day."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    other = F.date_add(F.lit("1900-01-01").cast("date"), permuted_number(day, key, 17, 4297).cast("int"))
    return F.coalesce(F.date_format(other, "yyyy-MM-dd"), value)


def ssn_pseudonym(value: Column, key: str) -> Column:
    """Another valid social security number.

    Valid ones have an area from 001 to 899 but 666, a group from 01 and a serial from 0001; these are numbered without gaps.
    """
    area, group, serial = (F.substring(value, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    place = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(other: Column) -> Column:
        area = F.floor(other / (99 * 9999)) + 1
        parts = (area + F.when(area >= 666, 1).otherwise(0), F.floor(other / 9999) % 99 + 1, other % 9999 + 1)
        return F.concat_ws("-", *(F.lpad(x.cast("string"), n, "0") for x, n in zip(parts, (3, 2, 4), strict=True)))

    return bound(permuted_number(place, key, 898 * 99, 9999), written)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    kind = lambda name: value.rlike(f"^(?:{PATTERNS[name]})$")
    country = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?![0-9]))?", 0)
    local = F.substring(value, F.length(country) + 1, F.length(value))
    name = F.substring_index(value, "@", 1)
    return (
        F.when(F.instr(value, "@") > 0, F.concat(permuted_text(name, key, WORDS), F.substring(value, F.length(name) + 1, F.length(value))))
        .when(kind("phone"), F.concat(country, refilled(local, permuted_text(F.regexp_replace(local, "[^0-9]", ""), key, DIGITS))))
        .when(kind("ssn"), ssn_pseudonym(value, key))
        .when(kind("date"), date_pseudonym(value, key))
        .when(kind("ip"), address_pseudonym(value, key))
        .when(kind("secret"), permuted_text(value, key, HEXADECIMAL))
        .otherwise(cards_replaced(value, key))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with a pseudonym for every value found; null stays null."""
    between, found = F.split(text, ANY, -1), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.zip_with(between, found, lambda t, v: F.concat(t, F.when(v.isNull(), "").otherwise(pseudonym(v, key))))
    # most texts have neither a digit nor an @, which is quick to see
    return F.when(text.rlike("[0-9@]"), F.when(text.rlike(ANY), F.array_join(joined, "")).otherwise(text)).otherwise(text)


@functools.cache
def drawn_key() -> str:
    """A random key, the same for as long as this process runs and then lost."""
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings, else a random one: then values are linked within this run only, and nobody can undo them."""
    return spark.conf.get(KEY_SETTING, None) or drawn_key()


def replace_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; lengths, other columns and rows are unchanged.

    Nulls in any column and repeated rows pass through.
    """
    key = pseudonym_key(docs.sparkSession)
    return docs.withColumn("text", pseudonymised(F.col("text"), key))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for the personal data in its text."""
    return replace_personal_data(table(spark, data_dir, "documents")).select("doc_id", "text")
