"""Keyed pseudonyms for personal numbers, dates and addresses that keep their format.

Each validated value goes through a Feistel network over its own format: a card
number becomes another valid card number, a date another date.  Only the value itself
is permuted and then written in the format it came in, so a card number is the same one
with spaces, with hyphens and without.  The network is a
permutation, so equal values get equal pseudonyms in every document, different ones
never meet, and the key's holder alone could undo it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w%+-][\w.%+-]*+@[A-Za-z0-9][A-Za-z0-9.-]*\.[A-Za-z]{2,}"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DAY_FIRST = r"(?<![\d/.])\d{2}(?:/\d{2}/|\.\d{2}\.)\d{4}(?![\d/]|\.\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d)"
NATIONAL = r"(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<![\d-])(?:\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])"
ANY = "|".join((EMAIL, IP, DATE, DAY_FIRST, SSN, PHONE, NATIONAL, CARD))
# Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _stream(key: str, *parts: Column) -> Column:
    """Hexadecimal key stream of the parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


def _number(hexadecimal: Column, start: int | Column = 1, size: int = 15) -> Column:
    return F.conv(F.substr(hexadecimal, F.lit(start) if isinstance(start, int) else start, F.lit(size)), 16, 10).cast("long")


def permute_pair(left: Column, right: Column, lefts: int, rights: int, key: str, kind: str) -> Column:
    """Struct of ``left`` (below ``lefts``) and ``right`` (below ``rights``), permuted together."""

    def turn(pair: Column, n: Column) -> Column:
        a, b = pair["left"], pair["right"]
        new_a = F.when(n % 2 == 0, F.pmod(a + _number(_stream(key, F.lit(kind), n, b)), F.lit(lefts))).otherwise(a)
        new_b = F.when(n % 2 == 1, F.pmod(b + _number(_stream(key, F.lit(kind), n, a)), F.lit(rights))).otherwise(b)
        return F.struct(new_a.cast("long").alias("left"), new_b.cast("long").alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _shifted(text: Column, stream: Column) -> Column:
    """``text`` with every digit and letter moved on within its class by the key stream; other signs stay."""

    def move(sign: Column, i: Column) -> Column:
        by = _number(stream, (i % 31 * 2 + 1).cast("int"), 4)
        code = F.ascii(sign)
        digit, small, capital = (F.char(F.pmod(code - first + by, F.lit(size)) + first) for first, size in ((48, 10), (97, 26), (65, 26)))
        return F.when(sign.rlike("^[0-9]$"), digit).when(sign.rlike("^[a-z]$"), small).when(sign.rlike("^[A-Z]$"), capital).otherwise(sign)

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permute_text(text: Column, key: str, kind: str) -> Column:
    """``text`` with its digits and letters permuted; length, classes and other signs stay."""
    half = F.floor(F.length(text) / 2).cast("int")

    def turn(pair: Column, n: Column) -> Column:
        a, b = pair["left"], pair["right"]
        new_a = F.when(n % 2 == 0, _shifted(a, _stream(key, F.lit(kind), n, b))).otherwise(a)
        new_b = F.when(n % 2 == 1, _shifted(b, _stream(key, F.lit(kind), n, a))).otherwise(b)
        return F.struct(new_a.alias("left"), new_b.alias("right"))

    start = F.struct(F.substr(text, F.lit(1), half).alias("left"), F.substr(text, half + 1).alias("right"))
    pair = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)
    return F.concat(pair["left"], pair["right"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _written_as(digits: Column, value: Column) -> Column:
    """``value`` with its digits replaced, one after the other, by ``digits``."""

    def sign(old: Column, i: Column) -> Column:
        nth = F.length(_digits(F.substr(value, F.lit(1), (i + 1).cast("int"))))
        return F.when(old.rlike("^[0-9]$"), F.substr(digits, nth, F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.split(value, ""), sign), "")


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string: every second digit from the right but one counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d)


def _card(value: Column, key: str) -> Column:
    """Another valid card number; a number that fails the check stays."""
    digits = _digits(value)
    body = permute_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    new = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(luhn_sum(digits) % 10 == 0, _written_as(new[0], value)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    """Another IPv4 address; a number over 255 keeps the value as it is."""
    part = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    pair = permute_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], 1 << 16, 1 << 16, key, "ip")
    new = F.transform(F.array(pair), lambda p: F.concat_ws(".", *(x.cast("string") for x in (F.floor(p["left"] / 256), p["left"] % 256, F.floor(p["right"] / 256), p["right"] % 256))))
    return F.when(F.array_max(part) <= 255, new[0]).otherwise(value)


def _date(value: Column, key: str, form: str = "yyyy-MM-dd") -> Column:
    """Another day of the years 1800 to 2199, which have 189 x 773 days; a day that does not exist stays."""
    day = F.datediff(F.try_to_date(value, form), F.lit("1800-01-01").cast("date"))
    pair = permute_pair(F.floor(day / 773), day % 773, 189, 773, key, "date")
    new = F.transform(F.array(pair), lambda p: F.date_add(F.lit("1800-01-01").cast("date"), (p["left"] * 773 + p["right"]).cast("int")))
    new = F.transform(new, lambda d: F.date_format(d, form))
    return F.when(day.between(0, 189 * 773 - 1), new[0]).otherwise(value)


def _day_first(value: Column, sign: str, key: str) -> Column:
    """The date that its ISO form becomes; only a date that no day-first reading allows has the month first."""
    first, last = (f"dd{sign}MM{sign}yyyy", f"MM{sign}dd{sign}yyyy")
    return F.when(F.try_to_date(value, first).isNotNull(), _date(value, key, first)).otherwise(_date(value, key, last))


def _ssn(value: Column, key: str) -> Column:
    """Another social security number with a valid area (1-899 but 666), group and serial."""
    part = F.transform(F.split(value, "-"), lambda p: p.cast("int"))
    area = part[0] - F.when(part[0] > 666, 2).otherwise(1)
    pair = permute_pair(area, (part[1] - 1) * 9999 + part[2] - 1, 898, 99 * 9999, key, "ssn")
    new = F.transform(
        F.array(pair),
        lambda p: F.format_string("%03d-%02d-%04d", p["left"] + F.when(p["left"] >= 665, 2).otherwise(1), F.floor(p["right"] / 9999) + 1, p["right"] % 9999 + 1),
    )
    valid = part[0].between(1, 899) & (part[0] != 666) & (part[1] > 0) & (part[2] > 0)
    return F.when(valid, new[0]).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The same country code before other digits; a number without one is permuted like its digits after +1."""
    digits = _digits(value)
    code = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).otherwise("")
    return _written_as(F.concat(code, permute_text(F.substr(digits, F.length(code) + 1), key, "phone")), value)


def _email(value: Column, key: str) -> Column:
    """Another name at the same host."""
    return F.concat(permute_text(F.lower(F.substring_index(value, "@", 1)), key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one matched value."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _ip(value, key))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, key))
        .when(value.contains("/"), F.coalesce(_day_first(value, "/", key), value))
        .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.coalesce(_day_first(value, ".", key), value))
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), _ssn(value, key))
        .when(value.rlike(r"^[+(]"), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced and counted in ``n_replaced``.

    Replaced are email names, IPv4 addresses, dates (ISO or dd/mm/yyyy, also with dots),
    social security numbers, phone numbers (international or with an area code in
    brackets) and card numbers.  Numbers that fail their format's
    check (Luhn sum, calendar, range) are not personal data and stay.  Null stays null
    and counts 0.  A column named ``n_replaced`` is replaced.
    """
    text = F.col(text_col)
    found = docs.withColumn("n_replaced", F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    found = found.withColumn("n_replaced", F.transform("n_replaced", lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.col("n_replaced.new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.filter("n_replaced", lambda v: v["old"] != v["new"])
    return found.withColumn(text_col, F.when(F.size("n_replaced") > 0, joined).otherwise(text)).withColumn("n_replaced", F.greatest(F.size(changed), F.lit(0)).cast("long"))
