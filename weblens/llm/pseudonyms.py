"""Pseudonyms for personal data that keep each value's format.

Values are found with one pattern, checked (octets of an address, the check
digit of a card number, the calendar), and replaced by a keyed permutation of
the values of the same format: a card number becomes another valid card number
with the same grouping, a date another date.  The permutation is a Feistel
network over ``Z_a x Z_b``, so it needs no table of seen values: equal values
get equal pseudonyms in every document and on every run with the same key, and
different values stay different.

========  =====================================================================
e-mail    keyed hash as the name, under ``example.org``
card      13-19 digits with a valid check digit: all between the first and the
          check digit are permuted, the check digit is computed anew
phone     a ``+`` and 8 to 15 digits: all after the country code's first digit
address   IPv4: the 32 bits
date      ``yyyy-MM-dd`` or ``dd.MM.yyyy``, 1800 to 2199: the day
========  =====================================================================

Defined results: a null text stays null; texts without such values, and values
that fail their check, stay as they are.  Rows are independent, so repeated
rows get equal results, an empty table an empty one, and extra columns pass
through; an existing column called ``n_pseudonyms`` is replaced.

Only built-in functions are used.  The key appears in query plans, so keep the
plans (and event logs) of such jobs as private as the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.pattern_spans import gaps, matches

ROUNDS = 8
#: Days of the Gregorian calendar's 400-year cycle, as a product of two sides.
DAYS = (189, 773)
FIRST_DAY = "1800-01-01"

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DATE = r"(?<![\w.])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4})(?![\w]|\.\d)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
PHONE = r"(?<![\w+])\+(?:1(?:[ .()/-]{0,2}\d){10}|[2-9](?:[ .()/-]{0,2}\d){7,14})(?!\d)"
CARD = r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PERSONAL = "|".join([EMAIL, DATE, ADDRESS, PHONE, CARD])


def permute(value: Column, a: int, b: int, key: str, tweak: str) -> Column:
    """``value`` below ``a * b`` -> another such value, one to one."""

    def turn(s: Column, j: Column) -> Column:
        side = F.when(j % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tweak), j, s["right"]), 256)
        noise = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(s["right"].alias("left"), ((s["left"] + noise % side) % side).alias("right"))

    value = value.cast("long")
    start = F.struct(F.floor(value / F.lit(b)).cast("long").alias("left"), (value % b).alias("right"))
    if a * b > 2**53:  # beyond what a floating-point quotient holds
        start = F.struct(((value - value % b).cast("decimal(20,0)") / F.lit(b)).cast("long").alias("left"), (value % b).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["left"] * b + s["right"])


def permute_digits(digits: Column, key: str, tweak: str, longest: int) -> Column:
    """A string of 1 to ``longest`` (at most 18) digits -> one as long."""
    out = F.lit(None).cast("string")
    for n in range(1, longest + 1):
        a, b = 10 ** (n // 2), 10 ** (n - n // 2)
        out = F.when(F.length(digits) == n, F.lpad(permute(digits, a, b, key, f"{tweak}{n}").cast("string"), n, "0")).otherwise(out)
    return out


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced one by one."""
    before = lambda i: F.length(only_digits(F.substring(value, F.lit(1), i + 1)))
    return F.array_join(F.transform(
        F.split(value, ""), lambda c, i: F.when(c.between("0", "9"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def check_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled
    (less 9 where that has two digits), modulo 10: 0 for a valid number."""
    doubled = lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    return F.aggregate(F.transform(values, doubled), F.lit(0), lambda s, x: s + x, lambda s: s % 10)


def card_pseudonym(value: Column, key: str) -> Column:
    digits = only_digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card", 17))
    last = (F.lit(10) - check_sum(F.concat(body, F.lit("0")))) % 10
    return F.when(check_sum(digits) == 0, refill(value, F.concat(body, last.cast("string"))))


def phone_pseudonym(value: Column, key: str) -> Column:
    digits = only_digits(value)
    return refill(value, F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, 2, 18), key, "phone", 14)))


def address_pseudonym(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda s, x: s * 256 + x)
    new = lambda n: F.array_join(F.transform(F.array(*map(F.lit, (24, 16, 8, 0))), lambda k: F.expr("0") + F.floor(n / F.pow(F.lit(2), k)) % 256), ".")
    permuted = F.transform(F.array(permute(number, 2**16, 2**16, key, "address")), new)[0]
    return F.when(F.array_max(octets) < 256, permuted)


def date_pseudonym(value: Column, key: str) -> Column:
    out = F.lit(None).cast("string")
    for pattern, shape in (("yyyy-MM-dd", r"^\d{4}-"), ("dd.MM.yyyy", r"\.\d{4}$")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, *DAYS, key, "date").cast("int"))
        out = F.when(value.rlike(shape), F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(new, pattern))).otherwise(out)
    return out


def pseudonym(value: Column, key: str) -> Column:
    """The replacement of one found value; the value itself if it fails its check."""
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16)
    new = (
        F.when(value.contains("@"), F.concat(F.lit("u"), name, F.lit("@example.org")))
        .when(value.startswith("+"), phone_pseudonym(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), address_pseudonym(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), date_pseudonym(value, key))
        .otherwise(card_pseudonym(value, key))
    )
    return F.coalesce(new, value)


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_pseudonyms``,
    the number of replaced values."""
    source = F.col(text)
    found = F.when(source.rlike("[0-9@]"), matches(source, PERSONAL))
    replaced = docs.withColumn("n_pseudonyms", F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new"))))
    pairs = F.col("n_pseudonyms")
    pieces = F.zip_with(gaps(source, PERSONAL), pairs, lambda gap, p: F.concat(gap, F.coalesce(p["new"], F.lit(""))))
    return replaced.withColumn(text, F.when(F.size(pairs) > 0, F.array_join(pieces, "")).otherwise(source)).withColumn(
        "n_pseudonyms", F.coalesce(F.size(F.filter(pairs, lambda p: p["old"] != p["new"])), F.lit(0)).cast("long"))
