"""Format-preserving pseudonyms for numbers and dates that identify people.

Values are found by their form and replaced only if they are valid: card numbers by
their check digit, network addresses, social security numbers and dates by their
ranges, telephone numbers by their grouping. A Feistel network, keyed by a secret,
permutes the values of each form. Equal values get equal pseudonyms in all
documents, whatever punctuation they are written with, and no two values of a form
share one, so that records stay linked. Punctuation stays, and card numbers keep a
right check digit. The names in e-mail addresses have no bounded form; a keyed hash
stands in for them.

Defined results: a null text stays null and has no values. Numbers that are not
valid stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
START, END = r"(?<![0-9A-Za-z-]|[0-9]\.)", "(?:(?=[Tt][0-9])|(?![0-9A-Za-z]|[.-][0-9]))"
"""A value may follow a full stop, but not one within a number; a time may follow a date."""
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
"""A name is only looked for where one can begin, so that long unbroken text is read once."""
YEAR_FIRST = "[0-9]{4}(?:-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}"
DAY_FIRST = r"[0-9]{1,2}(?:-[0-9]{1,2}-|/[0-9]{1,2}/|\.[0-9]{1,2}\.)[0-9]{4}"
ADDRESS = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
SECURITY = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
CARD = "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
TELEPHONE = "|".join((
    r"(?:\+[0-9]{1,3}[ .-]?|1[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-][0-9]{4}",
    r"(?:\+?1[ .-]?)?(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-]?[2-9][0-9]{6}",
    r"(?:\+|00)[2-9][0-9]{7,14}", r"(?:\+|00 ?)[2-9](?:[ ()./-]{0,2}[0-9]){10,14}?", r"(?:\+|00 ?)[2-9](?:[ ()./-]{0,2}[0-9]){7,9}",
    r"0[1-9](?:[ .-]?[0-9]{2}){4}", r"0[1-9][0-9]{7,9}", r"\(?0[1-9][0-9]{0,3}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}"))
"""Numbers in the North American grouping, international ones of 8 to 15 digits, and national ones that start with 0.

An international number in groups ends with the first group that gives it 11 digits, as another number may follow."""
VALUE = f"{EMAIL}|{START}(?:{'|'.join((YEAR_FIRST, DAY_FIRST, ADDRESS, SECURITY, CARD, TELEPHONE))}){END}"
FIRST_DAY = "1900-03-01"
DAYS = (319, 229)
"""Their product is the number of days from ``FIRST_DAY`` to the end of February 2100, the range of valid dates."""
AREAS, GROUPS, SERIALS = 898, 99, 9999
"""Social security numbers in use: areas 001 to 899 but for 666, and no group or serial of zeros."""


def _quotient(number: Column, by: Column) -> Column:
    return F.call_function("floor", number.cast("decimal(20,0)") / by.cast("decimal(20,0)")).cast("long")


def permuted(number: Column, low: Column | int, high: Column | int, form: str, key: str) -> Column:
    """A keyed permutation of the whole numbers below ``low * high``.

    A number is a pair of digits to these two bases; in turn, each is shifted by a keyed hash of the other.
    """
    low, high = (s.cast("long") if isinstance(s, Column) else F.lit(s).cast("long") for s in (low, high))

    def shift(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(form), low, high, i, half), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, F.pmod(pair["a"] + shift(i, pair["b"]), low)).otherwise(pair["a"]).alias("a"),
                        F.when(even, pair["b"]).otherwise(F.pmod(pair["b"] + shift(i, pair["a"]), high)).alias("b"))

    start = F.struct(F.pmod(number, low).alias("a"), _quotient(number, low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda pair: pair["b"] * low + pair["a"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in turn; all else stays."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(F.split(form, ""), start, lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["out"], F.substring(digits, s["next"], F.lit(1))).alias("out"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))), lambda s: s["out"])


def _digit_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, of which every second one counts double with its own digits added; the last one if ``doubled``."""
    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("sum"), F.lit(doubled).alias("twice")), lambda s, c: F.struct(
        (s["sum"] + F.when(s["twice"] == 0, F.coalesce(c.try_cast("int"), F.lit(0)))
         .otherwise(F.coalesce(2 * c.try_cast("int") - F.when(c > "4", 9).otherwise(0), F.lit(0)))).alias("sum"),
        (1 - s["twice"]).alias("twice")), lambda s: s["sum"])


def _shuffled(digits: Column, form: str, key: str) -> Column:
    """All digits permuted among the numbers of their length, 18 at most."""
    size = F.length(digits)
    half = F.floor(size / 2)
    number = permuted(digits.cast("long"), F.pow(F.lit(10), half), F.pow(F.lit(10), size - half), form, key)
    return F.lpad(number.cast("string"), size, "0")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    new = _shuffled(F.substring(digits, F.lit(1), F.length(digits) - 1), "card", key)
    checked = F.transform(F.array(new), lambda n: F.concat(n, F.pmod(-_digit_sum(n, 1), F.lit(10)).cast("string")))
    return F.when(_digit_sum(digits, 0) % 10 == 0, _filled(value, F.get(checked, F.lit(0))))


def _day(value: Column, form: str, key: str) -> Column:
    """A valid date moved to another day of the range; days and months get a leading zero if those of ``value`` have."""
    plain = F.regexp_replace(value, "[/.]", "-")
    number = F.datediff(F.try_to_timestamp(plain, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(number, *DAYS, "date", key).cast("int"))
    padded = form.replace("d", "dd").replace("M", "MM")
    new = F.when(F.length(value) == len(padded), F.date_format(day, padded)).otherwise(F.date_format(day, form))
    return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), F.replace(new, F.lit("-"), F.regexp_extract(value, "[/.-]", 0)))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, "[.]")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: 256 * n + p.cast("long"))
    new = F.array(permuted(number, 65536, 65536, "address", key))
    text = F.transform(new, lambda n: F.concat_ws(".", *[F.shiftright(n, k).bitwiseAND(255).cast("string") for k in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p.cast("int") < 256), F.get(text, F.lit(0)))


def _security(value: Column, key: str) -> Column:
    area, group, serial = (p.cast("long") for p in (F.substring(value, 1, 3), F.substring(value, 5, 2), F.substring(value, 8, 4)))
    place = area - F.when(area > 666, 2).otherwise(1)
    new = F.array(permuted((place * GROUPS + group - 1) * SERIALS + serial - 1, SERIALS, AREAS * GROUPS, "security", key))

    def written(n: Column) -> Column:
        upper = _quotient(n, F.lit(SERIALS))
        place = _quotient(upper, F.lit(GROUPS))
        return F.format_string("%03d-%02d-%04d", place + F.when(place >= 665, 2).otherwise(1), upper % GROUPS + 1, n % SERIALS + 1)

    return F.when((area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0), F.get(F.transform(new, written), F.lit(0)))


def _telephone(value: Column, key: str) -> Column:
    """The last seven digits are permuted; country and area stay."""
    digits = _digits(value)
    kept = F.length(digits) - 7
    return _filled(value, F.concat(F.substring(digits, F.lit(1), kept), _shuffled(F.substring(digits, kept + 1, F.lit(7)), "telephone", key)))


def _email(value: Column, key: str) -> Column:
    parts = F.split(value, "@")
    return F.concat(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 12), F.lit("@"), F.get(parts, F.lit(1)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; null if the value is not valid."""
    def is_form(form: str) -> Column:
        return value.rlike(f"^(?:{form})$")

    return F.when(is_form(EMAIL), _email(value, key)) \
        .when(is_form(YEAR_FIRST), _day(value, "yyyy-M-d", key)) \
        .when(is_form(DAY_FIRST), F.coalesce(_day(value, "d-M-yyyy", key), _day(value, "M-d-yyyy", key))) \
        .when(is_form(ADDRESS), _address(value, key)) \
        .when(is_form(SECURITY), _security(value, key)) \
        .when(is_form(CARD), _card(value, key)) \
        .otherwise(_telephone(value, key))


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_values``: every text with its valid values replaced, and how many those are.

    ``key`` is the secret that links pseudonyms; whoever has it can tell which value a pseudonym stands for.
    """
    text = F.col("text")
    found = F.transform(F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    values = documents.select("doc_id", "text", F.when(text.rlike("[0-9@]"), found).alias("v"))
    between = F.transform(F.split(text, VALUE, -1), lambda part, i: F.concat(
        part, F.coalesce(F.get(F.col("v"), i)["new"], F.get(F.col("v"), i)["old"], F.lit(""))))
    return values.select("doc_id", F.when(F.size("v") > 0, F.array_join(between, "")).otherwise(text).alias("text"),
                         F.when(F.col("v").isNull(), 0).otherwise(F.size(F.filter("v", lambda x: x["new"].isNotNull()))).cast("long").alias("n_values"))
