"""Pseudonyms for personal numbers and dates that keep their format.

Card numbers, telephone numbers, IP addresses, mail addresses and dates are
found and validated with SQL expressions.  Each value is split into two halves
that a few Feistel rounds mix with a keyed hash.  The result is a value of the
same kind and format, and equal values get equal pseudonyms in every document,
so records stay linked while the true values are gone.  Everything runs as
built-in SQL functions.

Dates are numeric ones with a four-digit year, in any usual order.  Telephone
numbers are North American ones with separators and all with a country code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import texts_of

ROUNDS = 4

CARD = r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d.]*\d)"
PHONE = r"(?<![\w+])(?:\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?|\(?[2-9]\d{2}\)?[ .-]\d{3}[ .-])\d{4}(?!\d)"
#: Country codes have one to three digits, and no code begins with another one.
COUNTRY = r"(?:\+|00(?=\d{1,3}[ ./(-]))(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
ABROAD = rf"(?<![\w+.-]){COUNTRY}(?:[ ./-]?\(0\))?(?:[ ./()-]{{0,2}}\d){{6,12}}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
MAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
DATE = r"(?<![\d-])(?:19|20)\d{2}-\d{2}-\d{2}(?![\d-])"
YEAR_FIRST = r"(?:19|20)\d{2}(?:/\d{1,2}/|\.\d{1,2}\.)\d{1,2}"
YEAR_LAST = r"(?:\d{1,2}/\d{1,2}/|\d{1,2}\.\d{1,2}\.|\d{1,2}-\d{1,2}-)(?:19|20)\d{2}"
OTHER_DATE = rf"(?<![\d./-])(?:{YEAR_FIRST}|{YEAR_LAST})(?!\d|[./-]\d)"
PATTERN = "|".join([MAIL, DATE, OTHER_DATE, ADDRESS, PHONE, ABROAD, CARD])
FIRST_DAY, DAY_SIDE = "1900-01-01", 270


def _feistel(left: Column, right: Column, left_size, right_size, key: str, kind: str) -> tuple[Column, Column]:
    """Permute the pairs of ``left < left_size`` and ``right < right_size`` under a key.

    Every round adds a keyed hash of one half to the other, which can be undone.
    """
    for i in range(ROUNDS):
        if i % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(f"{key}/{kind}/{i}")), right_size), right_size)
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(f"{key}/{kind}/{i}")), left_size), left_size)
    return left, right


def _steps(first: Column, *steps) -> Column:
    """Apply the functions one after the other, each evaluated once (as one-element arrays)."""
    value = F.array(first)
    for step in steps:
        value = F.transform(value, step)
    return value[0]


def _fill(template: Column, digits: Column) -> Column:
    """Put ``digits`` in place of the digits of ``template``, from left to right."""
    gaps = F.split(template, r"\d", -1)
    return F.array_join(F.transform(gaps, lambda gap, i: F.concat(gap, F.substring(digits, i + 1, F.lit(1)))), "")


def _halves(digits: Column, key: str, kind: str) -> Column:
    """Permute the digit strings of one length (2 to 18 digits)."""
    size = F.length(digits)
    cut = F.floor(size / 2).cast("int")
    left_size, right_size = F.pow(F.lit(10), cut).cast("long"), F.pow(F.lit(10), size - cut).cast("long")
    pair = F.struct(digits.substr(F.lit(1), cut).cast("long").alias("l"), digits.substr(cut + 1, size).cast("long").alias("r"))

    def turn(i: int):
        def step(p: Column) -> Column:
            salt = F.lit(f"{key}/{kind}/{i}")
            if i % 2:
                return F.struct(p["l"].alias("l"), F.pmod(p["r"] + F.pmod(F.xxhash64(p["l"], size, salt), right_size), right_size).alias("r"))
            return F.struct(F.pmod(p["l"] + F.pmod(F.xxhash64(p["r"], size, salt), left_size), left_size).alias("l"), p["r"].alias("r"))
        return step

    join = lambda p: F.concat(F.lpad(p["l"].cast("string"), cut, "0"), F.lpad(p["r"].cast("string"), size - cut, "0"))
    return _steps(pair, *(turn(i) for i in range(ROUNDS)), join)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum from the right; ``doubled`` is 1 if the last digit counts once, 0 if it counts twice."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled, F.lit(2) * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)
    ).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0)))


def _card(value: Column, key: str) -> Column:
    """Another card number with a right check digit; numbers that fail the check stay."""
    digits = F.regexp_replace(value, r"\D", "")
    body = _halves(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    whole = _steps(body, lambda b: F.concat(b, F.pmod(-_luhn_sum(b, 0), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _fill(value, whole)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Another telephone number; the country code stays.

    If area and exchange code are valid (200 or more), so are those of the result.
    """
    plain = F.right(F.regexp_replace(value, r"\D", ""), F.lit(10))
    digits = plain.cast("long")
    side = F.lit(80_000)
    rest = digits - F.floor(digits / 10_000_000) * 10_000_000
    number = (F.floor(digits / 10_000_000) - 200) * 8_000_000 + rest - 2_000_000
    left, right = _feistel(F.floor(number / side), F.pmod(number, side), side, side, key, "phone")
    mixed = _steps(left * side + right, lambda n: F.concat(
        (F.floor(n / 8_000_000) + 200).cast("string"), (F.pmod(n, F.lit(8_000_000)) + 2_000_000).cast("string")
    ))
    mixed = F.when(plain.rlike(r"^[2-9]\d\d[2-9]"), mixed).otherwise(_halves(plain, key, "phone"))
    return F.concat(F.when(value.startswith("+1"), "+1").otherwise(""), _fill(F.regexp_replace(value, r"^\+1", ""), mixed))


def _abroad(value: Column, key: str) -> Column:
    """Another number of the same length in the same country; a zero in brackets stays."""
    start = F.regexp_extract(value, rf"^{COUNTRY}(?:[ ./-]?\(0\))?", 0)
    rest = value.substr(F.length(start) + 1, F.length(value))
    return F.concat(start, _fill(rest, _halves(F.regexp_replace(rest, r"\D", ""), key, "abroad")))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address; values with a part above 255 stay."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    side = F.lit(65_536)
    left, right = _feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], side, side, key, "address")
    mixed = _steps(F.struct(left.alias("l"), right.alias("r")), lambda p: F.concat_ws(
        ".", F.floor(p["l"] / 256), F.pmod(p["l"], F.lit(256)), F.floor(p["r"] / 256), F.pmod(p["r"], F.lit(256))
    ))
    return F.when(F.array_max(parts) <= 255, mixed).otherwise(value)


def _another_day(day: Column, key: str) -> Column:
    """Permute the days from 1900-01-01 to mid-2099, counted from the first."""
    side = F.lit(DAY_SIDE)
    left, right = _feistel(F.floor(day / side), F.pmod(day, side), side, side, key, "date")
    return left * side + right


def _day_on(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))


def _date(value: Column, key: str) -> Column:
    """Another day from 1900-01-01 to mid-2099; values that are no day stay."""
    day = F.datediff(F.try_to_date(value), F.lit(FIRST_DAY).cast("date")).cast("long")
    return F.when(day.between(0, DAY_SIDE**2 - 1), _day_on(_another_day(day, key)).cast("string")).otherwise(value)


def _other_date(value: Column, key: str) -> Column:
    """Another day in the same order, with the same separators and leading zeros.

    With slashes the month comes first, otherwise the day, unless only the other
    order gives a day.  Such a value gets one that also reads only that way, so
    different days never get the same pseudonym.
    """
    parts = F.split(value, r"\D")
    mark = F.regexp_extract(value, r"\D", 0)
    year_first = F.length(parts[0]) == 4
    year, x, y = F.when(year_first, parts[0]).otherwise(parts[2]), F.when(year_first, parts[1]).otherwise(parts[0]), F.when(
        year_first, parts[2]
    ).otherwise(parts[1])
    usual_month_first = year_first | (mark == "/")
    swapped = ~year_first & (F.when(usual_month_first, x).otherwise(y).cast("int") > 12)
    month_first = usual_month_first != swapped
    month, date = F.when(month_first, x).otherwise(y), F.when(month_first, y).otherwise(x)
    day = F.datediff(
        F.try_to_date(F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(date, 2, "0"))), F.lit(FIRST_DAY).cast("date")
    ).cast("long")
    # Walk along the permutation to the next day after the 12th; two of five days are before it.
    later = lambda d, i: F.when((i > 0) & (~swapped | (F.dayofmonth(_day_on(d)) > 12)), d).otherwise(_another_day(d, key))
    moved = F.aggregate(F.sequence(F.lit(0), F.lit(60)), day, later)
    padded = ~F.concat(F.lit("."), value, F.lit(".")).rlike(r"\D[1-9]\D")
    number = lambda n: F.when(padded, F.lpad(n.cast("string"), 2, "0")).otherwise(n.cast("string"))

    def written(d: Column) -> Column:
        m, n, y = number(F.month(d)), number(F.dayofmonth(d)), F.year(d).cast("string")
        return F.when(year_first, F.concat_ws("/", y, m, n)).when(month_first, F.concat_ws("/", m, n, y)).otherwise(F.concat_ws("/", n, m, y))

    text = _steps(moved, _day_on, written, lambda t: F.replace(t, F.lit("/"), mark))
    return F.when(day.between(0, DAY_SIDE**2 - 1), text).otherwise(value)


def _mail(value: Column, key: str) -> Column:
    """Mail addresses have no number to permute: a keyed digest replaces the name and the host."""
    digest = F.sha2(F.concat(F.lit(f"{key}/mail/"), F.lower(value)), 256)
    return F.concat(F.lit("user-"), digest.substr(1, 16), F.lit("@example.invalid"))


def pseudonymise(
    documents: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, the ``text`` with pseudonyms, and the number of values replaced.

    Only valid values count: card numbers with a right check digit, dates that
    exist, addresses within range.  A null text stays null with no value
    replaced; equal texts stay equal.
    """
    rows = texts_of(documents, id_col, text_col)

    def swap(value: Column) -> Column:
        return (
            F.when(value.contains("@"), _mail(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{OTHER_DATE})$"), _other_date(value, key))
            .when(value.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
            .when(value.rlike(f"^(?:{ABROAD})$"), _abroad(value, key))
            .otherwise(_card(value, key))
        )

    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(f"({PATTERN})"), F.lit(1)))
    touched = found.withColumn("swapped", F.when(F.size("found") > 0, F.transform("found", swap)))
    between = F.split("text", PATTERN, -1)
    text = F.array_join(F.flatten(F.zip_with(between, "swapped", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with("found", "swapped", lambda a, b: a != b), lambda x: x))
    return touched.select(
        "doc_id", F.when(F.col("swapped").isNull(), F.col("text")).otherwise(text).alias("text"),
        F.when(F.col("swapped").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"),
    )
