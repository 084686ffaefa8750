"""Personal numbers and dates replaced by pseudonyms of the same format.

Each value that passes its format's check is permuted among all valid values
of that format by a keyed Feistel network: the value is written as a pair of
numbers, and in every round one half moves by a keyed hash of the other.  The
same value always gets the same pseudonym, different values get different ones,
and separators stay.  Documents thus stay linked, and text that expects a
number still finds one.

====================  =========================================================
payment card number   13 to 19 digits with a valid check digit, which the
                      pseudonym has too
phone number          ``+1 (319) 555-0100``, ``319-555-0100`` and the like; area
                      code and exchange stay valid, and a number has one
                      pseudonym with and without ``+1``; other countries keep
                      their code's first two digits
IBAN                  country and letters stay; the check digits are valid
social security no.   ``123-45-6789``, never a number that is not issued
IPv4 address          four numbers up to 255
date                  ``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``MM/dd/yyyy`` from 1900
                      to 2099, also before a time of day; one day in any
                      notation gives one day.  Days up to the 12th and later
                      ones are permuted apart: only the later ones show which
                      of the slashed notations they are in
e-mail address        has no fixed size to permute: its name becomes a keyed
                      token at ``example.com``
====================  =========================================================

Everything else, card-like numbers with a wrong check digit among it, stays.
All of it is Spark SQL; no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_YEAR, MONTHS = 1900, 2400
# A permuted day such as the 31st of June is permuted again, at most this often.
# All but 3 in 100 days exist, so no key gets near the limit.
DAY_TRIES = 16
EMAIL_DIGITS = 24

_EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}"
_DATE = r"(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d"
_SSN = r"\d{3}-\d\d-\d{4}"
_PHONE = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\+[2-9]\d(?:[ .-]?\(?\d\)?){6,12}"
_LOCAL = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
_CARD = r"\d(?:[ -]?\d){12,18}"
_IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
# A number next to a letter, digit or another part of a longer number is none of these.
PATTERN = (
    rf"(?<![\w.+-]){_EMAIL}"
    rf"|(?<![\w+./-])(?:(?:{_DATE})(?=T\d\d:)"
    rf"|(?:{_IP}|{_DATE}|{_SSN}|{_PHONE}|{_LOCAL}|{_CARD}|{_IBAN})(?![\w/]|[.-]\d))"
)
# No match is possible in a text without one of these.
_HINT = r"@|\d[\d/.() -]{5}"


def _permute(left: Column, right: Column, a: int | Column, b: int | Column, key: Column, kind: str) -> Column:
    """A keyed permutation of the pairs ``0 <= left < a, 0 <= right < b``."""

    def shift(round_: Column, half: Column, size) -> Column:
        text = F.concat_ws(":", key, F.lit(kind), round_.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint") % size

    def step(state: Column, i: Column) -> Column:
        moved = (state["l"] + shift(i * 2, state["r"], a)) % a
        return F.struct(moved.alias("l"), state["r"].alias("r"))

    def back(state: Column, i: Column) -> Column:
        moved = (state["r"] + shift(i * 2 + 1, state["l"], b)) % b
        return F.struct(state["l"].alias("l"), moved.alias("r"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    halves = F.sequence(F.lit(2), F.lit(2 * ROUNDS + 1))
    return F.aggregate(halves, start, lambda s, i: F.when(i % 2 == 0, step(s, i)).otherwise(back(s, i)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _pad(number: Column, width: int | Column) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, other characters kept."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.rlike(r"\d")
        new = F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)
        return F.struct(
            F.concat(state["text"], new).alias("text"), (state["next"] + is_digit.cast("int")).alias("next")
        )

    return F.aggregate(F.split(value, ""), start, put, lambda s: s["text"])


def _luhn(payload: Column) -> Column:
    """Check digit of a string of digits."""
    places = F.sequence(F.lit(1), F.length(payload))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(payload, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return ((F.lit(10) - F.aggregate(places, F.lit(0), add) % 10) % 10).cast("string")


def _digit_string(digits: Column, key: Column, kind: str) -> Column:
    """Permutes strings of 2 to 36 digits among those of their length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("bigint")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    new = _permute(left, right, size(half), size(rest), key, kind)
    return F.concat(_pad(new["l"], half), _pad(new["r"], rest))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _card(value: Column, key: Column) -> Column:
    def renew(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        new = _let(_digit_string(payload, key, "card"), lambda n: _refill(value, F.concat(n, _luhn(n))))
        return F.when(_luhn(payload) == F.substring(digits, -1, 1), new)

    return _let(_digits(value), renew)


def _phone(value: Column, key: Column) -> Column:
    def american(digits: Column) -> Column:
        part = lambda at, n: F.substring(digits, at, n).cast("bigint")
        area, exchange, line = part(-10, 3) - 200, part(-7, 3) - 200, part(-4, 4)
        number = (area * 800 + exchange) * 10000 + line
        new = _permute(F.floor(number / 80000), number % 80000, 80000, 80000, key, "phone")
        text = _let(
            new["l"] * 80000 + new["r"],
            lambda n: F.concat(
                F.when(value.startswith("+"), "1").otherwise(""),
                (F.floor(n / 8000000) + 200).cast("string"),
                (F.floor(n / 10000) % 800 + 200).cast("string"),
                _pad(n % 10000, 4),
            ),
        )
        return F.when((area >= 0) & (exchange >= 0), _refill(value, text))

    def other(digits: Column) -> Column:
        rest = F.substring(digits, F.lit(3), F.length(digits) - 2)
        return _refill(value, F.concat(F.substring(digits, 1, 2), _digit_string(rest, key, "phone")))

    abroad = value.startswith("+") & ~value.startswith("+1")
    return F.when(abroad, _let(_digits(value), other)).otherwise(_let(_digits(value), american))


def _mod_97(text: Column) -> Column:
    """Remainder of a number written in digits and letters (A is 10, Z is 35)."""

    def add(rest: Column, char: Column) -> Column:
        digit = char.rlike(r"\d")
        return F.when(digit, rest * 10 + F.ascii(char) - 48).otherwise(rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _bank_account(value: Column, key: Column) -> Column:
    def renew(plain: Column) -> Column:
        country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain) - 4)

        def write(digits: Column) -> Column:
            rest = _mod_97(F.concat(_refill(account, digits), country, F.lit("00")))
            return _refill(value, F.concat(_pad(98 - rest, 2), digits))

        valid = _mod_97(F.concat(account, F.substring(plain, 1, 4))) == 1
        new = _let(_digit_string(_digits(account), key, "iban"), write)
        return F.when(valid & (F.length(_digits(account)) > 1), new)

    return _let(F.replace(value, F.lit(" "), F.lit("")), renew)


def _social_security(value: Column, key: Column) -> Column:
    area, group, serial = (F.substring(value, at, n).cast("bigint") for at, n in ((1, 3), (5, 2), (8, 4)))
    issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)
    new = _permute(place * 99 + group - 1, serial - 1, 898 * 99, 9999, key, "ssn")

    def write(pair: Column) -> Column:
        area = F.floor(pair["l"] / 99) + 1
        area = area + F.when(area > 665, 1).otherwise(0)
        return F.concat_ws("-", _pad(area, 3), _pad(pair["l"] % 99 + 1, 2), _pad(pair["r"] + 1, 4))

    return F.when(issued, _let(new, write))


def _address(value: Column, key: Column) -> Column:
    def renew(parts: Column) -> Column:
        new = _permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key, "ip")
        numbers = lambda p: [F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256]
        text = _let(new, lambda p: F.concat_ws(".", *(n.cast("string") for n in numbers(p))))
        return F.when(F.forall(parts, lambda n: n <= 255), text)

    return _let(F.split(value, r"\.").cast("array<bigint>"), renew)


def _date(value: Column, key: Column) -> Column:
    def exists(day: Column) -> Column:
        first = F.make_date(F.lit(FIRST_YEAR) + F.floor(day["l"] / 12).cast("int"), (day["l"] % 12 + 1).cast("int"), F.lit(1))
        return day["r"] + 13 <= F.dayofmonth(F.last_day(first))

    def move(date: Column) -> Column:
        month = (F.year(date) - FIRST_YEAR) * 12 + F.month(date) - 1
        early = F.dayofmonth(date) <= 12
        start, days = F.when(early, 1).otherwise(13), F.when(early, 12).otherwise(19)
        again = lambda day: _permute(day["l"], day["r"], MONTHS, days, key, "date")
        new = F.aggregate(
            F.sequence(F.lit(2), F.lit(DAY_TRIES)),
            _permute(month, F.dayofmonth(date) - start, MONTHS, days, key, "date"),
            lambda day, _: F.when(early | exists(day), day).otherwise(again(day)),
        )
        return _let(
            new,
            lambda day: F.make_date(
                F.lit(FIRST_YEAR) + F.floor(day["l"] / 12).cast("int"),
                (day["l"] % 12 + 1).cast("int"),
                (start + day["r"]).cast("int"),
            ),
        )

    def renew(layout: str) -> Column:
        write = lambda date: F.when(date.isNotNull(), F.date_format(move(date), layout))
        return _let(F.try_to_date(value, layout), write)

    slashes = F.coalesce(renew("dd/MM/yyyy"), renew("MM/dd/yyyy"))
    return F.when(value.contains("/"), slashes).otherwise(renew("yyyy-MM-dd"))


def _email(value: Column, key: Column) -> Column:
    token = F.sha2(F.concat_ws(":", key, F.lit("email"), F.lower(value)), 256)
    return F.concat(F.lit("user-"), F.substring(token, 1, EMAIL_DIGITS), F.lit("@example.com"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one match of :data:`PATTERN`; NULL if it isn't valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(whole(_IP), _address(value, key))
        .when(whole(_DATE), _date(value, key))
        .when(whole(_SSN), _social_security(value, key))
        .when(whole(_LOCAL), _phone(value, key))
        .when(value.rlike("^[A-Z]"), _bank_account(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced.

    ``key`` is the secret that the pseudonyms depend on; use one key for all
    documents that should stay linked.  NULL and empty texts stay as they are,
    as do all other columns.  The key reaches the tasks as a row of its own: a
    constant would show in the query plan, and so in event logs.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    held = "_secret" + "_" * max(map(len, docs.columns))  # No column has this name.
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    new = F.transform(found, lambda value: F.coalesce(pseudonym(value, F.col(held)), value))
    between = F.split("text", PATTERN, -1)
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(held, secret).withColumn("text", F.when(F.col("text").rlike(_HINT), joined).otherwise(F.col("text"))).drop(held)
