"""Format-preserving pseudonyms for personal data in texts, in built-in SQL functions only.

Numbers and dates that pass their format's own check are permuted within that
format by a keyed Feistel network: a valid card number becomes another valid
card number, a date another date.  The permutation depends on the value and
the key alone, so equal values stay linked across documents, and different
values stay different.  E-mail names and hexadecimal secrets, which have no
fixed range, get keyed digests of the same form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.quality_rules import let

ROUNDS = 10
FIRST_DAY, DAYS_SIDE = "1900-01-01", 256  # dates are permuted among 256 * 256 days, to 2079-06-05

# Possessive parts never look back, so an address of any length takes neither stack nor time; its last part starts with letters.
EMAIL = (r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
         r"(?<=\.\p{L}{2}[\p{L}\p{N}-]{0,61})")
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
# Access keys of common services: AKIA or ASIA, ghp_ and its like, sk-, xoxb- and its like.
KEY_START = r"(?:AKIA|ASIA|gh[a-z]_|sk-|xox[a-z]-)"
ACCESS_KEY = rf"(?<![0-9A-Za-z]){KEY_START}[0-9A-Za-z_-]{{16,}}+"
IPV6 = (r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])")
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
# Numbers with a leading 0, as in German and French texts, and Spanish ones in groups of 3, 2, 2 and 2 digits.
NATIONAL = (r"(?<![\d.,+/-])(?:0\d(?<pair>[ .-])\d{2}(?:\k<pair>\d{2}){3}|0\d{2,4}[ /-]\d{5,8}|[6-9]\d{2}(?: \d{2}){3})(?![.,]?\d)")
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DAY_FIRST = r"(?<![\d.])\d{2}\.\d{2}\.\d{4}(?!\.?\d)"
MONTH_FIRST = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (r"(?<![\d+])\+\d{1,3}[ .-]?\(\d{1,4}\) ?\d{2,4}[ .-]?\d{3,4}(?!\d)"
         r"|(?<![\d+])\+\d{1,3}(?<gap>[ .-])\d{1,4}(?:\k<gap>\d{2,4}){1,4}(?!\.?\d)"
         r"|(?<![\d+])\+\d{8,15}(?!\d)"
         r"|(?<![\d(+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)")
CARD = r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
# The lookahead spares most letters the trial of every kind.
NUMBER = rf"(?=[0-9A-Za-f+(])(?:{'|'.join([SECRET, IBAN, IPV6, ADDRESS, ISO_DATE, DAY_FIRST, MONTH_FIRST, SOCIAL, CARD, PHONE, NATIONAL])})"


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """A keyed permutation of pairs from ``left_size`` times ``right_size`` values.

    Each round adds a digest of one half to the other half, within its size,
    which is reversible; a struct of ``l`` and ``r`` comes back.
    """
    def digest(i: Column, half: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), i, left_size, right_size, half)
        return F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 15), 16, 10).cast("long")

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(F.pmod(s["l"] + digest(i, s["r"]), left_size).alias("l"), s["r"].alias("r"))
                      ).otherwise(F.struct(s["l"].alias("l"), F.pmod(s["r"] + digest(i, s["l"]), right_size).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _part(text: Column, start: Column | int, length: Column | int) -> Column:
    return F.substring(text, start, length)


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (at least two, at most 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def size(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    pair = permuted(_part(digits, F.lit(1), half), _part(digits, half + 1, rest), size(half), size(rest), key)
    return let(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), _part(digits, F.length(_digits(_part(shape, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column, check_is_last: bool) -> Column:
    """The sum over digits of which every second one, counted from the end, is doubled and reduced to one digit."""
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int")
        doubled = F.when(n > 4, 2 * n - 9).otherwise(2 * n)
        return F.when(i % 2 == (1 if check_is_last else 0), doubled).otherwise(n)

    characters = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    return F.aggregate(F.transform(characters, value), F.lit(0), lambda total, n: total + n)


def card_pseudonym(card: Column, key: str) -> Column:
    """Another number of the same length, first digit and valid check digit; numbers that fail the check stay."""
    def valid(digits: Column) -> Column:
        inner = permuted_digits(_part(digits, F.lit(2), F.length(digits) - 2), key)
        return let(F.concat(_part(digits, 1, 1), inner), lambda payload: _refilled(card, F.concat(
            payload, F.pmod(-_luhn_sum(payload, False), F.lit(10)).cast("string"))))

    return let(_digits(card), lambda d: F.when(_luhn_sum(d, True) % 10 == 0, valid(d)).otherwise(card))


def phone_pseudonym(phone: Column, key: str) -> Column:
    """The same country code or leading 0 and the same shape with other digits."""
    country = F.regexp_extract(phone, r"^(?:\+\d{1,3}(?=[ .(-])|0)", 0)
    return let(F.substring(phone, F.length(country) + 1, F.length(phone)), lambda own: F.concat(
        country, _refilled(own, permuted_digits(_digits(own), key))))


def address_pseudonym(address: Column, key: str) -> Column:
    """Another IPv4 address; four numbers of which one is over 255 stay."""
    def moved(n: Column) -> Column:
        pair = permuted(n[0] * 256 + n[1], n[2] * 256 + n[3], F.lit(65536), F.lit(65536), key)
        return let(pair, lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))

    numbers = F.transform(F.split(address, r"\."), lambda x: x.cast("int"))
    return let(numbers, lambda n: F.when(F.exists(n, lambda x: x > 255), address).otherwise(moved(n)))


def social_pseudonym(number: Column, key: str) -> Column:
    """Another US social security number that could be issued; impossible ones stay.

    Areas 001 to 899 without 666, groups 01 to 99 and serials 0001 to 9999 exist.
    """
    def moved(n: Column) -> Column:
        area = n[0] - F.when(n[0] > 666, 2).otherwise(1)
        pair = permuted(area * 99 + n[1] - 1, n[2] - 1, F.lit(898 * 99), F.lit(9999), key)
        return let(pair, lambda p: let(F.floor(p["l"] / 99) + 1, lambda a: F.format_string(
            "%03d-%02d-%04d", F.when(a > 665, a + 1).otherwise(a), p["l"] % 99 + 1, p["r"] + 1)))

    def valid(n: Column) -> Column:
        return n[0].between(1, 899) & (n[0] != 666) & (n[1] > 0) & (n[2] > 0)

    numbers = F.transform(F.split(number, "-"), lambda x: x.cast("int"))
    return let(numbers, lambda n: F.when(valid(n), moved(n)).otherwise(number))


def date_pseudonym(date: Column, form: str, key: str) -> Column:
    """Another date from 1900 to mid-2079 in the same form; other dates and impossible ones stay."""
    def moved(day: Column) -> Column:
        pair = permuted(F.floor(day / DAYS_SIDE), day % DAYS_SIDE, F.lit(DAYS_SIDE), F.lit(DAYS_SIDE), key)
        return let(pair, lambda p: F.date_format(
            F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * DAYS_SIDE + p["r"]).cast("int")), form))

    parsed = F.try_to_timestamp(date, F.lit(form)).cast("date")
    return let(F.datediff(parsed, F.lit(FIRST_DAY).cast("date")), lambda day: F.when(
        day.between(0, DAYS_SIDE * DAYS_SIDE - 1), moved(day)).otherwise(date))


def email_pseudonym(email: Column, key: str) -> Column:
    """Twelve letters that stand for the whole address, at the same domain."""
    letters = F.translate(_part(F.sha2(F.concat_ws("|", F.lit(key), F.lower(email)).cast("binary"), 256), 1, 12),
                          "0123456789", "ghijklmnop")
    return F.concat(letters, F.lit("@"), F.substring_index(email, "@", -1))


def _hex_digits(secret: Column, length: Column, key: str) -> Column:
    """As many hexadecimal digits as asked, which stand for the secret."""
    def digest(part: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), part, F.lower(secret)).cast("binary"), 256)

    return _part(F.array_join(F.transform(F.sequence(F.lit(1), F.ceil(length / 64).cast("int")), digest), ""), F.lit(1), length)


def secret_pseudonym(secret: Column, key: str) -> Column:
    """As many hexadecimal digits in the same case."""
    found = _hex_digits(secret, F.length(secret), key)
    return F.when(secret.rlike("[a-f]"), found).otherwise(F.upper(found))


def access_key_pseudonym(value: Column, key: str) -> Column:
    """The same start, which names the service, with other characters after it."""
    start = F.regexp_extract(value, f"^{KEY_START}", 0)
    return F.concat(start, _hex_digits(value, F.length(value) - F.length(start), key))


def ipv6_pseudonym(address: Column, key: str) -> Column:
    """An address of the same shape with other digits."""
    return let(_hex_digits(address, F.length(address), key), lambda digits: F.array_join(
        F.zip_with(F.split(address, ""), F.split(digits, ""), lambda old, new: F.when(old == ":", old).otherwise(new)), ""))


def iban_pseudonym(iban: Column, key: str) -> Column:
    """Another valid account number of the same country and shape; numbers that fail the check stay."""
    def remainder(account: Column) -> Column:
        # Letters count as 10 to 35; the country and check digits come last.
        turned = F.split(F.concat(_part(account, F.lit(5), F.length(account)), _part(account, 1, 4)), "")
        return F.aggregate(turned, F.lit(0), lambda rest, c: let(F.ascii(c), lambda code: F.when(
            code == 0, rest).when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)))

    def moved(account: Column) -> Column:
        own = _part(account, F.lit(5), F.length(account))
        digits = _digits(own)
        other = F.when(F.length(digits) > 1, _refilled(own, permuted_digits(digits, key))).otherwise(own)
        return let(F.concat(_part(account, 1, 2), F.lit("00"), other), lambda open_: F.concat(
            _part(account, 1, 2), F.lpad((98 - remainder(open_)).cast("string"), 2, "0"), _part(open_, F.lit(5), F.length(open_))))

    def spaced(account: Column) -> Column:
        return F.when(F.contains(iban, F.lit(" ")), F.rtrim(F.regexp_replace(account, "(.{4})", "$1 "))).otherwise(account)

    return let(F.replace(iban, F.lit(" ")), lambda account: F.when(remainder(account) == 1, spaced(moved(account))).otherwise(iban))


def number_pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``NUMBER``, by its kind."""
    def whole(pattern: str) -> Column:
        return value.rlike(rf"^(?:{pattern})$")

    return (F.when(whole(CARD), card_pseudonym(value, key))
            .when(whole(SECRET), secret_pseudonym(value, key))
            .when(whole(IBAN), iban_pseudonym(value, key))
            .when(whole(IPV6), ipv6_pseudonym(value, key))
            .when(whole(ADDRESS), address_pseudonym(value, key))
            .when(whole(ISO_DATE), date_pseudonym(value, "yyyy-MM-dd", key))
            .when(whole(DAY_FIRST), date_pseudonym(value, "dd.MM.yyyy", key))
            .when(whole(MONTH_FIRST), date_pseudonym(value, "MM/dd/yyyy", key))
            .when(whole(SOCIAL), social_pseudonym(value, key))
            .otherwise(phone_pseudonym(value, key)))


def _replaced(text: Column, pattern: str, sign: str, pseudonym: Callable[[Column], Column]) -> Column:
    """``text`` with each match of ``pattern`` replaced; texts without ``sign``, which every match holds, are passed by."""
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pseudonym)
    joined = F.array_join(F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: (
        F.concat(gap, F.coalesce(value, F.lit(""))))), "")
    return F.when(text.rlike(sign), joined).otherwise(text)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every piece of personal data replaced; NULL stays NULL, and texts without any stay as they are."""
    mailed = _replaced(text, EMAIL, "@", lambda v: email_pseudonym(v, key))
    keyless = let(mailed, lambda t: _replaced(t, ACCESS_KEY, KEY_START, lambda v: access_key_pseudonym(v, key)))
    return let(keyless, lambda t: _replaced(t, NUMBER, "[0-9]", lambda v: number_pseudonym(v, key)))


def hide_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with pseudonyms in the ``text`` column."""
    return docs.withColumn(text, pseudonymised(F.col(text), key))
