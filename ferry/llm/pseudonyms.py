"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A keyed Feistel network permutes the values of a format among themselves: a card number
becomes another valid card number, a date another valid date. Equal values get equal
pseudonyms in every document, so records stay linked, and different values never meet.

All steps are built-in column expressions.

=========  ==============================================  ===================================
Format     Recognised and validated                        Kept as it is
=========  ==============================================  ===================================
card       13 to 19 digits that pass the Luhn test, or     separators, first digit, Luhn test
           16 digits with a card issuer's first digit
phone      +country (area) number, or area-number forms    separators, country code
ssn        ddd-dd-dddd                                     separators
iban       two letters, two check digits that hold,        separators, country, check modulo 97
           8 to 31 more
ipv4       four numbers up to 255                          dots
date       yyyy-mm-dd, dd.mm.yyyy, mm/dd/yyyy that exist   order, separators, century
email      name@domain                                     separators, domain
=========  ==============================================  ===================================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
ISO_DATE = r"\d{4}-\d{2}-\d{2}(?![\d-])"
DOT_DATE = r"\d{2}\.\d{2}\.\d{4}(?!\d)"
SLASH_DATE = r"\d{2}/\d{2}/\d{4}(?!\d)"
SSN = r"\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)|\d{3}[.-]\d{3}[.-]\d{4}(?!\d)"
#: Cards in their usual groups, which tell where one starts among other numbers.
GROUPED_CARD = r"(?:[3-6]\d{3}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5})(?!\d)"
#: What a card number does not run into after a space.
_NEXT = rf"{IPV4}|{ISO_DATE}|{DOT_DATE}|{SLASH_DATE}|{SSN}|{PHONE}|3\d{{3}}[ -]\d{{6}}[ -]\d{{5}}(?!\d)"
CARD = rf"(?!(?:\d{{1,3}}[ -])*\d{{1,3}} {GROUPED_CARD})\d(?:(?: (?!{_NEXT})|-)?\d){{12,18}}(?!\d)"
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_KNOWN_IBAN = "(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(f"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])"
#: Of other countries, an account number ends where the next one starts.
IBAN = rf"{_KNOWN_IBAN}|[A-Z]{{2}}\d{{2}}(?: ?(?!{_KNOWN_IBAN})[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])"
PERSONAL = rf"(?<![A-Za-z0-9+.@-])(?:{EMAIL}|{IPV4}|{ISO_DATE}|{DOT_DATE}|{SLASH_DATE}|{SSN}|{PHONE}|{CARD}|{IBAN})"


def _draw(key: Column, label: Column | str, round_: Column, value: Column) -> Column:
    """A keyed pseudorandom number below 2**60 for a round and half of a value."""
    label = F.lit(label) if isinstance(label, str) else label
    digest = F.sha2(F.concat_ws("|", key, label, round_.cast("string"), value.cast("string"), key), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permute_number(value: Column, high: Column | int, low: Column | int, key: Column, label: str) -> Column:
    """A keyed permutation of the numbers 0 to high * low - 1."""
    high, low = (F.lit(x) if isinstance(x, int) else x for x in (high, low))
    high, low = high.cast("long"), low.cast("long")
    start = F.struct(F.floor(value / low).cast("long").alias("a"), F.pmod(value, low).cast("long").alias("b"))

    def turn(state: Column, round_: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(
            round_ % 2 == 0, F.struct(F.pmod(a + _draw(key, label, round_, b), high).alias("a"), b.alias("b"))
        ).otherwise(F.struct(a.alias("a"), F.pmod(b + _draw(key, label, round_, a), low).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda state: state["a"] * low + state["b"])


def _permute_text(value: Column, key: Column, label: str) -> Column:
    """A keyed permutation of the strings that have digits, letters and separators at the same places.

    Both halves take turns: each character of one half moves within its own class (digits,
    small letters, capitals) by a distance drawn from the other half.
    """
    half = F.floor(F.length(value) / 2).cast("int")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A")

    def moved(part: Column, other: Column, round_: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(label), shape, round_.cast("string"), other, key), 512)

        def shift(letter: Column, at: Column) -> Column:
            by = F.conv(F.substr(digest, F.pmod(at * 4, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int") + at
            code = F.ascii(letter)
            turned = lambda first, size: F.char(F.pmod(code - first + by, F.lit(size)) + first)
            return (
                F.when(letter.between("0", "9"), turned(48, 10)).when(letter.between("a", "z"), turned(97, 26))
                .when(letter.between("A", "Z"), turned(65, 26)).otherwise(letter)
            )

        return F.array_join(F.transform(F.split(part, ""), shift), "")

    start = F.struct(F.substr(value, F.lit(1), half).alias("a"), F.substr(value, half + 1).alias("b"))

    def turn(state: Column, round_: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(round_ % 2 == 0, F.struct(moved(a, b, round_).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), moved(b, a, round_).alias("b"))
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda state: F.concat(state["a"], state["b"]))


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits whose last digit is the check digit."""

    def add(total: Column, item: Column) -> Column:
        digit = item["digit"] * (1 + item["place"] % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    placed = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.cast("int").alias("digit"), i.alias("place")))
    return F.aggregate(placed, F.lit(0), add)


def _into(shape: Column, digits: Column) -> Column:
    """Write digits over the digits of a string, in order."""
    place = lambda i: F.length(F.regexp_replace(F.substr(shape, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(
        F.transform(F.split(shape, ""), lambda c, i: F.when(c.between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c)), ""
    )


def _card(value: Column, key: Column) -> Column:
    """Permute all digits but the first and the last, then restore the remainder of the Luhn sum."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    inner = _permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card")
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), inner)
    check = F.pmod(_luhn_sum(digits) - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return _into(value, F.concat(body, check.cast("string")))


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    return digits.rlike("^[0-9]{13,19}$") & ((F.pmod(_luhn_sum(digits), F.lit(10)) == 0) | digits.rlike("^[3-6][0-9]{15}$"))


def _iban_remainder(value: Column) -> Column:
    """An account number modulo 97, its first four characters last and letters as 10 to 35."""
    code = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    add = lambda total, c: F.when(c.between("0", "9"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97
    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _is_iban(value: Column) -> Column:
    return F.substr(value, F.lit(3), F.lit(2)).between("02", "98") & (_iban_remainder(value) == 1)


def _iban(value: Column, key: Column) -> Column:
    """Permute all but the country and compute the check digits anew."""
    country, account = F.substr(value, F.lit(1), F.lit(2)), _permute_text(F.substr(value, F.lit(5)), key, "iban")
    return F.transform(F.array(account), lambda new: F.concat(country, F.lpad((98 - _iban_remainder(F.concat(country, F.lit("00"), new))).cast("string"), 2, "0"), new))[0]


def _rename_start(value: Column, valid: Callable[[Column], Column], rename: Callable[[Column], Column]) -> Column:
    """Rename the longest valid start of a value that ends before a separator, or else nothing.

    A number that follows, such as a card's security code, may have been read as a part of it.
    """
    lengths = F.sequence(F.length(value), F.lit(1), F.lit(-1))
    start = lambda n: F.substr(value, F.lit(1), n)
    ends = F.filter(lengths, lambda n: F.substr(value, n, F.lit(2)).rlike("^[0-9A-Z](?:[ -]|$)"))
    longest = F.slice(F.filter(ends, lambda n: valid(start(n))), 1, 1)
    return F.coalesce(F.get(F.transform(longest, lambda n: F.concat(rename(start(n)), F.substr(value, n + 1))), F.lit(0)), value)


def _ipv4(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part.cast("long"))
    new = F.array(_permute_number(number, 1 << 16, 1 << 16, key, "ipv4"))
    octets = lambda n: F.concat_ws(".", *(F.shiftright(n, bits).bitwiseAND(F.lit(255).cast("long")).cast("string") for bits in (24, 16, 8, 0)))
    return F.transform(new, octets)[0]


def _date(value: Column, pattern: str, key: Column) -> Column:
    """Permute a date among the days of its century (years 1 to 100 of it); NULL if there is no such day.

    A century has 36,525 = 75 x 487 days if its last year is a leap year, else 36,524 = 92 x 397.
    """
    day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    first_year = F.floor((F.year(day) - 1) / 100).cast("int") * 100 + 1
    start = F.make_date(first_year, F.lit(1), F.lit(1))
    long = (first_year + 99) % 400 == 0
    high, low = F.when(long, 75).otherwise(92), F.when(long, 487).otherwise(397)
    moved = _permute_number(F.datediff(day, start).cast("long"), high, low, key, "date")
    return F.date_format(F.date_add(start, moved.cast("int")), pattern)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one recognised value; a value that fails its validation stays."""
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    cards = lambda text: _rename_start(text, _is_card, lambda card: _card(card, key))
    ibans = _rename_start(value, _is_iban, lambda iban: _iban(iban, key))
    return (
        F.when(value.contains("@"), F.concat(_permute_text(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(whole(IPV4), _ipv4(value, key))
        .when(whole(ISO_DATE), F.coalesce(_date(value, "yyyy-MM-dd", key), value))
        .when(whole(DOT_DATE), F.coalesce(_date(value, "dd.MM.yyyy", key), value))
        .when(whole(SLASH_DATE), F.coalesce(_date(value, "MM/dd/yyyy", key), value))
        .when(whole(SSN), _permute_text(value, key, "ssn"))
        .when(whole(PHONE), F.concat(country, _permute_text(F.substr(value, F.length(country) + 1), key, "phone")))
        .when(value.rlike("^[0-9 -]+$"), cards(value))
        # A code that is no account number may stand before a card number.
        .otherwise(F.when(ibans != value, ibans).otherwise(F.concat(F.substr(value, F.lit(1), F.lit(4)), cards(F.substr(value, F.lit(5))))))
    )


def pseudonymize(documents: DataFrame, key: str, text_column: str = "text", count_column: str = "n_pseudonyms") -> DataFrame:
    """All rows and columns with personal values in the text replaced, and how many were found.

    The key must be a secret of the data's owner: who has it can test guesses. A NULL text
    stays NULL with count 0. Repeated rows get equal results, and an empty table stays empty.
    A column already named like the count is replaced.
    """
    text, secret = documents[text_column], F.lit(key)
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    marked = documents.withColumn(count_column, F.when(text.rlike("[0-9@]"), found))
    between = F.split(text, PERSONAL, -1)
    renamed = F.concat(F.transform(F.col(count_column), lambda value: pseudonym(value, secret)), F.array(F.lit("")))
    woven = F.array_join(F.zip_with(between, renamed, lambda plain, name: F.concat(plain, name)), "")
    return marked.withColumn(text_column, F.when(F.size(count_column) > 0, woven).otherwise(text)).withColumn(
        count_column, F.coalesce(F.when(F.col(count_column).isNotNull(), F.size(count_column)), F.lit(0))
    )
