"""Replaces personal numbers, dates and addresses by keyed pseudonyms of the same format.

Card numbers with a right check digit, telephone numbers, social security numbers,
IP addresses, calendar dates and e-mail addresses are found in whole texts.  Cards
are looked for first, as only the check digit tells where one ends among other numbers.  Each
value goes through a Feistel network over exactly the values of its format: two halves
take turns at being shifted by a keyed hash of the other.  That is a permutation, so
different values stay different, and equal values get equal pseudonyms in every
document, however they are spaced.  Without the key they can't be traced back.

Everything is built from DataFrame functions, and no row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

ISO_DATE = r"(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_DAY, _MONTH, _YEAR = r"(?:0[1-9]|[12]\d|3[01]|[1-9])", r"(?:0[1-9]|1[0-2]|[1-9])", r"(?:19|20)\d\d"
MONTH_FIRST = rf"{_MONTH}(?:/{_DAY}/|-{_DAY}-){_YEAR}"
DATE = rf"{MONTH_FIRST}|{_DAY}(?:/{_MONTH}/|-{_MONTH}-|\.{_MONTH}\.){_YEAR}"
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
SSN = r"\d{3}-\d\d-\d{4}"
#: With a country code; then North American numbers; then those that start with a 0 inside their country.
PHONE = (
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
    r"|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|0\d(?:[ .]\d\d){4}|(?:\(0\d{1,4}\) ?|0\d{1,4}[ /-])(?:\d{3,4}[ -]\d{3,4}|\d{5,8})"
)
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
#: Numbers end where no further digit follows; an address starts at the start of its first part.
PERSONAL = rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![0-9.+-])(?:{ISO_DATE}|{DATE}|{IP}|{SSN}|{PHONE})(?![0-9]|[.-][0-9])"

#: Groups of digits, at least 13 digits in all, among which cards may stand; decimal fractions end them.
NUMBERS = r"(?<![0-9.+-])(?=\d(?:[ -]?\d){12})\d++(?!\.\d)(?:[ -]\d++(?!\.\d))*+"
#: The usual groupings of card numbers, and how many groups they have.
CARD = r"[ -]?(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{4,5})"
CARD_GROUPS = (4, 1, 3, 5)

#: First day of each century and two factors of its number of days; a date stays in its century.
CENTURIES = {"19": ("1900-01-01", 92, 397), "20": ("2000-01-01", 75, 487)}
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; null and other texts stay as they are."""

    def other_values(part: Column) -> Column:
        new = F.transform(F.regexp_extract_all(part, F.lit(PERSONAL), F.lit(0)), lambda v: _pseudonym(v, key))
        return F.array_join(F.zip_with(F.split(part, PERSONAL), new, lambda a, v: F.concat(a, F.coalesce(v, F.lit("")))), "")

    new = lambda part, k: F.when(k % 2 == 1, _filled(part, _card(_bare(part), key))).when(part.rlike(PERSONAL), other_values(part)).otherwise(part)
    return F.when(text.isNotNull(), F.array_join(F.transform(_around_cards(text), new), ""))


def count_personal(text: Column) -> Column:
    """How many values ``pseudonymised`` finds."""
    counts = F.transform(_around_cards(text), lambda part, k: F.when(k % 2 == 1, 1).otherwise(F.regexp_count(part, F.lit(PERSONAL))))
    return F.coalesce(F.aggregate(counts, F.lit(0), lambda n, more: n + more), F.lit(0))


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed only once."""
    return F.transform(F.array(value), then)[0]


def _around_cards(text: Column) -> Column:
    """``text`` cut at its card numbers: other text, a card, other text, and so on."""
    token = lambda part, groups: F.struct(part.alias("text"), F.coalesce(groups, F.lit(0)).alias("groups"))

    def numbers(run: Column) -> Column:
        return _let(F.regexp_extract_all(run, F.lit(r"[ -]?\d+"), F.lit(0)), lambda g: F.zip_with(g, _cards_among(g), token))

    def cut(tokens: Column) -> Column:
        joined = lambda start, end: F.array_join(F.transform(F.slice(tokens, start, end - start), lambda t: t["text"]), "")

        def step(s: Column, k: Column) -> Column:
            end = k + tokens[k - 1]["groups"]
            card = F.struct(end.alias("next"), F.concat(s["parts"], F.array(joined(s["next"], k), joined(k, end))).alias("parts"))
            return F.when((k >= s["next"]) & (end > k), card).otherwise(s)

        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("parts"))
        last = lambda s: F.concat(s["parts"], F.array(joined(s["next"], F.size(tokens) + 1)))
        return F.aggregate(F.sequence(F.lit(1), F.size(tokens)), start, step, last)

    runs = F.transform(F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(0)), numbers)
    tokens = F.flatten(F.zip_with(F.split(text, NUMBERS), runs, lambda part, run: F.when(
        run.isNull(), F.array(token(part, F.lit(0)))
    ).otherwise(F.concat(F.array(token(part, F.lit(0))), run))))
    return F.when(text.rlike(NUMBERS), _let(tokens, cut)).otherwise(F.array(text))


def _cards_among(groups: Column) -> Column:
    """For each group of digits, how many groups the card that starts there has, or 0.

    Without a card in a usual grouping, the longest valid one at the start counts, however it is spaced.
    """
    window = lambda k, n: F.array_join(F.slice(groups, k, n), "")
    valid = lambda part: _check_sum(_bare(part)) % 10 == 0
    first = lambda sizes: F.coalesce(F.get(sizes, F.lit(0)), F.lit(0))
    places = F.sequence(F.lit(1), F.size(groups))
    usual = F.transform(places, lambda k: first(F.filter(
        F.array(*map(F.lit, CARD_GROUPS)),
        lambda n: (k + n <= F.size(groups) + 1) & F.when(window(k, n).rlike(f"^{CARD}$"), valid(window(k, n))).otherwise(False),
    )))
    longest_first = F.sequence(F.least(F.size(groups), F.lit(19)), F.lit(1), F.lit(-1))
    spaced = lambda n: F.when(F.length(_bare(window(F.lit(1), n))).between(13, 19), valid(window(F.lit(1), n))).otherwise(False)
    return _let(usual, lambda found: F.when(F.exists(found, lambda n: n > 0), found).otherwise(
        F.array(first(F.filter(longest_first, spaced)))
    ))


def _pseudonym(value: Column, key: str) -> Column:
    is_a = lambda kind: value.rlike(f"^(?:{kind})$")
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(is_a(ISO_DATE), F.coalesce(_date(value, key), value))
        .when(is_a(DATE), F.coalesce(_local_date(value, key), value))
        .when(is_a(IP), _ip(value, key))
        .when(is_a(SSN), _filled(value, _digits(_bare(value), key, "ssn")))
        .otherwise(_filled(value, _phone(_bare(value), value.rlike(r"^(?:\+|1[ .-])"), key)))
    )


def _hash(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half, F.lit(key)), 256)


def permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs (left, right) with left below ``lefts`` and right below ``rights``."""
    long = lambda column, name: column.cast("long").alias(name)

    def turn(s: Column, k: Column) -> Column:
        shift = lambda half: F.conv(F.substring(_hash(key, kind, k.cast("string"), half.cast("string")), 1, 15), 16, 10).cast("long")
        a = F.when(k % 2 == 0, (s["a"] + shift(s["b"])) % s["m"]).otherwise(s["a"])
        b = F.when(k % 2 == 1, (s["b"] + shift(s["a"])) % s["n"]).otherwise(s["b"])
        return F.struct(long(a, "a"), long(b, "b"), s["m"].alias("m"), s["n"].alias("n"))

    start = F.struct(long(left, "a"), long(right, "b"), long(lefts, "m"), long(rights, "n"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _filled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by others, in order."""
    nth = lambda k: F.length(_bare(F.substr(value, F.lit(1), k + 1)))
    one = lambda c, k: F.when(c.rlike("[0-9]"), F.substr(digits, nth(k), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(value, ""), one), "")


def _digits(digits: Column, key: str, kind: str) -> Column:
    """A permutation of the strings of as many digits, up to 18."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    a, b = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1)
    power = lambda n: F.pow(F.lit(10.0), n)
    new = F.transform(F.array(permuted(a, b, power(half), power(size - half), key, kind)), lambda s: F.concat(
        F.lpad(s["a"].cast("string"), half, "0"), F.lpad(s["b"].cast("string"), size - half, "0")
    ))
    return new[0]


def _phone(digits: Column, has_country: Column, key: str) -> Column:
    """All but the country code, which is what stands before the last ten digits, or the first digit."""
    kept = F.when(has_country, F.greatest(F.length(digits) - 10, F.lit(1))).otherwise(0)
    return F.concat(F.substr(digits, F.lit(1), kept), _digits(F.substr(digits, kept + 1), key, "phone"))


def _check_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten in valid card numbers."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(digits, k, F.lit(1)).cast("int")
        return total + F.when((F.length(digits) - k) % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(digits: Column, key: str) -> Column:
    """Another valid number: all digits but the last are permuted, and the last is computed."""
    body = _digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    new = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return new[0]


def _ip(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    pair = lambda k: part[k].cast("int") * 256 + part[k + 1].cast("int")
    new = permuted(pair(0), pair(2), F.lit(65536), F.lit(65536), key, "ip")
    octets = lambda s: F.concat_ws(".", *(x.cast("int").cast("string") for h in "ab" for x in (F.shiftright(s[h], 8), s[h] % 256)))
    return F.transform(F.array(new), octets)[0]


def _date(value: Column, key: str) -> Column:
    result = None
    for century, (first, lefts, rights) in CENTURIES.items():
        day = F.datediff(value.try_cast("date"), F.lit(first).cast("date"))
        new = permuted(F.floor(day / rights), day % rights, F.lit(lefts), F.lit(rights), key, f"date{century}")
        moved = F.transform(F.array(new), lambda s: F.date_add(F.lit(first).cast("date"), (s["a"] * rights + s["b"]).cast("int")).cast("string"))
        case = value.startswith(century)
        result = F.when(case, moved[0]) if result is None else result.when(case, moved[0])
    return result


def _local_date(value: Column, key: str) -> Column:
    """A date with its year last; between slashes or hyphens the month comes first wherever it can.

    A day that comes first there gets a day above 12 again, so that it can't be read as a month.
    """
    part, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    month_first = value.rlike(f"^(?:{MONTH_FIRST})$")
    two = lambda a, b: F.lpad(F.when(month_first, part[a]).otherwise(part[b]), 2, "0")
    again = lambda day: ~month_first & (mark != ".") & (F.substring(day, 9, 2) <= "12")
    new = F.aggregate(
        F.sequence(F.lit(1), F.lit(60)), F.concat_ws("-", part[2], two(0, 1), two(1, 0)),
        lambda day, k: F.when((k == 1) | again(day), _date(day, key)).otherwise(day),
    )
    year, month, day = (lambda d: F.substring(d, 1, 4)), (lambda d: F.substring(d, 6, 2)), (lambda d: F.substring(d, 9, 2))
    return _let(new, lambda d: F.when(month_first, F.concat(month(d), mark, day(d), mark, year(d))).otherwise(
        F.concat(day(d), mark, month(d), mark, year(d))
    ))


def _email(value: Column, key: str) -> Column:
    """The part before the @, letter for letter and digit for digit; case doesn't tell addresses apart."""
    name = F.substring_index(value, "@", 1)
    half = F.floor(F.length(name) / 2).cast("int")

    def shifted(part: Column, other: Column, k: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substr(_hash(key, "email", k.cast("string"), F.lower(other)), i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
            new = c
            for letters in ALPHABETS:
                at = F.instr(F.lit(letters), c)
                new = F.when((c != "") & (at > 0), F.substr(F.lit(letters), (at - 1 + by) % len(letters) + 1, F.lit(1))).otherwise(new)
            return new

        return F.array_join(F.transform(F.split(part, ""), one), "")

    def turn(s: Column, k: Column) -> Column:
        return F.struct(
            F.when(k % 2 == 0, shifted(s["a"], s["b"], k)).otherwise(s["a"]).alias("a"),
            F.when(k % 2 == 1, shifted(s["b"], s["a"], k)).otherwise(s["b"]).alias("b"),
        )

    start = F.struct(F.substr(name, F.lit(1), half).alias("a"), F.substr(name, half + 1).alias("b"))
    new = F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: F.concat(s["a"], s["b"]))
    return F.concat(new, F.substr(value, F.length(name) + 1))
