"""Column expressions that clean and decode source values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  ``trim`` strips spaces only; comparisons are exact (case,
inner spaces and Unicode form count).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label of an unknown member, and of the invalid tooth location.
UNKNOWN = "Desconocido"
INVALID = "Inválido"
UNKNOWN_ID = -1
INVALID_ID = -2
UNKNOWN_DATE = dt.date(1900, 1, 1)
# Start of a first version and end of an open one.
FIRST_VERSION_FROM = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
OPEN_VERSION_TO = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)

# Line states that are billed: invoiced, rejected, re-invoiced, accepted,
# settled, paid, debited.
BILLABLE_STATES = (3, 4, 5, 7, 8, 10, 11)
REJECTED_STATE = 4

# Load window of the shipped fact load.
SHIPPED_WINDOW = (dt.date(2000, 1, 1), dt.date(2026, 1, 1))


def col_(c: str | Column) -> Column:
    """A column from its name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def is_billable(state: str | Column = "state") -> Column:
    """Whether a line state is one that is billed."""
    return col_(state).isin(*BILLABLE_STATES)


def text_or_unknown(c: str | Column, trim: bool = False) -> Column:
    """NULL becomes ``Desconocido``; an empty string stays empty."""
    value = F.trim(col_(c)) if trim else col_(c)
    return F.coalesce(value, F.lit(UNKNOWN))


def full_name(first: str | Column, last: str | Column) -> Column:
    """Raw parts joined by one space and trimmed; unknown if either is NULL."""
    return F.coalesce(F.trim(F.concat(col_(first), F.lit(" "), col_(last))), F.lit(UNKNOWN))


def decode_gender(code: str | Column, fallback: str = "Femenino") -> Column:
    """``M`` once trimmed is ``Masculino``; anything else, NULL included, is the fallback."""
    return F.when(F.trim(col_(code)) == "M", F.lit("Masculino")).otherwise(F.lit(fallback))


# Accented vowels folded by the plan-name test, and their plain forms.
ACCENTED_VOWELS = "áéíóúÁÉÍÓÚ"
PLAIN_VOWELS = "aeiouAEIOU"
SINGLE_PLAN = "ÚNICO"


def canonical_plan_name(name: str | Column) -> Column:
    """Any case, accent or padding variant of "unico" becomes ``ÚNICO``."""
    folded = F.upper(F.translate(F.trim(col_(name)), ACCENTED_VOWELS, PLAIN_VOWELS))
    return F.when(folded == "UNICO", F.lit(SINGLE_PLAN)).otherwise(col_(name))


def completed_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years from ``birth`` to ``on``, truncated toward zero.

    A birth date after ``on`` gives 0 under a year later, -1 under two, and so on.
    """
    return F.timestamp_diff("YEAR", col_(birth), col_(on)).cast("int")


def age_at_service(birth: str | Column, on: str | Column) -> Column:
    """Age used by the warehouse: -1 when unknown or over 100."""
    years = completed_years(birth, on)
    return F.when(years.isNull() | (years > 100), F.lit(-1)).otherwise(years)


def round_cents(amount: Column) -> Column:
    """Half away from zero to two decimals (decimal rounding in Spark)."""
    return F.round(amount, 2)


def net_amount(amount: str | Column, deducted: str | Column) -> Column:
    """Amount less live re-invoicing, rounded to cents; may be negative."""
    return round_cents(col_(amount) - F.coalesce(col_(deducted), F.lit(0)))


def whole_quantity(quantity: str | Column) -> Column:
    """Quantity rounded half away from zero to an integer (ANSI cast: overflow fails)."""
    return F.round(col_(quantity), 0).cast("int")


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col_(d), "month")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / 86400).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """The instant a date starts in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(col_(d)).cast("long") * 86400)


def days_late(service_date: str | Column, recorded_at: str | Column) -> Column:
    """Whole days from the service date to the UTC date of arrival."""
    return F.datediff(utc_date(recorded_at), col_(service_date))
