"""Spanish calendar, season and age-band expressions.

The labels are output values of the warehouse and are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuspide.functions.cleaning import UNKNOWN, col_

# Month names, January to December.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)
# Weekday names, Monday (1) to Sunday (7).
WEEKDAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
# Southern-hemisphere seasons by whole months: 1 Dec-Feb, 2 Mar-May, 3 Jun-Aug, 4 Sep-Nov.
SEASON_NAMES = ("Verano", "Otoño", "Invierno", "Primavera")
# Ordinals of the year subdivisions.
ORDINALS = ("1er.", "2do.", "3er.", "4to.", "5to.", "6to.")
# Every calendar day carries this day type.
WORKING_DAY = "Dia Laborable"
# Life stages: id, name and first age.
LIFE_STAGES = ((1, "Niñez", 0), (2, "Adolescencia", 13), (3, "Adultez", 20), (4, "Tercera Edad", 65))


def _pick(names: tuple[str, ...], index_1_based: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index_1_based.cast("int"))


def month_name(d: str | Column) -> Column:
    """Spanish month name of a date."""
    return _pick(MONTH_NAMES, F.month(col_(d)))


def weekday_number(d: str | Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(col_(d)) + 1


def weekday_name(d: str | Column) -> Column:
    """Spanish weekday name, Lunes to Domingo."""
    return _pick(WEEKDAY_NAMES, weekday_number(d))


def season_number(d: str | Column) -> Column:
    """Southern-hemisphere season by whole months: 1 Dec-Feb, 2 Mar-May, 3 Jun-Aug, 4 Sep-Nov."""
    return F.floor((F.month(col_(d)) % 12) / 3) + 1


def season_name(d: str | Column) -> Column:
    """Spanish name of the season of a date."""
    return _pick(SEASON_NAMES, season_number(d))


def subdivision_name(index: Column, noun: str, first_noun: str | None = None) -> Column:
    """``<ordinal> <noun>``; the first subdivision may carry its own noun."""
    label = F.concat(_pick(ORDINALS, index), F.lit(" " + noun))
    if first_noun is None:
        return label
    return F.when(index == 1, F.lit(f"{ORDINALS[0]} {first_noun}")).otherwise(label)


def week_of_month(d: str | Column) -> Column:
    """ISO week relative to the ISO week of the month's first day.

    With ``w`` the ISO week and ``w1`` that of the 1st: ``w + 1`` when
    ``w < w1`` (the month began in the previous ISO year), else ``w - w1 + 1``.
    """
    w = F.weekofyear(col_(d))
    w1 = F.weekofyear(F.trunc(col_(d), "month"))
    return F.when(w < w1, w + 1).otherwise(w - w1 + 1)


def calendar_columns(d: str | Column) -> list[Column]:
    """The calendar attributes of a day, less its id and the day itself."""
    d = col_(d)
    four = F.ceil(F.month(d) / 4).cast("int")
    three = F.ceil(F.month(d) / 3).cast("int")
    two = F.ceil(F.month(d) / 2).cast("int")
    wom = week_of_month(d)
    woy = F.weekofyear(d)
    return [
        F.date_format(d, "dd/MM/yyyy").alias("date_name"),
        F.year(d).alias("year"),
        four.alias("four_month_period"),
        subdivision_name(four, "Cuatrimestre").alias("four_month_period_name"),
        three.alias("three_month_period"),
        subdivision_name(three, "Trimestre").alias("three_month_period_name"),
        two.alias("two_month_period"),
        subdivision_name(two, "bimestre", first_noun="Bimestre").alias("two_month_period_name"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        weekday_number(d).alias("weekday"),
        weekday_name(d).alias("weekday_name"),
        season_name(d).alias("season_name"),
        F.lit(WORKING_DAY).alias("type_day"),
        wom.alias("week_of_the_month"),
        F.concat(F.lit("Semana "), wom.cast("string"), F.lit(" del mes")).alias("week_of_the_month_name"),
        woy.alias("week_of_the_year"),
        F.concat(F.lit("Semana "), woy.cast("string"), F.lit(" del año")).alias("week_of_the_year_name"),
        season_number(d).cast("long").alias("season"),
    ]


def band(age: str | Column, width: int) -> Column:
    """1-based band index of an age for a band width."""
    return (F.floor(col_(age) / width) + 1).cast("int")


def band_name(age: str | Column, width: int) -> Column:
    """Label ``lo-hi`` of the band holding an age."""
    lo = F.floor(col_(age) / width) * width
    return F.concat(lo.cast("string"), F.lit("-"), (lo + width - 1).cast("string"))


def life_stage(age: str | Column) -> Column:
    """Life stage number of an age: 1 to 4."""
    a = col_(age)
    expr = None
    for stage_id, _, first in reversed(LIFE_STAGES):
        expr = F.when(a >= first, F.lit(stage_id)) if expr is None else expr.when(a >= first, F.lit(stage_id))
    return expr


def life_stage_name(age: str | Column) -> Column:
    """Life stage name of an age."""
    a = col_(age)
    expr = None
    for _, name, first in reversed(LIFE_STAGES):
        expr = F.when(a >= first, F.lit(name)) if expr is None else expr.when(a >= first, F.lit(name))
    return expr


def age_band_columns(age: str | Column, unknown_when: Column | None = None) -> list[Column]:
    """10-year band, its label and the life stage name; -1/unknown for age -1."""
    a = col_(age)
    unknown = a == -1 if unknown_when is None else unknown_when
    return [
        F.when(unknown, F.lit(-1)).otherwise(band(a, 10)).alias("range_10"),
        F.when(unknown, F.lit(UNKNOWN)).otherwise(band_name(a, 10)).alias("range_10_name"),
        F.when(unknown, F.lit(UNKNOWN)).otherwise(life_stage_name(a)).alias("life_stage_name"),
    ]
