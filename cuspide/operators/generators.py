"""Generated dimensions: calendar, billing periods, ages and tooth locations.

Each is ``spark.range`` plus one projection, unioned with its sentinel row.
Their sizes are fixed by their parameters (days in the calendar span, 101
ages, 53 teeth x 127 surface sets), never by the data, so they are safe to
broadcast into lookups.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.functions import calendar as cal
from cuspide.functions.cleaning import INVALID, INVALID_ID, UNKNOWN, UNKNOWN_DATE
from cuspide.functions.tooth import NO_FACES, NO_PIECE, NO_SECTOR, SECTORS, SURFACES, legal_teeth
from cuspide.sources.schemas import WAREHOUSE

# Calendar span of the warehouse.
CALENDAR_START = dt.date(2019, 12, 1)
CALENDAR_END = dt.date(2050, 12, 31)
MAX_AGE = 100


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = WAREHOUSE[table]
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _unknown_row(spark: SparkSession, table: str, overrides: dict | None = None) -> DataFrame:
    """The unknown member: -1 in number columns, ``Desconocido`` in text columns."""
    cols = []
    for f in WAREHOUSE[table].fields:
        if overrides and f.name in overrides:
            value = overrides[f.name]
        elif f.dataType.typeName() == "string":
            value = F.lit(UNKNOWN)
        else:
            value = F.lit(-1)
        cols.append(value.cast(f.dataType).alias(f.name))
    return spark.range(1).select(*cols)


def time_dim(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end``; id = days since the day before ``start``."""
    n_days = (end - start).days + 1
    days = spark.range(0, n_days).select(
        (F.col("id") + 1).alias("time_dim_id"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"),
    )
    calendar = days.select("time_dim_id", "date", *cal.calendar_columns("date"))
    unknown = _unknown_row(spark, "time_dim", {"date": F.lit(UNKNOWN_DATE)})
    return unknown.unionByName(_typed(calendar, "time_dim"))


def period_dim(time: DataFrame) -> DataFrame:
    """Billing months of a calendar: first day's id and date, and an ``MM/yyyy`` label."""
    months = time.groupBy("year", "month", "month_name").agg(
        F.min("time_dim_id").alias("period_dim_id"), F.min("date").alias("period_date")
    )
    return _typed(
        months.withColumn("period_name", F.date_format("period_date", "MM/yyyy")), "period_dim"
    ).orderBy("period_dim_id")


def age_dim(spark: SparkSession, max_age: int = MAX_AGE) -> DataFrame:
    """Ages 0 to ``max_age`` with 5- and 10-year bands and life stage; id = age + 1."""
    ages = spark.range(0, max_age + 1).select(F.col("id").cast("int").alias("age"))
    rows = ages.select(
        (F.col("age") + 1).alias("age_dim_id"),
        "age",
        cal.band("age", 5).alias("range_5"),
        cal.band_name("age", 5).alias("range_5_name"),
        cal.band("age", 10).alias("range_10"),
        cal.band_name("age", 10).alias("range_10_name"),
        cal.life_stage_name("age").alias("life_stage_name"),
        cal.life_stage("age").alias("life_stage"),
    )
    return _unknown_row(spark, "age_dim").unionByName(_typed(rows, "age_dim"))


def surface_sets() -> list[str]:
    """The 127 non-empty surface sets, letters in alphabetical order, ordered by length then text."""
    letters = sorted(SURFACES)
    return ["".join(c) for size in range(1, len(letters) + 1) for c in combinations(letters, size)]


def piece_face_sector_dim(spark: SparkSession) -> DataFrame:
    """Every legal tooth location, plus the invalid member (-2).

    Ids: 1 is no location, 2-7 a sextant alone, then each tooth bare, then
    each tooth with each surface set (by tooth, set length, alphabet).  Each
    row is computed from its id by ``spark.range`` and literal arrays.
    """
    teeth = [str(t) for t in legal_teeth()]
    sets = surface_sets()
    first_tooth_id = 2 + len(SECTORS)
    first_set_id = first_tooth_id + len(teeth)
    last_id = first_set_id + len(teeth) * len(sets) - 1
    tooth_array = F.array(*[F.lit(t) for t in teeth])
    sector_array = F.array(*[F.lit(x) for x in SECTORS])
    set_array = F.array(*[F.lit(x) for x in sets])
    i = F.col("id")
    combo = i - first_set_id
    piece = (
        F.when(i < first_tooth_id, F.lit(NO_PIECE))
        .when(i < first_set_id, F.element_at(tooth_array, (i - first_tooth_id + 1).cast("int")))
        .otherwise(F.element_at(tooth_array, (F.floor(combo / len(sets)) + 1).cast("int")))
    )
    faces = F.when(i < first_set_id, F.lit(NO_FACES)).otherwise(
        F.element_at(set_array, (combo % len(sets) + 1).cast("int"))
    )
    sector = (
        F.when(i == 1, F.lit(NO_SECTOR))
        .when(i < first_tooth_id, F.element_at(sector_array, (i - 1).cast("int")))
        .otherwise(F.lit(NO_SECTOR))
    )
    members = spark.range(1, last_id + 1).select(
        i.alias("piece_face_sector_id"), piece.alias("piece"), faces.alias("faces"), sector.alias("sector")
    )
    invalid = spark.range(1).select(
        F.lit(INVALID_ID).cast("long").alias("piece_face_sector_id"),
        F.lit(INVALID).alias("piece"),
        F.lit(INVALID).alias("faces"),
        F.lit(INVALID).alias("sector"),
    )
    return invalid.unionByName(members)
