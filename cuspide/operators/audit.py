"""Integrity checks run before a warehouse table is written.

Parquet enforces no constraint, so each constraint of the star schema is an
audit query that returns offending rows, and a load fails when any come back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_rows(table: DataFrame) -> DataFrame:
    """Rows with a NULL in any column."""
    test = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in table.columns])
    return table.filter(test)


def duplicate_keys(table: DataFrame, key: str) -> DataFrame:
    """Surrogate key values held by more than one row, with their count."""
    return table.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


class IntegrityError(ValueError):
    """A table broke a warehouse constraint; nothing was made current."""

    pass


def require_empty(rows: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` when ``rows`` has any row."""
    if not rows.isEmpty():
        raise IntegrityError(what)


def require_valid_dimension(table: DataFrame, key: str, name: str) -> int:
    """Fail on a NULL anywhere or a repeated surrogate key; returns the row count.

    One job: rows are grouped by key (a partial aggregate), then the groups
    are summed.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in table.columns])
    per_key = table.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls")
    )
    stats = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("nulls"),
    ).first()
    if stats["nulls"]:
        raise IntegrityError(f"{name}: NULL in a required column")
    if stats["repeated"]:
        raise IntegrityError(f"{name}: duplicate surrogate key")
    return int(stats["rows"])
