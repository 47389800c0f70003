"""Reading the operational tables and rebuilding extract snapshots.

The four extract batch tables (parties, plans, procedure codes, sites) are
appended to at fixed instants: a key has a row in the batch where it first
appeared and in each batch where it changed, and a batch may be re-sent.  A
key's state as of instant T is its row with the greatest ``extracted_at`` not
after T.  That is a per-key ``max`` over a struct led by ``extracted_at``: a
hash aggregate with a map-side partial step, so a key repeated in many
batches, or a hot key, never has to sit whole in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.sources.schemas import BATCH_KEYS, SOURCES

UTC = dt.timezone.utc


def instant(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM``."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=UTC)


# Extract instants used by the shipped refresh: an early one for a first
# load and the latest one for the refresh.
EARLY_EXTRACT = instant("2022-12-31 23:00")
LATEST_EXTRACT = instant("2025-12-31 23:00")


# Where jobs take their tables from: a folder of exports, or a function that
# returns the table of a given name from any source that Spark can read.
Source = str | Callable[[str], DataFrame]

# The column that tells when a row became known; the other tables have none.
KNOWN_SINCE = {**dict.fromkeys(BATCH_KEYS, "extracted_at"), "order_lines": "recorded_at", "reinvoicing_requests": "requested_at"}


def read_source(spark: SparkSession, source_dir: Source, name: str) -> DataFrame:
    """One operational table with its declared schema."""
    if callable(source_dir):
        return typed(source_dir(name), name)
    return spark.read.schema(SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def typed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the declared columns of table ``name``; letter case and order of columns don't matter."""
    found = {c.lower(): c for c in rows.columns}
    missing = [f.name for f in SOURCES[name].fields if f.name.lower() not in found]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
    return rows.select(*[F.col(f"`{found[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in SOURCES[name].fields])


def source_as_of(spark: SparkSession, source_dir: Source, as_of: dt.datetime) -> Source:
    """The source as it was known at an instant: later batches, lines and requests are left out."""

    def table(name: str) -> DataFrame:
        rows = read_source(spark, source_dir, name)
        return rows.filter(F.col(KNOWN_SINCE[name]) <= ts_literal(as_of)) if name in KNOWN_SINCE else rows

    return table


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal for a timezone-aware instant."""
    return F.lit(value).cast("timestamp")


def snapshot_as_of(
    batches: DataFrame,
    key: str,
    as_of: dt.datetime | None,
    ts_col: str = "extracted_at",
) -> DataFrame:
    """Each key's row with the greatest ``ts_col`` not after ``as_of``.

    Re-sent copies collapse to one row; keys first seen after ``as_of`` are
    absent.  ``as_of=None`` takes every key's latest row.  Columns keep the
    input order.
    """
    rows = batches if as_of is None else batches.filter(F.col(ts_col) <= ts_literal(as_of))
    others = [c for c in batches.columns if c not in (key, ts_col)]
    latest = rows.groupBy(key).agg(F.max(F.struct(ts_col, *others)).alias("_row"))
    return latest.select(
        *[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in batches.columns]
    )


def source_snapshot(
    spark: SparkSession, source_dir: str, name: str, as_of: dt.datetime | None
) -> DataFrame:
    """Snapshot of one batch table as of an instant (``None``: latest)."""
    return snapshot_as_of(read_source(spark, source_dir, name), BATCH_KEYS[name], as_of)


def batch_conflicts(batches: DataFrame, key: str, ts_col: str = "extracted_at") -> DataFrame:
    """Keys holding more than one distinct row in the same batch.

    Exact repeats are fine (a re-sent batch); two different rows would make a
    snapshot ambiguous.  NULLs compare equal and strings compare exactly.
    """
    others = [c for c in batches.columns if c not in (key, ts_col)]
    return (
        batches.groupBy(key, ts_col)
        .agg(F.count_distinct(F.struct(*others)).alias("variants"))
        .filter(F.col("variants") > 1)
    )


def require_consistent_batches(spark: SparkSession, source_dir: str, names: list[str]) -> None:
    """Fail when any of the named batch tables has an ambiguous batch."""
    if not names:
        return
    checks = [
        batch_conflicts(read_source(spark, source_dir, n), BATCH_KEYS[n]).select(F.lit(n).alias("table_name"))
        for n in names
    ]
    union = checks[0]
    for c in checks[1:]:
        union = union.unionByName(c)
    bad = [r[0] for r in union.distinct().collect()]
    if bad:
        raise ValueError(f"{', '.join(sorted(bad))}: a key carries two different rows in one batch")


def batch_instants(spark: SparkSession, source_dir: str, names: list[str]) -> list[dt.datetime]:
    """Distinct extract instants of the named batch tables, ascending.

    The list is the set of batch times (a handful per year), not data rows.
    """
    frames = [
        read_source(spark, source_dir, n).select(F.unix_micros("extracted_at").alias("us"))
        for n in names
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    rows = union.distinct().orderBy("us").collect()
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    return [epoch + dt.timedelta(microseconds=r[0]) for r in rows]


def snapshot_sql(table: str, as_of: str | None) -> str:
    """DuckDB text of a table's snapshot: each key's row with the greatest extracted_at not after ``as_of``."""
    where = f"WHERE extracted_at <= TIMESTAMPTZ '{as_of}+00'" if as_of else ""
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {BATCH_KEYS[table]} ORDER BY extracted_at DESC) AS _rn FROM {table} {where}) "
        f"WHERE _rn = 1)"
    )
