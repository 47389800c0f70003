"""Slowly changing dimension merge: type 1, type 2 and hybrid in one operator.

A dimension declares the role of each attribute:

* ``type2``   a change closes the open version and opens a successor,
* ``type1``   a change overwrites the open version in place,
* ``carried`` written when a row or version is created, never compared.

Type 1 is the case with no ``type2`` columns and no validity columns; type 2
has no ``type1`` columns; the hybrid has both.  The merge is a single full
outer join of the open versions with the staged rows that labels each key
with one action (``new``, ``version``, ``update``, ``keep``); the next
snapshot and the load metrics both come from that labelled frame, and closed
versions pass through untouched.  A comparison with NULL on either side is
not a change, so a value that turns NULL is only written when the row is
written for another reason, and then the not-null check fails the load.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuspide.functions.cleaning import FIRST_VERSION_FROM, OPEN_VERSION_TO
from cuspide.operators.keys import assign_surrogate_keys
from cuspide.sources.schemas import WAREHOUSE, columns
from cuspide.sources.tables import ts_literal

NEW, VERSION, UPDATE, KEEP = "new", "version", "update", "keep"


@dataclass(frozen=True)
class DimensionSpec:
    """Column roles of one sourced dimension."""

    table: str
    surrogate: str
    key: str
    type2: tuple[str, ...] = ()
    type1: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    versioned: bool = False
    sentinels: tuple[tuple, ...] = field(default_factory=tuple)

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.type2 + self.type1 + self.carried


@dataclass
class MergeResult:
    """The next snapshot and how many members were new, overwritten and versioned.

    ``cached`` backs the snapshot's rows; unpersist it once they are written.
    """

    rows: DataFrame
    new: int
    updated: int
    versioned: int
    cached: DataFrame


def _changed(cols: tuple[str, ...]) -> Column:
    if not cols:
        return F.lit(False)
    tests = [F.coalesce(F.col(f"d.{c}") != F.col(f"s.{c}"), F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, tests)


def require_unique_keys(staged: DataFrame, key: str, what: str) -> None:
    """Staged keys must be unique: a duplicate would multiply versions and facts."""
    if not staged.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        raise ValueError(f"{what}: staged rows repeat a {key}; give a tie-break order")


def merge_dimension(
    current: DataFrame,
    staged: DataFrame,
    spec: DimensionSpec,
    run_ts: dt.datetime | None = None,
) -> MergeResult:
    """Next snapshot of a dimension after merging the staged rows.

    ``current`` is the previous snapshot (possibly empty); ``staged`` has the
    natural key and every attribute.  ``run_ts`` is the instant that closes
    and opens versions; it must be later than the start of any version it
    closes.
    """
    spark = current.sparkSession
    out_cols = columns(spec.table)
    sentinel_ids = [row[0] for row in spec.sentinels]
    members = current.filter(~F.col(spec.surrogate).isin(*sentinel_ids)) if sentinel_ids else current
    if spec.versioned:
        open_to = ts_literal(OPEN_VERSION_TO)
        open_rows = members.filter(F.col("timestamp_to") == open_to)
        closed_rows = members.filter(F.col("timestamp_to") != open_to)
    else:
        open_rows, closed_rows = members, None

    s = staged.select(spec.key, *spec.attributes).withColumn("_staged", F.lit(True))
    joined = open_rows.alias("d").join(
        s.alias("s"), F.col(f"d.{spec.key}") == F.col(f"s.{spec.key}"), "full_outer"
    )
    in_dim = F.col(f"d.{spec.surrogate}").isNotNull()
    in_stage = F.col("s._staged").isNotNull()
    action = (
        F.when(~in_dim, F.lit(NEW))
        .when(~in_stage, F.lit(KEEP))
        .when(_changed(spec.type2), F.lit(VERSION))
        .when(_changed(spec.type1), F.lit(UPDATE))
        .otherwise(F.lit(KEEP))
    )
    labelled = joined.select(
        action.alias("_action"),
        *[F.col(f"d.{c}").alias(f"d_{c}") for c in out_cols],
        *[F.col(f"s.{c}").alias(f"s_{c}") for c in (spec.key,) + spec.attributes],
    ).persist(StorageLevel.MEMORY_AND_DISK)

    run = ts_literal(run_ts) if run_ts is not None else None
    stats = labelled.agg(
        F.count_if(F.col("_action") == NEW).alias("new"),
        F.count_if(F.col("_action") == UPDATE).alias("updated"),
        F.count_if(F.col("_action") == VERSION).alias("versioned"),
        *(
            [F.count_if((F.col("_action") == VERSION) & (F.col("d_timestamp_from") >= run)).alias("bad")]
            if spec.versioned and run is not None
            else [F.lit(0).alias("bad")]
        ),
    ).first()
    if stats["bad"]:
        raise ValueError(f"{spec.table}: run time is not after the versions it would close")
    if spec.versioned and run is None and stats["versioned"]:
        raise ValueError(f"{spec.table}: a run time is required to version members")

    # Rows that already exist: kept, overwritten in place, or closed.
    existing_cols = []
    for c in out_cols:
        value = F.col(f"d_{c}")
        if c in spec.type1:
            value = F.when(F.col("_action") == UPDATE, F.col(f"s_{c}")).otherwise(value)
        if c == "timestamp_to":
            value = F.when(F.col("_action") == VERSION, run).otherwise(value)
        existing_cols.append(value.alias(c))
    existing = labelled.filter(F.col("_action") != NEW).select(*existing_cols)

    # Rows that need a new surrogate key: new members and successor versions.
    fresh_cols = [F.col(f"s_{c}").alias(c) for c in (spec.key,) + spec.attributes]
    if spec.versioned:
        fresh_cols += [
            F.when(F.col("_action") == NEW, ts_literal(FIRST_VERSION_FROM)).otherwise(run).alias("timestamp_from"),
            ts_literal(OPEN_VERSION_TO).alias("timestamp_to"),
        ]
    fresh = labelled.filter(F.col("_action").isin(NEW, VERSION)).select(*fresh_cols)
    # One pass over the previous snapshot: its greatest key and which sentinels it holds.
    probe = current.agg(
        F.max(spec.surrogate).alias("top"),
        *[F.count_if(F.col(spec.surrogate) == s).alias(f"s{i}") for i, s in enumerate(sentinel_ids)],
    ).first()
    if stats["new"] + stats["versioned"]:
        keyed = assign_surrogate_keys(
            fresh, spec.surrogate, [spec.key], start_after=max(int(probe["top"] or 0), 0)
        )
    else:
        keyed = fresh.withColumn(spec.surrogate, F.lit(None).cast("long"))
    fresh_rows = keyed.select(*out_cols)

    kept_sentinels = current.filter(F.col(spec.surrogate).isin(*sentinel_ids)) if sentinel_ids else None
    missing = [row for i, row in enumerate(spec.sentinels) if not probe[f"s{i}"]]
    parts = [existing, fresh_rows]
    if closed_rows is not None:
        parts.append(closed_rows.select(*out_cols))
    if kept_sentinels is not None:
        parts.append(kept_sentinels.select(*out_cols))
    if missing:
        parts.append(spark.createDataFrame(list(missing), WAREHOUSE[spec.table]))
    schema = WAREHOUSE[spec.table]
    typed = [p.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) for p in parts]
    rows = reduce(DataFrame.unionByName, typed)
    return MergeResult(rows, int(stats["new"]), int(stats["updated"]), int(stats["versioned"]), labelled)
