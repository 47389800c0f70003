"""Key lookups against dimensions.

Surrogate lookups are equi-joins on the natural key.  A point-in-time lookup
adds a residual range condition on the version's validity, so Spark still
plans a hash or sort-merge join on the key and filters versions inside it: no
range join, no nested loop.  Generated dimensions have a fixed size and are
broadcast; sourced dimensions are left to the planner, whose size estimate
(and adaptive execution's measured size) decides between broadcast and a
shuffled join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuspide.functions.cleaning import utc_midnight


def valid_at(moment: Column, valid_from: Column, valid_to: Column, half_open: bool = False) -> Column:
    """Whether a version is valid at ``moment``.

    Bounds are closed at both ends, so a change at exactly the moment
    matches two versions; ``half_open`` makes the end exclusive.  Used as the
    residual condition of an equi-join on the natural key.
    """
    end_test = moment < valid_to if half_open else moment <= valid_to
    return (valid_from <= moment) & end_test


def midnight(d: str | Column) -> Column:
    """A date as the instant it starts in UTC."""
    return utc_midnight(d)


# Buckets over which rows with a NULL join key are spread.
NULL_KEY_BUCKETS = 1024
_NO_ROW_HOLDS = -(1 << 62)


def spread_null_key(key: str | Column, salt: str | Column, buckets: int = NULL_KEY_BUCKETS) -> Column:
    """The join key with NULLs replaced by negative values no row holds.

    A NULL key never matches in an equi-join, yet a shuffled join sends every
    NULL-keyed row to the same task.  Replacing NULL with one of ``buckets``
    impossible values, chosen by a hash of ``salt`` (the row's own id),
    spreads those rows over many tasks and still matches nothing.
    """
    k = F.col(key) if isinstance(key, str) else key
    s = F.col(salt) if isinstance(salt, str) else salt
    return F.coalesce(k, F.lit(_NO_ROW_HOLDS) - F.pmod(F.xxhash64(s), F.lit(buckets)))
