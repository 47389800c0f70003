"""Surrogate keys that are unique, positive and never change once written.

A global ``row_number`` would run in one task.  Instead the new rows are
range-partitioned on a unique ordering and sorted inside each partition; the
position of a row inside its partition comes from
``monotonically_increasing_id`` (partition index in the high bits, position
in the low 33 bits).  The tagged rows are checkpointed to the shared folder so
that a lost executor cannot reshuffle them, the per-partition counts (one row
per partition) give cumulative offsets, and the id is
``start_after + offset + position + 1``: the row's global rank in key order.
The result does not depend on the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuspide.session import work_dir

_POSITION_BITS = 33


def max_key(df: DataFrame, key: str) -> int:
    """Greatest existing key, or 0 for an empty table (sentinels are negative)."""
    value = df.agg(F.max(key)).first()[0]
    return max(int(value or 0), 0)


def assign_surrogate_keys(
    rows: DataFrame,
    key: str,
    order_by: list[str],
    start_after: int,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = ``start_after`` + rank of the row in ``order_by`` order."""
    spark = rows.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a handful of rows, so the ordered window is cheap.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.lit(start_after) + F.col("_offset") + F.col("_pos") + 1).cast("long")
    )
    return keyed.drop("_mid", "_part", "_pos", "_offset")
