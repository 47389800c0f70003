"""Reading operational tables straight from the source database over JDBC.

The warehouse normally reads Parquet exports.  When the operational database
is reachable, ``read_remote_table`` reads one table in parallel: Spark splits
the numeric ``partition_column`` range into ``num_partitions`` queries, and
filters and column selections of the DataFrame are pushed into them.  The
result is cast to the same declared schema as the Parquet exports, so every
extract works unchanged.  Credentials come from the caller's ``properties``.

``lambda name: read_remote_table(spark, url, name, properties)`` is a source that every job
takes in place of a folder.  Freeze it first (``cuspide.sources.frozen``), as its rows may change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuspide.sources.tables import typed


def read_remote_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 64,
    remote_table: str | None = None,
) -> DataFrame:
    """One operational table over JDBC, typed as its Parquet export."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", remote_table or name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None and bounds is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    return typed(reader.load(), name)
