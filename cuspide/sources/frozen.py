"""Durable copies of a source that keeps changing.

A refresh reads its tables many times.  When they come from a live database, or from exports that
are still being written, each reading could see other rows.  So the tables are first
copied to Parquet, and all extracts and loads read the copy.

Every attempt writes to a folder of its own, and a copy counts only once the list of its tables is written, which
happens last.  So a copy that a stop left incomplete is never used, and a complete one is
found again after a restart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.session import new_path
from cuspide.sources.schemas import SOURCES
from cuspide.sources.tables import KNOWN_SINCE, Source, read_source

_LIST = "copied_tables"
_LIST_SCHEMA = "source_table string, rows long, newest timestamp"


def _complete_copy(spark: SparkSession, copies_dir: str) -> str | None:
    """The folder of the complete copy under ``copies_dir``, if there is one."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{copies_dir}/copy-*/{_LIST}/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = sorted(status.getPath().getParent().getParent().toString() for status in found or [])
    return paths[0] if paths else None


def freeze(spark: SparkSession, source: Source, copies_dir: str) -> str:
    """Copy all source tables once and return the copy's folder, which every job takes as its source.

    A complete copy under ``copies_dir`` is reused, so call with another folder for a newer copy.
    Values stay as they are, repeated rows included.
    """
    copies_dir = copies_dir.rstrip("/")
    existing = _complete_copy(spark, copies_dir)
    if existing:
        return existing
    copy = f"{copies_dir}/copy-{uuid.uuid4().hex[:12]}"
    for name in SOURCES:
        read_source(spark, source, name).write.parquet(f"{copy}/{name}.parquet")
    counts = None
    for name in SOURCES:
        newest = F.max(KNOWN_SINCE[name]) if name in KNOWN_SINCE else F.lit(None)
        own = read_source(spark, copy, name).agg(F.count("*").alias("rows"), newest.cast("timestamp").alias("newest"))
        own = own.select(F.lit(name).alias("source_table"), "rows", "newest")
        counts = own if counts is None else counts.unionByName(own)
    counts.coalesce(1).write.parquet(f"{copy}/{_LIST}")
    return _complete_copy(spark, copies_dir)


def copied_tables(spark: SparkSession, copy: str) -> DataFrame:
    """Per table of a copy, its rows and the instant its newest row became known."""
    return spark.read.schema(_LIST_SCHEMA).parquet(f"{copy}/{_LIST}")


def freeze_live_source(spark: SparkSession, source: Source, copies_dir: str | None = None) -> DataFrame:
    """Copy a source that keeps changing and list the copied tables."""
    return copied_tables(spark, freeze(spark, source, copies_dir or new_path(spark, "frozen")))
