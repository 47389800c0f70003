"""Turns raw documents into packed training sequences.

Each stage takes (spark, docs, source folder) and works on everything the stage
before it kept.  ``run`` writes each stage's result to the session's shared
folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.llm import decontamination, line_dedup, line_quality, near_duplicates, packing
from cuspide.llm.frames import unused_name, written


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the word counts and the line labels accept."""
    field = line_quality.fit(docs, _table(spark, source_dir, "labels"))
    verdict = unused_name(docs, "verdict")
    judged = docs.withColumn(verdict, line_quality.quality(F.col("text"), field))
    return judged.where(F.col(verdict)["kept"]).drop(verdict)


def line_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    lines, dropped = unused_name(docs, "n_lines"), unused_name(docs, "n_dropped")
    kept = line_dedup.drop_common_lines(docs, n_lines=lines, n_dropped=dropped)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def near_deduplication(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with at least 80 percent of five-word shingles in common."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in an evaluation item."""
    return decontamination.drop_contaminated(docs, _table(spark, source_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents: their token ids and their places in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near deduplication", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = _table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
