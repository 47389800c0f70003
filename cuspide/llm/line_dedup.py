"""Removal of lines that many documents share.

The line hashes seen so far are kept in levelled sorted runs.  A new batch of
documents is merge-joined against the lines already known to be common, and
only the rest of its lines are added, as a run of its own.  When a level holds
``fanout`` runs they are merged into one run of the next level, and lines whose
count reaches the limit move to the common lines.  So each hash is rewritten a
logarithmic number of times, however many batches arrive.

Everything is built from DataFrame functions.  Null and empty texts are one
empty line, empty lines are never removed, and repeated rows count as separate
documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.llm.frames import WHITE_SPACE, ascii_lower, unused_name, wide_hash, written

HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: outer white space and the case of A-Z don't count."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


class LineRuns:
    """Levelled sorted runs of (line hash, number of documents)."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 4):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.known: DataFrame = spark.createDataFrame([], "h1 long, h2 long")

    def add(self, batch: DataFrame) -> None:
        """Add the counts (h1, h2, docs) of a batch; compact the levels that are full."""
        fresh = batch.join(self.known.hint("merge"), HASH, "left_anti")
        self.levels[0].append(written(_sorted(fresh), "line-run"))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._compact(level, level + 1)
            level += 1

    def common(self) -> DataFrame:
        """The hashes (h1, h2) of all lines that at least ``min_docs`` documents hold."""
        self.levels = [[run for level in self.levels for run in level]]
        if self.levels[0]:
            self._compact(0, 1)
        return self.known

    def _compact(self, level: int, into: int) -> None:
        merged = reduce(DataFrame.unionByName, self.levels[level]).groupBy(*HASH).agg(F.sum("docs").alias("docs"))
        run = written(_sorted(merged), "line-run")
        self.levels[level] = []
        if into == len(self.levels):
            self.levels.append([])
        is_common = F.col("docs") >= self.min_docs
        self.levels[into].append(run.where(~is_common))
        self.known = self.known.unionByName(run.where(is_common).select(*HASH))


def _sorted(run: DataFrame) -> DataFrame:
    return run.repartitionByRange(*HASH).sortWithinPartitions(*HASH)


def common_lines(texts: DataFrame, text_col: str, min_docs: int, batches: int) -> DataFrame:
    """Hashes of the non-empty lines found in at least ``min_docs`` rows of ``texts``."""
    keys = F.array_distinct(F.transform(text_lines(F.col(text_col)), line_key))
    key = texts.select(F.xxhash64(text_col).alias("text_hash"), F.explode(keys).alias("key")).where("key != ''")
    h1, h2 = wide_hash(F.col("key"))
    # The text decides a document's batch, so a batch is the same when a task is repeated.
    counts = key.select(F.pmod("text_hash", F.lit(batches)).alias("batch"), h1.alias("h1"), h2.alias("h2"))
    counts = counts.groupBy("batch", *HASH).agg(F.count("*").alias("docs"))
    # Sorted files, so that reading one batch skips the pages of the others.
    counts = written(counts.sortWithinPartitions("batch"), "line-counts")
    runs = LineRuns(texts.sparkSession, min_docs)
    for batch in range(batches):
        runs.add(counts.where(F.col("batch") == batch).drop("batch"))
    return runs.common()


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    batches: int = 8,
    n_lines: str = "n_lines",
    n_dropped: str = "n_dropped",
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    A common line goes from every document, its first one included.  Returns
    the columns of ``docs`` with the text rewritten, and two counts: lines before
    dropping, and lines dropped (columns of those names are replaced).
    """
    text = F.col(text_col)
    common = common_lines(docs.select(text_col), text_col, min_docs, batches)

    t1, t2 = wide_hash(text)
    hashes = F.transform(text_lines(text), lambda line: F.struct(*(h.alias(n) for h, n in zip(wide_hash(line_key(line)), HASH))))
    place = docs.select(F.col(id_col).alias("id"), t1.alias("t1"), t2.alias("t2"), F.posexplode(hashes).alias("pos", "line"))
    hits = place.select("id", "t1", "t2", "pos", "line.*").join(common, HASH, "left_semi")
    # A document's lines to drop depend on its text alone, so rows that repeat share one entry.
    hits = hits.groupBy("id", "t1", "t2").agg(F.collect_set("pos").alias("drop"))

    lines, d1, d2 = unused_name(docs, "lines"), unused_name(docs, "text_h1"), unused_name(docs, "text_h2")
    split = docs.withColumns({lines: text_lines(text), d1: t1, d2: t2}).drop(text_col)
    joined = split.join(
        hits, split[id_col].eqNullSafe(hits["id"]) & (split[d1] == hits["t1"]) & (split[d2] == hits["t2"]), "left"
    )
    drop = F.coalesce(hits["drop"], F.array().cast("array<int>"))
    places = F.array_except(F.sequence(F.lit(0), F.size(split[lines]) - 1), drop)
    kept = F.array_join(F.transform(places, lambda i: F.get(split[lines], i)), "\n")
    new = {text_col: kept, n_lines: F.size(split[lines]).cast("long"), n_dropped: F.size(drop).cast("long")}
    old = [c for c in docs.columns if c not in (n_lines, n_dropped)]
    return joined.select(
        *(new[c].alias(c) if c == text_col else split[c] for c in old), *(new[c].alias(c) for c in (n_lines, n_dropped))
    )
