"""Warehouse storage on Parquet: dimension snapshots and an append-only fact table.

Parquet has no transactions and cannot be updated in place, and overwriting
the path being read destroys the input.  So every dimension refresh writes a
complete new snapshot to a path no run has used, and only then records it in
a small manifest table; readers take each table's latest manifest entry.  A
run that stops before recording leaves the previous snapshot current.

Facts are appended as batches (``load_batch=<id>`` folders, partitioned inside
by ``period_dim_id`` for pruning).  A batch counts only once its manifest row
exists, so a load stopped half-way is invisible and its rerun, which skips
lines already loaded, ends with the table one complete run would give.

One writer at a time is assumed per warehouse root.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuspide.sources.schemas import SURROGATE_KEYS, WAREHOUSE, columns

FACT = "benefit_order_detail_fact"

_MANIFEST = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("sequence", T.LongType()),
    ]
)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was ever written there.

    Any other fault is raised: a table that can't be read isn't an empty table.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def rows_written(path: str, spark: SparkSession) -> bool:
    """Whether a write left any data file (an empty write leaves none)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getContentSummary(hadoop_path).getFileCount() > 1


class Warehouse:
    """A warehouse rooted at one folder (a shared file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest_rows: list | None = None
        self._sizes: dict[str, int] = {}
        self._lock = threading.RLock()
        # Batch tables already checked for ambiguous batches in this run.
        self.validated: set[tuple[str, str]] = set()

    # -- manifest -------------------------------------------------------
    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _entries(self, table: str) -> list:
        # The manifest is a few rows per load; it is read once and then kept
        # in step with this writer's own records (one writer per root).
        with self._lock:
            if self._manifest_rows is None:
                manifest = read_if_written(self.spark, self._manifest_path, _MANIFEST)
                self._manifest_rows = [tuple(r) for r in manifest.collect()]
            rows = sorted((r for r in self._manifest_rows if r[0] == table), key=lambda r: r[4])
        return [dict(zip(_MANIFEST.fieldNames(), r)) for r in rows]

    def _record(self, table: str, path: str, batch: str | None, rows: int) -> None:
        with self._lock:
            self._entries(table)
            sequence = 1 + max((r[4] for r in self._manifest_rows), default=0)
            row = (table, path, batch, rows, sequence)
            entry = self.spark.createDataFrame([row], _MANIFEST)
            entry.coalesce(1).write.mode("append").parquet(self._manifest_path)
            self._manifest_rows.append(row)

    # -- dimensions -----------------------------------------------------
    def current_path(self, table: str) -> str | None:
        entries = self._entries(table)
        return entries[-1]["path"] if entries else None

    def read(self, table: str) -> DataFrame:
        """Current snapshot of a dimension; empty when never written."""
        path = self.current_path(table)
        if path is None:
            return self.spark.createDataFrame([], WAREHOUSE[table])
        return self.spark.read.schema(WAREHOUSE[table]).parquet(path)

    def publish(self, table: str, rows: DataFrame, check=None) -> str:
        """Write a complete snapshot to a new path, check it, then make it current.

        ``check`` receives the written rows and raises to refuse them; a
        refused snapshot is never recorded, so the previous one stays current.
        """
        path = f"{self.root}/{table}/snapshot-{uuid.uuid4().hex[:12]}"
        rows.select(*columns(table)).write.parquet(path)
        written = self.spark.read.schema(WAREHOUSE[table]).parquet(path)
        count = check(written) if check is not None else None
        if count is None:
            count = written.count()
        self._record(table, path, None, count)
        self._sizes[path] = count
        return path

    def size(self, path: str) -> int:
        """Row count of a snapshot this warehouse published (counted when written)."""
        if path not in self._sizes:
            self._sizes[path] = self.spark.read.parquet(path).count()
        return self._sizes[path]

    def is_empty(self, table: str) -> bool:
        return self.current_path(table) is None or self.read(table).isEmpty()

    # -- facts ----------------------------------------------------------
    @property
    def fact_path(self) -> str:
        return f"{self.root}/{FACT}"

    def fact_batches(self) -> list[str]:
        return [e["batch"] for e in self._entries(FACT)]

    def read_facts(self, with_batch: bool = False) -> DataFrame:
        """Facts of committed batches only; ``with_batch`` adds each one's ``load_batch``."""
        batches = self.fact_batches()
        shown = [*columns(FACT), *(["load_batch"] if with_batch else [])]
        if not batches:
            return self.spark.createDataFrame([], WAREHOUSE[FACT]).withColumn("load_batch", F.lit("")).select(*shown)
        schema = T.StructType(
            [f for f in WAREHOUSE[FACT].fields if f.name != "period_dim_id"]
            + [T.StructField("load_batch", T.StringType()), T.StructField("period_dim_id", T.LongType())]
        )
        facts = self.spark.read.schema(schema).option("basePath", self.fact_path).parquet(self.fact_path)
        return facts.filter(F.col("load_batch").isin(*batches)).select(*shown)

    def append_facts(
        self,
        rows: DataFrame,
        partitions: int | None = None,
        commit: bool = True,
        batch: str | None = None,
        check=None,
    ) -> tuple[str, int]:
        """Append one batch of facts and commit it; returns (batch id, rows).

        ``check`` receives the written, not yet committed rows and raises to
        refuse them; a refused batch is never recorded.  With ``commit=False``
        the batch is written but never recorded, which is what a load stopped
        between its write and its commit leaves behind.  A named batch that is
        already committed is not written again.
        """
        if batch is not None and batch in self.fact_batches():
            return batch, 0
        batch = batch or uuid.uuid4().hex[:12]
        path = f"{self.fact_path}/load_batch={batch}"
        n = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        key = SURROGATE_KEYS[FACT]
        # Range partitioning on (period, id) spreads a large month over many
        # tasks while each task writes into few period folders.
        (
            rows.select(*columns(FACT))
            .repartitionByRange(n, "period_dim_id", key)
            .write.mode("overwrite")
            .partitionBy("period_dim_id")
            .parquet(path)
        )
        schema = T.StructType([f for f in WAREHOUSE[FACT].fields if f.name != "period_dim_id"])
        written = 0
        if rows_written(path, self.spark):
            batch_rows = self.spark.read.schema(schema).parquet(path)
            if check is not None:
                check(batch_rows.select(*columns(FACT)))
            written = batch_rows.count()
        if commit:
            self._record(FACT, path, batch, written)
        return batch, written

    # -- tables that only grow -------------------------------------------
    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to a table of their own schema and return them as written."""
        path = f"{self.root}/{table}/batch-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path)
        self._record(table, path, None, written.count())
        return written

    def read_appended(self, table: str, schema: str) -> DataFrame:
        """All rows that were added to a table."""
        paths = [e["path"] for e in self._entries(table) if e["rows"]]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- quarantine -----------------------------------------------------
    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    _QUARANTINE = T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("professional_id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("entry", T.LongType()),
            T.StructField("fact_batch", T.StringType()),
        ]
    )

    def _quarantine_entries(self) -> DataFrame:
        """Each line and professional's latest entry; one without a reason says that the row was accepted.

        Entries count from the moment their fact batch is committed, as its facts do.
        """
        entries = read_if_written(self.spark, self.quarantine_path, self._QUARANTINE)
        batches = self.spark.createDataFrame([(b,) for b in self.fact_batches()], "fact_batch string")
        entries = entries.join(batches, "fact_batch", "left_semi")
        latest = F.max(F.struct(F.coalesce("entry", F.lit(0)).alias("entry"), "reason")).alias("last")
        return entries.groupBy("line_id", "professional_id").agg(latest).select(
            "line_id", "professional_id", "last.reason", "last.entry"
        )

    def update_quarantine(self, outcome: DataFrame, batch: str) -> None:
        """Record the outcome of loading ``batch`` (line_id, professional_id, reason; no reason: accepted).

        Only what changes is appended: new rejections, new reasons, and the
        acceptance of rows rejected before.  ``outcome`` may repeat rows.
        """
        key = ["line_id", "professional_id"]
        rejected = outcome.filter("reason IS NOT NULL").distinct()
        if self.fact_batches():
            known = self._quarantine_entries().withColumnRenamed("reason", "old_reason")
            # Accepted rows are many; only those rejected before matter.
            accepted = outcome.filter("reason IS NULL").join(known.filter("old_reason IS NOT NULL"), key).distinct()
            joined = rejected.join(known, key, "left").unionByName(accepted)
            changed = joined.filter(~F.col("reason").eqNullSafe(F.col("old_reason")))
        else:
            changed = rejected.withColumn("entry", F.lit(0).cast("long"))
        entry = F.coalesce("entry", F.lit(0)) + 1
        changed.select(
            "line_id", "professional_id", "reason", entry.alias("entry"), F.lit(batch).alias("fact_batch")
        ).write.mode("append").parquet(self.quarantine_path)

    def read_quarantine(self) -> DataFrame:
        """Rejected fact rows that no later load accepted, with their latest reason."""
        return self._quarantine_entries().filter("reason IS NOT NULL").drop("entry")
