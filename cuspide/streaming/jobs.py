"""Structured Streaming versions of the warehouse's incremental jobs.

Each job reads an operational table as a stream, keeps its state in the
query's checkpoint (so a restart resumes where it stopped), and writes to a
sink that tolerates a micro-batch being replayed:

* append sinks are Spark's file sink, whose commit log makes them exactly-once;
* keyed result tables are upserted per micro-batch by ``KeyedTable``, which
  writes each batch's next snapshot to its own folder and records it once,
  so a replayed batch id is skipped.

Run with ``trigger(availableNow=True)`` the jobs process everything present
and stop; with a processing-time trigger they run continuously.  Stateful
operators keep one row per key (office and month, line, request id, party),
and the RocksDB state store keeps that state off the JVM heap.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuspide.functions.cleaning import (
    SHIPPED_WINDOW,
    days_late,
    decode_gender,
    full_name,
    is_billable,
    month_start,
    text_or_unknown,
    utc_date,
    utc_midnight,
)
from cuspide.operators.keys import assign_surrogate_keys
from cuspide.session import new_path
from cuspide.sources.schemas import SOURCES
from cuspide.sources.tables import read_source
from cuspide.sources.warehouse import read_if_written

_COMMITTED = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())])

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table as a stream: its landing folder, or a one-file export matched by a glob."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    if _is_file(spark, path):
        path = path[:-1] + "[t]"
    return spark.readStream.schema(SOURCES[name]).parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)


class KeyedTable:
    """A result table upserted per micro-batch on its key columns.

    Each micro-batch writes the next snapshot (the previous rows whose keys
    the batch does not touch, plus the batch's rows) to a folder named after
    the batch id, then records it.  A replayed batch finds its record and is
    skipped, so the table is exactly-once.  Keys compare NULL-safe.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    @property
    def _log(self) -> str:
        return f"{self.root}/_committed"

    def _committed(self) -> list:
        log = read_if_written(self.spark, self._log, _COMMITTED)
        return log.orderBy("batch_id").collect()

    def current(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed snapshot; empty (with ``schema``) or None before the first batch."""
        done = self._committed()
        if not done:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        return self.spark.read.parquet(done[-1]["path"])

    def upsert(self, batch: DataFrame, batch_id: int, transform=None) -> None:
        if any(r["batch_id"] == batch_id for r in self._committed()):
            return
        previous = self.current()
        rows = transform(batch, previous) if transform else batch
        if previous is not None:
            cond = reduce(lambda a, b: a & b, [previous[k].eqNullSafe(rows[k]) for k in self.keys])
            kept = previous.join(rows.select(*self.keys), cond, "left_anti")
            rows = kept.unionByName(rows.select(*previous.columns))
        path = f"{self.root}/batch_id={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        record = self.spark.createDataFrame([(batch_id, path)], _COMMITTED)
        record.coalesce(1).write.mode("append").parquet(self._log)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _folders(spark: SparkSession, output_dir: str | None, name: str) -> tuple[str, str]:
    root = output_dir or new_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_billing_by_office_month(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Running lines, gross amount and latest arrival per office and service month."""
    use_rocksdb_state(spark)
    table_dir, checkpoint = _folders(spark, output_dir, "stream-office-month")
    lines = read_stream(spark, source_dir, "order_lines").filter(is_billable() & F.col("service_date").isNotNull())
    orders = read_source(spark, source_dir, "benefit_orders").select("order_id", "site_id")
    totals = (
        lines.join(orders, "order_id", "left")
        .groupBy(F.coalesce("site_id", F.lit(-1)).cast("long").alias("office_id"), month_start("service_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("medical_amount").cast("decimal(28,4)").alias("gross"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )
    sink = KeyedTable(spark, table_dir, ["office_id", "month"])
    _run(totals.writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint)
    return sink.current(totals.schema)


def stream_late_line_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, late_after_days: int = 30
) -> DataFrame:
    """One alert per billable line arriving more than ``late_after_days`` after its service date."""
    table_dir, checkpoint = _folders(spark, output_dir, "stream-late-alerts")
    lines = read_stream(spark, source_dir, "order_lines")
    lag = days_late("service_date", "recorded_at")
    alerts = lines.filter(is_billable() & F.col("service_date").isNotNull() & (lag > late_after_days)).select(
        "line_id", "order_id", "service_date", "recorded_at", lag.cast("int").alias("lag_days")
    )
    _run(alerts.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)
    return spark.read.parquet(table_dir)


def stream_reinvoicing_netting(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Per line: request count, live and cancelled totals and undecided requests, each request once."""
    use_rocksdb_state(spark)
    table_dir, checkpoint = _folders(spark, output_dir, "stream-reinvoicing")
    requests = read_stream(spark, source_dir, "reinvoicing_requests").dropDuplicates(["request_id"])
    live = F.col("nulled") == F.lit(False)
    cancelled = F.col("nulled") == F.lit(True)
    totals = requests.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(live, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("live"),
        F.coalesce(F.sum(F.when(cancelled, F.col("amount"))), F.lit(0)).cast("decimal(28,4)").alias("cancelled"),
        F.count_if(F.col("nulled").isNull()).alias("undecided"),
    )
    sink = KeyedTable(spark, table_dir, ["line_id"])
    _run(totals.writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint)
    return sink.current(totals.schema)


def stream_dedup_line_professionals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Line-professional links stored once per distinct pair, with how many copies arrived."""
    use_rocksdb_state(spark)
    table_dir, checkpoint = _folders(spark, output_dir, "stream-links")
    links = read_stream(spark, source_dir, "line_professionals")
    pairs = links.groupBy("line_id", "professional_id").agg(F.count(F.lit(1)).alias("copies"))
    sink = KeyedTable(spark, table_dir, ["line_id", "professional_id"])
    _run(pairs.writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint)
    return sink.current(pairs.schema)


def stream_patient_upserts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The patient dimension kept current from the party extract read as a change stream.

    State per party: its latest row and the site of its earliest row.  Each
    micro-batch upserts the changed parties; a party keeps its surrogate id
    once given, and new parties get ids above the current maximum.
    """
    use_rocksdb_state(spark)
    table_dir, checkpoint = _folders(spark, output_dir, "stream-patients")
    parties = read_stream(spark, source_dir, "entities")
    latest = parties.groupBy("entity_id").agg(
        F.max(F.struct("extracted_at", "entity_type", "first_name", "last_name", "gender")).alias("latest"),
        F.min(F.struct("extracted_at", "site")).alias("earliest"),
    )
    staged = latest.select(
        F.col("entity_id").alias("patient_id"),
        F.col("latest.entity_type").alias("entity_type"),
        text_or_unknown(F.col("latest.first_name"), trim=True).alias("first_name"),
        text_or_unknown(F.col("latest.last_name"), trim=True).alias("last_name"),
        full_name(F.col("latest.first_name"), F.col("latest.last_name")).alias("full_name"),
        decode_gender(F.col("latest.gender")).alias("gender"),
        F.col("earliest.site").alias("site"),
    )
    sink = KeyedTable(spark, table_dir, ["patient_id"])

    def with_ids(batch: DataFrame, previous: DataFrame | None) -> DataFrame:
        if previous is None:
            start, known = 0, None
        else:
            start = int(previous.agg(F.max("patient_dim_id")).first()[0] or 0)
            known = previous.select("patient_id", "patient_dim_id")
        if known is None:
            return assign_surrogate_keys(batch, "patient_dim_id", ["patient_id"], start)
        existing = batch.join(known, "patient_id")
        fresh = assign_surrogate_keys(batch.join(known, "patient_id", "left_anti"), "patient_dim_id", ["patient_id"], start)
        return existing.unionByName(fresh)

    _run(
        staged.writeStream.outputMode("update").foreachBatch(lambda b, i: sink.upsert(b, i, with_ids)),
        checkpoint,
    )
    return (
        sink.current(staged.schema.add("patient_dim_id", T.LongType()))
        .filter(F.col("entity_type") == 2)
        .select("patient_id", "first_name", "last_name", "full_name", "gender", "site")
    )


# Reasons a streamed order line is diverted to quarantine, in report order.
LINE_CHECKS = (
    "order_unknown",
    "code_unknown",
    "state_unknown",
    "date_null",
    "recorded_before_service",
    "amount_null",
    "amount_negative",
    "quantity_not_positive",
)


def line_problems(lines: DataFrame) -> Column:
    """Array of the reasons that hold for a line joined to ``_order`` and ``_code`` markers."""
    tests = [
        F.col("order_id").isNull() | F.col("_order").isNull(),
        F.col("nomenclator_id").isNull() | F.col("_code").isNull(),
        F.col("state").isNull() | ~F.col("state").between(1, 12),
        F.col("service_date").isNull(),
        utc_date("recorded_at") < F.col("service_date"),
        is_billable() & (F.col("medical_amount").isNull() | F.col("quantity").isNull()),
        F.col("medical_amount") < 0,
        F.col("quantity") <= 0,
    ]
    return F.array_compact(
        F.array(*[F.when(F.coalesce(t, F.lit(False)), F.lit(name)) for t, name in zip(tests, LINE_CHECKS)])
    )


def stream_validate_order_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate arriving order lines: clean ones to one table, failing ones with reasons to quarantine."""
    root = output_dir or new_path(spark, "stream-validate")
    lines = read_stream(spark, source_dir, "order_lines")
    orders = read_source(spark, source_dir, "benefit_orders").select(F.col("order_id").alias("_order")).distinct()
    codes = read_source(spark, source_dir, "nomenclators").select(F.col("nomenclator_id").alias("_code")).distinct()
    checked = (
        lines.join(orders, F.col("order_id") == F.col("_order"), "left")
        .join(codes, F.col("nomenclator_id") == F.col("_code"), "left")
        .withColumn("_problems", line_problems(lines))
    )

    def divert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        clean = batch.filter(F.size("_problems") == 0).drop("_order", "_code", "_problems")
        bad = batch.select("line_id", F.explode("_problems").alias("reason"))
        # Folders named after the batch id: a replayed batch overwrites its own output.
        clean.write.mode("overwrite").parquet(f"{root}/clean/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    _run(checked.writeStream.foreachBatch(divert), f"{root}/checkpoint")
    return spark.read.schema("line_id long, reason string, batch_id long").parquet(f"{root}/quarantine").select(
        "line_id", "reason"
    )


def stream_daily_billing_with_watermark(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, lateness: str = "30 days"
) -> DataFrame:
    """Daily billed lines and gross amount per service date in event-time windows.

    A day's window closes once the watermark (latest service date seen minus
    ``lateness``) passes its end; it is then appended once, and a line for a
    closed day that arrives later is dropped.
    """
    table_dir, checkpoint = _folders(spark, output_dir, "stream-daily")
    lines = (
        read_stream(spark, source_dir, "order_lines")
        .filter(is_billable() & F.col("service_date").isNotNull())
        .withColumn("event_time", utc_midnight("service_date"))
        .withWatermark("event_time", lateness)
    )
    daily = lines.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("medical_amount").cast("decimal(28,4)").alias("gross")
    )
    out = daily.select(utc_date("window.start").alias("service_date"), "lines", "gross")
    _run(out.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)
    return spark.read.parquet(table_dir)


def stream_fact_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: tuple[dt.date, dt.date] = SHIPPED_WINDOW,
) -> DataFrame:
    """Continuous fact load: each micro-batch of arriving lines is keyed and appended once.

    Dimensions are refreshed first.  A micro-batch's lines go through the
    same staging and key resolution as the batch load; lines already in the
    fact table are skipped, and a replayed micro-batch finds its committed
    fact batch and adds nothing.
    """
    from cuspide.plans.facts import _loaded_warehouse, load_lines

    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    lines = read_stream(spark, source_dir, "order_lines")

    def load(batch: DataFrame, batch_id: int) -> None:
        load_lines(spark, source_dir, wh, batch, window, batch_name=f"stream-{batch_id}")

    _run(lines.writeStream.foreachBatch(load), f"{wh.root}/_stream_checkpoint")
    return wh.read_facts()


_BILLABLE = "state IN (3, 4, 5, 7, 8, 10, 11)"

STREAM_OFFICE_MONTH_TOTALS_SQL = f"""
SELECT coalesce(o.site_id, -1) AS office_id, date_trunc('month', l.service_date)::DATE AS month,
       count(*) AS lines, CAST(sum(l.medical_amount) AS DECIMAL(28, 4)) AS gross,
       max(l.recorded_at) AS last_recorded_at
FROM order_lines l LEFT JOIN benefit_orders o USING (order_id)
WHERE l.{_BILLABLE} AND l.service_date IS NOT NULL GROUP BY ALL
"""

STREAM_LATE_LINE_ALERTS_SQL = f"""
SELECT line_id, order_id, service_date, recorded_at,
       CAST(CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - service_date AS INTEGER) AS lag_days
FROM order_lines
WHERE {_BILLABLE} AND service_date IS NOT NULL
  AND CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - service_date > 30
"""

STREAM_REINVOICING_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM reinvoicing_requests)
SELECT line_id, count(*) AS requests,
       CAST(coalesce(sum(amount) FILTER (WHERE nulled = false), 0) AS DECIMAL(28, 4)) AS live,
       CAST(coalesce(sum(amount) FILTER (WHERE nulled = true), 0) AS DECIMAL(28, 4)) AS cancelled,
       count(*) FILTER (WHERE nulled IS NULL) AS undecided
FROM r GROUP BY line_id
"""

STREAM_LINK_COPIES_SQL = "SELECT line_id, professional_id, count(*) AS copies FROM line_professionals GROUP BY ALL"

STREAM_PATIENT_DIMENSION_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY extracted_at DESC) AS newest,
            row_number() OVER (PARTITION BY entity_id ORDER BY extracted_at ASC) AS oldest
  FROM entities),
latest AS (SELECT * FROM ordered WHERE newest = 1),
first_seen AS (SELECT entity_id, site FROM ordered WHERE oldest = 1)
SELECT l.entity_id AS patient_id, coalesce(trim(l.first_name), 'Desconocido') AS first_name,
       coalesce(trim(l.last_name), 'Desconocido') AS last_name,
       coalesce(trim(l.first_name || ' ' || l.last_name), 'Desconocido') AS full_name,
       CASE WHEN trim(l.gender) = 'M' THEN 'Masculino' ELSE 'Femenino' END AS gender, f.site
FROM latest l JOIN first_seen f USING (entity_id) WHERE l.entity_type = 2
"""

STREAM_LINE_PROBLEMS_SQL = f"""
WITH o AS (SELECT DISTINCT order_id AS known_order FROM benefit_orders),
n AS (SELECT DISTINCT nomenclator_id AS known_code FROM nomenclators),
checked AS (
  SELECT l.line_id, [
    CASE WHEN l.order_id IS NULL OR o.known_order IS NULL THEN 'order_unknown' END,
    CASE WHEN l.nomenclator_id IS NULL OR n.known_code IS NULL THEN 'code_unknown' END,
    CASE WHEN l.state IS NULL OR l.state NOT BETWEEN 1 AND 12 THEN 'state_unknown' END,
    CASE WHEN l.service_date IS NULL THEN 'date_null' END,
    CASE WHEN CAST(l.recorded_at AT TIME ZONE 'UTC' AS DATE) < l.service_date THEN 'recorded_before_service' END,
    CASE WHEN l.{_BILLABLE} AND (l.medical_amount IS NULL OR l.quantity IS NULL) THEN 'amount_null' END,
    CASE WHEN l.medical_amount < 0 THEN 'amount_negative' END,
    CASE WHEN l.quantity <= 0 THEN 'quantity_not_positive' END] AS problems
  FROM order_lines l LEFT JOIN o ON o.known_order = l.order_id LEFT JOIN n ON n.known_code = l.nomenclator_id)
SELECT line_id, reason FROM (SELECT line_id, unnest(problems) AS reason FROM checked) WHERE reason IS NOT NULL
"""


__all__ = [
    "stream_billing_by_office_month",
    "stream_daily_billing_with_watermark",
    "stream_dedup_line_professionals",
    "stream_fact_load",
    "stream_late_line_alerts",
    "stream_patient_upserts",
    "stream_reinvoicing_netting",
    "stream_validate_order_lines",
]
