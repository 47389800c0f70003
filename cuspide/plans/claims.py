"""Claim follow-up: what insurers owe, services that look billed twice, and codes that changed insurer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuspide.functions.cleaning import OPEN_VERSION_TO, UNKNOWN, net_amount
from cuspide.functions.tooth import tooth_location
from cuspide.operators.lookups import midnight, spread_null_key, valid_at
from cuspide.plans.facts import TOOTH_LOCATIONS_SQL
from cuspide.plans.history import replay_nomenclator_history
from cuspide.plans.lines import billed_lines, live_deductions, money_total, order_insurers, order_patients
from cuspide.sources.tables import Source, read_source, ts_literal

# Invoiced, re-invoiced, accepted or settled, but not paid.
UNPAID_STATES = (3, 5, 7, 8)
# Billable and neither rejected nor debited.
CLAIMED_STATES = (3, 5, 7, 8, 10)

# Greatest age in days of each bucket.
AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"), (365, "181-365"))


def receivables_ageing_by_insurer(spark: SparkSession, source_dir: Source, on: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """Unpaid net amount and lines per insurer, by the age of the billing month on a date."""
    lines = read_source(spark, source_dir, "order_lines").filter(
        F.col("state").isin(*UNPAID_STATES) & F.col("medical_amount").isNotNull()
    )
    lines = lines.join(live_deductions(spark, source_dir), "line_id", "left").select(
        spread_null_key("order_id", "line_id").alias("order_id"), net_amount("medical_amount", "deducted").alias("net")
    )
    owed = lines.join(order_insurers(spark, source_dir).select("order_id", "insurer_id", "period"), "order_id", "left")
    age = F.date_diff(F.lit(on), "period")
    bucket = F.when(age.isNull(), F.lit("unknown"))
    for most, name in AGE_BUCKETS:
        bucket = bucket.when(age <= most, F.lit(name))
    return owed.groupBy(
        F.coalesce("insurer_id", F.lit(-1)).cast("long").alias("insurer_id"), bucket.otherwise(F.lit("366+")).alias("bucket")
    ).agg(money_total("net").alias("outstanding"), F.count("*").alias("lines"))


def repeat_billing_candidates(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Lines that bill a service again: same patient, code, day and tooth location as an earlier line."""
    lines = read_source(spark, source_dir, "order_lines").filter(
        F.col("state").isin(*CLAIMED_STATES) & F.col("service_date").isNotNull() & F.col("nomenclator_id").isNotNull()
    )
    lines = lines.select(
        "line_id", "order_id", "nomenclator_id", "service_date", "medical_amount", "recorded_at", *tooth_location()
    )
    patients = order_patients(spark, source_dir).filter(F.col("patient_id").isNotNull()).select("order_id", "patient_id")
    service = Window.partitionBy("patient_id", "nomenclator_id", "service_date", "piece", "faces", "sector")
    first = F.first("line_id").over(service.orderBy("recorded_at", "line_id"))
    found = lines.join(patients, "order_id").withColumn("original_line_id", first)
    return found.filter("line_id != original_line_id").select("line_id", "original_line_id", "patient_id", "medical_amount")


def billing_by_insurer_then_and_now(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Net amount and lines by the insurer a code had on the service date and the one it has now.

    Lines are summed per code and day first, so the versions meet that small table.
    """
    days = billed_lines(spark, source_dir).groupBy("nomenclator_id", "service_date").agg(
        F.sum("net").alias("net"), F.count("*").alias("n")
    )
    versions = replay_nomenclator_history(spark, source_dir).select(
        F.col("nomenclator_id").alias("_code"), F.col("health_entity").alias("then"), "timestamp_from", "timestamp_to"
    )
    now = versions.filter(F.col("timestamp_to") == ts_literal(OPEN_VERSION_TO))
    now = now.select(F.col("_code").alias("nomenclator_id"), F.col("then").alias("now"))
    valid = (F.col("nomenclator_id") == F.col("_code")) & valid_at(
        midnight("service_date"), F.col("timestamp_from"), F.col("timestamp_to")
    )
    return days.join(versions, valid, "left").join(now, "nomenclator_id", "left").groupBy(
        F.coalesce("then", F.lit(UNKNOWN)).alias("insurer_then"), F.coalesce("now", F.lit(UNKNOWN)).alias("insurer_now")
    ).agg(money_total("net").alias("net_amount"), F.sum("n").alias("lines"))


_NET_SQL = """
live AS (SELECT line_id, sum(amount) AS deducted FROM reinvoicing_requests WHERE nulled = false GROUP BY line_id),
netted AS (SELECT l.*, round(l.medical_amount - coalesce(deducted, 0), 2) AS net
           FROM order_lines l LEFT JOIN live USING (line_id) WHERE medical_amount IS NOT NULL)
"""

RECEIVABLES_AGEING_SQL = f"""
WITH {_NET_SQL},
plans AS (SELECT plan_id, arg_max_null(health_entity, extracted_at) AS insurer FROM health_plans GROUP BY plan_id),
owed AS (
  SELECT coalesce(p.insurer, -1) AS insurer_id, DATE '2026-03-31' - o.period AS age, net
  FROM netted l LEFT JOIN benefit_orders o ON o.order_id = l.order_id
  LEFT JOIN coverages c ON c.coverage_id = o.coverage_id LEFT JOIN plans p ON p.plan_id = c.plan_id
  WHERE l.state IN (3, 5, 7, 8))
SELECT insurer_id,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 365 THEN '366+' WHEN age > 180 THEN '181-365'
            WHEN age > 90 THEN '91-180' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS bucket,
       CAST(sum(net) AS DECIMAL(20, 2)) AS outstanding, count(*) AS lines
FROM owed GROUP BY ALL
"""

REPEATED_SERVICES_SQL = f"""
WITH services AS (
  SELECT l.line_id, c.patient_id, l.medical_amount,
         first_value(l.line_id) OVER (
           PARTITION BY c.patient_id, l.nomenclator_id, l.service_date, t.piece, t.faces, t.sector
           ORDER BY l.recorded_at, l.line_id) AS original_line_id
  FROM order_lines l JOIN ({TOOTH_LOCATIONS_SQL}) t USING (line_id)
  JOIN benefit_orders o ON o.order_id = l.order_id JOIN coverages c ON c.coverage_id = o.coverage_id
  WHERE l.state IN (3, 5, 7, 8, 10) AND l.service_date IS NOT NULL AND l.nomenclator_id IS NOT NULL
    AND c.patient_id IS NOT NULL)
SELECT line_id, original_line_id, patient_id, medical_amount FROM services WHERE line_id <> original_line_id
"""

# A code's staged insurer at every extract instant; it opens a version where it differs from the one before.
INSURER_THEN_AND_NOW_SQL = f"""
WITH {_NET_SQL},
instants AS (SELECT DISTINCT extracted_at AS seen FROM nomenclators UNION SELECT DISTINCT extracted_at FROM entities),
codes AS (
  SELECT seen, nomenclator_id, arg_max_null(chapter_id, extracted_at) AS chapter,
         arg_max_null(health_entity, extracted_at) AS owner
  FROM instants JOIN nomenclators ON extracted_at <= seen GROUP BY ALL),
owners AS (
  SELECT seen, entity_id AS owner, coalesce(trim(arg_max_null(commercial_name, extracted_at)), 'Desconocido') AS insurer
  FROM instants JOIN (SELECT * FROM entities WHERE entity_id IN (SELECT health_entity FROM nomenclators))
    ON extracted_at <= seen
  GROUP BY seen, entity_id HAVING arg_max_null(deleted, extracted_at) IS NULL),
staged AS (
  SELECT nomenclator_id, seen, insurer, lag(insurer) OVER (PARTITION BY nomenclator_id ORDER BY seen) AS before
  FROM codes JOIN owners USING (seen, owner) WHERE chapter IS NOT NULL),
opened AS (
  SELECT nomenclator_id, insurer, CASE WHEN before IS NULL THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE seen END AS since
  FROM staged WHERE before IS NULL OR before <> insurer),
versions AS (SELECT *, lead(since) OVER (PARTITION BY nomenclator_id ORDER BY since) AS until FROM opened)
SELECT coalesce(v.insurer, 'Desconocido') AS insurer_then, coalesce(n.insurer, 'Desconocido') AS insurer_now,
       CAST(sum(net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines
FROM netted l
LEFT JOIN versions v ON v.nomenclator_id = l.nomenclator_id AND CAST(l.service_date AS TIMESTAMP) AT TIME ZONE 'UTC' >= v.since
  AND (v.until IS NULL OR CAST(l.service_date AS TIMESTAMP) AT TIME ZONE 'UTC' <= v.until)
LEFT JOIN versions n ON n.nomenclator_id = l.nomenclator_id AND n.until IS NULL
WHERE l.state IN (3, 4, 5, 7, 8, 10, 11) AND l.service_date IS NOT NULL
GROUP BY ALL
"""
