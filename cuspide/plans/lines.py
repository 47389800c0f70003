"""Shared building blocks over billed lines.

Re-invoicing requests are aggregated per line before they meet the lines
(a map-side partial aggregate), so a line with many requests never multiplies
line rows, and every report nets amounts the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.functions.cleaning import is_billable, net_amount
from cuspide.operators.lookups import spread_null_key
from cuspide.sources.tables import read_source, source_snapshot


def live_deductions(spark: SparkSession, source_dir: str, lines: DataFrame | None = None) -> DataFrame:
    """Per line: sum of amounts of live requests (``nulled`` false; NULL flags and amounts skipped).

    With ``lines``, only requests of those lines are aggregated.
    """
    requests = read_source(spark, source_dir, "reinvoicing_requests")
    if lines is not None:
        requests = requests.join(lines.select("line_id"), "line_id", "left_semi")
    return (
        requests.filter((F.col("nulled") == F.lit(False)) & F.col("amount").isNotNull())
        .groupBy("line_id")
        .agg(F.sum("amount").alias("deducted"))
    )


def billed_lines(
    spark: SparkSession,
    source_dir: str,
    require_amount: bool = True,
    with_net: bool = True,
) -> DataFrame:
    """Lines in a billable state with a service date (and an amount), with their net amount."""
    lines = read_source(spark, source_dir, "order_lines").filter(
        is_billable() & F.col("service_date").isNotNull()
    )
    if require_amount:
        lines = lines.filter(F.col("medical_amount").isNotNull())
    if not with_net:
        return lines
    netted = lines.join(live_deductions(spark, source_dir), "line_id", "left")
    return netted.withColumn("net", net_amount("medical_amount", "deducted")).drop("deducted")


def order_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: its office (``site_id`` as stored), period and coverage's patient and plan."""
    orders = read_source(spark, source_dir, "benefit_orders").withColumn(
        "_coverage", spread_null_key("coverage_id", "order_id")
    )
    coverages = read_source(spark, source_dir, "coverages").select(
        F.col("coverage_id").alias("_coverage"), "patient_id", "plan_id"
    )
    return orders.join(coverages, "_coverage", "left").select(
        "order_id", "site_id", "period", "source_id", "coverage_id", "patient_id", "plan_id"
    )


def plan_insurers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per plan: the insurer of its latest row."""
    plans = source_snapshot(spark, source_dir, "health_plans", None)
    return plans.select("plan_id", F.col("health_entity").alias("insurer_id"))


def order_insurers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: office, period, patient and insurer (-1 when any link is missing)."""
    orders = order_patients(spark, source_dir)
    joined = orders.join(plan_insurers(spark, source_dir), "plan_id", "left")
    return joined.select(
        "order_id",
        "site_id",
        "period",
        "patient_id",
        F.coalesce("insurer_id", F.lit(-1)).cast("long").alias("insurer_id"),
    )


def money_total(c: str, scale: int = 20) -> F.Column:
    """Sum of a cents column as decimal(scale, 2)."""
    return F.sum(c).cast(f"decimal({scale},2)")
