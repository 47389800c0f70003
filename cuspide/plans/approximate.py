"""Approximate and robust statistics over billed lines.

Distinct counts use HyperLogLog++ and quantiles use Spark's mergeable
quantile summaries: both aggregate partially on each task and merge small
sketches, so a hot group never has to sit whole in one task.  Exact medians
are computed from counts of distinct values (``median_from_counts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuspide.functions.cleaning import month_start
from cuspide.plans.lines import billed_lines, order_patients
from cuspide.sources.tables import read_source

# Relative standard deviation of the distinct-count sketch (HLL++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000
# Scale factor turning a median absolute deviation into a normal-consistent spread.
MAD_TO_SIGMA = 1.4826


def approx_patients_by_office_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients and exact line counts per office and service month."""
    lines = billed_lines(spark, source_dir, require_amount=False, with_net=False)
    orders = order_patients(spark, source_dir).filter(F.col("patient_id").isNotNull())
    joined = lines.join(orders.select("order_id", "site_id", "patient_id"), "order_id")
    return joined.groupBy(
        F.coalesce("site_id", F.lit(-1)).cast("long").alias("office_id"),
        month_start("service_date").alias("month"),
    ).agg(
        F.approx_count_distinct("patient_id", DISTINCT_RSD).alias("patients_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_net_quantiles_by_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per procedure code: exact line count and approximate median and 90th percentile of net."""
    lines = billed_lines(spark, source_dir)
    quantiles = F.percentile_approx(F.col("net").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    grouped = lines.groupBy("nomenclator_id").agg(F.count(F.lit(1)).alias("lines"), quantiles.alias("_q"))
    return grouped.select(
        "nomenclator_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_heavy_procedures(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Procedure codes carrying at least ``share`` of all order lines, with their counts.

    Counting per code is a partial (map-side) aggregate whose output has one
    row per code per task, so the counts are exact at no extra cost: the
    code table is bounded by the catalogue of billable procedures.
    """
    lines = read_source(spark, source_dir, "order_lines").filter(F.col("nomenclator_id").isNotNull())
    counts = lines.groupBy("nomenclator_id").agg(F.count(F.lit(1)).alias("count_estimate"))
    # The total is the sum of the per-code counts: one row per code, so one pass over the lines.
    total = F.sum("count_estimate").over(Window.partitionBy())
    shares = counts.select("nomenclator_id", "count_estimate", (F.col("count_estimate") / total).alias("share"))
    return shares.filter(F.col("share") >= share).select(
        "nomenclator_id", "count_estimate", F.col("share").cast("double")
    )


def median_from_counts(counts: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Exact median per group from (group, value, count) rows: the mean of the two middle values.

    Works on distinct values, not rows: a running sum of counts over each
    group's values in order (a sort that can spill) locates the two middle
    ranks.
    """
    ordered = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(
        group,
        value,
        weight,
        F.sum(weight).over(ordered).alias("_through"),
        F.sum(weight).over(Window.partitionBy(group)).alias("_n"),
    )
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1

    def holds(rank):
        return (F.col("_through") - F.col(weight) < rank) & (rank <= F.col("_through"))

    middle = ranked.filter(holds(low) | holds(high)).select(
        group,
        "_n",
        F.when(holds(low), F.col(value)).alias("_lo"),
        F.when(holds(high), F.col(value)).alias("_hi"),
    )
    return middle.groupBy(group).agg(
        F.first("_n").alias("n"), ((F.max("_lo") + F.max("_hi")) / 2).alias("median")
    )


def amount_outliers_by_procedure(
    spark: SparkSession, source_dir: str, min_lines: int = 20, threshold: float = 5.0
) -> DataFrame:
    """Billed lines whose gross amount is far from their code's median, by a MAD score.

    Medians are exact and are computed from counts per (code, amount) and per
    (code, deviation), so a code that carries a large share of the lines is
    handled as its distinct amounts, never as its rows in one task.
    """
    lines = billed_lines(spark, source_dir, with_net=False).select(
        "line_id", "nomenclator_id", "medical_amount", F.col("medical_amount").cast("double").alias("x")
    )
    amounts = lines.groupBy("nomenclator_id", "x").agg(F.count(F.lit(1)).alias("c"))
    centers = (
        median_from_counts(amounts, "nomenclator_id", "x", "c")
        .filter(F.col("n") >= min_lines)
        .select("nomenclator_id", F.col("median").alias("median_amount"))
    )
    deviations = (
        amounts.join(centers, "nomenclator_id")
        .groupBy("nomenclator_id", F.abs(F.col("x") - F.col("median_amount")).alias("d"))
        .agg(F.sum("c").alias("c"))
    )
    spreads = median_from_counts(deviations, "nomenclator_id", "d", "c").select(
        "nomenclator_id", F.col("median").alias("mad")
    )
    stats = centers.join(spreads, "nomenclator_id").filter(F.col("mad") > 0)
    scored = lines.join(stats, "nomenclator_id")
    score = (F.col("x") - F.col("median_amount")) / (F.lit(MAD_TO_SIGMA) * F.col("mad"))
    return scored.select(
        "line_id", "nomenclator_id", "medical_amount", "median_amount", score.alias("score")
    ).filter(F.abs(F.col("score")) > threshold)


AMOUNT_OUTLIERS_BY_PROCEDURE_SQL = """
WITH lines AS (
  SELECT line_id, nomenclator_id, medical_amount, CAST(medical_amount AS DOUBLE) AS x
  FROM order_lines WHERE state IN (3, 4, 5, 7, 8, 10, 11) AND service_date IS NOT NULL
    AND medical_amount IS NOT NULL),
centers AS (SELECT nomenclator_id, median(x) AS med FROM lines GROUP BY 1 HAVING count(*) >= 20),
spreads AS (
  SELECT l.nomenclator_id, median(abs(l.x - c.med)) AS mad
  FROM lines l JOIN centers c USING (nomenclator_id) GROUP BY 1)
SELECT l.line_id, l.nomenclator_id, l.medical_amount, c.med AS median_amount,
       (l.x - c.med) / (1.4826 * s.mad) AS score
FROM lines l JOIN centers c USING (nomenclator_id) JOIN spreads s USING (nomenclator_id)
WHERE s.mad > 0 AND abs((l.x - c.med) / (1.4826 * s.mad)) > 5
"""
