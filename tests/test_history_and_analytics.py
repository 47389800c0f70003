"""History laws, replay equivalence, and brute-force checks of the jobs that have no SQL statement."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cuspide.plans import approximate


def test_approximate_statistics_within_bounds(spark, small_dir):
    exact = {
        (r["office_id"], r["month"]): r["patients"]
        for r in spark.read.parquet(os.path.join(small_dir, "order_lines.parquet"))
        .filter(F.col("state").isin(3, 4, 5, 7, 8, 10, 11) & F.col("service_date").isNotNull())
        .join(spark.read.parquet(os.path.join(small_dir, "benefit_orders.parquet")), "order_id")
        .join(spark.read.parquet(os.path.join(small_dir, "coverages.parquet")), "coverage_id")
        .filter(F.col("patient_id").isNotNull())
        .groupBy(F.coalesce("site_id", F.lit(-1)).alias("office_id"), F.trunc("service_date", "month").alias("month"))
        .agg(F.count_distinct("patient_id").alias("patients"))
        .collect()
    }
    estimates = approximate.approx_patients_by_office_month(spark, small_dir).collect()
    assert len(estimates) == len(exact)
    for r in estimates:
        true = exact[(r["office_id"], r["month"])]
        assert abs(r["patients_estimate"] - true) <= (2 if true < 40 else 0.05 * true)
    heavy = approximate.approx_heavy_procedures(spark, small_dir).collect()
    lines = spark.read.parquet(os.path.join(small_dir, "order_lines.parquet")).filter("nomenclator_id IS NOT NULL")
    n = lines.count()
    counts = {r[0]: r[1] for r in lines.groupBy("nomenclator_id").count().collect()}
    reported = {r["nomenclator_id"]: r["count_estimate"] for r in heavy}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in reported
    for code, c in reported.items():
        assert counts[code] >= 0.005 * n and abs(c - counts[code]) <= 0.001 * n


def test_median_from_counts_matches_brute_force(spark):
    import random
    import statistics

    rng = random.Random(3)
    values = {g: [rng.choice([1.0, 2.0, 2.0, 3.5, 7.0, 7.0, 9.0, -1.0]) for _ in range(rng.randint(1, 40))]
              for g in range(30)}
    rows = [(g, v) for g, vs in values.items() for v in vs]
    counts = spark.createDataFrame(rows, "g long, v double").groupBy("g", "v").count()
    got = {r["g"]: (r["n"], r["median"]) for r in approximate.median_from_counts(counts, "g", "v", "count").collect()}
    for g, vs in values.items():
        assert got[g] == (len(vs), statistics.median(vs))
