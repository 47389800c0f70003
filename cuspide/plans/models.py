"""Learned models over billed lines: rejection scoring, billing forecasts, patient segments.

All three train with Spark (``pyspark.ml`` or plain aggregates), so the
training set is never gathered on one machine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuspide.functions.cleaning import REJECTED_STATE, month_start, utc_date
from cuspide.plans.lines import billed_lines, order_patients, plan_insurers
from cuspide.session import new_path
from cuspide.sources.tables import read_source, source_snapshot

# Lines served before this date train the rejection model; later ones are scored.
SCORING_FROM = dt.date(2025, 1, 1)
# Pseudo-count that shrinks a category's rejection rate toward the overall rate.
RATE_SMOOTHING = 20.0


def _rejection_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed lines with the attributes a rejection may depend on (never the state itself)."""
    lines = billed_lines(spark, source_dir, with_net=False)
    orders = order_patients(spark, source_dir).join(plan_insurers(spark, source_dir), "plan_id", "left")
    codes = source_snapshot(spark, source_dir, "nomenclators", None).select("nomenclator_id", "chapter_id")
    joined = lines.join(orders.select("order_id", "site_id", "source_id", "insurer_id"), "order_id", "left").join(
        codes, "nomenclator_id", "left"
    )
    return joined.select(
        "line_id",
        "service_date",
        (F.col("state") == REJECTED_STATE).cast("double").alias("label"),
        F.coalesce("nomenclator_id", F.lit(-1)).alias("code"),
        F.coalesce("chapter_id", F.lit(-1)).alias("chapter"),
        F.coalesce("insurer_id", F.lit(-1)).alias("insurer"),
        F.coalesce("site_id", F.lit(-1)).alias("office"),
        F.coalesce("source_id", F.lit(-1)).alias("source"),
        F.log1p(F.greatest(F.col("medical_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.col("tooth_piece").isNull().cast("double").alias("no_tooth"),
    )


_ENCODED = ("code", "chapter", "insurer", "office", "source")


def _rate_encoders(train: DataFrame, prior: float) -> dict[str, DataFrame]:
    """Smoothed training rejection rate per category value, one small table per column."""
    tables = {}
    for c in _ENCODED:
        tables[c] = train.groupBy(c).agg(
            ((F.sum("label") + F.lit(prior * RATE_SMOOTHING)) / (F.count(F.lit(1)) + F.lit(RATE_SMOOTHING))).alias(
                f"{c}_rate"
            )
        )
    return tables


def _encode(rows: DataFrame, encoders: dict[str, DataFrame], prior: float) -> DataFrame:
    for c, table in encoders.items():
        # Clipped away from 0 and 1 so the log-odds stay finite when a category never (or always) rejects.
        rate = F.least(F.greatest(F.coalesce(F.col(f"{c}_rate"), F.lit(prior)), F.lit(1e-6)), F.lit(1 - 1e-6))
        rows = rows.join(table, c, "left").withColumn(f"{c}_logit", F.log(rate / (F.lit(1.0) - rate)))
    return rows


def predict_line_rejection(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on lines served before 2025 and score later lines with a rejection probability.

    Saves the fitted pipeline and the rate encoders, writes the scores, and
    returns them.
    """
    rows = _rejection_features(spark, source_dir)
    train = rows.filter(F.col("service_date") < F.lit(SCORING_FROM)).persist()
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    encoders = _rate_encoders(train, prior)
    features = [f"{c}_logit" for c in _ENCODED] + ["log_amount", "quantity", "no_tooth"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(_encode(train, encoders, prior))
    out = output_dir or new_path(spark, "rejection-model")
    model.write().save(f"{out}/model")
    for c, table in encoders.items():
        table.write.parquet(f"{out}/encoders/{c}")
    scored = model.transform(_encode(rows.filter(F.col("service_date") >= F.lit(SCORING_FROM)), encoders, prior))
    from pyspark.ml.functions import vector_to_array

    result = scored.select("line_id", vector_to_array("probability")[1].alias("probability"))
    result.write.parquet(f"{out}/scores")
    train.unpersist()
    return spark.read.parquet(f"{out}/scores")


def office_monthly_net(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount per office (order site, -1 unknown) and service month."""
    lines = billed_lines(spark, source_dir).join(
        order_patients(spark, source_dir).select("order_id", "site_id"), "order_id", "left"
    )
    return lines.groupBy(
        F.coalesce("site_id", F.lit(-1)).cast("long").alias("office_id"), month_start("service_date").alias("month")
    ).agg(F.sum("net").alias("net"))


def _month_offset(month: dt.date, k: int) -> dt.date:
    index = month.year * 12 + month.month - 1 + k
    return dt.date(index // 12, index % 12 + 1, 1)


def forecast_office_billing(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Each office's net amount for the next ``horizon`` service months.

    A least-squares trend over all of an office's complete months, from its first
    one on (months without lines count as zero).  The month of the latest arrival
    is still in progress: it is not fitted but is the first one forecast.  Without
    complete months there is no forecast.
    """
    arrived = read_source(spark, source_dir, "order_lines").agg(F.max(utc_date("recorded_at"))).first()[0]
    monthly = office_monthly_net(spark, source_dir)
    last = _month_offset(arrived, -1) if arrived else dt.date(1970, 1, 1)
    # Months are numbered back from the last complete one, so months without lines need no rows.
    t = F.months_between("month", F.lit(last)).cast("double")
    y = F.col("net").cast("double")
    known = monthly.where(F.col("month") <= F.lit(last)).select("office_id", t.alias("t"), y.alias("y"))
    sums = known.groupBy("office_id").agg(
        (1 - F.min("t")).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty")
    )
    n, sy, sty = F.col("n"), F.col("sy"), F.col("sty")
    st, stt = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    slope = F.when(denom == 0, F.lit(0.0)).otherwise((n * sty - st * sy) / denom)
    fitted = sums.select("office_id", slope.alias("slope"), ((sy - slope * st) / n).alias("intercept"))
    ahead = fitted.select("office_id", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select(
        "office_id",
        F.add_months(F.lit(last), F.col("h")).alias("month"),
        F.col("h").cast("int").alias("horizon"),
        F.round(F.col("intercept") + F.col("slope") * F.col("h"), 2).cast("decimal(20,2)").alias("forecast_net"),
    )


def patient_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: visit days, lines, spend, procedure-chapter mix and recency.

    The billed lines are joined once: their totals per patient are written, and read from there on.
    """
    lines = billed_lines(spark, source_dir).join(
        order_patients(spark, source_dir).filter(F.col("patient_id").isNotNull()).select("order_id", "patient_id"),
        "order_id",
    )
    codes = source_snapshot(spark, source_dir, "nomenclators", None).select("nomenclator_id", "chapter_id")
    lines = lines.join(codes, "nomenclator_id", "left")
    # A patient has few days and chapters; counting both as distinct would shuffle every line three times.
    totals = lines.groupBy("patient_id").agg(
        F.size(F.collect_set("service_date")).cast("long").alias("visit_days"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net").cast("double").alias("spend"),
        F.size(F.collect_set("chapter_id")).cast("long").alias("chapters"),
        F.max("service_date").alias("last_visit"),
    )
    path = new_path(spark, "patient-features")
    totals.write.parquet(path)
    per_patient = spark.read.schema(totals.schema).parquet(path)
    last_day = per_patient.agg(F.max("last_visit")).first()[0]
    return per_patient.withColumn("recency_days", F.datediff(F.lit(last_day), "last_visit")).drop("last_visit")


def patient_segments(spark: SparkSession, source_dir: str, segments: int = 4, seed: int = 7) -> DataFrame:
    """Patients clustered by visit frequency, spend, procedure mix and recency (k-means)."""
    feats = patient_features(spark, source_dir).withColumn("log_spend", F.log1p(F.greatest("spend", F.lit(0.0))))
    inputs = ["visit_days", "lines", "log_spend", "chapters", "recency_days"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=segments, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
        ]
    )
    model = pipeline.fit(feats)
    out = model.transform(feats)
    # Number segments by mean spend so labels are stable between runs.
    order = out.groupBy("segment").agg(F.avg("spend").alias("_mean"))
    ranked = order.withColumn("segment_rank", F.row_number().over(Window.orderBy(F.desc("_mean"))))
    return out.join(F.broadcast(ranked.select("segment", "segment_rank")), "segment").select(
        "patient_id",
        F.col("segment_rank").cast("int").alias("segment"),
        "visit_days",
        "lines",
        F.round("spend", 2).alias("spend"),
        "chapters",
        "recency_days",
    )
