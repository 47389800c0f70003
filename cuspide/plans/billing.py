"""Billing reports over the netted lines.

Every report starts from the billed lines (billable state, a service date and
an amount), nets each line once against its live re-invoicing requests, and
aggregates.  Where a report's dimension is a small code table (procedure
codes, chapters), lines are first aggregated per code so the join touches a
few thousand rows instead of every line.  The SQL constants state the same
results for DuckDB over the raw tables and serve as cross-checks in tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuspide.functions import calendar as cal
from cuspide.functions.cleaning import (
    INVALID,
    UNKNOWN,
    SHIPPED_WINDOW,
    age_at_service,
    decode_gender,
    is_billable,
    month_start,
)
from cuspide.functions.tooth import NO_FACES, tooth_location
from cuspide.operators.generators import piece_face_sector_dim
from cuspide.operators.lookups import spread_null_key
from cuspide.plans.lines import billed_lines, money_total, order_insurers, order_patients
from cuspide.sources.tables import read_source, source_snapshot
from cuspide.plans.facts import TOOTH_LOCATIONS_SQL

# Common DuckDB prologue: live re-invoicing per line and the netted billed lines.
_NET_LINES_SQL = """
live AS (
  SELECT line_id, sum(amount) AS deducted FROM reinvoicing_requests
  WHERE nulled = false AND amount IS NOT NULL GROUP BY line_id),
billed AS (
  SELECT l.*, round(l.medical_amount - coalesce(r.deducted, 0), 2) AS net
  FROM order_lines l LEFT JOIN live r USING (line_id)
  WHERE l.state IN (3, 4, 5, 7, 8, 10, 11) AND l.service_date IS NOT NULL
    AND l.medical_amount IS NOT NULL)
"""

_ORDER_INSURER_SQL = """
plan_latest AS (
  SELECT plan_id, arg_max_null(health_entity, extracted_at) AS insurer_id
  FROM health_plans GROUP BY plan_id),
order_insurer AS (
  SELECT o.order_id, o.site_id, o.period, c.patient_id,
         coalesce(p.insurer_id, -1) AS insurer_id
  FROM benefit_orders o LEFT JOIN coverages c ON c.coverage_id = o.coverage_id
  LEFT JOIN plan_latest p ON p.plan_id = c.plan_id)
"""


def billing_by_period_and_insurer(
    spark: SparkSession, source_dir: str, window: tuple[dt.date, dt.date] = SHIPPED_WINDOW
) -> DataFrame:
    """Net amount, whole quantity and lines per billing month and insurer."""
    lines = billed_lines(spark, source_dir).filter(
        F.col("service_date").between(F.lit(window[0]), F.lit(window[1]))
    )
    joined = lines.join(order_insurers(spark, source_dir), "order_id", "left")
    return joined.groupBy(
        "period", F.coalesce("insurer_id", F.lit(-1)).cast("long").alias("insurer_id")
    ).agg(
        money_total("net").alias("net_amount"),
        F.sum(F.round("quantity", 0)).cast("long").alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


NET_BY_PERIOD_AND_INSURER_SQL = f"""
WITH {_NET_LINES_SQL}, {_ORDER_INSURER_SQL}
SELECT o.period, coalesce(o.insurer_id, -1) AS insurer_id,
       CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount,
       CAST(sum(round(b.quantity, 0)) AS BIGINT) AS quantity, count(*) AS lines
FROM billed b LEFT JOIN order_insurer o USING (order_id)
WHERE b.service_date BETWEEN DATE '2000-01-01' AND DATE '2026-01-01'
GROUP BY ALL
"""


def billing_by_office_and_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount, lines and distinct patients per office (order site) and service month."""
    lines = billed_lines(spark, source_dir)
    joined = lines.join(order_patients(spark, source_dir), "order_id", "left")
    return joined.groupBy(
        F.coalesce("site_id", F.lit(-1)).cast("long").alias("office_id"),
        month_start("service_date").alias("month"),
    ).agg(
        money_total("net").alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("patient_id").alias("patients"),
    )


NET_BY_OFFICE_AND_MONTH_SQL = f"""
WITH {_NET_LINES_SQL}
SELECT coalesce(o.site_id, -1) AS office_id, date_trunc('month', b.service_date)::DATE AS month,
       CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines,
       count(DISTINCT c.patient_id) AS patients
FROM billed b LEFT JOIN benefit_orders o USING (order_id)
LEFT JOIN coverages c ON c.coverage_id = o.coverage_id
GROUP BY ALL
"""


def billing_by_chapter_and_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount and lines per chapter and category; a line counts under each category."""
    per_code = billed_lines(spark, source_dir).groupBy("nomenclator_id").agg(
        F.sum("net").alias("net"), F.count(F.lit(1)).alias("lines")
    )
    chapters = source_snapshot(spark, source_dir, "nomenclators", None).select(
        "nomenclator_id", "chapter_id"
    )
    categories = (
        read_source(spark, source_dir, "chapter_categories")
        .select("chapter_id", F.coalesce("category_name", F.lit(UNKNOWN)).alias("category"))
        .distinct()
    )
    coded = per_code.join(chapters, "nomenclator_id", "left").withColumn(
        "chapter_id", F.coalesce("chapter_id", F.lit(-1)).cast("long")
    )
    joined = coded.join(categories, "chapter_id", "left").withColumn(
        "category", F.coalesce("category", F.lit(UNKNOWN))
    )
    return joined.groupBy("chapter_id", "category").agg(
        money_total("net").alias("net_amount"), F.sum("lines").cast("long").alias("lines")
    )


NET_BY_CHAPTER_AND_CATEGORY_SQL = f"""
WITH {_NET_LINES_SQL},
chapter AS (SELECT nomenclator_id, arg_max_null(chapter_id, extracted_at) AS chapter_id
            FROM nomenclators GROUP BY nomenclator_id),
cats AS (SELECT DISTINCT chapter_id, coalesce(category_name, 'Desconocido') AS category
         FROM chapter_categories),
coded AS (SELECT b.net, coalesce(ch.chapter_id, -1) AS chapter_id
          FROM billed b LEFT JOIN chapter ch USING (nomenclator_id))
SELECT coded.chapter_id, coalesce(cats.category, 'Desconocido') AS category,
       CAST(sum(net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines
FROM coded LEFT JOIN cats USING (chapter_id)
GROUP BY ALL
"""


def patient_births(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each party's birth date and type from its latest row."""
    return source_snapshot(spark, source_dir, "entities", None).select(
        F.col("entity_id").alias("patient_id"), "birth_date", "entity_type", "gender"
    )


def billing_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount, lines and patients per 10-year age band and life stage at service."""
    lines = billed_lines(spark, source_dir).join(
        order_patients(spark, source_dir).select("order_id", "patient_id"), "order_id", "left"
    )
    births = patient_births(spark, source_dir).withColumnRenamed("patient_id", "_patient")
    aged = (
        lines.withColumn("_patient", spread_null_key("patient_id", "line_id"))
        .join(births, "_patient", "left")
        .withColumn("age", age_at_service("birth_date", "service_date"))
    )
    banded = aged.filter(F.col("age") >= -1).select("patient_id", "net", *cal.age_band_columns("age"))
    return banded.groupBy("range_10", "range_10_name", "life_stage_name").agg(
        money_total("net").alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("patient_id").alias("patients"),
    )


def billing_by_patient_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount, lines and patients per decoded patient gender."""
    lines = billed_lines(spark, source_dir).join(
        order_patients(spark, source_dir).select("order_id", "patient_id"), "order_id", "left"
    )
    people = patient_births(spark, source_dir).filter(F.col("entity_type") == 2).withColumnRenamed(
        "patient_id", "_patient"
    )
    joined = lines.withColumn("_patient", spread_null_key("patient_id", "line_id")).join(people, "_patient", "left")
    gender = F.when(F.col("entity_type").isNull(), F.lit(UNKNOWN)).otherwise(decode_gender("gender"))
    return joined.groupBy(gender.alias("gender")).agg(
        money_total("net").alias("net_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("entity_type").isNotNull(), F.col("patient_id"))).alias("patients"),
    )


NET_BY_PATIENT_GENDER_SQL = f"""
WITH {_NET_LINES_SQL},
latest AS (SELECT entity_id, arg_max_null(entity_type, extracted_at) AS entity_type,
                  arg_max_null(gender, extracted_at) AS gender
           FROM entities GROUP BY entity_id),
pat AS (SELECT b.net, c.patient_id, e.entity_id, e.gender
        FROM billed b LEFT JOIN benefit_orders o USING (order_id)
        LEFT JOIN coverages c ON c.coverage_id = o.coverage_id
        LEFT JOIN latest e ON e.entity_id = c.patient_id AND e.entity_type = 2)
SELECT CASE WHEN entity_id IS NULL THEN 'Desconocido'
            WHEN trim(gender) = 'M' THEN 'Masculino' ELSE 'Femenino' END AS gender,
       CAST(sum(net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines,
       count(DISTINCT entity_id) AS patients
FROM pat GROUP BY ALL
"""


def located_lines(lines: DataFrame) -> DataFrame:
    """Adds normalized ``piece``, ``faces``, ``sector`` and ``valid`` to lines.

    Validity is a lookup in the generated tooth-location dimension, whose
    size is fixed, so the join is a broadcast hash join.
    """
    spark = lines.sparkSession
    legal = F.broadcast(
        piece_face_sector_dim(spark)
        .filter(F.col("piece_face_sector_id") > 0)
        .select("piece", "faces", "sector", F.lit(True).alias("valid"))
    )
    located = lines.select("*", *tooth_location())
    return located.join(legal, ["piece", "faces", "sector"], "left").withColumn(
        "valid", F.coalesce("valid", F.lit(False))
    )


def billing_by_tooth_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, net amount and lines with surfaces per normalized tooth and sector."""
    located = located_lines(billed_lines(spark, source_dir))
    piece = F.when(F.col("valid"), F.col("piece")).otherwise(F.lit(INVALID))
    sector = F.when(F.col("valid"), F.col("sector")).otherwise(F.lit(INVALID))
    return located.groupBy(piece.alias("piece"), sector.alias("sector")).agg(
        F.count(F.lit(1)).alias("lines"),
        money_total("net").alias("net_amount"),
        F.count_if(F.col("faces") != NO_FACES).alias("with_faces"),
    )


def billing_by_season_and_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and net amount per southern-hemisphere season and weekday of service."""
    lines = billed_lines(spark, source_dir)
    return lines.groupBy(
        cal.season_name("service_date").alias("season_name"),
        cal.weekday_number("service_date").alias("weekday"),
        cal.weekday_name("service_date").alias("weekday_name"),
    ).agg(F.count(F.lit(1)).alias("lines"), money_total("net").alias("net_amount"))


NET_BY_SEASON_AND_WEEKDAY_SQL = f"""
WITH {_NET_LINES_SQL}
SELECT (['Verano', 'Otoño', 'Invierno', 'Primavera'])[(month(service_date) % 12) // 3 + 1] AS season_name,
       isodow(service_date) AS weekday,
       (['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'])[isodow(service_date)]
         AS weekday_name,
       count(*) AS lines, CAST(sum(net) AS DECIMAL(20, 2)) AS net_amount
FROM billed GROUP BY ALL
"""


def request_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line: live and cancelled request amounts and the number of live requests."""
    requests = read_source(spark, source_dir, "reinvoicing_requests")
    live = F.col("nulled") == F.lit(False)
    cancelled = F.col("nulled") == F.lit(True)
    return requests.groupBy("line_id").agg(
        F.sum(F.when(live, F.col("amount"))).alias("live"),
        F.sum(F.when(cancelled, F.col("amount"))).alias("cancelled"),
        F.count_if(live).alias("live_requests"),
    )


def reinvoicing_rate_by_insurer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the gross billed amount taken back by live re-invoicing, per insurer and year."""
    lines = billed_lines(spark, source_dir, with_net=False)
    joined = lines.join(request_totals(spark, source_dir), "line_id", "left").join(
        order_insurers(spark, source_dir).select("order_id", "insurer_id"), "order_id", "left"
    )
    grouped = joined.groupBy(
        F.coalesce("insurer_id", F.lit(-1)).cast("long").alias("insurer_id"),
        F.year("service_date").alias("year"),
    ).agg(
        F.sum("medical_amount").cast("decimal(28,4)").alias("gross"),
        F.coalesce(F.sum("live"), F.lit(0)).cast("decimal(28,4)").alias("deducted"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("decimal(28,4)").alias("cancelled"),
        F.count_if(F.col("live_requests") > 0).alias("lines_with_requests"),
    )
    rate = F.when(F.col("gross") == 0, F.lit(None)).otherwise(
        F.col("deducted").cast("double") / F.col("gross").cast("double")
    )
    return grouped.select(
        "insurer_id", "year", "gross", "deducted", "cancelled", rate.alias("rate"), "lines_with_requests"
    )


REINVOICING_RATE_BY_INSURER_SQL = f"""
WITH {_ORDER_INSURER_SQL},
req AS (SELECT line_id,
               sum(amount) FILTER (WHERE nulled = false) AS live,
               sum(amount) FILTER (WHERE nulled = true) AS cancelled,
               count(*) FILTER (WHERE nulled = false) AS live_requests
        FROM reinvoicing_requests GROUP BY line_id),
lines AS (SELECT l.*, r.live, r.cancelled, r.live_requests, coalesce(o.insurer_id, -1) AS insurer
          FROM order_lines l LEFT JOIN req r USING (line_id)
          LEFT JOIN order_insurer o USING (order_id)
          WHERE l.state IN (3, 4, 5, 7, 8, 10, 11) AND l.service_date IS NOT NULL
            AND l.medical_amount IS NOT NULL)
SELECT insurer AS insurer_id, year(service_date) AS year,
       CAST(sum(medical_amount) AS DECIMAL(28, 4)) AS gross,
       CAST(coalesce(sum(live), 0) AS DECIMAL(28, 4)) AS deducted,
       CAST(coalesce(sum(cancelled), 0) AS DECIMAL(28, 4)) AS cancelled,
       CASE WHEN sum(medical_amount) = 0 THEN NULL
            ELSE CAST(coalesce(sum(live), 0) AS DOUBLE) / CAST(sum(medical_amount) AS DOUBLE) END AS rate,
       count(*) FILTER (WHERE live_requests > 0) AS lines_with_requests
FROM lines GROUP BY ALL
"""


def state_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and gross amount per workflow state and service month, with the month share."""
    lines = read_source(spark, source_dir, "order_lines").filter(F.col("service_date").isNotNull())
    grouped = lines.groupBy(month_start("service_date").alias("month"), "state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("medical_amount").cast("decimal(28,4)").alias("gross"),
    )
    # The window runs over the aggregated (month, state) rows: at most 12 per month.
    per_month = Window.partitionBy("month")
    return grouped.select(
        "month",
        "state",
        "lines",
        "gross",
        F.coalesce(is_billable("state"), F.lit(False)).alias("billable"),
        (F.col("lines") / F.sum("lines").over(per_month)).cast("double").alias("share"),
    )


STATE_MIX_BY_MONTH_SQL = """
WITH g AS (
  SELECT date_trunc('month', service_date)::DATE AS month, state, count(*) AS lines,
         CAST(sum(medical_amount) AS DECIMAL(28, 4)) AS gross
  FROM order_lines WHERE service_date IS NOT NULL GROUP BY ALL)
SELECT month, state, lines, gross, coalesce(state IN (3, 4, 5, 7, 8, 10, 11), false) AS billable,
       lines / sum(lines) OVER (PARTITION BY month) AS share
FROM g
"""


def billing_geography_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount and lines rolled up over country, province, department and city."""
    from cuspide.plans.extracts import extract_offices

    per_site = (
        billed_lines(spark, source_dir)
        .join(order_patients(spark, source_dir).select("order_id", "site_id"), "order_id", "left")
        .groupBy("site_id")
        .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("lines"))
    )
    offices = extract_offices(spark, source_dir, None).select(
        F.col("office_id").alias("site_id"), "country", "province", "department", "city"
    )
    placed = per_site.join(offices, "site_id", "left").select(
        *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("country", "province", "department", "city")],
        "net",
        "lines",
    )
    rolled = placed.rollup("country", "province", "department", "city").agg(
        money_total("net").alias("net_amount"),
        F.sum("lines").cast("long").alias("lines"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.lit(4)
        - F.col("_gid").bitwiseAND(1).cast("int")
        - F.shiftright("_gid", 1).bitwiseAND(1).cast("int")
        - F.shiftright("_gid", 2).bitwiseAND(1).cast("int")
        - F.shiftright("_gid", 3).bitwiseAND(1).cast("int")
    )
    return rolled.select(
        "country", "province", "department", "city", level.cast("int").alias("level"), "net_amount", "lines"
    )


def top_procedures_per_insurer(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` codes by net amount for each insurer."""
    lines = billed_lines(spark, source_dir).join(
        order_insurers(spark, source_dir).select("order_id", "insurer_id"), "order_id", "left"
    )
    per_code = lines.groupBy(
        F.coalesce("insurer_id", F.lit(-1)).cast("long").alias("insurer_id"), "nomenclator_id"
    ).agg(money_total("net").alias("net_amount"), F.count(F.lit(1)).alias("lines"))
    # Ranking runs over (insurer, code) totals, bounded by the code table size per insurer.
    order = Window.partitionBy("insurer_id").orderBy(F.desc("net_amount"), F.asc_nulls_last("nomenclator_id"))
    ranked = per_code.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.select("insurer_id", "rank", "nomenclator_id", "net_amount", "lines")


TOP_PROCEDURES_PER_INSURER_SQL = f"""
WITH {_NET_LINES_SQL}, {_ORDER_INSURER_SQL},
per_code AS (
  SELECT coalesce(o.insurer_id, -1) AS insurer_id, b.nomenclator_id,
         CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines
  FROM billed b LEFT JOIN order_insurer o USING (order_id) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY insurer_id
                               ORDER BY net_amount DESC, nomenclator_id ASC NULLS LAST) AS rank
  FROM per_code)
SELECT insurer_id, CAST(rank AS INTEGER) AS rank, nomenclator_id, net_amount, lines
FROM ranked WHERE rank <= 5
"""


# Hash buckets of the first top-k phase.
TOP_K_BUCKETS = 64


def top_professionals_per_month(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` professionals by net amount in each service month."""
    links = (
        read_source(spark, source_dir, "line_professionals")
        .filter(F.col("professional_id").isNotNull())
        .select("line_id", "professional_id")
        .distinct()
    )
    lines = billed_lines(spark, source_dir).select("line_id", "service_date", "net").join(links, "line_id")
    per_prof = lines.groupBy(month_start("service_date").alias("month"), "professional_id").agg(
        money_total("net").alias("net_amount"), F.count(F.lit(1)).alias("lines")
    )
    # Two-phase top-k: the best ``top`` of each (month, professional bucket) first, so the
    # final ranking of a month sees at most ``top`` x buckets rows however many professionals work.
    order = [F.desc("net_amount"), F.asc("professional_id")]
    bucketed = per_prof.withColumn("_b", F.pmod(F.xxhash64("professional_id"), F.lit(TOP_K_BUCKETS)))
    local = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("month", "_b").orderBy(*order))
    ).filter(F.col("_r") <= top)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.filter(F.col("rank") <= top).select("month", "rank", "professional_id", "net_amount", "lines")


TOP_PROFESSIONALS_PER_MONTH_SQL = f"""
WITH {_NET_LINES_SQL},
links AS (SELECT DISTINCT line_id, professional_id FROM line_professionals
          WHERE professional_id IS NOT NULL),
per_prof AS (
  SELECT date_trunc('month', b.service_date)::DATE AS month, k.professional_id,
         CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines
  FROM billed b JOIN links k USING (line_id) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_amount DESC, professional_id) AS rank
  FROM per_prof)
SELECT month, CAST(rank AS INTEGER) AS rank, professional_id, net_amount, lines
FROM ranked WHERE rank <= 10
"""


def _office_net(spark: SparkSession, source_dir: str, by_month: bool) -> DataFrame:
    lines = billed_lines(spark, source_dir).join(
        order_patients(spark, source_dir).select("order_id", "site_id"), "order_id", "left"
    )
    keys = [F.coalesce("site_id", F.lit(-1)).cast("long").alias("office_id")]
    if by_month:
        keys.append(month_start("service_date").alias("month"))
    return lines.groupBy(*keys).agg(money_total("net").alias("net_amount"))


def office_pareto(spark: SparkSession, source_dir: str, core_share: float = 0.8) -> DataFrame:
    """Offices ranked by net amount with cumulative share; ``core`` marks the first 80 percent."""
    per_office = _office_net(spark, source_dir, by_month=False)
    # One row per office: the global ordering is over a table of offices, not lines.
    order = Window.orderBy(F.desc("net_amount"), F.asc("office_id"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    ranked = per_office.select(
        "office_id",
        F.row_number().over(order).alias("rank"),
        "net_amount",
        (F.sum("net_amount").over(running).cast("double") / F.sum("net_amount").over(total).cast("double")).alias(
            "cumulative_share"
        ),
        F.coalesce(
            F.sum("net_amount").over(before).cast("double") / F.sum("net_amount").over(total).cast("double"),
            F.lit(0.0),
        ).alias("_before"),
    )
    return ranked.select(
        "office_id", "rank", "net_amount", "cumulative_share", (F.col("_before") < core_share).alias("core")
    )


def office_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net per office, its running total and its share of the month."""
    per_month = _office_net(spark, source_dir, by_month=True)
    office = Window.partitionBy("office_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    month = Window.partitionBy("month")
    month_total = F.sum("net_amount").over(month)
    return per_month.select(
        "office_id",
        "month",
        "net_amount",
        F.sum("net_amount").over(office).cast("decimal(30,2)").alias("running_net"),
        F.when(month_total == 0, F.lit(None))
        .otherwise(F.col("net_amount").cast("double") / month_total.cast("double"))
        .alias("month_share"),
    )


OFFICE_RUNNING_TOTALS_SQL = f"""
WITH {_NET_LINES_SQL},
per_month AS (
  SELECT coalesce(o.site_id, -1) AS office_id, date_trunc('month', b.service_date)::DATE AS month,
         CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount
  FROM billed b LEFT JOIN benefit_orders o USING (order_id) GROUP BY ALL)
SELECT office_id, month, net_amount,
       CAST(sum(net_amount) OVER (PARTITION BY office_id ORDER BY month) AS DECIMAL(30, 2)) AS running_net,
       CASE WHEN sum(net_amount) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(net_amount AS DOUBLE) / CAST(sum(net_amount) OVER (PARTITION BY month) AS DOUBLE)
       END AS month_share
FROM per_month
"""


def insurer_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net amount per insurer and billing period, against the previous calendar month."""
    lines = billed_lines(spark, source_dir).join(
        order_insurers(spark, source_dir).select("order_id", "insurer_id", "period"), "order_id"
    )
    per_period = (
        lines.filter(F.col("period").isNotNull())
        .groupBy(F.coalesce("insurer_id", F.lit(-1)).cast("long").alias("insurer_id"), "period")
        .agg(money_total("net").alias("net_amount"))
    )
    previous = per_period.select(
        "insurer_id",
        F.add_months("period", 1).alias("period"),
        F.col("net_amount").alias("previous_net"),
    )
    joined = per_period.join(previous, ["insurer_id", "period"], "left")
    change = F.when(
        F.col("previous_net").isNull() | (F.col("previous_net") == 0), F.lit(None)
    ).otherwise(
        (F.col("net_amount") - F.col("previous_net")).cast("double") / F.col("previous_net").cast("double")
    )
    return joined.select("insurer_id", "period", "net_amount", "previous_net", change.alias("change"))


INSURER_MONTH_OVER_MONTH_SQL = f"""
WITH {_NET_LINES_SQL}, {_ORDER_INSURER_SQL},
per_period AS (
  SELECT o.insurer_id, o.period, CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount
  FROM billed b JOIN order_insurer o USING (order_id)
  WHERE o.period IS NOT NULL GROUP BY ALL)
SELECT a.insurer_id, a.period, a.net_amount, p.net_amount AS previous_net,
       CASE WHEN p.net_amount IS NULL OR p.net_amount = 0 THEN NULL
            ELSE CAST(a.net_amount - p.net_amount AS DOUBLE) / CAST(p.net_amount AS DOUBLE) END AS change
FROM per_period a LEFT JOIN per_period p
  ON p.insurer_id = a.insurer_id AND p.period + INTERVAL 1 MONTH = a.period
"""


NET_BY_AGE_BAND_SQL = f"""
WITH {_NET_LINES_SQL},
e AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER
        (PARTITION BY entity_id ORDER BY extracted_at DESC) AS _rn FROM entities) WHERE _rn = 1),
aged AS (
  SELECT b.net, c.patient_id, CAST(date_part('year', age(b.service_date, e.birth_date)) AS INTEGER) AS years
  FROM billed b LEFT JOIN benefit_orders o USING (order_id)
  LEFT JOIN coverages c ON c.coverage_id = o.coverage_id LEFT JOIN e ON e.entity_id = c.patient_id),
banded AS (SELECT net, patient_id, CASE WHEN years IS NULL OR years > 100 THEN -1 ELSE years END AS age FROM aged)
SELECT CASE WHEN age = -1 THEN -1 ELSE age // 10 + 1 END AS range_10,
       CASE WHEN age = -1 THEN 'Desconocido'
            ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS range_10_name,
       CASE WHEN age = -1 THEN 'Desconocido' WHEN age >= 65 THEN 'Tercera Edad' WHEN age >= 20 THEN 'Adultez'
            WHEN age >= 13 THEN 'Adolescencia' ELSE 'Niñez' END AS life_stage_name,
       CAST(sum(net) AS DECIMAL(20, 2)) AS net_amount, count(*) AS lines, count(DISTINCT patient_id) AS patients
FROM banded WHERE age >= -1 GROUP BY ALL
"""

NET_BY_TOOTH_SECTOR_SQL = f"""
WITH {_NET_LINES_SQL}, t AS ({TOOTH_LOCATIONS_SQL})
SELECT CASE WHEN t.valid THEN t.piece ELSE 'Inválido' END AS piece,
       CASE WHEN t.valid THEN t.sector ELSE 'Inválido' END AS sector,
       count(*) AS lines, CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount,
       count(*) FILTER (WHERE t.faces <> 'Sin caras') AS with_faces
FROM billed b JOIN t USING (line_id) GROUP BY ALL
"""

OFFICE_PARETO_SQL = f"""
WITH {_NET_LINES_SQL},
per AS (
  SELECT coalesce(o.site_id, -1) AS office_id, CAST(sum(b.net) AS DECIMAL(20, 2)) AS net_amount
  FROM billed b LEFT JOIN benefit_orders o USING (order_id) GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY net_amount DESC, office_id) AS rank,
         sum(net_amount) OVER (ORDER BY net_amount DESC, office_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(net_amount) OVER () AS total
  FROM per)
SELECT office_id, CAST(rank AS INTEGER) AS rank, net_amount,
       CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CAST(run - net_amount AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 AS core
FROM ranked
"""
