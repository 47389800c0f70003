"""Extracts: stage cleaned source rows for the dimension and fact loads.

Each extract reads the operational tables (batch tables as of an instant),
filters and joins them, and applies the cleaning rules.  The staged frame is
what a load merges; loads freeze it with a reliable checkpoint so every later
step sees the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.functions.cleaning import (
    UNKNOWN,
    age_at_service,
    canonical_plan_name,
    decode_gender,
    full_name,
    is_billable,
    text_or_unknown,
    whole_quantity,
)
from cuspide.functions.tooth import tooth_location
from cuspide.operators.lookups import spread_null_key
from cuspide.plans.lines import live_deductions
from cuspide.sources.tables import LATEST_EXTRACT, read_source, snapshot_sql, source_snapshot

PATIENT, PROFESSIONAL, INSURER = 2, 3, 6


def stage_health_plans(entities: DataFrame, plans: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Insurer plans from party and plan states; ``by`` carries extra join keys (an instant)."""
    insurers = entities.filter(F.col("entity_type") == INSURER).select(
        *by, "entity_id", "commercial_name", "external_id", "site"
    )
    staged = plans.filter(F.col("class_id").isNotNull()).select(*by, "plan_id", "health_entity", "name", "class_name")
    cond = [staged["health_entity"] == insurers["entity_id"]] + [staged[c] == insurers[c] for c in by]
    joined = staged.join(insurers, cond)
    return joined.select(
        *[staged[c] for c in by],
        F.col("entity_id").alias("health_entity_id"),
        text_or_unknown("commercial_name", trim=True).alias("commercial_name"),
        text_or_unknown("external_id", trim=True).alias("code"),
        text_or_unknown("class_name").alias("invoicing_type"),
        canonical_plan_name("name").alias("plan"),
        F.col("site"),
        F.col("plan_id"),
    )


def extract_health_plans(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = LATEST_EXTRACT
) -> DataFrame:
    """Insurer plans: insurers (type 6) with a billing class, joined to their plans."""
    return stage_health_plans(
        source_snapshot(spark, source_dir, "entities", as_of),
        source_snapshot(spark, source_dir, "health_plans", as_of),
    )


def chapter_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each chapter's category: the one with the lowest id (its name may be unknown)."""
    links = read_source(spark, source_dir, "chapter_categories")
    first = links.groupBy("chapter_id").agg(
        F.min(F.struct("category_id", "category_name")).alias("_c")
    )
    return first.select("chapter_id", F.col("_c.category_name").alias("category_name"))


def stage_nomenclators(
    codes: DataFrame, entities: DataFrame, categories: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Procedure codes from code and party states; ``by`` carries extra join keys."""
    live = codes.filter(F.col("chapter_id").isNotNull())
    owners = entities.filter(F.col("deleted").isNull()).select(
        *by,
        F.col("entity_id").alias("owner_id"),
        F.col("commercial_name").alias("owner_name"),
        F.col("site").alias("owner_site"),
    )
    cond = [live["health_entity"] == owners["owner_id"]] + [live[c] == owners[c] for c in by]
    joined = live.join(owners, cond).drop(*[owners[c] for c in by]).join(categories, "chapter_id", "left")
    return joined.select(
        *by,
        "nomenclator_id",
        "description",
        "code",
        F.col("chapter_id").alias("chapter"),
        "chapter_name",
        text_or_unknown("category_name").alias("category"),
        text_or_unknown("owner_name", trim=True).alias("health_entity"),
        F.col("owner_site").alias("site"),
    )


def extract_nomenclators(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.datetime | None = LATEST_EXTRACT,
    lowest_category: bool = True,
) -> DataFrame:
    """Procedure codes with chapter, category and their live insurer's name and site.

    A chapter may belong to several categories.  With ``lowest_category`` the
    category with the lowest id is taken; without it, a code gets one row per
    category and the loads refuse the duplicate keys.
    """
    if lowest_category:
        categories = chapter_category(spark, source_dir)
    else:
        categories = read_source(spark, source_dir, "chapter_categories").select(
            "chapter_id", "category_name"
        )
    return stage_nomenclators(
        source_snapshot(spark, source_dir, "nomenclators", as_of),
        source_snapshot(spark, source_dir, "entities", as_of),
        categories,
    )


def _people(spark: SparkSession, source_dir: str, as_of, entity_type: int) -> DataFrame:
    return source_snapshot(spark, source_dir, "entities", as_of).filter(
        F.col("entity_type") == entity_type
    )


def extract_patients(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = LATEST_EXTRACT
) -> DataFrame:
    """Patients (type 2) with trimmed names, full name and decoded gender."""
    people = _people(spark, source_dir, as_of, PATIENT)
    return people.select(
        F.col("entity_id").alias("patient_id"),
        text_or_unknown("first_name", trim=True).alias("first_name"),
        text_or_unknown("last_name", trim=True).alias("last_name"),
        full_name("first_name", "last_name").alias("full_name"),
        decode_gender("gender").alias("gender"),
        "site",
    )


def extract_professionals(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = LATEST_EXTRACT
) -> DataFrame:
    """Professionals (type 3) as patients, plus licence number and type, untrimmed."""
    people = _people(spark, source_dir, as_of, PROFESSIONAL)
    return people.select(
        F.col("entity_id").alias("professional_id"),
        text_or_unknown("first_name", trim=True).alias("first_name"),
        text_or_unknown("last_name", trim=True).alias("last_name"),
        full_name("first_name", "last_name").alias("full_name"),
        decode_gender("gender").alias("gender"),
        text_or_unknown("worker_enrollment").alias("license_number"),
        text_or_unknown("enrollment_type").alias("license_type"),
        "site",
    )


# Geography levels from the city upwards.
GEOGRAPHY_LEVELS = ("city", "department", "province", "country")


def office_geography(offices: DataFrame, places: DataFrame, city_col: str = "city") -> DataFrame:
    """Walk city, department, province and country; a broken link blanks the rest.

    Adds one name column per level (``name_es``, unknown when missing).
    """
    current = offices.withColumn("_next", F.col(city_col))
    for level in GEOGRAPHY_LEVELS:
        layer = places.filter(F.col("level") == level).select(
            F.col("place_id").alias(f"_{level}_id"),
            F.col("parent_id").alias(f"_{level}_parent"),
            F.col("name_es").alias(f"_{level}_name"),
        )
        current = (
            current.join(layer, current["_next"] == layer[f"_{level}_id"], "left")
            .withColumn(
                f"{level}_name",
                F.when(F.col(f"_{level}_id").isNull(), F.lit(UNKNOWN)).otherwise(
                    text_or_unknown(f"_{level}_name")
                ),
            )
            .withColumn("_next", F.col(f"_{level}_parent"))
            .drop(f"_{level}_id", f"_{level}_parent", f"_{level}_name")
        )
    return current.drop("_next")


def stage_offices(sites: DataFrame, places: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Offices (sites with a parent) with address, name and four geography names."""
    named = office_geography(sites.filter(F.col("parent_site").isNotNull()), places)
    return named.select(
        *by,
        F.col("site_id").alias("office_id"),
        text_or_unknown("company_address").alias("address"),
        text_or_unknown("company_name").alias("name"),
        F.col("city_name").alias("city"),
        F.col("department_name").alias("department"),
        F.col("province_name").alias("province"),
        F.col("country_name").alias("country"),
        F.col("parent_site").alias("site"),
    )


def extract_offices(
    spark: SparkSession, source_dir: str, as_of: dt.datetime | None = LATEST_EXTRACT
) -> DataFrame:
    """Offices as of an instant, with geography names in language 1."""
    return stage_offices(
        source_snapshot(spark, source_dir, "sites", as_of), read_source(spark, source_dir, "places")
    )


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order origins exactly as stored."""
    return read_source(spark, source_dir, "order_sources").select("source_id", "description")


def _with_member_key(rows: DataFrame, keys: DataFrame, key: str, spread: str) -> DataFrame:
    """Adds the surrogate key (the second column of ``keys``) of the member that ``key`` names.

    ``spread`` is ``key`` with its unknown values spread; they get the unknown member's key.
    """
    natural, surrogate = keys.columns
    members = keys.filter(F.col(natural) != -1).select(F.col(natural).alias("_k"), F.col(surrogate).alias("_sk"))
    found = F.when(F.coalesce(key, F.lit(-1)) == -1, F.lit(-1).cast("long")).otherwise(F.col("_sk"))
    return rows.join(members, F.col(spread) == F.col("_k"), "left").withColumn(surrogate, found).drop("_k", "_sk")


def order_context(
    spark: SparkSession, source_dir: str, lines: DataFrame | None = None, patients: DataFrame | None = None
) -> DataFrame:
    """Per order: source, period, office (site with a parent, else -1), patient, plan, birth date.

    Orders, coverages and parties are all large, so this frame is built once
    and joined to the lines on ``order_id``.  With ``lines``, only their orders
    are looked at.  With ``patients`` (natural and surrogate key), each order also gets its
    patient's surrogate key, looked up beside the birth date, where rows are fewest.
    """
    orders = read_source(spark, source_dir, "benefit_orders")
    if lines is not None:
        orders = orders.join(lines.select("order_id"), "order_id", "left_semi")
    offices = (
        source_snapshot(spark, source_dir, "sites", None)
        .filter(F.col("parent_site").isNotNull())
        .select(F.col("site_id").alias("_office"))
    )
    coverages = read_source(spark, source_dir, "coverages").select(
        "coverage_id", "patient_id", "plan_id"
    )
    births = source_snapshot(spark, source_dir, "entities", None).select(
        F.col("entity_id").alias("_person"), "birth_date"
    )
    # Orders without a coverage, and coverages without a patient, are spread
    # over many join tasks instead of meeting in the task of the NULL key.
    ctx = (
        orders.join(offices, orders["site_id"] == offices["_office"], "left")
        .withColumn("_coverage", spread_null_key("coverage_id", "order_id"))
        .join(coverages.withColumnRenamed("coverage_id", "_coverage"), "_coverage", "left")
        .withColumn("_patient", spread_null_key("patient_id", "order_id"))
        .join(births, F.col("_patient") == F.col("_person"), "left")
    )
    if patients is not None:
        ctx = _with_member_key(ctx, patients, "patient_id", "_patient")
    return ctx.select(
        "order_id",
        "source_id",
        "period",
        F.coalesce("_office", F.lit(-1)).cast("long").alias("office_id"),
        F.coalesce("patient_id", F.lit(-1)).cast("long").alias("patient_id"),
        F.coalesce("plan_id", F.lit(-1)).cast("long").alias("plan_id"),
        "birth_date",
        *([] if patients is None else [patients.columns[1]]),
    )


def line_professional_counts(
    spark: SparkSession, source_dir: str, lines: DataFrame | None = None, professionals: DataFrame | None = None
) -> DataFrame:
    """How many link rows each (line, professional value) has; NULL professional is -1.

    With ``lines``, only links of those lines are counted.  The links travel once, to their
    line (or to its id in ``lines``), where they are counted and then join it.  With
    ``professionals`` (natural and surrogate key), each link also gets its professional's
    surrogate key, as links are narrower than lines.
    """
    links = read_source(spark, source_dir, "line_professionals")
    if lines is not None:
        links = links.join(lines.select("line_id"), "line_id", "left_semi")
    found = []
    if professionals is not None:
        known = F.when(F.col("professional_id") != -1, F.col("professional_id"))
        links = links.withColumn("_professional", spread_null_key(known, "line_id"))
        links = _with_member_key(links, professionals, "professional_id", "_professional")
        found = [professionals.columns[1]]
    if lines is None:
        links = links.repartition("line_id")
    return links.groupBy(
        "line_id", F.coalesce("professional_id", F.lit(-1)).cast("long").alias("professional_id"), *found
    ).agg(F.count(F.lit(1)).alias("links"))


def extract_order_details(
    spark: SparkSession,
    source_dir: str,
    date_from: dt.date = dt.date(2000, 1, 1),
    date_to: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """The 16-column staged fact: billable lines of a service-date window.

    One row per (line, professional value).  A line with two professionals
    gives two rows with the full amount; the same professional linked twice
    gives one row with its re-invoicing deducted twice; a line with no link
    gives no row.  The net amount is cast to decimal(10,2) and the quantity
    to int with ANSI casts, so an out-of-range value fails the extract.
    """
    lines = read_source(spark, source_dir, "order_lines").filter(
        is_billable() & F.col("service_date").between(F.lit(date_from), F.lit(date_to))
    )
    codes = read_source(spark, source_dir, "nomenclators").select("nomenclator_id").distinct()
    keyed = (
        lines.join(line_professional_counts(spark, source_dir), "line_id")
        .join(live_deductions(spark, source_dir), "line_id", "left")
        .join(codes, "nomenclator_id", "left_semi")
        .join(order_context(spark, source_dir), "order_id")
    )
    deducted = F.col("links") * F.coalesce("deducted", F.lit(0))
    return keyed.select(
        F.col("line_id").alias("benefit_order_detail_id"),
        F.col("order_id").alias("benefit_order_id"),
        F.col("service_date").alias("date"),
        "professional_id",
        "patient_id",
        "office_id",
        "plan_id",
        "nomenclator_id",
        F.coalesce(age_at_service("birth_date", "service_date"), F.lit(-1)).alias("patient_age"),
        F.round(F.col("medical_amount") - deducted, 2).cast("decimal(10,2)").alias("invoiced_amount"),
        whole_quantity("quantity").alias("quantity"),
        *tooth_location(),
        "source_id",
        F.coalesce("period", F.lit(dt.date(1900, 1, 1))).alias("period_date"),
    )


_AT = "2025-12-31 23:00:00"

def staged_patients_sql(at: str) -> str:
    """DuckDB text of the staged patients as of an instant (``YYYY-MM-DD HH:MM:SS`` UTC)."""
    return f"""
SELECT entity_id AS patient_id, coalesce(trim(first_name), 'Desconocido') AS first_name,
       coalesce(trim(last_name), 'Desconocido') AS last_name,
       coalesce(trim(first_name || ' ' || last_name), 'Desconocido') AS full_name,
       CASE WHEN trim(gender) = 'M' THEN 'Masculino' ELSE 'Femenino' END AS gender, site
FROM {snapshot_sql("entities", at)} WHERE entity_type = 2
"""


STAGED_PATIENTS_SQL = staged_patients_sql(_AT)

STAGED_PROFESSIONALS_SQL = f"""
SELECT entity_id AS professional_id, coalesce(trim(first_name), 'Desconocido') AS first_name,
       coalesce(trim(last_name), 'Desconocido') AS last_name,
       coalesce(trim(first_name || ' ' || last_name), 'Desconocido') AS full_name,
       CASE WHEN trim(gender) = 'M' THEN 'Masculino' ELSE 'Femenino' END AS gender,
       coalesce(worker_enrollment, 'Desconocido') AS license_number,
       coalesce(enrollment_type, 'Desconocido') AS license_type, site
FROM {snapshot_sql("entities", _AT)} WHERE entity_type = 3
"""

STAGED_SOURCES_SQL = "SELECT source_id, description FROM order_sources"

STAGED_HEALTH_PLANS_SQL = f"""
SELECT e.entity_id AS health_entity_id, coalesce(trim(e.commercial_name), 'Desconocido') AS commercial_name,
       coalesce(trim(e.external_id), 'Desconocido') AS code,
       coalesce(p.class_name, 'Desconocido') AS invoicing_type,
       CASE WHEN upper(translate(trim(p.name), 'áéíóúÁÉÍÓÚ', 'aeiouAEIOU')) = 'UNICO' THEN 'ÚNICO'
            ELSE p.name END AS plan,
       e.site, p.plan_id
FROM {snapshot_sql("health_plans", _AT)} p
JOIN {snapshot_sql("entities", _AT)} e ON e.entity_id = p.health_entity AND e.entity_type = 6
WHERE p.class_id IS NOT NULL
"""

STAGED_OFFICES_SQL = f"""
WITH s AS {snapshot_sql("sites", _AT)},
c AS (SELECT * FROM places WHERE level = 'city'),
d AS (SELECT * FROM places WHERE level = 'department'),
pr AS (SELECT * FROM places WHERE level = 'province'),
co AS (SELECT * FROM places WHERE level = 'country')
SELECT s.site_id AS office_id, coalesce(s.company_address, 'Desconocido') AS address,
       coalesce(s.company_name, 'Desconocido') AS name,
       CASE WHEN c.place_id IS NULL THEN 'Desconocido' ELSE coalesce(c.name_es, 'Desconocido') END AS city,
       CASE WHEN d.place_id IS NULL THEN 'Desconocido' ELSE coalesce(d.name_es, 'Desconocido') END AS department,
       CASE WHEN pr.place_id IS NULL THEN 'Desconocido' ELSE coalesce(pr.name_es, 'Desconocido') END AS province,
       CASE WHEN co.place_id IS NULL THEN 'Desconocido' ELSE coalesce(co.name_es, 'Desconocido') END AS country,
       s.parent_site AS site
FROM s LEFT JOIN c ON c.place_id = s.city LEFT JOIN d ON d.place_id = c.parent_id
LEFT JOIN pr ON pr.place_id = d.parent_id LEFT JOIN co ON co.place_id = pr.parent_id
WHERE s.parent_site IS NOT NULL
"""

STAGED_NOMENCLATORS_SQL = f"""
WITH cat AS (SELECT chapter_id, arg_min_null(category_name, category_id) AS category_name
             FROM chapter_categories GROUP BY chapter_id)
SELECT n.nomenclator_id, n.description, n.code, n.chapter_id AS chapter, n.chapter_name,
       coalesce(cat.category_name, 'Desconocido') AS category,
       coalesce(trim(e.commercial_name), 'Desconocido') AS health_entity, e.site
FROM {snapshot_sql("nomenclators", _AT)} n
JOIN {snapshot_sql("entities", _AT)} e ON e.entity_id = n.health_entity AND e.deleted IS NULL
LEFT JOIN cat ON cat.chapter_id = n.chapter_id
WHERE n.chapter_id IS NOT NULL
"""
