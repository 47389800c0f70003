"""Integrity and data-quality audits over the raw sources and the built warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.functions.cleaning import is_billable
from cuspide.operators.audit import duplicate_keys, null_rows
from cuspide.sources.schemas import BATCH_KEYS, SURROGATE_KEYS
from cuspide.plans.facts import TOOTH_LOCATIONS_SQL
from cuspide.sources.tables import batch_conflicts, read_source

# References between source tables: (child table, column, parent table, column).
REFERENCES = (
    ("benefit_orders", "coverage_id", "coverages", "coverage_id"),
    ("benefit_orders", "site_id", "sites", "site_id"),
    ("benefit_orders", "source_id", "order_sources", "source_id"),
    ("order_lines", "order_id", "benefit_orders", "order_id"),
    ("order_lines", "nomenclator_id", "nomenclators", "nomenclator_id"),
    ("line_professionals", "line_id", "order_lines", "line_id"),
    ("line_professionals", "professional_id", "entities", "entity_id"),
    ("reinvoicing_requests", "line_id", "order_lines", "line_id"),
    ("coverages", "patient_id", "entities", "entity_id"),
    ("coverages", "plan_id", "health_plans", "plan_id"),
    ("health_plans", "health_entity", "entities", "entity_id"),
    ("nomenclators", "health_entity", "entities", "entity_id"),
    ("sites", "parent_site", "sites", "site_id"),
    ("sites", "city", "places", "place_id"),
    ("places", "parent_id", "places", "place_id"),
)


def audit_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference: child rows and distinct values pointing at no parent row, and NULL rows.

    Child values are counted per value before the join, so a large child
    table meets its parent as one row per distinct value.
    """
    parts = []
    for child, column, parent, parent_col in REFERENCES:
        values = read_source(spark, source_dir, child).groupBy(F.col(column).alias("v")).agg(
            F.count(F.lit(1)).alias("n")
        )
        parents = read_source(spark, source_dir, parent).select(F.col(parent_col).alias("p")).distinct()
        joined = values.join(parents, F.col("v") == F.col("p"), "left")
        orphan = F.col("v").isNotNull() & F.col("p").isNull()
        parts.append(
            joined.agg(
                F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).cast("long").alias("orphan_values"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_rows"),
            ).select(F.lit(f"{child}.{column} -> {parent}.{parent_col}").alias("reference"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def chapters_in_several_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chapters linked to two or more categories, with those categories and their code count."""
    links = read_source(spark, source_dir, "chapter_categories")
    several = (
        links.groupBy("chapter_id")
        .agg(F.array_sort(F.collect_list("category_id")).alias("category_ids"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .drop("_n")
    )
    codes = (
        read_source(spark, source_dir, "nomenclators")
        .groupBy("chapter_id")
        .agg(F.count_distinct("nomenclator_id").alias("codes"))
    )
    return several.join(codes, "chapter_id", "left").select(
        "chapter_id", "category_ids", F.coalesce("codes", F.lit(0)).cast("long").alias("codes")
    )


CHAPTERS_IN_SEVERAL_CATEGORIES_SQL = """
WITH several AS (
  SELECT chapter_id, list_sort(list(category_id)) AS category_ids
  FROM chapter_categories GROUP BY chapter_id HAVING count(*) >= 2),
codes AS (SELECT chapter_id, count(DISTINCT nomenclator_id) AS codes FROM nomenclators GROUP BY chapter_id)
SELECT s.chapter_id, s.category_ids, coalesce(c.codes, 0) AS codes
FROM several s LEFT JOIN codes c USING (chapter_id)
"""


def line_professional_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How order lines are linked to professionals: none, NULL, repeated, several or one."""
    per_value = read_source(spark, source_dir, "line_professionals").groupBy("line_id", "professional_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_line = per_value.groupBy("line_id").agg(
        F.sum("n").alias("rows"),
        F.max(F.col("professional_id").isNull().cast("int")).alias("has_null"),
        F.max(F.when(F.col("professional_id").isNotNull(), F.col("n"))).alias("max_repeat"),
        F.count("professional_id").alias("distinct_values"),
    )
    lines = read_source(spark, source_dir, "order_lines").select("line_id", "state")
    joined = lines.join(per_line, "line_id", "left")
    pattern = (
        F.when(F.col("rows").isNull(), F.lit("none"))
        .when(F.col("has_null") == 1, F.lit("null_professional"))
        .when(F.col("max_repeat") >= 2, F.lit("repeated"))
        .when(F.col("distinct_values") >= 2, F.lit("several"))
        .otherwise(F.lit("one"))
    )
    return joined.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_billable()).alias("billable_lines")
    )


LINE_PROFESSIONAL_PROFILE_SQL = """
WITH per_value AS (SELECT line_id, professional_id, count(*) AS n FROM line_professionals GROUP BY ALL),
per_line AS (
  SELECT line_id, sum(n) AS rows, bool_or(professional_id IS NULL) AS has_null,
         max(n) FILTER (WHERE professional_id IS NOT NULL) AS max_repeat,
         count(professional_id) AS distinct_values
  FROM per_value GROUP BY line_id)
SELECT CASE WHEN p.rows IS NULL THEN 'none' WHEN p.has_null THEN 'null_professional'
            WHEN p.max_repeat >= 2 THEN 'repeated' WHEN p.distinct_values >= 2 THEN 'several'
            ELSE 'one' END AS pattern,
       count(*) AS lines, count(*) FILTER (WHERE l.state IN (3, 4, 5, 7, 8, 10, 11)) AS billable_lines
FROM order_lines l LEFT JOIN per_line p USING (line_id)
GROUP BY ALL
"""


def invalid_tooth_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tooth entries that normalize to an illegal location, with their line counts."""
    from cuspide.plans.billing import located_lines

    lines = read_source(spark, source_dir, "order_lines").select(
        "line_id", "state", "tooth_piece", "tooth_face", "tooth_sector"
    )
    invalid = located_lines(lines).filter(~F.col("valid"))
    return invalid.groupBy("tooth_piece", "tooth_face", "tooth_sector", "piece", "faces", "sector").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_billable()).alias("billable_lines")
    )


def _batch_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def resent_extract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch table and batch: rows, distinct whole rows, distinct keys and re-sent copies."""
    parts = []
    for name, key in BATCH_KEYS.items():
        batches = _batch_rows(spark, source_dir, name)
        # Collapse identical rows first; NULLs group together and strings compare exactly.
        distinct_rows = batches.groupBy(*batches.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            distinct_rows.groupBy("extracted_at").agg(
                F.sum("copies").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(key).alias("keys"),
            ).select(F.lit(name).alias("source_table"), "extracted_at", "rows", "distinct_rows", "keys")
        )
    union = reduce(DataFrame.unionByName, parts)
    return union.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def validate_extract_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys holding two different rows in one batch, which would make a snapshot ambiguous."""
    parts = []
    for name, key in BATCH_KEYS.items():
        bad = batch_conflicts(_batch_rows(spark, source_dir, name), key)
        parts.append(
            bad.select(
                F.lit(name).alias("source_table"),
                F.col(key).cast("long").alias("key_value"),
                "extracted_at",
                F.col("variants").cast("long").alias("variants"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Fact foreign keys and the dimension each points at.
FACT_REFERENCES = (
    ("date_id", "time_dim"),
    ("professional_dim_id", "professional_dim"),
    ("patient_dim_id", "patient_dim"),
    ("office_dim_id", "office_dim"),
    ("health_entity_dim_id", "health_entity_dim"),
    ("nomenclator_dim_id", "nomenclator_dim"),
    ("patient_age_id", "age_dim"),
    ("piece_face_sector_id", "piece_face_sector_dim"),
    ("source_dim_id", "source_dim"),
    ("period_dim_id", "period_dim"),
)


# Dimensions that grow with the data; the others have a fixed size.
_GROWING = ("patient_dim", "professional_dim")


def fact_key_audit(facts: DataFrame, dimensions: dict[str, DataFrame], fact_key: str) -> DataFrame:
    """Duplicate fact ids, rows with a NULL, and dangling keys per dimension.

    One pass looks up every key of a fixed-size dimension.  Patients and professionals
    are counted per value first, so only distinct values meet those dimensions.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in facts.columns])
    looked_up = facts.withColumn("_null", any_null)
    fixed, parts = [F.struct(F.lit("null_value").alias("check_name"), F.count_if("_null").alias("offending_rows"))], []
    for column, (dim, key) in _reference_keys():
        keys = dimensions[dim].select(F.col(key).cast("long").alias(column)).distinct()
        name = F.lit(f"missing_{dim}").alias("check_name")
        if dim in _GROWING:
            values = facts.groupBy(F.col(column).cast("long").alias(column)).agg(F.count(F.lit(1)).alias("n"))
            missing = values.join(keys, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("offending_rows"))
            parts.append(missing.select(name, "offending_rows"))
        else:
            found = f"_{column}"
            looked_up = looked_up.join(F.broadcast(keys.withColumn(found, F.lit(True))), column, "left")
            fixed.append(F.struct(name, F.count_if(F.col(found).isNull()).alias("offending_rows")))
    parts.append(looked_up.agg(F.array(*fixed).alias("checks")).select(F.inline("checks")))
    repeated = duplicate_keys(facts, fact_key).agg(F.count(F.lit(1)).alias("offending_rows"))
    return reduce(DataFrame.unionByName, parts, repeated.select(F.lit("duplicate_key").alias("check_name"), "offending_rows"))


def _reference_keys():
    keys = dict(SURROGATE_KEYS, period_dim="period_dim_id")
    return [(column, (dim, keys[dim])) for column, dim in FACT_REFERENCES]


def warehouse_key_checks(warehouse) -> DataFrame:
    """Duplicate surrogate keys, NULL rows and dangling fact keys of every warehouse table."""
    from cuspide.operators.generators import period_dim
    from cuspide.sources.warehouse import FACT

    tables = {t: warehouse.read(t) for t in SURROGATE_KEYS if t != FACT}
    tables["period_dim"] = period_dim(tables["time_dim"])
    keys = dict(SURROGATE_KEYS, period_dim="period_dim_id")
    parts = []
    for table, rows in tables.items():
        parts.append(
            duplicate_keys(rows, keys[table]).agg(F.count(F.lit(1)).alias("offending_rows"))
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"), "offending_rows")
        )
        parts.append(
            null_rows(rows).agg(F.count(F.lit(1)).alias("offending_rows"))
            .select(F.lit(table).alias("table_name"), F.lit("null_value").alias("check_name"), "offending_rows")
        )
    fact_checks = fact_key_audit(warehouse.read_facts(), tables, SURROGATE_KEYS[FACT])
    parts.append(fact_checks.select(F.lit(FACT).alias("table_name"), "check_name", "offending_rows"))
    return reduce(DataFrame.unionByName, parts)


def check_warehouse_keys(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build the warehouse (all dimensions, then the shipped fact window) and audit its keys."""
    from cuspide.plans.facts import _loaded_warehouse, load_facts

    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    load_facts(spark, source_dir, wh)
    return warehouse_key_checks(wh)


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{column} -> {parent}.{parent_col}' AS reference,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND p IS NULL) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT v) FILTER (WHERE v IS NOT NULL AND p IS NULL) AS BIGINT) AS orphan_values,
       CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_rows
FROM (SELECT c.{column} AS v, k.p FROM {child} c
      LEFT JOIN (SELECT DISTINCT {parent_col} AS p FROM {parent}) k ON k.p = c.{column})"""
    for child, column, parent, parent_col in REFERENCES
)

RESENT_BATCH_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source_table, r.extracted_at, r.rows, d.distinct_rows, r.keys,
       r.rows - d.distinct_rows AS repeated_rows
FROM (SELECT extracted_at, count(*) AS rows, count(DISTINCT {key}) AS keys FROM {name} GROUP BY 1) r
JOIN (SELECT extracted_at, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {name}) GROUP BY 1) d
USING (extracted_at)"""
    for name, key in BATCH_KEYS.items()
)

AMBIGUOUS_BATCH_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source_table, {key} AS key_value, extracted_at, count(*) AS variants
FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key}, extracted_at HAVING count(*) > 1"""
    for name, key in BATCH_KEYS.items()
)

INVALID_TOOTH_ENTRIES_SQL = f"""
WITH t AS ({TOOTH_LOCATIONS_SQL})
SELECT tooth_piece, tooth_face, tooth_sector, piece, faces, sector, count(*) AS lines,
       count(*) FILTER (WHERE state IN (3, 4, 5, 7, 8, 10, 11)) AS billable_lines
FROM t WHERE NOT valid GROUP BY ALL
"""
