"""Declared schemas of the operational source tables and the warehouse tables.

Nothing is inferred: every read goes through one of these ``StructType``s, so a
source that drifts fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name](), True))
    return T.StructType(fields)


_TYPES = {
    "long": T.LongType,
    "int": T.IntegerType,
    "string": T.StringType,
    "date": T.DateType,
    "timestamp": T.TimestampType,
    "boolean": T.BooleanType,
    "double": T.DoubleType,
    "money": lambda: T.DecimalType(18, 4),
    "cents": lambda: T.DecimalType(10, 2),
}

# Operational tables as exported, one Parquet file each.
SOURCES: dict[str, T.StructType] = {
    "entities": _schema(
        "entity_id long, entity_type int, site long, commercial_name string,"
        " external_id string, first_name string, last_name string, gender string,"
        " worker_enrollment string, enrollment_type string, birth_date date,"
        " deleted timestamp, extracted_at timestamp"
    ),
    "health_plans": _schema(
        "plan_id long, health_entity long, name string, class_id long,"
        " class_name string, extracted_at timestamp"
    ),
    "nomenclators": _schema(
        "nomenclator_id long, chapter_id long, chapter_name string,"
        " health_entity long, description string, code string, extracted_at timestamp"
    ),
    "chapter_categories": _schema(
        "chapter_id long, category_id long, category_name string"
    ),
    "sites": _schema(
        "site_id long, parent_site long, city long, company_address string,"
        " company_name string, extracted_at timestamp"
    ),
    "places": _schema(
        "place_id long, level string, parent_id long, name_es string, name_en string"
    ),
    "order_sources": _schema("source_id long, description string"),
    "coverages": _schema("coverage_id long, patient_id long, plan_id long"),
    "benefit_orders": _schema(
        "order_id long, operation_id long, site_id long, coverage_id long,"
        " source_id long, period date"
    ),
    "order_lines": _schema(
        "line_id long, order_id long, nomenclator_id long, state int,"
        " service_date date, medical_amount money, quantity money,"
        " tooth_piece string, tooth_face string, tooth_sector string,"
        " recorded_at timestamp"
    ),
    "line_professionals": _schema("line_id long, professional_id long"),
    "reinvoicing_requests": _schema(
        "request_id long, line_id long, amount money, nulled boolean,"
        " requested_at timestamp"
    ),
}

# Extract batch tables: appended snapshots keyed by a natural key.
BATCH_KEYS: dict[str, str] = {
    "entities": "entity_id",
    "health_plans": "plan_id",
    "nomenclators": "nomenclator_id",
    "sites": "site_id",
}

# Warehouse tables, columns in declared order.  Every column is required.
WAREHOUSE: dict[str, T.StructType] = {
    "health_entity_dim": _schema(
        "health_entity_dim_id long, health_entity_id long, commercial_name string,"
        " code string, invoicing_type string, plan string, site long,"
        " timestamp_from timestamp, timestamp_to timestamp, plan_id long"
    ),
    "nomenclator_dim": _schema(
        "nomenclator_dim_id long, nomenclator_id long, description string,"
        " code string, chapter long, chapter_name string, category string,"
        " health_entity string, site long, timestamp_from timestamp,"
        " timestamp_to timestamp"
    ),
    "piece_face_sector_dim": _schema(
        "piece_face_sector_id long, piece string, faces string, sector string"
    ),
    "patient_dim": _schema(
        "patient_dim_id long, patient_id long, first_name string, last_name string,"
        " gender string, site long, full_name string"
    ),
    "professional_dim": _schema(
        "professional_dim_id long, professional_id long, first_name string,"
        " last_name string, gender string, license_number string,"
        " license_type string, site long, full_name string"
    ),
    "time_dim": _schema(
        "time_dim_id long, date date, date_name string, year int,"
        " four_month_period int, four_month_period_name string,"
        " three_month_period int, three_month_period_name string,"
        " two_month_period int, two_month_period_name string, day int, month int,"
        " month_name string, weekday int, weekday_name string, season_name string,"
        " type_day string, week_of_the_month int, week_of_the_month_name string,"
        " week_of_the_year int, week_of_the_year_name string, season long"
    ),
    "period_dim": _schema(
        "period_dim_id long, period_date date, year int, month int,"
        " month_name string, period_name string"
    ),
    "age_dim": _schema(
        "age_dim_id long, age int, range_5 int, range_5_name string, range_10 int,"
        " range_10_name string, life_stage_name string, life_stage long"
    ),
    "office_dim": _schema(
        "office_dim_id long, office_id long, address string, name string,"
        " city string, department string, province string, country string,"
        " site long, timestamp_from timestamp, timestamp_to timestamp"
    ),
    "source_dim": _schema("source_dim_id long, source_id long, description string"),
    "benefit_order_detail_fact": _schema(
        "benefit_order_detail_fact_id long, benefit_order_detail_id long,"
        " benefit_order_id long, date_id long, professional_dim_id long,"
        " patient_dim_id long, office_dim_id long, health_entity_dim_id long,"
        " nomenclator_dim_id long, patient_age_id long, invoiced_amount cents,"
        " quantity int, piece_face_sector_id long, source_dim_id long,"
        " period_dim_id long"
    ),
}

# Surrogate key of each warehouse table.
SURROGATE_KEYS: dict[str, str] = {
    "health_entity_dim": "health_entity_dim_id",
    "nomenclator_dim": "nomenclator_dim_id",
    "piece_face_sector_dim": "piece_face_sector_id",
    "patient_dim": "patient_dim_id",
    "professional_dim": "professional_dim_id",
    "time_dim": "time_dim_id",
    "age_dim": "age_dim_id",
    "office_dim": "office_dim_id",
    "source_dim": "source_dim_id",
    "benefit_order_detail_fact": "benefit_order_detail_fact_id",
}


def columns(table: str) -> list[str]:
    """Declared column names of a warehouse table, in order."""
    return [f.name for f in WAREHOUSE[table].fields]
