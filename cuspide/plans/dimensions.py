"""Dimension loads of the dental warehouse.

Six dimensions are sourced (extract, then merge) and three are generated
(loaded once, when empty).  A load stages its extract, freezes it (the
sources are immutable files, so a persisted extract recomputes to the same
rows), refuses duplicate staged keys, merges, and publishes the
new snapshot only after the not-null and unique-key checks pass on what was
written.  Each load returns its counts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.functions.cleaning import (
    FIRST_VERSION_FROM,
    OPEN_VERSION_TO,
    UNKNOWN,
)
from cuspide.operators import generators
from cuspide.operators.audit import require_empty, require_valid_dimension
from cuspide.operators.scd import DimensionSpec, merge_dimension, require_unique_keys
from cuspide.plans import extracts
from cuspide.session import new_path
from cuspide.sources.schemas import BATCH_KEYS, SURROGATE_KEYS
from cuspide.sources.tables import (
    EARLY_EXTRACT,
    LATEST_EXTRACT,
    read_source,
    require_consistent_batches,
)
from cuspide.sources.warehouse import Warehouse

U = UNKNOWN
_FROM, _TO = FIRST_VERSION_FROM, OPEN_VERSION_TO

SPECS: dict[str, DimensionSpec] = {
    "health_entity_dim": DimensionSpec(
        table="health_entity_dim",
        surrogate="health_entity_dim_id",
        key="plan_id",
        type2=("commercial_name", "code", "invoicing_type", "plan"),
        carried=("health_entity_id", "site"),
        versioned=True,
        sentinels=((-1, -1, U, U, U, U, -1, _FROM, _TO, -1),),
    ),
    "nomenclator_dim": DimensionSpec(
        table="nomenclator_dim",
        surrogate="nomenclator_dim_id",
        key="nomenclator_id",
        type2=("health_entity",),
        type1=("description", "code", "chapter", "chapter_name", "category"),
        carried=("site",),
        versioned=True,
        sentinels=((-1, -1, U, U, -1, U, U, U, -1, _FROM, _TO),),
    ),
    "office_dim": DimensionSpec(
        table="office_dim",
        surrogate="office_dim_id",
        key="office_id",
        type2=("address", "name", "city", "department", "province", "country"),
        carried=("site",),
        versioned=True,
        sentinels=((-1, -1, U, U, U, U, U, U, -1, _FROM, _TO),),
    ),
    "patient_dim": DimensionSpec(
        table="patient_dim",
        surrogate="patient_dim_id",
        key="patient_id",
        type1=("first_name", "last_name", "gender", "full_name"),
        carried=("site",),
        sentinels=((-1, -1, U, U, U, -1, U),),
    ),
    "professional_dim": DimensionSpec(
        table="professional_dim",
        surrogate="professional_dim_id",
        key="professional_id",
        type1=("first_name", "last_name", "gender", "license_number", "license_type", "full_name"),
        carried=("site",),
        sentinels=((-1, -1, U, U, U, U, U, -1, U),),
    ),
    "source_dim": DimensionSpec(
        table="source_dim",
        surrogate="source_dim_id",
        key="source_id",
        type1=("description",),
        sentinels=((-1, -1, U),),
    ),
}

BATCH_TABLES = tuple(BATCH_KEYS)

# Which batch tables each sourced extract reads.
_BATCH_INPUTS = {
    "health_entity_dim": ["entities", "health_plans"],
    "nomenclator_dim": ["nomenclators", "entities"],
    "office_dim": ["sites"],
    "patient_dim": ["entities"],
    "professional_dim": ["entities"],
    "source_dim": [],
}


def staged_extract(spark: SparkSession, source_dir: str, table: str, as_of: dt.datetime | None) -> DataFrame:
    """The extract that feeds one sourced dimension, as of an instant."""
    if table == "health_entity_dim":
        return extracts.extract_health_plans(spark, source_dir, as_of)
    if table == "nomenclator_dim":
        return extracts.extract_nomenclators(spark, source_dir, as_of)
    if table == "office_dim":
        return extracts.extract_offices(spark, source_dir, as_of)
    if table == "patient_dim":
        return extracts.extract_patients(spark, source_dir, as_of)
    if table == "professional_dim":
        return extracts.extract_professionals(spark, source_dir, as_of)
    if table == "source_dim":
        return extracts.extract_sources(spark, source_dir)
    raise KeyError(table)


@dataclass
class LoadMetrics:
    """Counts one dimension load reports."""

    dimension: str
    new: int
    updated: int
    versioned: int
    total: int


def refresh_dimension(
    warehouse: Warehouse,
    table: str,
    staged: DataFrame,
    run_ts: dt.datetime | None,
) -> LoadMetrics:
    """Merge a staged extract into the current snapshot and publish the result."""
    spec = SPECS[table]
    # The sources are immutable files, so a recomputed partition equals the
    # lost one: persisting (materialized once here) freezes the extract.
    frozen = staged.persist(StorageLevel.MEMORY_AND_DISK)
    result = None
    try:
        require_unique_keys(frozen, spec.key, table)
        result = merge_dimension(warehouse.read(table), frozen, spec, run_ts)
        path = warehouse.current_path(table)
        if path is None or result.new or result.updated or result.versioned:
            path = warehouse.publish(
                table, result.rows, check=lambda rows: require_valid_dimension(rows, spec.surrogate, table)
            )
        total = warehouse.size(path)
    finally:
        frozen.unpersist()
        if result is not None:
            result.cached.unpersist()
    return LoadMetrics(table, result.new, result.updated, result.versioned, total)


def load_sourced(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    table: str,
    as_of: dt.datetime | None,
    run_ts: dt.datetime | None,
) -> LoadMetrics:
    """Stage a sourced dimension's extract as of ``as_of`` and merge it at ``run_ts``."""
    unchecked = [n for n in _BATCH_INPUTS[table] if (source_dir, n) not in warehouse.validated]
    require_consistent_batches(spark, source_dir, unchecked)
    warehouse.validated.update((source_dir, n) for n in unchecked)
    staged = staged_extract(spark, source_dir, table, as_of)
    versioned = SPECS[table].versioned
    return refresh_dimension(warehouse, table, staged, run_ts if versioned else None)


def load_generated(warehouse: Warehouse, table: str) -> LoadMetrics:
    """Fill a generated dimension only when it is empty; a filled one is left alone."""
    spark = warehouse.spark
    if not warehouse.is_empty(table):
        return LoadMetrics(table, 0, 0, 0, warehouse.size(warehouse.current_path(table)))
    rows = {
        "time_dim": lambda: generators.time_dim(spark),
        "age_dim": lambda: generators.age_dim(spark),
        "piece_face_sector_dim": lambda: generators.piece_face_sector_dim(spark),
    }[table]()
    key = SURROGATE_KEYS[table]
    path = warehouse.publish(table, rows, check=lambda r: require_valid_dimension(r, key, table))
    members = spark.read.parquet(path).filter(F.col(key) > 0).count()
    return LoadMetrics(table, members, 0, 0, warehouse.size(path))


def _warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_dir or new_path(spark, "warehouse"))


def _two_runs(spark, source_dir, table, warehouse_dir, early, latest) -> tuple[Warehouse, LoadMetrics]:
    wh = _warehouse(spark, warehouse_dir)
    load_sourced(spark, source_dir, wh, table, early, early)
    second = load_sourced(spark, source_dir, wh, table, latest, latest)
    return wh, second


def load_health_entity_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    early: dt.datetime = EARLY_EXTRACT,
    latest: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """Type 2 insurer-plan dimension after a first load as of ``early`` and a refresh as of ``latest``."""
    wh, _ = _two_runs(spark, source_dir, "health_entity_dim", warehouse_dir, early, latest)
    return wh.read("health_entity_dim")


def load_nomenclator_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    early: dt.datetime = EARLY_EXTRACT,
    latest: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """Hybrid procedure-code dimension after a first load and a refresh."""
    wh, _ = _two_runs(spark, source_dir, "nomenclator_dim", warehouse_dir, early, latest)
    return wh.read("nomenclator_dim")


def load_office_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    early: dt.datetime = EARLY_EXTRACT,
    latest: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """Type 2 office dimension after a first load and a refresh."""
    wh, _ = _two_runs(spark, source_dir, "office_dim", warehouse_dir, early, latest)
    return wh.read("office_dim")


def load_patient_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    early: dt.datetime = EARLY_EXTRACT,
    latest: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """Type 1 patient dimension after a first load and a refresh."""
    wh, _ = _two_runs(spark, source_dir, "patient_dim", warehouse_dir, early, latest)
    return wh.read("patient_dim")


def load_professional_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    early: dt.datetime = EARLY_EXTRACT,
    latest: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """Type 1 professional dimension after a first load and a refresh."""
    wh, _ = _two_runs(spark, source_dir, "professional_dim", warehouse_dir, early, latest)
    return wh.read("professional_dim")


def load_source_dim(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Type 1 order-origin dimension; loading the same table twice changes nothing."""
    wh = _warehouse(spark, warehouse_dir)
    load_sourced(spark, source_dir, wh, "source_dim", None, None)
    load_sourced(spark, source_dir, wh, "source_dim", None, None)
    return wh.read("source_dim")


def _require_covered(rows: DataFrame, dim: DataFrame, on: list[str], what: str) -> None:
    require_empty(rows.join(dim, on, "left_anti"), f"{what} has values with no dimension member")


def load_time_dim(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Calendar dimension, loaded once; every service date and period in its span must find its day."""
    wh = _warehouse(spark, warehouse_dir)
    load_generated(wh, "time_dim")
    time = wh.read("time_dim")
    lo, hi = generators.CALENDAR_START, generators.CALENDAR_END
    lines = read_source(spark, source_dir, "order_lines").select(F.col("service_date").alias("date"))
    periods = read_source(spark, source_dir, "benefit_orders").select(F.col("period").alias("date"))
    used = lines.unionByName(periods).filter(F.col("date").between(F.lit(lo), F.lit(hi))).distinct()
    _require_covered(used, time.select("date"), ["date"], "calendar")
    return time


def build_period_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing months of the calendar, ordered by id; every order period must find its month."""
    periods = generators.period_dim(generators.time_dim(spark))
    used = (
        read_source(spark, source_dir, "benefit_orders")
        .filter(F.col("period").between(F.lit(generators.CALENDAR_START), F.lit(generators.CALENDAR_END)))
        .select(F.year("period").alias("year"), F.month("period").alias("month"))
        .distinct()
    )
    _require_covered(used, F.broadcast(periods.select("year", "month")), ["year", "month"], "period")
    return periods


def load_age_dim(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Age dimension, loaded once; every patient age from 0 to 100 on a line must find its row."""
    from cuspide.plans.facts import patient_age_at_service

    wh = _warehouse(spark, warehouse_dir)
    load_generated(wh, "age_dim")
    ages = wh.read("age_dim")
    used = patient_age_at_service(spark, source_dir).filter(F.col("age").between(0, 100)).select("age").distinct()
    _require_covered(used, F.broadcast(ages.select("age")), ["age"], "age")
    return ages


def load_piece_face_sector_dim(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Tooth-location dimension, loaded once; no normalized line location may match two rows."""
    from cuspide.plans.facts import normalize_tooth_location

    wh = _warehouse(spark, warehouse_dir)
    load_generated(wh, "piece_face_sector_dim")
    dim = wh.read("piece_face_sector_dim")
    triples = normalize_tooth_location(spark, source_dir).select("piece", "faces", "sector").distinct()
    matches = triples.join(F.broadcast(dim), ["piece", "faces", "sector"]).groupBy("piece", "faces", "sector").count()
    require_empty(matches.filter(F.col("count") > 1), "tooth location matches two members")
    return dim


SOURCED = ("health_entity_dim", "nomenclator_dim", "patient_dim", "professional_dim", "office_dim", "source_dim")
GENERATED = ("time_dim", "age_dim", "piece_face_sector_dim")

_METRICS_SCHEMA = "dimension string, rows_new long, rows_updated long, rows_versioned long, rows_total long"


def refresh_all_dimensions(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, as_of: dt.datetime = LATEST_EXTRACT
) -> list[LoadMetrics]:
    """Load all nine dimensions as of ``as_of`` (also the run instant).

    The loads are independent (each reads sources and writes its own
    table), so they are submitted as concurrent Spark jobs from driver
    threads; each load stays all or nothing on its own, and the first
    failure is raised after the others finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    require_consistent_batches(spark, source_dir, list(BATCH_TABLES))
    warehouse.validated.update((source_dir, n) for n in BATCH_TABLES)
    jobs = [lambda t=t: load_sourced(spark, source_dir, warehouse, t, as_of, as_of) for t in SOURCED]
    jobs += [lambda t=t: load_generated(warehouse, t) for t in GENERATED]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]


def load_all_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """One metrics row per dimension after refreshing all nine."""
    wh = _warehouse(spark, warehouse_dir)
    metrics = refresh_all_dimensions(spark, source_dir, wh, as_of)
    rows = [(m.dimension, m.new, m.updated, m.versioned, m.total) for m in metrics]
    return spark.createDataFrame(rows, _METRICS_SCHEMA)


def dimension_change_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    early: dt.datetime = EARLY_EXTRACT,
    latest: dt.datetime = LATEST_EXTRACT,
) -> DataFrame:
    """Overwritten, versioned and new members per sourced dimension in a refresh after a first load."""
    from concurrent.futures import ThreadPoolExecutor

    wh = _warehouse(spark, warehouse_dir)
    require_consistent_batches(spark, source_dir, list(BATCH_TABLES))
    wh.validated.update((source_dir, n) for n in BATCH_TABLES)

    def two_runs(table: str):
        load_sourced(spark, source_dir, wh, table, early, early)
        second = load_sourced(spark, source_dir, wh, table, latest, latest)
        return (table, second.updated, second.versioned, second.new)

    # Each dimension's two runs are independent of the other dimensions'.
    with ThreadPoolExecutor(max_workers=len(SOURCED)) as pool:
        rows = list(pool.map(two_runs, SOURCED))
    return spark.createDataFrame(rows, "dimension string, updated long, versioned long, new long")




_CALENDAR_DAYS_SQL = """
SELECT CAST(d AS DATE) AS date, date_diff('day', DATE '2019-11-30', CAST(d AS DATE)) AS time_dim_id
FROM range(DATE '2019-12-01', DATE '2051-01-01', INTERVAL 1 DAY) r(d)
"""
_MONTHS_SQL = ("['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',"
               " 'Octubre', 'Noviembre', 'Diciembre']")
_WEEKDAYS_SQL = "['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']"
_SEASONS_SQL = "['Verano', 'Otoño', 'Invierno', 'Primavera']"
_ORDINALS_SQL = "['1er.', '2do.', '3er.', '4to.', '5to.', '6to.']"

CALENDAR_SQL = f"""
WITH c AS (
  SELECT *, month(date) AS m, weekofyear(date) AS w, weekofyear(date_trunc('month', date)) AS w1,
         isodow(date) AS wd, CAST(ceil(month(date) / 4) AS INTEGER) AS q4,
         CAST(ceil(month(date) / 3) AS INTEGER) AS q3, CAST(ceil(month(date) / 2) AS INTEGER) AS q2
  FROM ({_CALENDAR_DAYS_SQL})),
d AS (SELECT *, CASE WHEN w < w1 THEN w + 1 ELSE w - w1 + 1 END AS wom FROM c)
SELECT time_dim_id, date, strftime(date, '%d/%m/%Y') AS date_name, year(date) AS year,
       q4 AS four_month_period, {_ORDINALS_SQL}[q4] || ' Cuatrimestre' AS four_month_period_name,
       q3 AS three_month_period, {_ORDINALS_SQL}[q3] || ' Trimestre' AS three_month_period_name,
       q2 AS two_month_period,
       CASE WHEN q2 = 1 THEN '1er. Bimestre' ELSE {_ORDINALS_SQL}[q2] || ' bimestre' END AS two_month_period_name,
       day(date) AS day, m AS month, {_MONTHS_SQL}[m] AS month_name, wd AS weekday,
       {_WEEKDAYS_SQL}[wd] AS weekday_name, {_SEASONS_SQL}[(m % 12) // 3 + 1] AS season_name,
       'Dia Laborable' AS type_day, wom AS week_of_the_month,
       'Semana ' || wom || ' del mes' AS week_of_the_month_name, w AS week_of_the_year,
       'Semana ' || w || ' del año' AS week_of_the_year_name, (m % 12) // 3 + 1 AS season
FROM d
UNION ALL
SELECT -1, DATE '1900-01-01', 'Desconocido', -1, -1, 'Desconocido', -1, 'Desconocido', -1, 'Desconocido', -1, -1,
       'Desconocido', -1, 'Desconocido', 'Desconocido', 'Desconocido', -1, 'Desconocido', -1, 'Desconocido', -1
"""

BILLING_MONTHS_SQL = f"""
SELECT -1 AS period_dim_id, DATE '1900-01-01' AS period_date, -1 AS year, -1 AS month,
       'Desconocido' AS month_name, '01/1900' AS period_name
UNION ALL
SELECT min(time_dim_id), min(date), year(date), month(date), {_MONTHS_SQL}[month(date)],
       strftime(min(date), '%m/%Y')
FROM ({_CALENDAR_DAYS_SQL}) GROUP BY year(date), month(date)
"""

AGE_BANDS_SQL = """
SELECT -1 AS age_dim_id, -1 AS age, -1 AS range_5, 'Desconocido' AS range_5_name, -1 AS range_10,
       'Desconocido' AS range_10_name, 'Desconocido' AS life_stage_name, -1 AS life_stage
UNION ALL
SELECT a + 1, a, a // 5 + 1, CAST(a // 5 * 5 AS VARCHAR) || '-' || CAST(a // 5 * 5 + 4 AS VARCHAR),
       a // 10 + 1, CAST(a // 10 * 10 AS VARCHAR) || '-' || CAST(a // 10 * 10 + 9 AS VARCHAR),
       CASE WHEN a >= 65 THEN 'Tercera Edad' WHEN a >= 20 THEN 'Adultez' WHEN a >= 13 THEN 'Adolescencia'
            ELSE 'Niñez' END,
       CASE WHEN a >= 65 THEN 4 WHEN a >= 20 THEN 3 WHEN a >= 13 THEN 2 ELSE 1 END
FROM range(0, 101) r(a)
"""
