"""The incremental fact load and the line-level jobs around it.

The load stages the billable lines of a service-date window at the fact grain
(line x professional), resolves ten surrogate keys against the dimensions,
and appends only lines not loaded before.  Every lookup is a left join so the
rows a lookup loses stay visible: each gets the first reason that holds and
goes to a quarantine table instead of vanishing.  Lines whose only failed
lookup is the tooth location load with the invalid key -2.

Scale notes: the generated dimensions and the fixed-size code tables are
broadcast; patients and professionals are shuffled joins with the orders and the
links, before those meet the wider lines.  Rows that
point at the unknown member (-1) are the hottest key of those joins, so their
join key is salted to negative values no member holds and the -1 surrogate
is set directly.  The re-load guard is an anti-join on the line id that reads
only that column of the fact table; the lines travel to it once and stay there for their links.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuspide.functions.cleaning import (
    INVALID_ID,
    SHIPPED_WINDOW,
    UNKNOWN_DATE,
    age_at_service,
    days_late,
    is_billable,
    utc_date,
    whole_quantity,
)
from cuspide.operators.audit import require_empty
from cuspide.operators.generators import period_dim
from cuspide.operators.keys import assign_surrogate_keys, max_key
from cuspide.operators.lookups import midnight, spread_null_key, valid_at
from cuspide.plans.extracts import line_professional_counts, order_context
from cuspide.plans.lines import live_deductions
from cuspide.sources.schemas import columns
from cuspide.sources.tables import read_source, source_snapshot
from cuspide.sources.warehouse import Warehouse

# Order in which a lost row's reason is reported.
REJECT_REASONS = (
    "period_null",
    "date_outside_calendar",
    "period_outside_calendar",
    "source_unknown",
    "code_unknown",
    "patient_unknown",
    "professional_unknown",
    "plan_unknown",
    "age_too_low",
    "office_unknown",
)

# New lines are few when there are more than so many links to professionals for each: a load
# of few lines takes only their orders, links and requests into its joins.
FEW_LINES = 4

# What a load reads of an order line.
_LINE = (
    "line_id", "order_id", "service_date", "nomenclator_id", "medical_amount", "quantity",
    "tooth_piece", "tooth_face", "tooth_sector",
)

# What a load keeps of its keyed rows: the fact's columns, and what quarantine tells.
_KEYED = (*(c for c in columns("benefit_order_detail_fact") if c != "benefit_order_detail_fact_id"), "professional_id", "reason")


def patient_age_at_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age in completed years on each billable line's service date (-1 unknown or over 100)."""
    lines = read_source(spark, source_dir, "order_lines").filter(
        is_billable() & F.col("service_date").isNotNull()
    )
    births = source_snapshot(spark, source_dir, "entities", None).select(
        F.col("entity_id").alias("patient_id"), "birth_date"
    )
    orders = read_source(spark, source_dir, "benefit_orders").select("order_id", "coverage_id")
    coverages = read_source(spark, source_dir, "coverages").select("coverage_id", "patient_id")
    joined = (
        lines.select("line_id", "order_id", "service_date")
        .join(orders, "order_id", "left")
        .withColumn("_coverage", spread_null_key("coverage_id", "line_id"))
        .join(coverages.withColumnRenamed("coverage_id", "_coverage"), "_coverage", "left")
        .withColumn("_patient", spread_null_key("patient_id", "line_id"))
        .join(births.withColumnRenamed("patient_id", "_patient"), "_patient", "left")
    )
    return joined.select("line_id", age_at_service("birth_date", "service_date").alias("age"))


def normalize_tooth_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line's normalized tooth location and whether it is a legal one."""
    from cuspide.plans.billing import located_lines

    lines = read_source(spark, source_dir, "order_lines").select(
        "line_id", "tooth_piece", "tooth_face", "tooth_sector"
    )
    return located_lines(lines).select("line_id", "piece", "faces", "sector", "valid")


def _required(value: Column, what: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(what))).otherwise(value)


def net_invoiced_lines(
    spark: SparkSession, source_dir: str, window: tuple[dt.date, dt.date] = SHIPPED_WINDOW
) -> DataFrame:
    """Net amount and whole quantity per (billable line, professional value) in a window.

    A NULL amount or quantity on such a line fails the job while it runs.
    """
    lines = read_source(spark, source_dir, "order_lines").filter(
        is_billable() & F.col("service_date").between(F.lit(window[0]), F.lit(window[1]))
    )
    joined = lines.join(line_professional_counts(spark, source_dir), "line_id").join(
        live_deductions(spark, source_dir), "line_id", "left"
    )
    amount = _required(F.col("medical_amount"), "a billable line has no amount")
    quantity = _required(F.col("quantity"), "a billable line has no quantity")
    net = F.round(amount - F.col("links") * F.coalesce("deducted", F.lit(0)), 2)
    return joined.select(
        "line_id",
        "professional_id",
        net.cast("decimal(10,2)").alias("net_amount"),
        whole_quantity(quantity).alias("quantity"),
    )


def required_value_problems(lines: DataFrame, deductions: DataFrame) -> DataFrame:
    """(line, problem) pairs for lines whose amount or quantity break the fact rules."""
    joined = lines.join(deductions, "line_id", "left")
    net = F.round(F.col("medical_amount") - F.coalesce("deducted", F.lit(0)), 2)
    rounded_qty = F.round("quantity", 0)
    problems = F.array(
        F.when(F.col("medical_amount").isNull(), F.lit("amount_null")),
        F.when(F.col("quantity").isNull(), F.lit("quantity_null")),
        F.when(F.abs(net) >= F.lit(10**8), F.lit("amount_overflow")),
        F.when(
            (rounded_qty < F.lit(-(2**31))) | (rounded_qty > F.lit(2**31 - 1)), F.lit("quantity_overflow")
        ),
    )
    return joined.select("line_id", F.explode(F.array_compact(problems)).alias("problem"))


def _may_have_problems(lines: DataFrame, deductions: DataFrame) -> bool:
    """False only if ``required_value_problems`` finds nothing; reads both inputs without joining them.

    An amount less its deductions is only too large if one of the two is at least half as large.
    """
    large = F.lit(4 * 10**7)
    suspect = (
        F.col("medical_amount").isNull()
        | F.col("quantity").isNull()
        | (F.abs("medical_amount") >= large)
        | (F.abs("quantity") >= F.lit(2**31 - 1))
    )
    return not (lines.filter(suspect).isEmpty() and deductions.filter(F.abs("deducted") >= large).isEmpty())


def _in_window(lines: DataFrame, window: tuple[dt.date, dt.date]) -> DataFrame:
    return lines.filter(is_billable() & F.col("service_date").between(F.lit(window[0]), F.lit(window[1])))


def audit_fact_required_values(
    spark: SparkSession, source_dir: str, window: tuple[dt.date, dt.date] = SHIPPED_WINDOW
) -> DataFrame:
    """Billable lines whose amount or quantity would break the fact table's rules."""
    lines = _in_window(read_source(spark, source_dir, "order_lines"), window)
    return required_value_problems(lines, live_deductions(spark, source_dir))


def late_lines_for_backfill(
    spark: SparkSession,
    source_dir: str,
    previous_load: dt.datetime = dt.datetime(2024, 12, 31, 23, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Billable lines recorded after a previous load that already covered their service date."""
    lines = read_source(spark, source_dir, "order_lines")
    cutoff = F.lit(previous_load).cast("timestamp")
    late = lines.filter(
        is_billable()
        & F.col("service_date").isNotNull()
        & (F.col("service_date") <= utc_date(cutoff))
        & (F.col("recorded_at") > cutoff)
    )
    return late.select(
        "line_id", "service_date", "recorded_at", days_late("service_date", "recorded_at").alias("lag_days")
    )


LATE_LINES_FOR_BACKFILL_SQL = """
SELECT line_id, service_date, recorded_at,
       CAST(CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - service_date AS INTEGER) AS lag_days
FROM order_lines
WHERE state IN (3, 4, 5, 7, 8, 10, 11) AND service_date IS NOT NULL
  AND service_date <= DATE '2024-12-31' AND recorded_at > TIMESTAMPTZ '2024-12-31 23:00:00+00'
"""


# -- the load ---------------------------------------------------------------


def staged_fact_rows(
    spark: SparkSession, source_dir: str, lines: DataFrame, few: bool = True, warehouse: Warehouse | None = None
) -> DataFrame:
    """The given billable lines at fact grain, with natural keys and measures.

    With a ``warehouse``, patients and professionals, its large dimensions, are looked up
    before they meet the lines, so that the wide rows need not travel to each of them.

    When ``lines`` are ``few``, links, requests and orders are first reduced to theirs, so
    a small load stays small; for most of a table that would only join everything twice.
    Unlike a strict extract, lines whose procedure code is
    unknown are kept so the code lookup can report them.
    """
    from cuspide.functions.tooth import tooth_location

    only = lines if few else None
    patients = professionals = None
    if warehouse is not None:
        patients = warehouse.read("patient_dim").select("patient_id", "patient_dim_id")
        professionals = warehouse.read("professional_dim").select("professional_id", "professional_dim_id")
    keyed = (
        lines.join(line_professional_counts(spark, source_dir, only, professionals), "line_id")
        .join(live_deductions(spark, source_dir, only), "line_id", "left")
        .join(order_context(spark, source_dir, only, patients), "order_id")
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
        F.coalesce("period", F.lit(UNKNOWN_DATE)).alias("period_date"),
        F.col("period").isNull().alias("period_missing"),
        *([] if warehouse is None else ["patient_dim_id", "professional_dim_id"]),
    )


def _versioned_lookup(
    rows: DataFrame, dim: DataFrame, key: str, dim_key: str, surrogate: str, out: str, half_open: bool = False
) -> DataFrame:
    versions = dim.select(
        F.col(dim_key).alias("_k"), F.col(surrogate).alias("_sk"), F.col("timestamp_from").alias("_f"),
        F.col("timestamp_to").alias("_t"),
    )
    cond = (F.col(key) == F.col("_k")) & valid_at(midnight("date"), F.col("_f"), F.col("_t"), half_open)
    return rows.join(versions, cond, "left").withColumn(out, F.col("_sk")).drop("_k", "_sk", "_f", "_t")


def key_fact_rows(staged: DataFrame, warehouse: Warehouse, half_open: bool = False) -> DataFrame:
    """Resolve the other surrogate keys of rows staged with their patient's and professional's.

    ``reason`` names the first of the ten lookups that failed.

    Versions are matched at the start of the service date with closed bounds,
    so a version change at exactly midnight binds the line to both versions;
    ``half_open`` makes version ends exclusive, which binds it to the new one.
    """
    time = warehouse.read("time_dim")
    periods = period_dim(time).select("year", "month", "period_dim_id")
    ages = warehouse.read("age_dim").select(F.col("age").alias("patient_age"), "age_dim_id")
    teeth = warehouse.read("piece_face_sector_dim").filter(F.col("piece_face_sector_id") > 0)
    sources = warehouse.read("source_dim").select("source_id", "source_dim_id")
    keyed = (
        staged.join(F.broadcast(time.select("date", "time_dim_id")), "date", "left")
        .join(
            F.broadcast(periods),
            (F.year("period_date") == F.col("year")) & (F.month("period_date") == F.col("month")),
            "left",
        )
        .drop("year", "month")
        .join(sources, "source_id", "left")
        .join(F.broadcast(ages), "patient_age", "left")
        .join(F.broadcast(teeth), ["piece", "faces", "sector"], "left")
    )
    keyed = _versioned_lookup(
        keyed, warehouse.read("nomenclator_dim"), "nomenclator_id", "nomenclator_id", "nomenclator_dim_id",
        "nomenclator_dim_id", half_open,
    )
    keyed = _versioned_lookup(
        keyed, warehouse.read("health_entity_dim"), "plan_id", "plan_id", "health_entity_dim_id",
        "health_entity_dim_id", half_open,
    )
    keyed = _versioned_lookup(
        keyed, warehouse.read("office_dim"), "office_id", "office_id", "office_dim_id", "office_dim_id", half_open
    )
    tests = [
        F.col("period_missing"),
        F.col("time_dim_id").isNull(),
        F.col("period_dim_id").isNull(),
        F.col("source_dim_id").isNull(),
        F.col("nomenclator_dim_id").isNull(),
        F.col("patient_dim_id").isNull(),
        F.col("professional_dim_id").isNull(),
        F.col("health_entity_dim_id").isNull(),
        F.col("age_dim_id").isNull(),
        F.col("office_dim_id").isNull(),
    ]
    reason = F.lit(None).cast("string")
    for test, name in reversed(list(zip(tests, REJECT_REASONS))):
        reason = F.when(test, F.lit(name)).otherwise(reason)
    return keyed.select(
        "*",
        F.col("time_dim_id").alias("date_id"),
        F.col("age_dim_id").alias("patient_age_id"),
        F.coalesce("piece_face_sector_id", F.lit(INVALID_ID)).cast("long").alias("_tooth_id"),
        reason.alias("reason"),
    ).drop("piece_face_sector_id").withColumnRenamed("_tooth_id", "piece_face_sector_id")


@dataclass
class FactLoadMetrics:
    """Counts one fact load reports for its window; ``already_loaded`` counts lines, the others fact rows."""

    window_from: dt.date
    window_to: dt.date
    new_facts: int
    invalid_tooth_facts: int
    rejected_lines: int
    already_loaded: int


def load_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    lines: DataFrame,
    window: tuple[dt.date, dt.date] = SHIPPED_WINDOW,
    batch_name: str | None = None,
    commit: bool = True,
    half_open: bool = False,
) -> FactLoadMetrics:
    """Insert-only load of the given order lines that fall in a service-date window.

    Lines already in the table (by line id) are skipped, so a rerun on
    unchanged data adds nothing and a rerun after a stop completes the table.
    They are dropped before any other join, so a load costs what its new lines cost.
    A NULL amount or quantity, or a value too large for the fact columns,
    among the window's new lines fails the load before anything is written.
    Rejected rows go to ``quarantine`` with their reason, and leave it when a
    later load accepts them.  ``batch_name``
    makes the load idempotent: a batch already committed under that name is
    not loaded again.  ``commit=False`` writes the batch without committing
    it, as a load stopped before its commit would.  ``half_open`` makes
    version ends exclusive in the point-in-time lookups.
    """
    if batch_name is not None and batch_name in warehouse.fact_batches():
        return FactLoadMetrics(window[0], window[1], 0, 0, 0, 0)
    fresh = _in_window(lines, window).select(*_LINE)
    new_lines = keyed = None
    try:
        n_new = n_lines = fresh.count()
        if warehouse.fact_batches():
            # The lines travel once: cached where they met the loaded ids, they also meet their links there.
            loaded = warehouse.read_facts().select(F.col("benefit_order_detail_id").alias("line_id"))
            new_lines = fresh.join(loaded, "line_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
            fresh, n_new = new_lines, new_lines.count()
        few = n_new * FEW_LINES < read_source(spark, source_dir, "line_professionals").count()
        deductions = live_deductions(spark, source_dir)
        if _may_have_problems(fresh, deductions):
            require_empty(
                required_value_problems(fresh, deductions),
                "billable lines break the fact table's not-null or precision rules; nothing was written",
            )
        staged = staged_fact_rows(spark, source_dir, fresh, few, warehouse)
        keyed = key_fact_rows(staged, warehouse, half_open).select(*_KEYED).persist(StorageLevel.MEMORY_AND_DISK)
        return _write_keyed(keyed, warehouse, window, n_lines - n_new, batch_name, commit)
    finally:
        for cached in (new_lines, keyed):
            if cached is not None:
                cached.unpersist()


def _write_keyed(
    keyed: DataFrame,
    warehouse: Warehouse,
    window: tuple[dt.date, dt.date],
    already_loaded: int,
    batch_name: str | None,
    commit: bool,
) -> FactLoadMetrics:
    """Append the rows without a reject reason to the facts and quarantine the others."""
    accepted = keyed.filter(F.col("reason").isNull())
    outcome = keyed.select(F.col("benefit_order_detail_id").alias("line_id"), "professional_id", "reason")
    counts = keyed.agg(
        F.count_if(F.col("reason").isNull() & (F.col("piece_face_sector_id") != INVALID_ID)).alias("valid"),
        F.count_if(F.col("reason").isNull() & (F.col("piece_face_sector_id") == INVALID_ID)).alias("invalid"),
    ).first()
    n_rejected = outcome.filter(F.col("reason").isNotNull()).distinct().count()
    with_ids = assign_surrogate_keys(
        accepted.select(*[c for c in columns("benefit_order_detail_fact") if c != "benefit_order_detail_fact_id"]),
        "benefit_order_detail_fact_id",
        ["benefit_order_detail_id", "professional_dim_id", "office_dim_id", "health_entity_dim_id", "nomenclator_dim_id"],
        start_after=max_key(warehouse.read_facts(), "benefit_order_detail_fact_id"),
    )
    batch = batch_name or uuid.uuid4().hex[:12]
    warehouse.update_quarantine(outcome, batch)
    warehouse.append_facts(with_ids, batch=batch, commit=commit, check=lambda b: audit_new_facts(b, warehouse))
    return FactLoadMetrics(window[0], window[1], counts["valid"], counts["invalid"], n_rejected, already_loaded)


def with_professionals(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Facts with the ``line_id`` and ``professional_id`` they were loaded from."""
    members = warehouse.read("professional_dim").select("professional_dim_id", "professional_id")
    key = F.when(F.col("professional_dim_id") != -1, F.col("professional_dim_id"))
    keyed = facts.withColumn("_member", spread_null_key(key, "benefit_order_detail_id")).drop("professional_dim_id")
    return (
        keyed.join(members.withColumnRenamed("professional_dim_id", "_member"), "_member", "left")
        .drop("_member")
        .withColumn("professional_id", F.coalesce("professional_id", F.lit(-1)).cast("long"))
        .withColumnRenamed("benefit_order_detail_id", "line_id")
    )


def audit_new_facts(batch: DataFrame, warehouse: Warehouse) -> None:
    """Refuse a written fact batch with a repeated id, a NULL, or a key missing from its dimension."""
    from cuspide.operators.audit import IntegrityError
    from cuspide.plans.audits import FACT_REFERENCES, fact_key_audit

    dims = {d: warehouse.read(d) for _, d in FACT_REFERENCES if d != "period_dim"}
    dims["period_dim"] = period_dim(dims["time_dim"])
    problems = [r for r in fact_key_audit(batch, dims, "benefit_order_detail_fact_id").collect() if r[1]]
    if problems:
        raise IntegrityError(f"new facts break the warehouse keys: {problems}")


def load_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    window: tuple[dt.date, dt.date] = SHIPPED_WINDOW,
    commit: bool = True,
    half_open: bool = False,
    batch_name: str | None = None,
) -> FactLoadMetrics:
    """Load a service-date window of the order-line table (see ``load_lines``)."""
    lines = read_source(spark, source_dir, "order_lines")
    return load_lines(spark, source_dir, warehouse, lines, window, batch_name, commit, half_open)


def _loaded_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> Warehouse:
    from cuspide.plans.dimensions import _warehouse, refresh_all_dimensions

    wh = _warehouse(spark, warehouse_dir)
    refresh_all_dimensions(spark, source_dir, wh)
    return wh


def load_benefit_order_detail_fact(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: tuple[dt.date, dt.date] = SHIPPED_WINDOW,
) -> DataFrame:
    """Refresh the dimensions, load the window's facts, and return the fact table."""
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    load_facts(spark, source_dir, wh, window)
    return wh.read_facts()


def quarantine_rejected_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: tuple[dt.date, dt.date] = SHIPPED_WINDOW,
) -> DataFrame:
    """Staged rows the fact load loses, each with its first reason, as written to quarantine."""
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    load_facts(spark, source_dir, wh, window)
    return wh.read_quarantine()


_FACT_METRICS_SCHEMA = (
    "window_from date, window_to date, new_facts long, invalid_tooth_facts long,"
    " rejected_lines long, already_loaded long"
)


def fact_load_metrics(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    windows: tuple[tuple[dt.date, dt.date], ...] = (
        (dt.date(2000, 1, 1), dt.date(2023, 12, 31)),
        (dt.date(2024, 1, 1), dt.date(2026, 1, 1)),
        SHIPPED_WINDOW,
    ),
) -> DataFrame:
    """Counts of consecutive loads: two windows, then the whole shipped window again."""
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    rows = []
    for window in windows:
        m = load_facts(spark, source_dir, wh, window)
        rows.append((m.window_from, m.window_to, m.new_facts, m.invalid_tooth_facts, m.rejected_lines, m.already_loaded))
    return spark.createDataFrame(rows, _FACT_METRICS_SCHEMA)


def fact_load_rerun_after_stop(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    window: tuple[dt.date, dt.date] = SHIPPED_WINDOW,
) -> DataFrame:
    """A load stopped before its commit, then rerun twice: the table ends as after one run."""
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    load_facts(spark, source_dir, wh, window, commit=False)
    load_facts(spark, source_dir, wh, window)
    load_facts(spark, source_dir, wh, window)
    facts = wh.read_facts()
    require_empty(
        facts.groupBy("benefit_order_detail_fact_id").count().filter(F.col("count") > 1),
        "duplicate fact ids after rerun",
    )
    return facts


_BILLABLE_SQL = "state IN (3, 4, 5, 7, 8, 10, 11)"
_WINDOW_SQL = "service_date BETWEEN DATE '2000-01-01' AND DATE '2026-01-01'"


def _alias_sql(x: str) -> str:
    return (
        f"CASE {x} WHEN 'DS' THEN 'SD' WHEN 'AS' THEN 'SA' WHEN 'SM' THEN 'SA' WHEN 'MS' THEN 'SA'"
        f" WHEN 'IS' THEN 'SI' WHEN 'DI' THEN 'ID' WHEN 'AI' THEN 'IA' WHEN 'IM' THEN 'IA'"
        f" WHEN 'MI' THEN 'IA' ELSE {x} END"
    )


_SECTOR_NUMBER_SQL = "(regexp_full_match(p, '[0-9]+') AND TRY_CAST(p AS INTEGER) BETWEEN 1 AND 6)"

# DuckDB text of every order line's tooth location, with ``valid`` and the line's state.
TOOTH_LOCATIONS_SQL = f"""
WITH raw AS (
  SELECT line_id, state, tooth_piece, tooth_face, tooth_sector,
         trim(tooth_piece) AS p, trim(tooth_face) AS f, trim(tooth_sector) AS s
  FROM order_lines),
located AS (
  SELECT *,
    CASE WHEN p IS NULL OR p = '' THEN 'Sin pieza'
         WHEN regexp_full_match(p, '[A-Za-z]+') THEN 'Sin pieza'
         WHEN {_SECTOR_NUMBER_SQL} THEN 'Sin pieza' ELSE p END AS piece,
    CASE WHEN f IS NULL OR f = '' THEN 'Sin caras'
         ELSE array_to_string(list_sort(list_distinct(string_split(f, ''))), '') END AS faces,
    CASE WHEN {_SECTOR_NUMBER_SQL} THEN
           CASE p WHEN '1' THEN 'SD' WHEN '2' THEN 'SA' WHEN '3' THEN 'SI' WHEN '4' THEN 'ID'
                  WHEN '5' THEN 'IA' WHEN '6' THEN 'II' ELSE 'Sin sector' END
         WHEN regexp_full_match(p, '[A-Za-z]+') THEN {_alias_sql("p")}
         WHEN p <> '' THEN 'Sin sector'
         WHEN s IS NULL OR s = '' THEN 'Sin sector'
         ELSE {_alias_sql("s")} END AS sector
  FROM raw)
SELECT *,
  (piece = 'Sin pieza' AND faces = 'Sin caras' AND sector IN ('Sin sector', 'SA', 'SD', 'SI', 'IA', 'ID', 'II'))
  OR (regexp_full_match(piece, '[1-4][1-8]|[5-8][1-5]|99') AND sector = 'Sin sector'
      AND (faces = 'Sin caras' OR regexp_full_match(faces, '[DILMOPV]+'))) AS valid
FROM located
"""

NORMALIZED_TOOTH_LOCATION_SQL = f"""
WITH t AS ({TOOTH_LOCATIONS_SQL})
SELECT line_id, piece, faces, sector, valid FROM t
"""

PATIENT_AGE_AT_SERVICE_SQL = f"""
WITH e AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER
             (PARTITION BY entity_id ORDER BY extracted_at DESC) AS _rn FROM entities) WHERE _rn = 1),
a AS (
  SELECT l.line_id, CAST(date_part('year', age(l.service_date, e.birth_date)) AS INTEGER) AS years
  FROM order_lines l LEFT JOIN benefit_orders o USING (order_id)
  LEFT JOIN coverages c ON c.coverage_id = o.coverage_id
  LEFT JOIN e ON e.entity_id = c.patient_id
  WHERE l.{_BILLABLE_SQL} AND l.service_date IS NOT NULL)
SELECT line_id, CASE WHEN years IS NULL OR years > 100 THEN -1 ELSE years END AS age FROM a
"""

NET_INVOICED_LINES_SQL = f"""
WITH live AS (
  SELECT line_id, sum(amount) AS deducted FROM reinvoicing_requests
  WHERE nulled = false AND amount IS NOT NULL GROUP BY line_id),
links AS (
  SELECT line_id, coalesce(professional_id, -1) AS professional_id, count(*) AS m
  FROM line_professionals GROUP BY ALL)
SELECT l.line_id, k.professional_id,
       CAST(round(l.medical_amount - k.m * coalesce(r.deducted, 0), 2) AS DECIMAL(10, 2)) AS net_amount,
       CAST(round(l.quantity, 0) AS INTEGER) AS quantity
FROM order_lines l JOIN links k USING (line_id) LEFT JOIN live r USING (line_id)
WHERE l.{_BILLABLE_SQL} AND l.{_WINDOW_SQL}
"""

FACT_REQUIRED_VALUE_PROBLEMS_SQL = f"""
WITH live AS (
  SELECT line_id, sum(amount) AS deducted FROM reinvoicing_requests
  WHERE nulled = false AND amount IS NOT NULL GROUP BY line_id),
checked AS (
  SELECT l.line_id, [
    CASE WHEN l.medical_amount IS NULL THEN 'amount_null' END,
    CASE WHEN l.quantity IS NULL THEN 'quantity_null' END,
    CASE WHEN abs(round(l.medical_amount - coalesce(r.deducted, 0), 2)) >= 100000000 THEN 'amount_overflow' END,
    CASE WHEN round(l.quantity, 0) < -2147483648 OR round(l.quantity, 0) > 2147483647
         THEN 'quantity_overflow' END] AS problems
  FROM order_lines l LEFT JOIN live r USING (line_id)
  WHERE l.{_BILLABLE_SQL} AND l.{_WINDOW_SQL})
SELECT line_id, problem FROM (SELECT line_id, unnest(problems) AS problem FROM checked) WHERE problem IS NOT NULL
"""
