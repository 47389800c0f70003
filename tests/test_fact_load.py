"""Fact load scenarios over a tiny warehouse built from hand-written source rows.

All names, ids and amounts below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cuspide.plans import dimensions as D
from cuspide.plans import facts as FA
from cuspide.sources.warehouse import Warehouse
from tests.conftest import ts, write_sources

B1 = ts("2019-11-30 23:00")
B2 = ts("2024-03-15 12:00")
BASE_DATE = dt.date(2024, 3, 15)
PERIOD = dt.date(2024, 3, 1)


def _world(lines):
    """Sources for the given line variations: each line gets its own order."""
    entities = [
        dict(entity_id=500, entity_type=6, site=100, commercial_name="Obra", external_id="OB", extracted_at=B1),
        dict(entity_id=1, entity_type=2, site=100, first_name="Ana", last_name="Paz", gender="F",
             birth_date=dt.date(1980, 1, 1), extracted_at=B1),
        dict(entity_id=10, entity_type=3, site=100, first_name="Luis", last_name="Gil", gender="M", extracted_at=B1),
        dict(entity_id=11, entity_type=3, site=100, first_name="Eva", last_name="Sol", gender="F", extracted_at=B1),
    ]
    sites = [
        dict(site_id=100, parent_site=None, city=1000, company_address="HQ", company_name="Casa", extracted_at=B1),
        dict(site_id=200, parent_site=100, city=1000, company_address="Calle 1", company_name="Norte", extracted_at=B1),
        dict(site_id=200, parent_site=100, city=1000, company_address="Calle 1", company_name="Norte II",
             extracted_at=B2),
        dict(site_id=300, parent_site=None, city=1000, company_address="Sur", company_name="Sur", extracted_at=B1),
    ]
    places = [
        dict(place_id=1000, level="city", parent_id=2000, name_es="Ciudad"),
        dict(place_id=2000, level="department", parent_id=3000, name_es="Depto"),
        dict(place_id=3000, level="province", parent_id=4000, name_es="Provincia"),
        dict(place_id=4000, level="country", parent_id=None, name_es="País"),
    ]
    orders, order_lines, links, requests = [], [], [], []
    for i, line in enumerate(lines):
        line_id = 1000 + i
        order_id = 5000 + i
        orders.append(dict(order_id=order_id, operation_id=order_id, site_id=line.get("site", 200),
                           coverage_id=line.get("coverage", 900), source_id=line.get("source", 1),
                           period=line.get("period", PERIOD)))
        order_lines.append(dict(
            line_id=line_id, order_id=order_id, nomenclator_id=700, state=line.get("state", 3),
            service_date=line.get("date", BASE_DATE), medical_amount=line.get("amount", Decimal("100")),
            quantity=line.get("quantity", Decimal("1")), tooth_piece=line.get("tooth", "11"),
            recorded_at=ts("2024-03-20 10:00"),
        ))
        for prof in line.get("professionals", [10]):
            links.append(dict(line_id=line_id, professional_id=prof))
        for j, (amount, nulled) in enumerate(line.get("requests", [])):
            requests.append(dict(request_id=line_id * 10 + j, line_id=line_id, amount=Decimal(amount), nulled=nulled,
                                 requested_at=ts("2024-03-21 10:00")))
    return dict(
        entities=entities,
        health_plans=[dict(plan_id=50, health_entity=500, name="Plan", class_id=1, class_name="Capita",
                           extracted_at=B1)],
        nomenclators=[dict(nomenclator_id=700, chapter_id=1, chapter_name="Ch", health_entity=500,
                           description="Consulta", code="C", extracted_at=B1)],
        chapter_categories=[dict(chapter_id=1, category_id=1, category_name="Cat")],
        sites=sites,
        places=places,
        order_sources=[dict(source_id=1, description="Mostrador")],
        coverages=[dict(coverage_id=900, patient_id=1, plan_id=50), dict(coverage_id=901, patient_id=2, plan_id=50)],
        benefit_orders=orders,
        order_lines=order_lines,
        line_professionals=links,
        reinvoicing_requests=requests,
    )


VARIATIONS = [
    {},                                                                     # 1000 base
    {"requests": [("10", False), ("5", False), ("7", True), ("3", None)]},  # 1001 -> 85.00
    {"requests": [("120", False)]},                                         # 1002 -> -20.00
    {"amount": Decimal("1.005")},                                           # 1003 -> 1.01
    {"professionals": [10, 11], "requests": [("10", False)]},               # 1004 -> two facts of 90
    {"professionals": [10, 10], "requests": [("10", False)]},               # 1005 -> one fact of 80
    {"professionals": []},                                                  # 1006 not extracted
    {"state": 6},                                                           # 1007 not extracted
    {"date": None},                                                         # 1008 not extracted
    {"date": dt.date(2026, 1, 2)},                                          # 1009 not extracted
    {"date": dt.date(2026, 1, 1)},                                          # 1010 loaded
    {"professionals": [None]},                                              # 1011 professional -1
    {"coverage": None},                                                     # 1012 patient/plan/age -1
    {"site": 300},                                                          # 1013 office -1
    {"period": None},                                                       # 1014 period_null
    {"date": dt.date(2019, 11, 30)},                                        # 1015 date_outside_calendar
    {"source": None},                                                       # 1016 source_unknown
    {"coverage": 901},                                                      # 1017 patient_unknown
    {"tooth": "19"},                                                        # 1018 invalid tooth
    {"tooth": "19", "period": None},                                        # 1019 rejected, not invalid
    {"tooth": "99999999999"},                                               # 1020 invalid tooth
    {"date": dt.date(2024, 3, 16)},                                         # 1021 new office version
]


@pytest.fixture()
def loaded(spark, scratch):
    source = write_sources(spark, f"{scratch}/src", _world(VARIATIONS))
    wh = Warehouse(spark, f"{scratch}/wh")
    for table in D.SOURCED:
        D.load_sourced(spark, source, wh, table, B1, B1)
    D.load_sourced(spark, source, wh, "office_dim", B2, B2)
    for table in D.GENERATED:
        D.load_generated(wh, table)
    metrics = FA.load_facts(spark, source, wh)
    return source, wh, metrics


def _without_ids(rows):
    """Fact rows less their surrogate id, which a different load order may number differently."""
    return sorted(tuple(r)[1:] for r in rows)


def _facts(wh):
    return sorted(wh.read_facts().collect(), key=lambda r: (r["benefit_order_detail_id"], r["professional_dim_id"]))


def test_fact_values_and_lookups(spark, loaded):
    source, wh, metrics = loaded
    facts = _facts(wh)
    by_line = {}
    for f in facts:
        by_line.setdefault(f["benefit_order_detail_id"], []).append(f)
    base = by_line[1000][0]
    assert base["invoiced_amount"] == Decimal("100.00") and base["quantity"] == 1
    assert base["date_id"] == 1567 and base["period_dim_id"] == 1553 and base["piece_face_sector_id"] == 8
    assert by_line[1001][0]["invoiced_amount"] == Decimal("85.00")
    assert by_line[1002][0]["invoiced_amount"] == Decimal("-20.00")
    assert by_line[1003][0]["invoiced_amount"] == Decimal("1.01")
    assert [f["invoiced_amount"] for f in by_line[1004]] == [Decimal("90.00"), Decimal("90.00")]
    assert [f["invoiced_amount"] for f in by_line[1005]] == [Decimal("80.00")]
    for missing in (1006, 1007, 1008, 1009):
        assert missing not in by_line
    assert 1010 in by_line
    assert by_line[1011][0]["professional_dim_id"] == -1
    no_cover = by_line[1012][0]
    assert (no_cover["patient_dim_id"], no_cover["health_entity_dim_id"], no_cover["patient_age_id"]) == (-1, -1, -1)
    assert by_line[1013][0]["office_dim_id"] == -1
    for rejected in (1014, 1015, 1016, 1017, 1019):
        assert rejected not in by_line
    assert by_line[1018][0]["piece_face_sector_id"] == -2
    assert by_line[1020][0]["piece_face_sector_id"] == -2
    old_office, new_office = base["office_dim_id"], by_line[1021][0]["office_dim_id"]
    assert old_office != new_office and -1 not in (old_office, new_office)
    assert metrics.invalid_tooth_facts == 2
    assert metrics.new_facts == len(facts) - 2
    reasons = {r["line_id"]: r["reason"] for r in wh.read_quarantine().collect()}
    assert reasons == {
        1014: "period_null", 1015: "date_outside_calendar", 1016: "source_unknown",
        1017: "patient_unknown", 1019: "period_null",
    }
    ids = [f["benefit_order_detail_fact_id"] for f in facts]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_rerun_adds_nothing_and_ignores_edits(spark, loaded, scratch):
    source, wh, _ = loaded
    before = _facts(wh)
    again = FA.load_facts(spark, source, wh)
    assert again.new_facts == 0 and again.invalid_tooth_facts == 0
    edited = _world([dict(v, amount=Decimal("555")) if i == 0 else v for i, v in enumerate(VARIATIONS)])
    edited_dir = write_sources(spark, f"{scratch}/edited", edited)
    FA.load_facts(spark, edited_dir, wh)
    assert _facts(wh) == before


def test_stop_before_commit_then_rerun(spark, loaded, scratch):
    source, wh, _ = loaded
    complete = _facts(wh)
    fresh = Warehouse(spark, f"{scratch}/wh2")
    for table in D.SOURCED:
        D.load_sourced(spark, source, fresh, table, B1, B1)
    D.load_sourced(spark, source, fresh, "office_dim", B2, B2)
    for table in D.GENERATED:
        D.load_generated(fresh, table)
    FA.load_facts(spark, source, fresh, commit=False)
    assert fresh.read_facts().count() == 0
    FA.load_facts(spark, source, fresh)
    FA.load_facts(spark, source, fresh)
    assert _without_ids(_facts(fresh)) == _without_ids(complete)


def test_null_amount_fails_and_writes_nothing(spark, scratch):
    world = _world([{}, {"amount": None}])
    source = write_sources(spark, f"{scratch}/src", world)
    wh = Warehouse(spark, f"{scratch}/wh")
    for table in D.SOURCED:
        D.load_sourced(spark, source, wh, table, B1, B1)
    for table in D.GENERATED:
        D.load_generated(wh, table)
    with pytest.raises(Exception):
        FA.load_facts(spark, source, wh)
    assert wh.read_facts().count() == 0


def test_net_invoiced_lines_matches_fact_grain(spark, scratch):
    source = write_sources(spark, f"{scratch}/src", _world(VARIATIONS))
    rows = {(r["line_id"], r["professional_id"]): r for r in FA.net_invoiced_lines(spark, source).collect()}
    assert rows[(1001, 10)]["net_amount"] == Decimal("85.00")
    assert rows[(1004, 10)]["net_amount"] == rows[(1004, 11)]["net_amount"] == Decimal("90.00")
    assert rows[(1005, 10)]["net_amount"] == Decimal("80.00")
    assert rows[(1011, -1)]["quantity"] == 1
    assert not any(k[0] in (1006, 1007, 1008, 1009) for k in rows)


def test_key_audit_finds_broken_keys(spark, loaded):
    from pyspark.sql import functions as F

    from cuspide.operators.generators import period_dim
    from cuspide.plans.audits import fact_key_audit, warehouse_key_checks

    _, wh, _ = loaded
    assert all(r["offending_rows"] == 0 for r in warehouse_key_checks(wh).collect())
    facts = wh.read_facts()
    tables = {t: wh.read(t) for t in D.SOURCED + D.GENERATED}
    tables["period_dim"] = period_dim(tables["time_dim"])
    one = facts.filter("benefit_order_detail_id = 1000")
    broken = facts.unionByName(one.withColumn("patient_dim_id", F.lit(424242))).unionByName(
        one.withColumn("quantity", F.lit(None).cast("int"))
    )
    found = {r["check_name"]: r["offending_rows"] for r in
             fact_key_audit(broken, tables, "benefit_order_detail_fact_id").collect()}
    assert found["duplicate_key"] == 1 and found["missing_patient_dim"] == 1 and found["null_value"] == 1
    assert found["missing_office_dim"] == 0


@pytest.mark.parametrize("half_open", [False, True])
def test_version_change_at_midnight(spark, scratch, half_open):
    world = _world([{}])
    midnight_change = ts("2024-03-15 00:00")
    world["sites"].append(dict(site_id=200, parent_site=100, city=1000, company_address="Calle 1",
                               company_name="Norte III", extracted_at=midnight_change))
    world["sites"] = [s for s in world["sites"] if s["extracted_at"] != B2]
    source = write_sources(spark, f"{scratch}/src", world)
    wh = Warehouse(spark, f"{scratch}/wh")
    for table in D.SOURCED:
        D.load_sourced(spark, source, wh, table, B1, B1)
    D.load_sourced(spark, source, wh, "office_dim", midnight_change, midnight_change)
    for table in D.GENERATED:
        D.load_generated(wh, table)
    FA.load_facts(spark, source, wh, half_open=half_open)
    offices = {r["office_dim_id"]: r["name"] for r in wh.read("office_dim").collect()}
    names = sorted(offices[f["office_dim_id"]] for f in wh.read_facts().collect())
    assert names == (["Norte III"] if half_open else ["Norte", "Norte III"])


def test_large_loads_join_each_table_once(spark, scratch):
    source = write_sources(spark, f"{scratch}/src", _world(VARIATIONS))
    lines = FA._in_window(FA.read_source(spark, source, "order_lines"), FA.SHIPPED_WINDOW)
    few = FA.staged_fact_rows(spark, source, lines, few=True)
    most = FA.staged_fact_rows(spark, source, lines, few=False)
    assert sorted(map(repr, most.collect())) == sorted(map(repr, few.collect()))
    plan = most._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan


def test_small_window_reads_only_its_own_orders_and_links(spark, scratch, monkeypatch):
    days = [dt.date(2024, 3, 10)] * 9 + [dt.date(2024, 4, 2)]
    source = write_sources(spark, f"{scratch}/src", _world([{"date": day} for day in days]))
    wh = FA._loaded_warehouse(spark, source, f"{scratch}/wh")
    staged, few = FA.staged_fact_rows, []
    monkeypatch.setattr(FA, "staged_fact_rows", lambda *a: few.append(a[3]) or staged(*a))
    march = FA.load_facts(spark, source, wh, (dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    april = FA.load_facts(spark, source, wh, (dt.date(2024, 4, 1), dt.date(2024, 4, 30)))
    assert few == [False, True]
    assert (march.new_facts, april.new_facts) == (9, 1)


def test_key_audit_does_not_multiply_fact_rows(spark, loaded):
    from cuspide.operators.generators import period_dim
    from cuspide.plans.audits import fact_key_audit

    _, wh, _ = loaded
    tables = {t: wh.read(t) for t in D.SOURCED + D.GENERATED}
    tables["period_dim"] = period_dim(tables["time_dim"])
    audit = fact_key_audit(wh.read_facts(), tables, "benefit_order_detail_fact_id")
    assert "explode" not in audit._jdf.queryExecution().optimizedPlan().toString()


def test_members_are_looked_up_before_they_meet_the_lines(spark, loaded):
    source, wh, _ = loaded
    lines = FA._in_window(FA.read_source(spark, source, "order_lines"), FA.SHIPPED_WINDOW)
    staged = FA.staged_fact_rows(spark, source, lines, few=False, warehouse=wh)
    for dim, key in (("patient_dim", "patient_id"), ("professional_dim", "professional_id")):
        ids = {r[key]: r[f"{dim}_id"] for r in wh.read(dim).collect()}
        rows = staged.select(key, f"{dim}_id").collect()
        assert rows and all(r[1] == ids.get(r[0]) for r in rows)


def test_only_suspect_values_are_joined_with_their_requests(spark, scratch):
    def suspect(name, line):
        source = write_sources(spark, f"{scratch}/{name}", _world([{}, line]))
        lines = FA.read_source(spark, source, "order_lines")
        return FA._may_have_problems(lines, FA.live_deductions(spark, source))

    assert not suspect("plain", {"requests": [("20", False)]})
    assert suspect("no-amount", {"amount": None})
    assert suspect("many", {"quantity": Decimal(2**31)})
    # Neither value is too large, but their difference is.
    assert suspect("difference", {"amount": Decimal("-50000000"), "requests": [("50000000", False)]})
    assert suspect("request", {"amount": Decimal("-30000000"), "requests": [("70000000", False)]})


def test_sector_numbers_are_recognised_without_casts(spark):
    from cuspide.functions.tooth import tooth_location

    teeth = ["1", "06", " 3 ", "7", "0", "11", "SM", "", None, "1x", "99999999999"]
    rows = spark.createDataFrame([(t, None, None) for t in teeth], "tooth_piece string, tooth_face string, tooth_sector string")
    located = rows.select("tooth_piece", *tooth_location())
    assert "cast" not in located._jdf.queryExecution().optimizedPlan().toString().lower()
    found = {r.tooth_piece: (r.piece, r.sector) for r in located.collect()}
    none, no_sector = "Sin pieza", "Sin sector"
    assert found == {
        "1": (none, "SD"), "06": (none, no_sector), " 3 ": (none, "SI"), "7": ("7", no_sector), "0": ("0", no_sector),
        "11": ("11", no_sector), "SM": (none, "SA"), "": (none, no_sector), None: (none, no_sector),
        "1x": ("1x", no_sector), "99999999999": ("99999999999", no_sector),
    }
