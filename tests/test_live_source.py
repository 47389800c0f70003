"""Refreshes from a source that isn't a folder of exports and changes while it is used.  All rows are made up."""

import pickle

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from cuspide.plans import extracts
from cuspide.sources.frozen import copied_tables, freeze
from cuspide.sources.schemas import SOURCES
from tests.conftest import ts
from tests.test_fact_load import _world


@pytest.fixture()
def ledger(spark, scratch):
    """A function that stores tables, and the source that reads them."""

    class Ledger(DataSource):
        """A source system whose tables are pickled rows, read anew by every query."""

        @classmethod
        def name(cls):
            return "ledger"

        def reader(self, schema):
            path = self.options["path"]

            class Reader(DataSourceReader):
                def read(self, partition):
                    with open(path, "rb") as f:
                        yield from pickle.load(f)

            return Reader()

    spark.dataSource.register(Ledger)

    def store(tables):
        for name, schema in SOURCES.items():
            with open(f"{scratch}/{name}", "wb") as f:
                pickle.dump([tuple(row.get(c.name) for c in schema.fields) for row in tables.get(name, [])], f)

    def source(name):
        return spark.read.format("ledger").schema(SOURCES[name]).option("path", f"{scratch}/{name}").load()

    return store, source


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_extracts_read_any_source_and_the_copy_never_changes(spark, scratch, ledger):
    store, source = ledger
    world = _world([{}, {"professionals": [10, 10]}])
    world["entities"].append(world["entities"][1])
    store(world)
    every = (
        extracts.extract_health_plans, extracts.extract_nomenclators, extracts.extract_patients,
        extracts.extract_professionals, extracts.extract_offices, extracts.extract_sources, extracts.extract_order_details,
    )
    before = [rows(extract(spark, source)) for extract in every]
    assert all(before)
    copy = freeze(spark, source, f"{scratch}/copies")
    listed = {r[0]: tuple(r)[1:] for r in copied_tables(spark, copy).selectExpr("source_table", "rows", "string(newest)").collect()}
    assert len(listed) == 12
    assert listed["entities"] == (5, "2019-11-30 23:00:00")
    assert listed["line_professionals"] == (3, None)
    assert listed["reinvoicing_requests"] == (0, None)

    store({})
    assert [rows(extract(spark, copy)) for extract in every] == before
    assert freeze(spark, source, f"{scratch}/copies") == copy
    assert not any(rows(extract(spark, source)) for extract in every)


def test_incomplete_copy_is_never_used(spark, scratch, ledger):
    store, source = ledger
    store(_world([{}]))

    def failing(name):
        if name == "order_lines":
            raise ConnectionError("the source went away")
        return source(name)

    with pytest.raises(ConnectionError):
        freeze(spark, failing, f"{scratch}/copies")
    store(_world([{}, {}]))
    copy = freeze(spark, source, f"{scratch}/copies")
    assert {r.source_table: r.rows for r in copied_tables(spark, copy).collect()}["benefit_orders"] == 2


def _late_world():
    """Lines 1000 and 1001 are known at the first instant that has lines, 1002 a year later; 1003 has no known source."""
    world = _world([{"requests": [("10", False)]}, {"requests": [("7", False)]}, {}, {"source": 9}])
    lines, requests = world["order_lines"], world["reinvoicing_requests"]
    for line, recorded in zip(lines, ("2024-03-15 10:00", "2024-03-15 12:00", "2024-03-16 10:00", "2024-03-14 10:00")):
        line["recorded_at"] = ts(recorded)
    requests[0]["requested_at"], requests[1]["requested_at"] = ts("2024-03-15 11:00"), ts("2024-03-15 12:01")
    world["entities"].append({**world["entities"][2], "first_name": "Luisa", "extracted_at": ts("2025-03-01 12:00")})
    return world
