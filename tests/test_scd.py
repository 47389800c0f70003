import datetime as dt

from pyspark.sql import functions as F

from cuspide.operators.keys import assign_surrogate_keys
from cuspide.operators.scd import merge_dimension
from cuspide.plans.dimensions import SPECS
from cuspide.sources.schemas import WAREHOUSE

UTC = dt.timezone.utc
T = dt.datetime(2023, 6, 15, 12, 0, tzinfo=UTC)
SPEC = SPECS["nomenclator_dim"]


def _stage(spark, rows):
    """Staged procedure codes: (key, insurer name, description, site)."""
    records = [(k, desc, "C1", 10, "Chapter", "Cat", insurer, site) for k, insurer, desc, site in rows]
    return spark.createDataFrame(
        records,
        "nomenclator_id long, description string, code string, chapter long, chapter_name string,"
        " category string, health_entity string, site long",
    )


def _open(rows):
    return {r["nomenclator_id"]: r for r in rows if r["timestamp_to"].year == 9999 and r["nomenclator_id"] > 0}


def test_hybrid_merge_actions(spark):
    empty = spark.createDataFrame([], WAREHOUSE["nomenclator_dim"])
    first = merge_dimension(empty, _stage(spark, [(k, "A", "x", 1) for k in range(1, 8)]), SPEC, T - dt.timedelta(days=365))
    base = spark.createDataFrame(first.rows.collect(), WAREHOUSE["nomenclator_dim"]).cache()
    assert base.count() == 8 and first.new == 7
    before = {r["nomenclator_id"]: r["nomenclator_dim_id"] for r in base.collect()}

    second_stage = _stage(
        spark,
        [(1, "A", "x", 1), (2, "A", "y", 2), (3, "B", "x", 2), (4, "B", "y", 1), (5, "A", "x", 2),
         (7, "A", None, 1), (8, "A", "x", 1)],
    )
    second = merge_dimension(base, second_stage, SPEC, T)
    assert (second.updated, second.versioned, second.new) == (1, 2, 1)
    rows = second.rows.collect()
    assert len(rows) == 11
    current = _open(rows)
    assert current[2]["description"] == "y" and current[2]["site"] == 1
    assert current[2]["nomenclator_dim_id"] == before[2]
    for key in (3, 4):
        closed = [r for r in rows if r["nomenclator_id"] == key and r["timestamp_to"].year != 9999]
        assert len(closed) == 1 and closed[0]["timestamp_to"].replace(tzinfo=UTC) == T
        assert closed[0]["health_entity"] == "A" and closed[0]["description"] == "x"
        assert current[key]["timestamp_from"].replace(tzinfo=UTC) == T
        assert current[key]["nomenclator_dim_id"] != before[key]
    assert current[4]["description"] == "y"
    assert current[5]["site"] == 1 and current[6]["description"] == "x"
    assert current[7]["description"] == "x"
    assert current[8]["timestamp_from"].year == 1900
    ids = [r["nomenclator_dim_id"] for r in rows]
    assert len(set(ids)) == len(ids)

    again = merge_dimension(
        spark.createDataFrame(rows, WAREHOUSE["nomenclator_dim"]), second_stage, SPEC, T + dt.timedelta(days=1)
    )
    assert (again.updated, again.versioned, again.new) == (0, 0, 0)
    assert sorted(map(tuple, again.rows.collect())) == sorted(map(tuple, rows))


def test_type1_keeps_site_and_ids(spark):
    spec = SPECS["patient_dim"]
    stage1 = spark.createDataFrame(
        [(1, "Ana", "Paz", "Femenino", "Ana Paz", 10), (2, "Luis", "Gil", "Masculino", "Luis Gil", 11)],
        "patient_id long, first_name string, last_name string, gender string, full_name string, site long",
    )
    first = merge_dimension(spark.createDataFrame([], WAREHOUSE["patient_dim"]), stage1, spec)
    dim = spark.createDataFrame(first.rows.collect(), WAREHOUSE["patient_dim"])
    stage2 = spark.createDataFrame(
        [(1, "Ana", "Paz", "Masculino", "Ana Paz", 99), (3, "Eva", "Sol", "Femenino", "Eva Sol", 12)],
        "patient_id long, first_name string, last_name string, gender string, full_name string, site long",
    )
    second = merge_dimension(dim, stage2, spec)
    assert (second.updated, second.versioned, second.new) == (1, 0, 1)
    rows = {r["patient_id"]: r for r in second.rows.collect()}
    assert rows[1]["gender"] == "Masculino" and rows[1]["site"] == 10
    assert rows[2]["first_name"] == "Luis"
    assert rows[-1]["first_name"] == "Desconocido"
    old_ids = {r["patient_id"]: r["patient_dim_id"] for r in dim.collect()}
    assert rows[1]["patient_dim_id"] == old_ids[1] and rows[2]["patient_dim_id"] == old_ids[2]
    assert rows[3]["patient_dim_id"] > max(old_ids.values())


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    four = assign_surrogate_keys(rows, "sk", ["k"], start_after=100, partitions=4)
    nine = assign_surrogate_keys(rows, "sk", ["k"], start_after=100, partitions=9)
    a = sorted((r["k"], r["sk"]) for r in four.collect())
    b = sorted((r["k"], r["sk"]) for r in nine.collect())
    assert a == b
    assert [sk for _, sk in a] == list(range(101, 5101))
