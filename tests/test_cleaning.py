import datetime as dt

from pyspark.sql import functions as F

from cuspide.functions import cleaning as C
from cuspide.functions.tooth import tooth_location
from cuspide.operators.generators import piece_face_sector_dim


def test_canonical_plan_name(spark):
    df = spark.createDataFrame([(" único ",), ("Unico",), ("ÚNICO",), (" Plan 210 ",), (None,)], "name string")
    got = [r[0] for r in df.select(C.canonical_plan_name("name")).collect()]
    assert got == ["ÚNICO", "ÚNICO", "ÚNICO", " Plan 210 ", None]


def test_full_name_and_trim(spark):
    df = spark.createDataFrame(
        [(" Ana ", "Paz"), ("Ana", None), ("", ""), (None, None)], "first string, last string"
    )
    got = [r[0] for r in df.select(C.full_name("first", "last")).collect()]
    assert got == ["Ana  Paz", "Desconocido", "", "Desconocido"]
    trimmed = [r[0] for r in df.select(C.text_or_unknown("first", trim=True)).collect()]
    assert trimmed == ["Ana", "Ana", "", "Desconocido"]


def test_gender(spark):
    df = spark.createDataFrame([("M",), (" M ",), ("F",), ("m",), ("",), (None,), ("X",)], "g string")
    got = [r[0] for r in df.select(C.decode_gender("g")).collect()]
    assert got == ["Masculino", "Masculino", "Femenino", "Femenino", "Femenino", "Femenino", "Femenino"]


def test_age_at_service(spark):
    d = dt.date
    cases = [
        (d(1990, 6, 15), d(2024, 6, 14), 33),
        (d(1990, 6, 15), d(2024, 6, 15), 34),
        (d(2000, 2, 29), d(2021, 2, 28), 20),
        (d(2000, 2, 29), d(2021, 3, 1), 21),
        (d(1924, 3, 1), d(2024, 3, 1), 100),
        (d(1923, 3, 1), d(2024, 3, 1), -1),
        (None, d(2024, 3, 1), -1),
        (d(2024, 9, 1), d(2024, 3, 1), 0),
        (d(2025, 9, 1), d(2024, 3, 1), -1),
        (d(2027, 1, 1), d(2024, 3, 1), -2),
    ]
    df = spark.createDataFrame([(b, s) for b, s, _ in cases], "birth date, served date")
    got = [r[0] for r in df.select(C.age_at_service("birth", "served")).collect()]
    assert got == [age for _, _, age in cases]


def test_net_amount_rounding(spark):
    df = spark.createDataFrame(
        [("100.0000", "15.0000"), ("1.0050", None), ("100.0000", "120.0000"), ("-1.0050", None)],
        "amount string, deducted string",
    ).select(F.col("amount").cast("decimal(18,4)").alias("a"), F.col("deducted").cast("decimal(28,4)").alias("r"))
    got = [str(r[0]) for r in df.select(C.net_amount("a", "r")).collect()]
    assert got == ["85.00", "1.01", "-20.00", "-1.01"]
    qty = spark.createDataFrame([("2.5",), ("1.4999",), ("-2.5",)], "q string").select(
        C.whole_quantity(F.col("q").cast("decimal(18,4)"))
    )
    assert [r[0] for r in qty.collect()] == [3, 1, -3]


# (piece, face, sector) -> (piece, faces, sector, key): "valid" or the member id.
TOOTH_CASES = [
    (("11", "OM", None), ("11", "MO", "Sin sector", "valid")),
    ((" 11 ", "VVD", "SA"), ("11", "DV", "Sin sector", "valid")),
    (("99", "VPOMLID", None), ("99", "DILMOPV", "Sin sector", "valid")),
    ((None, None, None), ("Sin pieza", "Sin caras", "Sin sector", 1)),
    (("", "", ""), ("Sin pieza", "Sin caras", "Sin sector", 1)),
    (("03", None, None), ("Sin pieza", "Sin caras", "Sin sector", 1)),
    (("1", None, None), ("Sin pieza", "Sin caras", "SD", 3)),
    (("5", None, "SD"), ("Sin pieza", "Sin caras", "IA", 5)),
    (("MI", None, None), ("Sin pieza", "Sin caras", "IA", 5)),
    (("SM", None, None), ("Sin pieza", "Sin caras", "SA", 2)),
    (("", None, "DS"), ("Sin pieza", "Sin caras", "SD", 3)),
    ((None, None, "II"), ("Sin pieza", "Sin caras", "II", 7)),
    (("11", " ", None), ("11", "Sin caras", "Sin sector", 8)),
    (("sd", None, None), ("Sin pieza", "Sin caras", "sd", -2)),
    (("7", None, None), ("7", "Sin caras", "Sin sector", -2)),
    (("19", None, None), ("19", "Sin caras", "Sin sector", -2)),
    (("11", "XO", None), ("11", "OX", "Sin sector", -2)),
    (("2", "O", None), ("Sin pieza", "O", "SA", -2)),
    ((None, "O", None), ("Sin pieza", "O", "Sin sector", -2)),
    (("1A", None, "SA"), ("1A", "Sin caras", "Sin sector", -2)),
    (("99999999999", None, None), ("99999999999", "Sin caras", "Sin sector", -2)),
]


def test_tooth_location_cases(spark):
    rows = [raw for raw, _ in TOOTH_CASES]
    df = spark.createDataFrame(rows, "tooth_piece string, tooth_face string, tooth_sector string")
    located = df.select(*tooth_location())
    dim = piece_face_sector_dim(spark).filter("piece_face_sector_id > 0")
    keyed = located.join(dim, ["piece", "faces", "sector"], "left").collect()
    lookup = {(r["piece"], r["faces"], r["sector"]): r["piece_face_sector_id"] for r in keyed}
    got = [tuple(r) for r in located.collect()]
    for (raw, expected), triple in zip(TOOTH_CASES, got):
        assert triple == expected[:3], raw
        key = lookup.get(triple)
        if expected[3] == "valid":
            assert key is not None and key > 7, raw
        elif expected[3] == -2:
            assert key is None, raw
        else:
            assert key == expected[3], raw


def test_utc_dates_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 15, 1, 30, tzinfo=dt.timezone.utc), dt.date(2024, 3, 10))],
            "at timestamp, served date",
        )
        row = df.select(
            C.utc_date("at").alias("day"),
            C.days_late("served", "at").alias("lag"),
            F.unix_seconds(C.utc_midnight("served")).alias("start"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["day"] == dt.date(2024, 3, 15) and row["lag"] == 5
    assert row["start"] == int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp())
