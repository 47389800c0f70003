import datetime as dt

from pyspark.sql import functions as F

from cuspide.functions.tooth import legal_teeth
from cuspide.operators import generators


def _day(time, date):
    return time.filter(F.col("date") == F.lit(date)).first()


def test_calendar_size_and_unknown_day(spark):
    time = generators.time_dim(spark)
    assert time.count() == 11355
    unknown = time.filter("time_dim_id = -1").first()
    assert unknown["date"] == dt.date(1900, 1, 1)
    assert unknown["month_name"] == "Desconocido" and unknown["season"] == -1
    assert time.select("time_dim_id").distinct().count() == 11355


def test_calendar_known_days(spark):
    time = generators.time_dim(spark).cache()
    # date: (id, weekday, ISO week, week of month, 4-month, 3-month, 2-month, season)
    expected = {
        dt.date(2019, 12, 1): (1, 7, 48, 1, 3, 4, 6, 1),
        dt.date(2019, 12, 2): (2, 1, 49, 2, 3, 4, 6, 1),
        dt.date(2019, 12, 30): (30, 1, 1, 2, 3, 4, 6, 1),
        dt.date(2020, 2, 29): (91, 6, 9, 5, 1, 1, 1, 1),
        dt.date(2021, 1, 1): (398, 5, 53, 1, 1, 1, 1, 1),
        dt.date(2021, 1, 4): (401, 1, 1, 2, 1, 1, 1, 1),
        dt.date(2024, 3, 15): (1567, 5, 11, 3, 1, 1, 2, 2),
        dt.date(2050, 12, 31): (11354, 6, 52, 5, 3, 4, 6, 1),
    }
    for day, values in expected.items():
        row = _day(time, day)
        got = (
            row["time_dim_id"], row["weekday"], row["week_of_the_year"], row["week_of_the_month"],
            row["four_month_period"], row["three_month_period"], row["two_month_period"], row["season"],
        )
        assert got == values, day


def test_calendar_labels(spark):
    time = generators.time_dim(spark)
    row = _day(time, dt.date(2024, 3, 15))
    assert row["date_name"] == "15/03/2024"
    assert row["month_name"] == "Marzo" and row["weekday_name"] == "Viernes"
    assert row["season_name"] == "Otoño" and row["type_day"] == "Dia Laborable"
    assert row["four_month_period_name"] == "1er. Cuatrimestre"
    assert row["three_month_period_name"] == "1er. Trimestre"
    assert row["two_month_period_name"] == "2do. bimestre"
    assert row["week_of_the_month_name"] == "Semana 3 del mes"
    assert row["week_of_the_year_name"] == "Semana 11 del año"
    january = _day(time, dt.date(2020, 1, 10))
    assert january["two_month_period_name"] == "1er. Bimestre"
    december = _day(time, dt.date(2020, 12, 10))
    assert december["four_month_period_name"] == "3er. Cuatrimestre"
    assert december["two_month_period_name"] == "6to. bimestre"


def test_period_dimension(spark):
    periods = generators.period_dim(generators.time_dim(spark)).collect()
    assert len(periods) == 374
    first = periods[0]
    assert tuple(first) == (-1, dt.date(1900, 1, 1), -1, -1, "Desconocido", "01/1900")
    january = [p for p in periods if p["year"] == 2020 and p["month"] == 1][0]
    assert tuple(january) == (32, dt.date(2020, 1, 1), 2020, 1, "Enero", "01/2020")
    assert [p["period_dim_id"] for p in periods] == sorted(p["period_dim_id"] for p in periods)


def test_age_dimension(spark):
    ages = {r["age"]: r for r in generators.age_dim(spark).collect()}
    assert len(ages) == 102
    # age: (id, 5-year band, label, 10-year band, label, stage, stage name)
    expected = {
        0: (1, 1, "0-4", 1, "0-9", 1, "Niñez"),
        12: (13, 3, "10-14", 2, "10-19", 1, "Niñez"),
        13: (14, 3, "10-14", 2, "10-19", 2, "Adolescencia"),
        20: (21, 5, "20-24", 3, "20-29", 3, "Adultez"),
        65: (66, 14, "65-69", 7, "60-69", 4, "Tercera Edad"),
        100: (101, 21, "100-104", 11, "100-109", 4, "Tercera Edad"),
        -1: (-1, -1, "Desconocido", -1, "Desconocido", -1, "Desconocido"),
    }
    for age, values in expected.items():
        r = ages[age]
        got = (r["age_dim_id"], r["range_5"], r["range_5_name"], r["range_10"], r["range_10_name"],
               r["life_stage"], r["life_stage_name"])
        assert got == values, age


def test_tooth_location_dimension(spark):
    dim = generators.piece_face_sector_dim(spark).collect()
    assert len(dim) == 6792
    ids = [r["piece_face_sector_id"] for r in dim]
    assert len(set(ids)) == len(ids)
    by_id = {r["piece_face_sector_id"]: tuple(r)[1:] for r in dim}
    assert by_id[-2] == ("Inválido", "Inválido", "Inválido")
    assert by_id[1] == ("Sin pieza", "Sin caras", "Sin sector")
    assert [by_id[i][2] for i in range(2, 8)] == ["SA", "SD", "SI", "IA", "ID", "II"]
    assert by_id[8] == ("11", "Sin caras", "Sin sector")
    assert by_id[61] == ("11", "D", "Sin sector")
    assert len(legal_teeth()) == 53
    triples = {tuple(r)[1:] for r in dim}
    assert ("99", "DILMOPV", "Sin sector") in triples
    assert ("11", "MO", "Sin sector") in triples
    assert ("11", "OM", "Sin sector") not in triples
