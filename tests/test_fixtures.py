"""Cleaning passes and reports on small hand-built tables (all rows made up for the test)."""

import pytest
from pyspark.sql import types as T

from scour.plans import golf, income, life

LIFE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("life_expectancy", T.StringType()), T.StructField("adult_mortality", T.IntegerType()),
    T.StructField("infant_deaths", T.IntegerType()), T.StructField("under_five_deaths", T.IntegerType()),
    T.StructField("bmi", T.DoubleType()), T.StructField("gdp", T.IntegerType()),
    T.StructField("schooling", T.DoubleType()),
])

LIFE_ROWS = [
    (1, "Arden", 2007, "Developing", "70.0", 100, 20.0, 1000),
    (2, "Arden", 2008, "", "", 110, 21.0, 1500),
    (3, "Arden", 2009, "Developing", "70.5", 120, 22.0, 2000),
    (4, "Arden", 2009, "Developing", "70.5", 120, 22.0, 2000),
    (5, "Brill", 2007, "Developed", "80.0", 50, 30.0, 4000),
    (6, "Brill", 2008, "", "", 40, 30.0, 4000),
    (7, "Brill", 2009, "Developed", "", 30, 30.0, 4000),
    (8, "Brill", 2010, "Developed", "82.0", 20, 30.0, 4000),
    (9, "Corva", 2007, "Developing", "0", 0, 0.0, 0),
    (10, "Corva", 2008, "Developed", "60.0", 200, 0.0, 0),
    (11, "Corva", 2010, "", "", 210, 0.0, 0),
    (12, "Corva", 2011, "Developing", "62.0", 220, 0.0, 0),
]


@pytest.fixture
def panel(spark):
    rows = [(r, c, y, s, le, am, 1, 1, bmi, gdp, 10.0) for r, c, y, s, le, am, bmi, gdp in LIFE_ROWS]
    return spark.createDataFrame(rows, LIFE_SCHEMA)


def test_life_clean(panel):
    out = {r.row_id: r for r in life.clean_life(panel).collect()}
    assert 4 not in out and len(out) == 11
    assert out[2].status == "Developing"
    assert out[6].status == "Developed"
    assert out[11].status == "Developing"
    assert out[2].life_expectancy == "70.2"  # 70.25 rounds half to even
    assert out[6].life_expectancy == "" and out[7].life_expectancy == ""
    assert out[11].life_expectancy == ""  # no 2009 row for Corva


def test_life_reports(panel):
    clean = life.clean_life(panel)
    assert [tuple(r) for r in life.life_range_by_country(clean).collect()] == [("Arden", 70.0, 70.5, 0.5)]
    assert [tuple(r) for r in life.life_by_year(clean).collect()] == [
        (2007, 75.0), (2008, 65.1), (2009, 70.5), (2010, 82.0), (2011, 62.0)
    ]
    band = life.life_by_gdp_band(clean).first()
    assert (band.high_gdp_count, band.low_gdp_count) == (6, 6)
    assert band.high_gdp_life == pytest.approx(50.45) and band.low_gdp_life == pytest.approx(43.7)
    status = {r.status: (r.countries, r.avg_life) for r in life.life_by_status(clean).collect()}
    assert status == {"Developing": (2, 45.4), "Developed": (2, 44.4)}
    running = [(r.country, r.rolling_total) for r in life.cumulative_mortality(clean).orderBy("country", "year").collect()]
    assert running[:3] == [("Arden", 100), ("Arden", 210), ("Arden", 330)]
    assert [t for c, t in running if c == "Corva"] == [0, 200, 410, 630]


def test_life_changes(panel):
    got = {r.rule: r.rows for r in life.life_clean_changes(panel).collect()}
    assert got == {"duplicate_removed": 1, "status_developing": 2, "status_developed": 1, "life_filled": 1}


INCOME_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("state_code", T.IntegerType()), T.StructField("state_name", T.StringType()),
    T.StructField("state_ab", T.StringType()), T.StructField("county", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("place", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("primary", T.StringType()),
    T.StructField("zip_code", T.IntegerType()), T.StructField("area_code", T.IntegerType()),
    T.StructField("aland", T.LongType()), T.StructField("awater", T.LongType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType()),
])
STATS_SCHEMA = "id long, state_name string, mean long, median long, stdev long, sum_w double"


@pytest.fixture
def locations(spark):
    rows = [
        (1, 10, "Alabama", "Autauga County", "Vinemont", "", "Town", 100, 10),
        (2, 10, "Alabama", "Autauga County", "Vinemont", "", "Town", 100, 10),
        (3, 11, "alabama", "Pike County", "Troy", "Troy", "CPD", 200, 0),
        (4, 12, "georia", "Bibb County", "Macon", "Macon", "Boroughs", 0, None),
        (5, 13, "Georgia", "Bibb County", "", "Payne", "Borough", 3000000000, 50),
    ]
    full = [(r, i, 1, s, "XX", co, ci, p, t, "Track", 1, 1, al, aw, 0.0, 0.0) for r, i, s, co, ci, p, t, al, aw in rows]
    return spark.createDataFrame(full, INCOME_SCHEMA)


@pytest.fixture
def statistics(spark):
    rows = [(10, "x", 50000, 40000, 1, 1.0), (11, "x", 60001, 50000, 1, 1.0), (12, "x", 0, 0, 0, 0.0),
            (13, "x", 70000, 65000, 1, 1.0), (99, "x", 80000, 70000, 1, 1.0)]
    return spark.createDataFrame(rows, STATS_SCHEMA)


def test_income_clean(locations):
    out = {r.row_id: r for r in income.clean_income(locations).collect()}
    assert sorted(out) == [1, 3, 4, 5]
    assert out[1].place == "Autaugaville"
    assert out[3].type == "CPD" and out[3].state_name == "Alabama"
    assert out[4].state_name == "Georgia" and out[4].type == "Borough"


def test_income_snapshot_rules(locations):
    out = {r.row_id: r for r in income.clean_income_snapshot(locations, "2026-01-01 00:00:00").collect()}
    assert sorted(out) == [1, 3, 4, 5]
    assert {r.state_name for r in out.values()} == {"ALABAMA", "GEORGIA"}
    assert [out[i].type for i in (1, 3, 4, 5)] == ["Town", "CDP", "Borough", "Borough"]
    assert out[5].city == ""


def test_income_reports(locations, statistics):
    clean = income.clean_income(locations)
    assert [tuple(r) for r in income.top_states_by_land(clean).collect()] == [
        ("Georgia", 3000000000, 50), ("Alabama", 300, 10)
    ]
    detail = income.income_detail(clean, statistics)
    assert sorted(r.id for r in detail.collect()) == [10, 11, 13]
    assert [tuple(r) for r in income.lowest_income_states(detail).collect()] == [
        ("Alabama", 55000.5, 45000.0), ("Georgia", 70000.0, 65000.0)
    ]
    assert income.income_by_type(detail).count() == 0
    assert sorted((r.type, r.count_type) for r in income.income_by_type(detail, min_count=0).collect()) == [
        ("Borough", 1), ("CPD", 1), ("Town", 1)
    ]
    by_city = [tuple(r) for r in income.income_by_city(clean, statistics).collect()]
    assert len(by_city) == 4 and by_city[-1] == ("Georgia", "Macon", 0.0, 0.0)


def test_income_changes(locations):
    got = {r.rule: r.rows for r in income.income_clean_changes(locations).collect()}
    assert got == {"duplicate_removed": 1, "state_georia": 1, "state_alabama": 1,
                   "place_autaugaville": 1, "type_borough": 1}


ROUNDS_SCHEMA = "course string, date string, hole int, score int, fairway_hit string, gir string, putts int"
COURSES_SCHEMA = "course string, hole int, par int, length int, tee string"
SOUTH = "Upchurch River Valley (South)"


@pytest.fixture
def courses(spark):
    return spark.createDataFrame(
        [("North", 1, 4, 350, "Yellow"), ("North", 2, 3, 150, "Yellow"), ("North", 3, 5, 501, "Yellow"),
         (SOUTH, 1, 4, 300, "Yellow")], COURSES_SCHEMA)


@pytest.fixture
def scores(spark):
    return spark.createDataFrame(
        [("North", "05/03/2024", 1, 5, "Y", "N", 2), ("North", "5/3/2024", 1, 5, "Y", "N", 2),
         ("North", "05/03/2024", 2, 3, "", "Y", None), ("North", "05/03/2024", 33, 7, "M", "M", 5),
         ("Upchurch River Valley (Soth)", "12/10/2027", 1, 4, "y", "n", 6)], ROUNDS_SCHEMA)


def test_rounds_clean(scores):
    out = golf.clean_rounds(scores).orderBy("course", "hole").collect()
    assert len(out) == 4
    by_hole = {(r.course, r.hole): r for r in out}
    assert [by_hole[k].putts for k in [("North", 1), ("North", 2), ("North", 3), (SOUTH, 1)]] == [2, None, 3, 6]
    assert [by_hole[k].fairway_hit for k in [("North", 1), ("North", 2), ("North", 3), (SOUTH, 1)]] == ["Y", None, "N", "y"]
    assert str(by_hole[(SOUTH, 1)].date) == "2024-10-12"
    assert by_hole[("North", 3)].id == "North3"


def test_rounds_weekly_rules(scores):
    out = golf.clean_new_rounds(scores).collect()
    assert len(out) == 4
    assert sorted(r.putts for r in out if r.putts is not None) == [2, 4, 4]
    assert sorted((r.fairway_hit or "-") for r in out) == ["-", "M", "Y", "Y"]
    assert {r.hole for r in out} == {1, 2, 33}


def test_golf_reports(scores, courses):
    clean = golf.clean_rounds(scores)
    assert [(r.course, str(r.date), r.to_par) for r in golf.score_to_par(clean, courses).collect()] == [
        (SOUTH, "2024-10-12", 0), ("North", "2024-03-05", 3)
    ]
    assert [tuple(r) for r in golf.score_by_par(clean, courses).collect()] == [(3, 3.0), (4, 4.5), (5, 7.0)]
    assert [tuple(r) for r in golf.length_by_course(courses).collect()] == [(SOUTH, 300.0), ("North", 333.67)]
    assert [tuple(r) for r in golf.length_by_par(courses).collect()] == [(3, 150.0), (4, 325.0), (5, 501.0)]


def test_rounds_changes(scores):
    got = {r.rule: r.rows for r in golf.rounds_clean_changes(scores).collect()}
    assert got == {"course_renamed": 1, "date_unparseable": 0, "date_2027_fixed": 1, "hole_33_fixed": 1,
                   "fairway_m_fixed": 1, "gir_m_fixed": 1, "fairway_blank_nulled": 1, "putts_5_fixed": 1,
                   "duplicate_removed": 1}


def test_audit_rules(scores):
    findings = sorted((r.rule, r.hole) for r in golf.audit_findings(scores, "2026-01-01").collect())
    assert ("bad_hole", 33) in findings and ("bad_date", 1) in findings
    assert [f for f in findings if f[0] == "bad_putts"] == [("bad_putts", 1), ("bad_putts", 33)]
    # the blank fairway flag of hole 2 is neither Y nor N
    assert [f for f in findings if f[0] == "bad_flag"] == [("bad_flag", 1), ("bad_flag", 2), ("bad_flag", 33)]


def test_header_bom_is_removed(spark, sf001):
    from scour.jobs import income as jobs
    from scour.operators.repair import MISDECODED_BOM, strip_header_bom

    # made-up header: the id column name carries a byte-order mark read as Latin-1
    df = spark.createDataFrame([(1, "x", 5, 4, 1, 1.0)], STATS_SCHEMA).withColumnRenamed("id", MISDECODED_BOM + "id")
    fixed = strip_header_bom(df)
    assert fixed.columns == ["id", "state_name", "mean", "median", "stdev", "sum_w"]
    assert fixed.collect() == df.collect()
    out = jobs.stats_header_fix(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/income_statistics.parquet")
    assert out.columns == raw.columns and out.count() == raw.count()
