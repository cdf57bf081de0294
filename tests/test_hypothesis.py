"""Randomised checks of the exact arithmetic, date parsing and candidate-pair search."""

import datetime as dt
import re
import unicodedata
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scour.functions.dates import parse_day_month_year
from scour.functions.numbers import rounded_mean
from scour.operators.similarity import candidate_pairs

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def exact_round(values, places, mode):
    """Mean of ``values`` (ints or Fractions) rounded to ``places``, computed exactly."""
    scaled = Fraction(sum(values)) * 10 ** places / len(values)
    sign = -1 if scaled < 0 else 1
    a = abs(scaled)
    q = a.numerator // a.denominator
    r = a - q
    up = r > Fraction(1, 2) or (r == Fraction(1, 2) and (mode == "half_up" or q % 2 == 1))
    return sign * (q + int(up)) / 10 ** places


def by_group(rows):
    out = {}
    for g, v in rows:
        out.setdefault(g, []).append(v)
    return out


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 4), st.integers(-10**12, 10**12)), min_size=1, max_size=40),
    places=st.integers(0, 3),
    mode=st.sampled_from(["half_up", "half_even"]),
)
def test_rounded_mean_is_exact(spark, rows, places, mode):
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: r.m for r in df.groupBy("g").agg(rounded_mean("v", places, mode).alias("m")).collect()}
    for g, values in by_group(rows).items():
        assert got[g] == exact_round(values, places, mode)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1000)), min_size=1, max_size=30))
def test_rounded_mean_of_tenths_half_even(spark, rows):
    # one-decimal values held as text, averaged to two places half to even
    df = spark.createDataFrame([(g, f"{v / 10:.1f}") for g, v in rows], "g int, t string")
    out = df.groupBy("g").agg(rounded_mean(F.col("t").cast("decimal(10,1)"), 2, "half_even", 1).alias("m"))
    got = {r.g: r.m for r in out.collect()}
    for g, values in by_group(rows).items():
        assert got[g] == exact_round([Fraction(v, 10) for v in values], 2, "half_even")


date_text = st.one_of(
    st.builds(lambda d, m, y, pad: (f"{d:02d}/{m:02d}/{y}" if pad else f"{d}/{m}/{y}"),
              st.integers(0, 40), st.integers(0, 14), st.integers(1000, 9999), st.booleans()),
    st.builds(lambda d, m, y: f"{y}-{m:02d}-{d:02d}", st.integers(0, 40), st.integers(0, 14), st.integers(1000, 9999)),
    st.builds(lambda d, m, y: f"{d}/{m}/{y:02d}", st.integers(1, 28), st.integers(1, 12), st.integers(0, 99)),
    st.text(alphabet="0123456789/- ", max_size=12),
)


def expected_date(s):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s) or re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", s)
    if not m:
        return None
    a, b, c = (int(x) for x in m.groups())
    day, month, year = (a, b, c) if "/" in s else (c, b, a)
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@SETTINGS
@given(texts=st.lists(date_text, min_size=1, max_size=30))
def test_date_parsing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_day_month_year("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_date(t), t


def fold(s):
    d = unicodedata.normalize("NFD", s)
    return unicodedata.normalize("NFC", "".join(ch for ch in d if unicodedata.category(ch) != "Mn").lower())


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@SETTINGS
@given(
    values=st.sets(st.text(alphabet=["a", "b", "A", "\u00e1", "e", "\u0301", " "], min_size=0, max_size=5), min_size=1, max_size=12),
    k=st.integers(1, 2),
)
def test_candidate_pairs_match_all_pairs(spark, values, k):
    vals = sorted(values)
    df = spark.createDataFrame([("g", v) for v in vals], "grp string, v string")
    got = {(r.a, r.b) for r in candidate_pairs(df, ["grp"], "v", k).collect()}
    expected = {(a, b) for i, a in enumerate(vals) for b in vals[i + 1:] if lev(fold(a), fold(b)) <= k}
    assert got == expected
