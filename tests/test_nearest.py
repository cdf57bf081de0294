"""Nearest neighbours on the sphere against a comparison of all points, made up for the test."""

import math
import random

import pytest

from scour.operators import nearest
from scour.operators.nearest import nearest_on_sphere
from scour.plans.income import nearest_estimates
from helpers import same_bag

SCHEMA = "id long, lat double, lon double"


def km(a, b):
    (p, x), (q, y) = ([math.radians(v) for v in point[1:]] for point in (a, b))
    part = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def cluster(r, n, lat, lon, spread):
    return [(max(-90.0, min(90.0, lat + r.gauss(0, spread))), lon + r.gauss(0, spread)) for _ in range(n)]


@pytest.mark.parametrize("seed", range(2))
def test_nearest_equals_brute_force(spark, seed):
    r = random.Random(seed)
    places = cluster(r, 60, 89.5, 0, 40) + cluster(r, 60, 0, 180, 1) + cluster(r, 60, 0, -180, 1) + cluster(r, 100, 40, -90, 0.01)
    others = [(i, *p) for i, p in enumerate(places)] + [(1000 + i, *places[3]) for i in range(5)] + [(2000, None, 1.0), (2001, 90.0, 77.0)]
    asked = cluster(r, 40, -80, 10, 30) + cluster(r, 40, 89, 90, 60) + cluster(r, 40, 0, 180, 2) + cluster(r, 40, 40, -90, 0.1) + [places[3], (90.0, -5.0)]
    points = [(i, *p) for i, p in enumerate(asked)] + [(900, None, None), (901, *asked[0])]
    got = {x.id: (x.nearest_id, x.distance_km) for x in nearest_on_sphere(spark.createDataFrame(points, SCHEMA), spark.createDataFrame(others, SCHEMA)).collect()}
    placed = [p for p in points if p[1] is not None]
    assert sorted(got) == sorted(p[0] for p in placed)
    for p in placed:
        best = min(km(p, o) for o in others if o[1] is not None)
        near, distance = got[p[0]]
        assert distance == pytest.approx(best, abs=1e-6)
        assert near == min(o[0] for o in others if o[1] is not None and km(p, o) < best + 1e-9)


def test_no_others(spark):
    points = spark.createDataFrame([(1, 2.0, 3.0)], SCHEMA)
    assert nearest_on_sphere(points, points.limit(0)).collect() == []


def test_few_points_are_met_like_many(spark, monkeypatch):
    r = random.Random(3)
    points, others = ([(i, *p) for i, p in enumerate(cluster(r, 50, lat, lon, 20))] for lat, lon in ((40, -90), (30, -80)))
    found = []
    for few in (0, 10, 1000):
        monkeypatch.setattr(nearest, "FEW_POINTS", few)
        found.append(nearest_on_sphere(spark.createDataFrame(points, SCHEMA), spark.createDataFrame(others, SCHEMA)).collect())
    assert len(found[0]) == 50 and same_bag(found[0], found[1]) and same_bag(found[0], found[2])


def test_estimates_compute_their_inputs_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # row 3 has no place, row 4 no id
    clean = spark.createDataFrame([(1, 10, 1.0, 1.0), (2, 20, 1.0, 2.0), (3, 30, None, 1.0), (4, None, 1.0, 1.0)], "row_id long, id long, lat double, lon double").coalesce(1)
    detail = spark.createDataFrame([(1, 1.0, 1.0, 100), (1, 1.0, 1.0, 300)], "row_id long, lat double, lon double, mean long").coalesce(1)
    found = nearest_estimates(*(df.mapInArrow(seen, df.schema) for df in (clean, detail))).collect()
    assert {x.row_id: (x.id, x.donor_row_id, x.estimated_mean) for x in found} == {2: (20, 1, 200.0), 3: (30, None, None), 4: (None, 1, 200.0)}
    assert read.value == 6
