"""Versions of locations: every snapshot can be rebuilt from them, also after repeated loads."""

import datetime as dt
import random

import pytest

from scour.operators.dedup import keep_first, keep_first_of_few
from scour.plans.income import INCOME_COLUMNS, clean_income_snapshot
from scour.streaming import versions
from helpers import same_bag

SCHEMA = (
    "row_id long, id long, state_code int, state_name string, state_ab string, county string, city string, place string, "
    "type string, primary string, zip_code int, area_code int, aland long, awater long, lat double, lon double"
)


def snapshot(spark, seed):
    """Made-up locations that come, go, change and come back."""
    r = random.Random(seed)
    rows = []
    for i in range(40):
        if r.random() < 0.7:
            values = {"row_id": r.randint(1, 10**6), "id": i, "city": r.choice(["A", "a", None]), "aland": r.choice([1, 1, 1, 2]), "lat": r.choice([None, 1.5])}
            rows.append(tuple(values.get(c) for c in INCOME_COLUMNS))
    rows.append(tuple({"row_id": 5, "city": "no id"}.get(c) for c in INCOME_COLUMNS))
    return spark.createDataFrame(rows, SCHEMA)


def times(n):
    return [f"2026-01-01T00:{2 * i:02d}:00Z" for i in range(n)]


def test_each_snapshot_can_be_rebuilt(spark, tmp_path):
    path = str(tmp_path / "v")
    snapshots = [snapshot(spark, s) for s in range(4)] + [snapshot(spark, 0).limit(0), snapshot(spark, 5)]
    for ts, snap in zip(times(6), snapshots):
        versions.update_versions(snapshot(spark, 99), path, ts)  # a load that is then repeated with other rows
        versions.update_versions(snap, path, ts)
    found = versions.read_versions(spark, path)
    for ts, snap in zip(times(6), snapshots):
        assert same_bag(versions.versions_at(found, ts).collect(), snap.where("id IS NOT NULL").drop("row_id").collect())
    rows = found.collect()
    assert len({(x.id, x.valid_from) for x in rows}) == len(rows)
    runs = sorted((x.id, x.valid_from, x.valid_to or dt.datetime.max, tuple(x)[1:-2]) for x in rows)
    for a, b in zip(runs, runs[1:]):
        assert a[0] != b[0] or a[2] < b[1] or (a[2] == b[1] and a[3] != b[3])


def test_snapshots_come_in_order(spark, tmp_path):
    path = str(tmp_path / "v")
    with pytest.raises(ValueError, match="no snapshot"):
        versions.read_versions(spark, path)
    versions.update_versions(snapshot(spark, 1), path, "2026-01-02")
    with pytest.raises(ValueError, match="later snapshot"):
        versions.update_versions(snapshot(spark, 1), path, "2026-01-01")


def test_only_rows_with_repeated_ids_are_shuffled(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (2, 6, "c"), (3, 7, "d"), (3, 7, "d"), (4, None, "e"), (5, None, "e")], "row_id long, id long, city string")
    order = [rows.row_id.asc()]
    assert same_bag(keep_first_of_few(rows, ["id"], order).collect(), keep_first(rows, ["id"], order).collect())
    cleaned = clean_income_snapshot(snapshot(spark, 3), "2026-01-01 00:00:00")
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan
    assert plan.index("LeftAnti") < plan.index("Exchange hashpartitioning(id")


def test_versions_come_from_one_join(spark, tmp_path):
    joined = []
    for i, ts in enumerate(times(2)):
        runs = spark.sparkContext.accumulator(0)

        def seen(batches):
            for batch in batches:
                runs.add(batch.num_rows)
                yield batch

        snap = snapshot(spark, i).coalesce(1)
        versions.update_versions(snap.mapInArrow(seen, snap.schema), str(tmp_path / "v"), ts)
        joined.append((runs.value, snap.count()))
    assert all(read == there for read, there in joined)


def test_unchanged_locations_are_held_once(spark, tmp_path, monkeypatch):
    kept, ended, frame = [], [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df) or persist(df, *level))
    for i, ts in enumerate(times(3)):
        versions.update_versions(snapshot(spark, i // 2), str(tmp_path / "v"), ts)
        assert len(kept) == i  # the first load is written as it is
        ended += [df.where("ended IS NOT NULL").count() for df in kept[i - 1 : i]]
    assert ended[0] == 0 < ended[1]
