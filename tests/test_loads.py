"""Repeated loads: snapshot history and weekly arrivals survive reruns and replays."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from scour.sources.tables import Tables
from scour.streaming import snapshots
from helpers import same_bag

UTC = dt.timezone.utc


def test_snapshot_rerun_replaces_only_its_load(spark, sf0001):
    raw = Tables(spark, sf0001).household_income
    history = tempfile.mkdtemp(prefix="history-") + "/h"
    snapshots.load_snapshot(raw, history, "2026-01-01T00:00:00Z")
    first = snapshots.read_history(spark, history).collect()
    snapshots.load_snapshot(raw, history, "2026-01-01T00:02:00Z")
    snapshots.load_snapshot(raw, history, "2026-01-01T00:02:00Z")
    snapshots.load_snapshot(raw, history, "2026-01-01T00:04:00Z")
    hist = snapshots.read_history(spark, history)
    stamps = sorted(r.time_stamp.replace(tzinfo=None) for r in snapshots.load_history(hist).collect())
    assert stamps == [dt.datetime(2026, 1, 1, 0, m) for m in (0, 2, 4)]
    # every load holds one cleaned copy, and the first load is untouched by later ones
    per_load = {r.time_stamp: r["count"] for r in hist.groupBy("time_stamp").count().collect()}
    assert set(per_load.values()) == {len(first)}
    again = hist.where(F.col("time_stamp") == F.lit("2026-01-01 00:00:00").cast("timestamp")).collect()
    assert same_bag(again, first)
    assert raw.count() == spark.read.parquet(f"{sf0001}/household_income.parquet").count()


ARRIVAL_SCHEMA = (
    "course string, date string, hole int, score int, fairway_hit string, gir string, putts int, arrived_at timestamp"
)
WEEK_1 = dt.datetime(2026, 1, 5, 5, 0, tzinfo=UTC)
WEEK_2 = dt.datetime(2026, 1, 12, 5, 0, tzinfo=UTC)
WEEK_3 = dt.datetime(2026, 1, 19, 5, 0, tzinfo=UTC)

# Made-up scores: (course, date, hole, score, fairway, gir, putts, arrival)
BASE = [("North", "01/12/2025", 1, 5, "Y", "N", 2)]
LANDED = [
    [("North", "01/12/2025", 1, 6, "Y", "Y", 1, WEEK_1),      # key already in the base load
     ("North", "02/01/2026", 1, 4, "y", "N", 2, WEEK_1),
     ("north", "2/1/2026", 1, 3, "N", "N", 7, WEEK_1),        # same key in the same arrival
     ("North", None, 2, 3, "", "Y", 1, WEEK_1),               # NULL date: always appended
     ("North", None, 2, 3, "", "Y", 1, WEEK_1)],
    [("North", "02/01/2026", 1, 9, "N", "n", 5, WEEK_2),      # key arrived a week earlier
     ("North", "09/01/2026", 2, 3, "M", "Y", 2, WEEK_2)],
    [("North", "09/01/2026", 2, 4, "Y", "Y", 1, WEEK_3),
     ("Nörth", "16/01/2026", 3, 5, "N", "N", 2, WEEK_3)],
]
COURSES = [("North", 1, 4, 350, "Yellow"), ("North", 2, 3, 150, "Yellow"), ("North", 2, 3, 150, "White"),
           ("North", 3, 5, 500, "Yellow")]


def _land(spark, landing, weeks):
    for i in weeks:
        spark.createDataFrame(LANDED[i], ARRIVAL_SCHEMA).coalesce(1).write.parquet(f"{landing}/week={i}")


def _keys(table):
    return sorted((r.course, str(r.date), r.hole, r.score, r.putts, r.fairway_hit, r.gir) for r in table.collect())


def test_scheduled_snapshots_write_whole_loads(spark, sf0001):
    import time

    root = tempfile.mkdtemp(prefix="schedule-")
    source = f"{sf0001}/household_income.parquet"
    query = snapshots.schedule_snapshots(spark, source, f"{root}/history", f"{root}/chk", every="2 seconds")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(query.recentProgress) < 3:
            time.sleep(1)
    finally:
        query.stop()
    hist = snapshots.read_history(spark, f"{root}/history")
    per_load = [r["count"] for r in hist.groupBy("time_stamp").count().collect()]
    expected = snapshots.clean_income_snapshot(spark.read.parquet(source), "2026-01-01 00:00:00").count()
    assert per_load and set(per_load) == {expected}


CSV_FILES = {
    "a": 'course,date,hole,score,fairway_hit,gir,putts,arrived_at\n"North","02/01/2026",1,4,"y","N",2,2026-01-05T05:00:00Z\n'
    '"North","02/01/2026",2,n/a,"y","N",2,2026-01-05T05:00:00Z\n',
    # other order of columns, and a line break in a name
    "b": '﻿Arrived_At,putts,gir,fairway_hit,score,hole,date,course\n2026-01-05T05:00:00Z,1,"Y","",3,1,"03/01/2026","Old\nMill"\n'
    '2026-01-05T05:00:00Z,1,"Y",,9,1,"2/1/2026","north"\n',
    "late": 'course,date,hole,score,fairway_hit,gir,putts,arrived_at\n"North","02/01/2026",1,7,"Y","N",2,2026-01-05T05:00:00Z\n'
    '"North","02/01/2026",3,5,"Y","N",2,2026-01-05T05:00:00Z\n',
}
