"""The loads that can be started from the command line."""

import os

from pyspark.sql import functions as F

from scour.__main__ import main


def test_import_csv_appends_good_lines(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text('course,hole\n"A",1\n"B",x\n"",3\n')
    for run in ("1", "2"):
        args = [str(tmp_path / "in.csv"), "course string, hole int", str(tmp_path / "courses"), str(tmp_path / run)]
        assert main(["import-csv", *args]) == 0
    assert "2 rows added, 1 records rejected" in capsys.readouterr().out
    found = spark.read.parquet(str(tmp_path / "courses")).collect()
    assert sorted(map(tuple, found)) == [("", 3), ("", 3), ("A", 1), ("A", 1)]


def test_snapshot_adds_a_load(spark, data_root, tmp_path):
    locations = os.path.join(data_root, "sf0.001", "household_income.parquet")
    assert main(["snapshot", locations, str(tmp_path / "history")]) == 0
    history = spark.read.parquet(str(tmp_path / "history"))
    assert history.count() > 0 and history.select("time_stamp").distinct().count() == 1


def test_weekly_load_adds_new_rounds_once(spark, data_root, tmp_path):
    tables, landing = os.path.join(data_root, "sf0.001"), str(tmp_path / "landing")
    spark.read.parquet(os.path.join(tables, "round_arrivals.parquet")).write.parquet(landing)
    args = ["weekly", landing, str(tmp_path / "rounds"), str(tmp_path / "state")]
    assert main([*args, "--base", tables, "--base-time", "2026-01-01T00:00:00Z"]) == 0
    rounds = spark.read.parquet(str(tmp_path / "rounds"))
    keyed = rounds.where("course IS NOT NULL AND hole IS NOT NULL AND date IS NOT NULL")
    assert keyed.groupBy("course", "hole", "date").count().where(F.col("count") > 1).count() == 0
    assert rounds.select("time_stamp").distinct().count() > 2
    before = rounds.count()
    assert main(args) == 0
    assert spark.read.parquet(str(tmp_path / "rounds")).count() == before
