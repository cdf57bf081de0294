"""Import of the source tables from CSV files made up for the test."""

import os

from scour.jobs.imports import SOURCE_TABLES, import_source_tables, import_table
from scour.sources.sinks import shared_scratch


def test_import_replaces_tables_and_reports(spark, tmp_path):
    for name, ddl in SOURCE_TABLES.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.csv").write_text(",".join(f.split()[0] for f in ddl.split(", ")) + "\n")
    (tmp_path / "golf_courses" / "2.csv").write_text('tee,length,par,hole,course\n"",300,4,1,"Old\nMill"\n,,n/a,2,"x"\n"Red",,3,2,"y"\n')
    places = [str(tmp_path), str(tmp_path / "out"), str(tmp_path / "bad")]
    for _ in range(2):  # running again changes nothing
        report = {r.table_name: tuple(r)[1:] for r in import_source_tables(spark, *places).collect()}
        assert report == {name: (3, 2, 1, 1, 1) if name == "golf_courses" else (0, 0, 0, 0, 0) for name in SOURCE_TABLES}
    courses = spark.read.parquet(str(tmp_path / "out" / "golf_courses.parquet"))
    assert sorted(map(tuple, courses.collect())) == [("Old\nMill", 1, 4, 300, ""), ("y", 2, 3, None, "Red")]
    assert ", ".join(f"{n} {t}" for n, t in courses.dtypes) == SOURCE_TABLES["golf_courses"]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "bad" / "golf_courses.parquet")).collect()] == [',,n/a,2,"x"']


def test_import_copies_the_stored_records_once(spark, tmp_path):
    # made-up courses, one of them with an unreadable par
    (tmp_path / "courses.csv").write_text('tee,course,hole,par,length\n"",A,1,4,300\n"red",A,2,x,150\n')
    before = set(os.listdir(shared_scratch(spark)))
    report = import_table(spark, "golf_courses", str(tmp_path / "courses.csv"), str(tmp_path / "tables"), str(tmp_path / "rejects"))
    assert [tuple(r) for r in report.collect()] == [("golf_courses", 2, 1, 1, 0, 1)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "tables/golf_courses.parquet")).collect()] == [("A", 1, 4, 300, "")]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "rejects/golf_courses.parquet")).collect()] == ['"red",A,2,x,150']
    made = [x.rpartition("-")[0] for x in set(os.listdir(shared_scratch(spark))) - before]
    assert made == ["golf_courses-csv"]
