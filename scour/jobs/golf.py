"""Golf jobs: course checks, round audits, the cleaning pass and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.operators import audit
from scour.plans import golf as plan
from scour.sources.sinks import backup_table, scratch_path, write_table
from scour.sources.tables import Tables


def _t(spark, root) -> Tables:
    return Tables(spark, root)


def _clean(spark, root) -> DataFrame:
    return plan.clean_rounds(_t(spark, root).golf_rounds)


def _as_of(as_of):
    """The run date: given, or today's date read once for the whole run."""
    return as_of or dt.date.today().isoformat()


# ---- courses ------------------------------------------------------------------------------


def courses_check(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the courses with the course-hole key added; return rows outside the ranges."""
    keyed = write_table(plan.courses_with_key(_t(spark, root).golf_courses), out_path or scratch_path(spark, "courses"))
    return plan.check_courses(keyed.drop("id"))


def course_hole_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Course and hole pairs held by several course rows (extra tees or repeated rows)."""
    return plan.course_hole_fanout(_t(spark, root).golf_courses)


def length_by_course(spark: SparkSession, root: str) -> DataFrame:
    """Mean hole length per course, shortest first."""
    return plan.length_by_course(_t(spark, root).golf_courses)


def length_by_par(spark: SparkSession, root: str) -> DataFrame:
    """Mean hole length per par value."""
    return plan.length_by_par(_t(spark, root).golf_courses)


# ---- audits of the raw rounds ---------------------------------------------------------------


def rounds_bad_holes(spark: SparkSession, root: str) -> DataFrame:
    """Raw score rows whose hole lies outside 1-18."""
    return audit.find_out_of_range(_t(spark, root).golf_rounds, "hole", *plan.HOLE_RANGE)


def rounds_bad_putts(spark: SparkSession, root: str) -> DataFrame:
    """Raw score rows whose putts lie outside 0-4."""
    return audit.find_out_of_range(_t(spark, root).golf_rounds, "putts", *plan.PUTT_RANGE)


def rounds_bad_dates(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Raw score rows dated before the start of records or after the run date."""
    parsed = plan.with_parsed_date(_t(spark, root).golf_rounds)
    return audit.find_bad_dates(parsed, "parsed_date", plan.RECORDS_START, _as_of(as_of))


def rounds_unparseable_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw score rows whose date text does not read as a date."""
    parsed = plan.with_parsed_date(_t(spark, root).golf_rounds, "_parsed")
    return parsed.where(F.col("_parsed").isNull()).drop("_parsed")


def rounds_flag_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the fairway-hit and green-in-regulation flags."""
    return plan.flag_values(_t(spark, root).golf_rounds)


def rounds_audit_findings(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Every rule violation of the raw scores, one row per row and rule."""
    return plan.audit_findings(_t(spark, root).golf_rounds, _as_of(as_of))


def rounds_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Course, hole and date combinations recorded more than once."""
    return plan.dedup_key_counts(_t(spark, root).golf_rounds)


def rounds_unknown_courses(spark: SparkSession, root: str) -> DataFrame:
    """Course names in scores and arrivals that match no course row, with row counts."""
    t = _t(spark, root)
    return plan.unknown_courses({"rounds": t.golf_rounds, "arrivals": t.round_arrivals}, t.golf_courses)


# ---- cleaning -------------------------------------------------------------------------------


def rounds_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Back up the raw rounds, then write the cleaned rounds; return the cleaned table."""
    base = out_dir or scratch_path(spark, "rounds")
    raw = _t(spark, root).golf_rounds
    backup = backup_table(raw, f"{base}/rounds_raw")
    return write_table(plan.clean_rounds(backup), f"{base}/rounds")


def rounds_clean_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows each rule of the rounds cleaning changed, and rows the dedup removed."""
    return plan.rounds_clean_changes(_t(spark, root).golf_rounds)


# ---- reports ---------------------------------------------------------------------------------


def score_to_par(spark: SparkSession, root: str) -> DataFrame:
    """Strokes over par per course and date of the cleaned rounds, newest first."""
    return plan.score_to_par(_clean(spark, root), _t(spark, root).golf_courses)


def score_by_par(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per par over cleaned rounds joined to the courses."""
    return plan.score_by_par(_clean(spark, root), _t(spark, root).golf_courses)


def course_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Fairway and green-in-regulation rates and mean putts per course."""
    return plan.course_hit_rates(_clean(spark, root))


def score_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Eagles, birdies, pars, bogeys and worse per par over cleaned rounds."""
    return plan.score_type_counts(_clean(spark, root), _t(spark, root).golf_courses)


def round_form(spark: SparkSession, root: str) -> DataFrame:
    """Strokes over par of each round beside the average over the latest 20 rounds."""
    return plan.round_form(_clean(spark, root), _t(spark, root).golf_courses)
