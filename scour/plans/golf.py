"""Golf: course hole data and hole-by-hole scores imported from a spreadsheet.

Two cleaning passes exist. The interactive pass (:func:`clean_rounds`) fixes known
typos once; the weekly pass (:func:`clean_new_rounds`) standardises newly arrived rows
before they are appended. Both parse the day/month/year text into a date, add the
``course || hole`` key and keep one row per (course, hole, date). Course names compare
ignoring case and accents throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scour.functions.dates import parse_day_month_year
from scour.functions.keys import concat_key
from scour.functions.numbers import rounded_mean, rounded_mean_from, scaled_units
from scour.functions.text import folded, text_equals
from scour.operators.aggregate import agg_rate, agg_rounded_mean, agg_rows, agg_sum, group_folded, sum_rule_counts
from scour.operators.audit import find_duplicate_keys, out_of_range
from scour.operators.dedup import all_columns_order, keep_first
from scour.operators.ordering import sliding
from scour.operators.repair import recode

ROUND_COLUMNS = ["course", "date", "hole", "score", "fairway_hit", "gir", "putts"]
CLEAN_ROUND_COLUMNS = ["course", "date", "hole", "score", "fairway_hit", "gir", "putts", "id"]
COURSE_COLUMNS = ["course", "hole", "par", "length", "tee"]
ROUND_KEY = ["course", "hole", "date"]

# Known typos of the interactive pass, each as (wrong, right).
COURSE_FIXES = [("Upchurch River Valley (Soth)", "Upchurch River Valley (South)")]
DATE_FIXES = [("2027-10-12", "2024-10-12")]
HOLE_FIXES = [(33, 3)]
FLAG_FIXES = [("M", "N")]
PUTT_FIXES = [(5, 3)]
# The weekly pass: lower-case flags made canonical, and the putt ceiling.
WEEKLY_FLAG_FIXES = [("y", "Y"), ("n", "N")]
WEEKLY_PUTT_CAP = 4
# The data dictionary's valid ranges.
HOLE_RANGE = (1, 18)
PAR_RANGE = (3, 5)
PUTT_RANGE = (0, 4)
RECORDS_START = "2024-01-01"


def _date_fix(c: Column, fixes) -> Column:
    out = c
    for wrong, right in fixes:
        out = F.when(out == F.lit(wrong).cast("date"), F.lit(right).cast("date")).otherwise(out)
    return out


def _int_fix(c: Column, fixes) -> Column:
    out = c
    for wrong, right in fixes:
        out = F.when(out == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def round_rules() -> list[tuple[str, str, Column]]:
    """The interactive pass as ordered ``(rule, column, new value)`` steps.

    Each step's expression is written over the previous step's result, so the list
    doubles as the definition of :func:`clean_rounds` and of its change report.
    """
    steps = []
    course = recode("course", COURSE_FIXES)
    steps.append(("course_renamed", "course", course))
    parsed = parse_day_month_year("date")
    steps.append(("date_unparseable", "date", parsed))
    fixed_date = _date_fix(parsed, DATE_FIXES)
    steps.append(("date_2027_fixed", "date", fixed_date))
    hole = _int_fix(F.col("hole"), HOLE_FIXES)
    steps.append(("hole_33_fixed", "hole", hole))
    fairway = recode("fairway_hit", FLAG_FIXES)
    steps.append(("fairway_m_fixed", "fairway_hit", fairway))
    gir = recode("gir", FLAG_FIXES)
    steps.append(("gir_m_fixed", "gir", gir))
    fairway_null = F.nullif(fairway, F.lit(""))
    steps.append(("fairway_blank_nulled", "fairway_hit", fairway_null))
    putts = _int_fix(F.col("putts"), PUTT_FIXES)
    steps.append(("putts_5_fixed", "putts", putts))
    return steps


def repair_rounds(df: DataFrame) -> DataFrame:
    """The value repairs of the interactive pass plus the key, before dedup."""
    final = {}
    for _, col, expr in round_rules():
        final[col] = expr
    out = df.select(*[final.get(c, F.col(c)).alias(c) for c in ROUND_COLUMNS])
    return out.withColumn("id", concat_key("course", "hole"))


def dedup_rounds(df: DataFrame, extra_keys=()) -> DataFrame:
    """One row per (folded course, hole, date): the smallest row in column order."""
    order = all_columns_order(df, CLEAN_ROUND_COLUMNS)
    return keep_first(df, [*extra_keys, *ROUND_KEY], order, fold=("course",))


def clean_rounds(df: DataFrame) -> DataFrame:
    return dedup_rounds(repair_rounds(df)).select(*CLEAN_ROUND_COLUMNS)


def rounds_clean_changes(raw: DataFrame) -> DataFrame:
    """Rows each rule of :func:`clean_rounds` changed, and rows the dedup removed."""
    flags = []
    prev = {c: F.col(c) for c in ROUND_COLUMNS}
    for rule, col, expr in round_rules():
        if rule == "date_unparseable":
            hit = expr.isNull()
        else:
            hit = ~expr.eqNullSafe(prev[col])
        prev[col] = expr
        flags.append(F.sum(F.when(hit, 1).otherwise(0)).alias(rule))
    rules = [r for r, _, _ in round_rules()]
    raw_counts = raw.agg(F.count(F.lit(1)).alias("duplicate_removed"), *flags)
    kept = clean_rounds(raw).agg((-F.count(F.lit(1))).alias("duplicate_removed"))
    return sum_rule_counts([raw_counts, kept], [*rules, "duplicate_removed"])


def clean_new_rounds(df: DataFrame, extra_keys=()) -> DataFrame:
    """The weekly pass over newly arrived rows (no typo fixes), deduplicated.

    ``extra_keys`` (e.g. the arrival time) are added to the dedup key, so one call can
    clean several arrivals at once, each on its own.
    """
    out = df.withColumn("date", parse_day_month_year("date"))
    out = out.withColumn("fairway_hit", F.nullif(F.col("fairway_hit"), F.lit("")))
    out = out.withColumns({c: recode(c, WEEKLY_FLAG_FIXES) for c in ("fairway_hit", "gir")})
    p = F.col("putts")
    out = out.withColumn("putts", F.when(p > WEEKLY_PUTT_CAP, F.lit(WEEKLY_PUTT_CAP)).otherwise(p))
    out = out.withColumn("id", concat_key("course", "hole"))
    return dedup_rounds(out, extra_keys)


# ---- courses ---------------------------------------------------------------------


def courses_with_key(courses: DataFrame) -> DataFrame:
    return courses.withColumn("id", concat_key("course", "hole"))


def check_courses(courses: DataFrame) -> DataFrame:
    """Course rows outside the data dictionary's hole and par ranges, unrepaired."""
    bad_hole = F.coalesce(out_of_range("hole", *HOLE_RANGE), F.lit(False))
    bad_par = F.coalesce(out_of_range("par", *PAR_RANGE), F.lit(False))
    keyed = courses_with_key(courses)
    return keyed.select(*COURSE_COLUMNS, "id", bad_hole.alias("bad_hole"), bad_par.alias("bad_par")).where(
        F.col("bad_hole") | F.col("bad_par")
    )


def course_hole_fanout(courses: DataFrame) -> DataFrame:
    """(course, hole) pairs held by several course rows: extra tees or repeated rows."""
    rows = courses.where(F.col("hole").isNotNull())
    # one row per distinct course row (NULLs equal), with its number of copies
    distinct_rows = rows.groupBy(*COURSE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    out = group_folded(
        distinct_rows,
        ["course", "hole"],
        [
            F.sum("_copies").alias("row_count"),
            F.count_distinct("tee").alias("tees"),
            F.count(F.lit(1)).alias("_distinct"),
        ],
        fold=["course"],
    )
    out = out.where(F.col("row_count") > 1).select(
        "course", "hole", F.col("row_count").cast("bigint"), F.col("tees").cast("bigint"),
        (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("repeats"),
    )
    return out.orderBy(F.col("row_count").desc(), F.col("course").asc(), F.col("hole").asc())


def length_by_course(courses: DataFrame) -> DataFrame:
    out = group_folded(courses, ["course"], [agg_rounded_mean("avg_length", "length", 2)])
    return out.orderBy(F.col("avg_length").asc_nulls_last(), F.col("course").asc_nulls_first())


def length_by_par(courses: DataFrame) -> DataFrame:
    out = courses.groupBy("par").agg(rounded_mean("length", 2).alias("avg_length"))
    return out.orderBy(F.col("par").asc_nulls_first())


# ---- rounds joined to courses ------------------------------------------------------


def rounds_with_par(rounds: DataFrame, courses: DataFrame) -> DataFrame:
    """Rounds joined to every course row of the same (folded) course and hole."""
    c = courses.select(
        F.col("course").alias("_c_course"), F.col("hole").alias("_c_hole"), F.col("par").alias("par")
    )
    cond = (folded(rounds["course"]) == folded(c["_c_course"])) & (rounds["hole"] == c["_c_hole"])
    return rounds.join(c, cond, "inner").drop("_c_course", "_c_hole")


def rounds_over_par(rounds: DataFrame, courses: DataFrame) -> DataFrame:
    """Rounds with ``tees``, how many course rows of their hole have a par, and ``to_par``, the sum of
    score minus par over these (NULL without a score or par). Rounds without a course row are left out."""
    # one course row per hole, so that extra tees don't multiply the rounds
    holes = courses.groupBy("course", "hole").agg(F.struct(F.count("par").alias("tees"), F.sum("par").alias("total")).alias("par"))
    to_par = F.when(F.col("par.tees") > 0, F.col("score") * F.col("par.tees") - F.col("par.total"))
    return rounds_with_par(rounds, holes).withColumns({"tees": F.col("par.tees"), "to_par": to_par}).drop("par")


def score_to_par(rounds: DataFrame, courses: DataFrame) -> DataFrame:
    """Score minus par per course and day, over rounds joined to every tee of their hole."""
    out = group_folded(rounds_over_par(rounds, courses), ["course", "date"], [agg_sum("to_par", "to_par")], fold=["course"])
    return out.orderBy(F.col("date").desc_nulls_last(), F.col("course").asc_nulls_first())


def round_form(rounds: DataFrame, courses: DataFrame, n: int = 20) -> DataFrame:
    """Strokes over par of every round beside the average over the latest ``n`` rounds, newest first.

    A round is one course and date, with every course row of its holes counted; ``form`` is per
    18 holes, so a round of nine weighs half. All rounds form one sequence by date and course.
    """
    scored = rounds_over_par(rounds.where("date IS NOT NULL AND score IS NOT NULL"), courses).where("tees > 0")
    per_round = group_folded(scored, ["course", "date"], [agg_sum("holes", "tees"), agg_sum("to_par", "to_par")], fold=["course"])
    latest = sliding(per_round, ["date", "course"], n, {"_over": F.sum("to_par"), "_holes": F.sum("holes")})
    form = (F.lit(18) * F.col("_over") / F.col("_holes")).cast("double")
    out = latest.select("date", "course", "holes", "to_par", form.alias("form"))
    return out.orderBy(F.col("date").desc(), F.col("course").asc())


def score_by_par(rounds: DataFrame, courses: DataFrame) -> DataFrame:
    """Mean score per par, over rounds joined to every tee of their hole."""
    # the join then sees one row per hole, however many rounds a course has
    holes = rounds.groupBy("course", "hole").agg(F.sum(scaled_units("score")).alias("total"), F.count("score").alias("scored"))
    mean = rounded_mean_from(F.sum("total"), F.sum("scored"), 2)
    out = rounds_with_par(holes, courses).groupBy("par").agg(mean.alias("avg_score"))
    return out.orderBy(F.col("par").asc_nulls_first())


def course_hit_rates(rounds: DataFrame) -> DataFrame:
    return group_folded(
        rounds,
        ["course"],
        [
            agg_rows("holes"),
            agg_rate("fairway_rate", text_equals("fairway_hit", "Y"), "fairway_hit"),
            agg_rate("gir_rate", text_equals("gir", "Y"), "gir"),
            agg_rounded_mean("avg_putts", "putts", 2),
        ],
    )


# ---- audits of the raw rounds ------------------------------------------------------


def with_parsed_date(raw: DataFrame, name: str = "parsed_date") -> DataFrame:
    return raw.withColumn(name, parse_day_month_year("date"))


def audit_rules(as_of) -> dict[str, Column]:
    """Each rule of the raw-rounds audit as a predicate over the raw columns."""
    parsed = parse_day_month_year("date")
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    bad_flag = F.lit(False)
    for c in ("fairway_hit", "gir"):
        v = F.col(c)
        bad_flag = bad_flag | (v.isNotNull() & ~v.isin("Y", "N"))
    return {
        "bad_hole": F.coalesce(out_of_range("hole", *HOLE_RANGE), F.lit(False)),
        "bad_putts": F.coalesce(out_of_range("putts", *PUTT_RANGE), F.lit(False)),
        "unparseable_date": parsed.isNull(),
        "bad_date": F.coalesce((parsed < F.lit(RECORDS_START).cast("date")) | (parsed > as_of_col), F.lit(False)),
        "bad_flag": bad_flag,
    }


def audit_findings(raw: DataFrame, as_of) -> DataFrame:
    """One row per raw row and rule it breaks, in a single pass without a shuffle."""
    rules = audit_rules(as_of)
    broken = F.filter(F.array(*[F.when(p, F.lit(name)) for name, p in rules.items()]), lambda x: x.isNotNull())
    return raw.select(F.explode(broken).alias("rule"), *ROUND_COLUMNS)


def unknown_courses(sources: dict[str, DataFrame], courses: DataFrame) -> DataFrame:
    """Per source, course names (folded) that match no course row, with row counts."""
    known = courses.select(folded("course").alias("_known")).distinct()
    parts = None
    for name, df in sources.items():
        counts = group_folded(
            df.where(F.col("course").isNotNull()), ["course"], [agg_rows("row_count")]
        )
        missing = counts.join(known, folded(counts["course"]) == known["_known"], "left_anti")
        part = missing.select(F.lit(name).alias("source"), "course", "row_count")
        parts = part if parts is None else parts.unionByName(part)
    return parts.orderBy("source", "course")


def flag_values(raw: DataFrame) -> DataFrame:
    parts = [raw.select(F.lit(c).alias("flag"), F.col(c).alias("value")) for c in ("fairway_hit", "gir")]
    return parts[0].unionByName(parts[1]).distinct()


def dedup_key_counts(raw: DataFrame) -> DataFrame:
    parsed = raw.withColumn("date", parse_day_month_year("date"))
    return find_duplicate_keys(parsed, ["course", "hole", "date"], fold=("course",)).select(
        "course", "hole", "date", "count"
    )


def score_type_counts(rounds: DataFrame, courses: DataFrame) -> DataFrame:
    """Per par: how many scored holes were eagles or better, birdies, pars, bogeys, and
    double bogeys or worse, over rounds joined to every matching course row."""
    scores = rounds.where(F.col("score").isNotNull()).groupBy("course", "hole", "score").agg(F.count(F.lit(1)).alias("rounds"))
    joined = rounds_with_par(scores, courses)
    diff = F.col("score") - F.col("par")

    def n(cond):
        return F.sum(F.when(cond, F.col("rounds")).otherwise(0)).cast("bigint")

    out = joined.groupBy("par").agg(
        F.sum("rounds").alias("holes"),
        n(diff <= -2).alias("eagles_or_better"),
        n(diff == -1).alias("birdies"),
        n(diff == 0).alias("pars"),
        n(diff == 1).alias("bogeys"),
        n(diff >= 2).alias("double_bogeys_or_worse"),
    )
    return out.orderBy(F.col("par").asc_nulls_first())
