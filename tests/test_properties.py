"""Properties: cleaning is idempotent, results ignore partitioning, imputation only fills."""

from pyspark.sql import functions as F

from scour.plans import golf, income, life
from scour.sources.tables import Tables
from helpers import same_bag


def test_income_clean_is_idempotent(spark, sf001):
    once = income.clean_income(Tables(spark, sf001).household_income)
    assert same_bag(income.clean_income(once).collect(), once.collect())


def test_life_clean_only_fills_blanks(spark, sf001):
    raw = Tables(spark, sf001).life_expectancy
    clean = life.clean_life(raw)
    joined = clean.alias("c").join(raw.alias("r"), "row_id")
    changed = joined.where(~F.col("c.life_expectancy").eqNullSafe(F.col("r.life_expectancy")))
    assert changed.where(F.col("r.life_expectancy") != "").count() == 0
    changed_status = joined.where(~F.col("c.status").eqNullSafe(F.col("r.status")))
    assert changed_status.where(F.col("r.status") != "").count() == 0
    # no other column changes, and every kept row is a raw row
    for c in ["country", "year", "adult_mortality", "bmi", "gdp", "schooling"]:
        assert joined.where(~F.col(f"c.{c}").eqNullSafe(F.col(f"r.{c}"))).count() == 0
    assert joined.count() == clean.count()


def test_results_ignore_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    for n in (1, 7):
        rounds = t.golf_rounds.repartition(n)
        assert same_bag(golf.clean_rounds(rounds).collect(), golf.clean_rounds(t.golf_rounds).collect())
        panel = t.life_expectancy.repartition(n)
        assert same_bag(life.clean_life(panel).collect(), life.clean_life(t.life_expectancy).collect())


def test_surplus_rows_are_what_clean_removes(spark, sf001):
    from scour.jobs import income as jobs

    raw = Tables(spark, sf001).household_income
    removed = raw.join(income.clean_income(raw), "row_id", "left_anti").select("row_id")
    surplus = jobs.income_surplus_rows(spark, sf001).select("row_id")
    assert same_bag(removed.collect(), surplus.collect())


def test_interpolation_preview_matches_clean(spark, sf001):
    from scour.jobs import life as jobs

    preview = jobs.life_interpolation_preview(spark, sf001).where(F.col("proposed").isNotNull())
    clean = life.clean_life(Tables(spark, sf001).life_expectancy)
    filled = {(r.country, r.year): r.life_expectancy for r in clean.collect()}
    for r in preview.collect():
        assert filled[(r.country, r.year)] == f"{r.proposed:.1f}"


def test_linear_interpolation_agrees_with_neighbour_mean(spark, sf001):
    from scour.jobs import life as jobs

    linear = {r.row_id: r.life_expectancy for r in jobs.life_linear_interpolation(spark, sf001).collect()}
    clean = {r.row_id: r.life_expectancy for r in life.clean_life(Tables(spark, sf001).life_expectancy).collect()}
    assert linear.keys() == clean.keys()
    for k, v in clean.items():
        if v != "":
            assert linear[k] == v


def test_split_numbering_equals_plain_numbering(spark, sf001):
    from pyspark.sql import Window

    from scour.operators.dedup import number_within_key

    raw = Tables(spark, sf001).life_expectancy
    # made-up hot key: every row shares one country, so the key is split into ranges
    hot = raw.withColumn("country", F.lit("Everywhere")).withColumn("year", F.lit(2020))
    split = number_within_key(hot, ["country", "year"], "row_id", fold=("country",), hot_rows=100)
    plain = hot.withColumn("row_num", F.row_number().over(Window.partitionBy("country", "year").orderBy("row_id")))
    assert same_bag(split.select("row_id", "row_num").collect(), plain.select("row_id", "row_num").collect())
    mixed = raw.withColumn("year", F.when(F.col("row_id") % 3 == 0, F.lit(1999)).otherwise(F.col("year")))
    split = number_within_key(mixed, ["country", "year"], "row_id", fold=("country",), hot_rows=5)
    w = Window.partitionBy(F.collate("country", "UNICODE_CI_AI"), "year").orderBy("row_id")
    plain = mixed.where("country IS NOT NULL AND year IS NOT NULL").withColumn("row_num", F.row_number().over(w))
    assert same_bag(split.select("row_id", "row_num").collect(), plain.select("row_id", "row_num").collect())


def test_rounds_clean_is_idempotent(spark, sf001):
    once = golf.clean_rounds(Tables(spark, sf001).golf_rounds)
    assert same_bag(golf.clean_rounds(once).collect(), once.collect())
