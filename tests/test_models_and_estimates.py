"""Models against exact solutions and held-out data; estimates against exact counts."""

import numpy as np
from pyspark.sql import functions as F

from scour.jobs import income, life
from scour.plans import life as life_plan
from scour.plans import modeling
from scour.sources.tables import Tables


def test_least_squares_matches_numpy(spark, sf001):
    clean = life_plan.clean_life(Tables(spark, sf001).life_expectancy)
    panel = modeling._panel(clean)
    usable = (F.col("adult_mortality").isNotNull() & (F.col("bmi") > 0) & (F.col("gdp") > 0) & (F.col("schooling") > 0))
    train = panel.where(usable & (F.col("life") > 0)).select("life", *modeling.LIFE_FEATURES).toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in modeling.LIFE_FEATURES])
    beta, *_ = np.linalg.lstsq(x, train["life"].astype(float), rcond=None)
    out = life.life_expectancy_model_fill(spark, sf001)
    targets = out.select("row_id", "predicted").join(panel.select("row_id", *modeling.LIFE_FEATURES), "row_id").toPandas()
    assert len(targets) > 0
    xt = np.column_stack([np.ones(len(targets))] + [targets[c].astype(float) for c in modeling.LIFE_FEATURES])
    assert np.allclose(xt @ beta, targets["predicted"], rtol=1e-6, atol=1e-6)


def _held_out_accuracy(labelled):
    held = F.col("row_id") % 5 == 0
    model = modeling.status_model(labelled.where(~held))
    test = model.transform(labelled.where(held)).select("label", "prediction").toPandas()
    accuracy = float((test["label"] == test["prediction"]).mean())
    majority = float(max(test["label"].mean(), 1 - test["label"].mean()))
    return accuracy, majority


def test_status_classifier_learns_a_signal(spark):
    # made-up panel rows: richer, longer-lived countries are Developed
    rng = np.random.default_rng(7)
    rows = []
    for i in range(600):
        developed = i % 3 == 0
        gdp = int(rng.normal(20000 if developed else 3000, 1500))
        life_text = f"{rng.normal(80 if developed else 65, 2):.1f}"
        rows.append((i, f"C{i % 60}", 2006 + i % 16, "Developed" if developed else "Developing", life_text,
                     int(rng.normal(80 if developed else 200, 20)), 1, 1, 25.0, max(gdp, 1), 12.0))
    schema = ("row_id long, country string, year int, status string, life_expectancy string, adult_mortality int, "
              "infant_deaths int, under_five_deaths int, bmi double, gdp int, schooling double")
    accuracy, majority = _held_out_accuracy(modeling.labelled_status_rows(spark.createDataFrame(rows, schema)))
    assert accuracy >= 0.9 > majority


def test_status_classifier_no_worse_than_majority(spark, sf001):
    # in the given panel the status carries no signal in the measures, so the model
    # can only match the majority class on held-out rows
    clean = life_plan.clean_life(Tables(spark, sf001).life_expectancy)
    accuracy, majority = _held_out_accuracy(modeling.labelled_status_rows(clean))
    assert accuracy >= majority - 0.02


def _rank_ok(sorted_values, value, q):
    """Some position of ``value`` in the sorted group lies within 1% of rows of q * rows."""
    import bisect

    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    # one position of slack for small groups, where 1% of the rows is less than a row
    target, slack = q * n, max(0.01 * n, 1.0)
    return lo + 1 - slack <= target <= hi + slack


def test_approx_estimates_within_bounds(spark, sf001):
    from scour.plans import income as income_plan

    t = Tables(spark, sf001)
    raw = t.household_income
    exact = {}
    for r in raw.groupBy(F.collate("state_name", "UNICODE_CI_AI").alias("k")).agg(
        F.min("state_name").alias("label"), F.count_distinct("city").alias("n")
    ).collect():
        exact[r.label] = r.n
    for r in income.approx_cities_per_state(spark, sf001).collect():
        assert abs(r.approx_cities - exact[r.state_name]) <= 0.1 * exact[r.state_name]

    detail = income_plan.income_detail(income_plan.clean_income(raw), t.income_statistics)
    by_label = {
        r.label: sorted(r.means)
        for r in detail.groupBy(F.collate("state_name", "UNICODE_CI_AI")).agg(
            F.min("state_name").alias("label"), F.collect_list("mean").alias("means")
        ).collect()
    }
    for r in income.approx_income_quantiles_by_state(spark, sf001).collect():
        values = by_label[r.state_name]
        assert r.rows == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, v, q)

    clean = life_plan.clean_life(t.life_expectancy)
    lives = {}
    for r in life_plan.report_input(clean.where(F.col("country").isNotNull())).union(
        life_plan.report_input(clean.where(F.col("country").isNull()).withColumn("country", F.lit("?")))
    ).where(F.col("life") > 0).collect():
        lives.setdefault(r.year, []).append(float(r.life))
    for r in life.approx_life_median_by_year(spark, sf001).collect():
        values = sorted(lives[r.year])
        assert r.rows == len(values) and _rank_ok(values, r.median_life, 0.5)
