"""World life expectancy: a yearly panel with one row per country and year.

Cleaning removes repeated country-years (lowest ``row_id`` kept), fills blank statuses
from the same country and fills blank life expectancy with the mean of the neighbouring
years. Countries compare ignoring case and accents. Rows with a NULL country or year are
kept but take no part in any of it.

The dedup is a ``row_number() = 1`` window on (country, year), trimmed map-side before
its shuffle, so repeated copies of one country-year never pile up in one task. The
status window and both neighbour frames then share one more shuffle on the country,
whose rows are bounded by the fixed span of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scour.functions.numbers import rounded_mean, rounded_mean_from, scaled_units, to_decimal
from scour.functions.text import folded, text_equals
from scour.operators import impute
from scour.operators._util import any_null
from scour.operators.aggregate import Agg, agg_max, agg_min, agg_rows, agg_sum, agg_rounded_mean, group_folded, sum_rule_counts

LIFE_COLUMNS = [
    "row_id", "country", "year", "status", "life_expectancy", "adult_mortality",
    "infant_deaths", "under_five_deaths", "bmi", "gdp", "schooling",
]
# Status values in order of precedence when a country's blank status is filled.
STATUS_PRIORITY = ["Developing", "Developed"]
# life_expectancy parsed with four decimals kept exact (the data has one).
LIFE_SCALE = 4


def _keyed(df: DataFrame):
    return ~any_null(["country", "year"])


def dedup_panel(valid: DataFrame) -> DataFrame:
    """Lowest ``row_id`` per (folded country, year); ``valid`` has no NULL keys."""
    w = Window.partitionBy(folded("country"), F.col("year")).orderBy(F.col("row_id").asc())
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_life(df: DataFrame, keep_before: bool = False) -> DataFrame:
    """The panel cleaning pass; with ``keep_before`` the raw status and life ride along."""
    valid = df.where(_keyed(df))
    if keep_before:
        valid = valid.withColumns({"_raw_status": F.col("status"), "_raw_life": F.col("life_expectancy")})
    kept = dedup_panel(valid).withColumn("_country_key", folded("country"))
    filled = impute.fill_from_group(kept, "status", "_country_key", STATUS_PRIORITY, fold_group=False)
    filled = impute.interpolate_gaps(filled, "life_expectancy", "_country_key", "year", places=1, fold=False)
    filled = filled.drop("_country_key")
    rest = df.where(~_keyed(df))
    if keep_before:
        rest = rest.withColumns({"_raw_status": F.col("status"), "_raw_life": F.col("life_expectancy")})
        return filled.unionByName(rest)
    return filled.select(*df.columns).unionByName(rest.select(*df.columns))


def life_clean_changes(raw: DataFrame) -> DataFrame:
    """Rows removed, statuses filled (per value) and life expectancies filled."""
    cleaned = clean_life(raw, keep_before=True)
    blank_before = F.col("_raw_status") == F.lit("")
    counts = cleaned.agg(
        (-F.count(F.lit(1))).alias("duplicate_removed"),
        F.sum(F.when(blank_before & (F.col("status") == "Developing"), 1).otherwise(0)).alias("status_developing"),
        F.sum(F.when(blank_before & (F.col("status") == "Developed"), 1).otherwise(0)).alias("status_developed"),
        F.sum(F.when((F.col("_raw_life") == F.lit("")) & (F.col("life_expectancy") != F.lit("")), 1).otherwise(0)).alias("life_filled"),
    )
    raw_count = raw.agg(F.count(F.lit(1)).alias("duplicate_removed"))
    return sum_rule_counts(
        [raw_count, counts], ["duplicate_removed", "status_developing", "status_developed", "life_filled"]
    )


def report_input(clean: DataFrame) -> DataFrame:
    """Cleaned rows with a country and year, plus ``life`` as an exact decimal ('' is 0)."""
    return clean.where(_keyed(clean)).withColumn("life", to_decimal("life_expectancy", blank="zero"))


def life_range_by_country(clean: DataFrame) -> DataFrame:
    """Lowest and highest life expectancy per country and their spread, largest first."""
    rows = report_input(clean)
    out = group_folded(rows, ["country"], [agg_min("_min", "life"), agg_max("_max", "life")])
    out = out.where((F.col("_min") != 0) & (F.col("_max") != 0))
    return out.select(
        "country",
        F.col("_min").cast("double").alias("min_life"),
        F.col("_max").cast("double").alias("max_life"),
        F.bround(F.col("_max") - F.col("_min"), 1).cast("double").alias("life_increase"),
    ).orderBy(F.col("life_increase").desc_nulls_last(), F.col("country").asc_nulls_first())


def life_by_year(clean: DataFrame) -> DataFrame:
    rows = report_input(clean).where(F.col("life") != 0)
    out = rows.groupBy("year").agg(rounded_mean("life", 2, "half_even", LIFE_SCALE).alias("avg_life"))
    return out.orderBy("year")


def life_vs_gdp(clean: DataFrame) -> DataFrame:
    rows = report_input(clean)
    out = group_folded(
        rows,
        ["country"],
        [
            agg_rounded_mean("avg_life", "life", 2, "half_even", LIFE_SCALE),
            agg_rounded_mean("avg_gdp", "gdp", 2, "half_up"),
        ],
    )
    return out.where((F.col("avg_life") > 0) & (F.col("avg_gdp") > 0))


def life_gdp_correlation(clean: DataFrame) -> DataFrame:
    """Pearson correlation of the per-country rounded averages of ``life_vs_gdp``."""
    per_country = life_vs_gdp(clean)
    stats = per_country.agg(
        F.count(F.lit(1)).alias("countries"),
        F.corr("avg_life", "avg_gdp").alias("_r"),
        F.stddev_pop("avg_life").alias("_sl"),
        F.stddev_pop("avg_gdp").alias("_sg"),
    )
    ok = (F.col("countries") >= 2) & (F.col("_sl") > 0) & (F.col("_sg") > 0)
    return stats.select(
        F.col("countries").cast("bigint"),
        F.when(ok, F.col("_r")).cast("double").alias("correlation"),
    )


def life_by_gdp_band(clean: DataFrame, threshold: int = 1500) -> DataFrame:
    """Counts and unrounded means for ``gdp >= threshold`` and ``gdp <= threshold``."""
    life = to_decimal("life_expectancy", blank="zero").cast("double")
    high = F.col("gdp") >= F.lit(threshold)
    low = F.col("gdp") <= F.lit(threshold)
    return clean.agg(
        F.sum(F.when(high, 1).otherwise(0)).cast("bigint").alias("high_gdp_count"),
        F.avg(F.when(high, life)).alias("high_gdp_life"),
        F.sum(F.when(low, 1).otherwise(0)).cast("bigint").alias("low_gdp_count"),
        F.avg(F.when(low, life)).alias("low_gdp_life"),
    )


def life_by_status(clean: DataFrame) -> DataFrame:
    """Distinct countries and the mean life expectancy per status.

    Sums and counts are taken per (status, exact country) first -- a hash aggregate --
    then per folded country, which also makes the distinct count a plain row count.
    """
    rows = report_input(clean)
    exact = rows.groupBy("status", "country").agg(
        F.sum(scaled_units("life", LIFE_SCALE)).alias("_s"), F.count("life").alias("_n")
    )
    per_country = exact.groupBy("status", folded("country").alias("_k")).agg(
        F.sum("_s").alias("_s"), F.sum("_n").alias("_n")
    )
    return per_country.groupBy("status").agg(
        F.count(F.lit(1)).alias("countries"),
        rounded_mean_from(F.sum("_s"), F.sum("_n"), 1, "half_even", LIFE_SCALE).alias("avg_life"),
    )


def life_vs_bmi(clean: DataFrame) -> DataFrame:
    rows = report_input(clean).withColumn("_bmi", F.col("bmi").cast("decimal(20,1)"))
    out = group_folded(
        rows,
        ["country"],
        [
            agg_rounded_mean("avg_life", "life", 2, "half_even", LIFE_SCALE),
            agg_rounded_mean("avg_bmi", "_bmi", 2, "half_even", 1),
        ],
    )
    out = out.where((F.col("avg_life") > 0) & (F.col("avg_bmi") > 0))
    return out.orderBy(F.col("avg_bmi").desc_nulls_last(), F.col("country").asc_nulls_first())


def cumulative_mortality(clean: DataFrame) -> DataFrame:
    """Every country-year with the running total of adult mortality up to that year."""
    rows = clean.where(_keyed(clean))
    w = (
        Window.partitionBy(folded("country"))
        .orderBy(F.col("year"))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(
        "country", "year", "life_expectancy", "adult_mortality",
        F.sum("adult_mortality").over(w).cast("bigint").alias("rolling_total"),
    )


# ---- audits of the raw panel -------------------------------------------------------


def interpolation_preview(raw: DataFrame) -> DataFrame:
    valid = raw.where(_keyed(raw))
    kept = dedup_panel(valid)
    out = impute.preview_neighbours(kept, "life_expectancy", "country", "year", places=1)
    return out.select("country", "year", "life_expectancy", "next_value", "prev_value", "proposed")


def year_gaps(raw: DataFrame) -> DataFrame:
    """Years strictly inside each country's run of years that have no row."""
    rows = raw.where(_keyed(raw)).select("country", "year")
    spans = rows.groupBy("country").agg(F.min("year").alias("_lo"), F.max("year").alias("_hi"))
    candidates = spans.where(F.col("_hi") - F.col("_lo") > 1).select(
        "country", F.explode(F.sequence(F.col("_lo") + 1, F.col("_hi") - 1)).alias("missing_year")
    )
    present = rows.select("country", F.col("year").alias("missing_year")).distinct()
    return candidates.join(present, ["country", "missing_year"], "left_anti")


def mixed_status_countries(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("country").isNotNull())
    out = rows.groupBy("country").agg(
        F.sum(F.when(text_equals("status", "Developing"), 1).otherwise(0)).cast("bigint").alias("developing_rows"),
        F.sum(F.when(text_equals("status", "Developed"), 1).otherwise(0)).cast("bigint").alias("developed_rows"),
    )
    return out.where((F.col("developing_rows") > 0) & (F.col("developed_rows") > 0))


def developing_countries(raw: DataFrame) -> DataFrame:
    rows = raw.where(F.col("country").isNotNull() & text_equals("status", "Developing"))
    return rows.select("country").distinct()


def status_switches(clean: DataFrame) -> DataFrame:
    """Each change of development status between a country's consecutive panel years.

    Blank statuses are skipped, so a switch is reported in the first year of the new
    status after the last year of the old one. Countries compare ignoring case and
    accents and are labelled by their smallest spelling.
    """
    rows = clean.where(_keyed(clean) & (F.col("status") != F.lit(""))).withColumn("_k", folded("country"))
    w = Window.partitionBy("_k").orderBy("year")
    label = F.min("country").over(Window.partitionBy("_k"))
    prev = F.lag("status").over(w)
    stepped = rows.select(label.alias("country"), "year", prev.alias("from_status"), F.col("status").alias("to_status"))
    changed = folded("from_status") != folded("to_status")
    return stepped.where(F.col("from_status").isNotNull() & changed)


def life_trend_by_country(clean: DataFrame) -> DataFrame:
    """How far each country's life expectancy moved over its known years, and how fast.

    ``yearly_trend`` is the slope of the least-squares line. It comes from exact sums, which
    merge per spelling and task. Countries need two known years.
    """
    rows = report_input(clean).where(F.col("life") > 0).withColumns(
        {"_x": F.col("year").cast("decimal(10,0)"), "_y": F.col("life").cast("decimal(12,4)")}
    )
    at = F.struct("year", "_y")
    sums = {"sx": F.col("_x"), "sy": F.col("_y"), "sxy": F.col("_x") * F.col("_y"), "sxx": F.col("_x") * F.col("_x")}
    exact = [agg_sum(name, c, "decimal(30,4)") for name, c in sums.items()]
    out = group_folded(rows, ["country"], [agg_rows("years"), agg_min("first", at), agg_max("last", at), *exact]).where("years > 1")
    n, number = F.col("years"), lambda c: F.col(c).cast("decimal(18,4)")
    # both parts are exact: life has four decimals at most, and years are whole
    rise = (n * F.col("sxy")).cast("decimal(38,4)") - (F.col("sx").cast("decimal(18,0)") * number("sy")).cast("decimal(38,4)")
    run = (n * F.col("sxx")).cast("decimal(38,0)") - (F.col("sx") * F.col("sx")).cast("decimal(38,0)")
    return out.select(
        "country", "years", F.col("first.year").alias("first_year"), F.col("last.year").alias("last_year"),
        F.col("first._y").cast("double").alias("first_life"), F.col("last._y").cast("double").alias("last_life"),
        (F.col("last._y") - F.col("first._y")).cast("double").alias("change"),
        F.round(rise.cast("double") / run.cast("double"), 6).alias("yearly_trend"),
    )


def life_fill_accuracy(raw: DataFrame) -> DataFrame:
    """How often each filling rule would find a known value again if that alone were hidden.

    No value is hidden for real. A status would be filled from the country's other rows, so their
    counts tell; and neither rule for life expectancy reads the row that it fills.
    """
    kept = dedup_panel(raw.where(_keyed(raw)))
    everywhere = Window.partitionBy(folded("country"))
    others = {
        value: F.sum(F.when(text_equals("status", value), 1).otherwise(0)).over(everywhere) - F.when(F.col("status") == value, 1).otherwise(0)
        for value in STATUS_PRIORITY
    }
    status = F.when(F.lit(False), F.lit(None).cast("string"))
    for value, n in others.items():
        status = status.when(F.coalesce(n, F.lit(0)) > 0, F.lit(value))
    rows = kept.withColumns({"_status": status, "_neighbours": impute.neighbours_mean("life_expectancy", "country", "year")})
    rows = impute.with_line_value(rows, "life_expectancy", "country", "year", 1, "_linear")
    life = to_decimal("life_expectancy", blank="null")
    known_status, known_life, none = F.col("status").isin(STATUS_PRIORITY), life > 0, F.lit(None).cast("decimal(30,4)")
    rules = {
        "status": (known_status, F.col("_status"), F.col("_status") == F.col("status"), none),
        "life_neighbours": (known_life, F.col("_neighbours"), F.col("_neighbours") == life, F.abs(F.col("_neighbours") - life)),
        "life_linear": (known_life, F.col("_linear"), F.col("_linear") == life, F.abs(F.col("_linear") - life)),
    }
    counted = []
    for rule, (known, filled, right, error) in rules.items():
        filled = known & filled.isNotNull()
        total = F.sum(F.when(filled, error.cast("decimal(20,4)")))
        counted.append(
            F.struct(
                F.lit(rule).alias("rule"), F.count_if(known).alias("tested"), F.count_if(filled).alias("filled"),
                F.count_if(filled & right).alias("correct"), (total.cast("double") / F.nullif(F.count_if(filled), F.lit(0))).alias("mean_error"),
            )
        )
    return rows.agg(F.array(*counted).alias("_r")).select(F.inline("_r"))
