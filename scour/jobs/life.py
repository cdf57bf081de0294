"""Life expectancy jobs: audits of the raw panel, the cleaning pass and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.numbers import to_decimal
from scour.operators import audit, dedup
from scour.plans import life as plan
from scour.plans import modeling
from scour.sources.sinks import scratch_path, write_table
from scour.sources.tables import Tables


def _raw(spark, root) -> DataFrame:
    return Tables(spark, root).life_expectancy


def _clean(spark, root) -> DataFrame:
    return plan.clean_life(_raw(spark, root))


# ---- audits -----------------------------------------------------------------------------


def life_duplicate_country_years(spark: SparkSession, root: str) -> DataFrame:
    """(country, year) pairs held by more than one raw row."""
    return audit.find_duplicate_keys(_raw(spark, root), ["country", "year"], fold=("country",))


def life_surplus_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows removed by the dedup on (country, year), with their position."""
    out = dedup.surplus_rows(_raw(spark, root), ["country", "year"], "row_id", fold=("country",))
    return out.select("row_id", "country", "year", "row_num")


def life_blank_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw panel rows whose status is exactly ''."""
    return audit.find_blank(_raw(spark, root), "status")


def life_blank_expectancy(spark: SparkSession, root: str) -> DataFrame:
    """Raw panel rows whose life expectancy is exactly ''."""
    return audit.find_blank(_raw(spark, root), "life_expectancy").select("row_id", "country", "year", "life_expectancy")


def life_status_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-blank status values of the raw panel."""
    raw = _raw(spark, root)
    return audit.distinct_values(raw, "status", F.col("status") != F.lit(""))


def developing_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries with at least one row whose status is Developing."""
    return plan.developing_countries(_raw(spark, root))


def life_interpolation_preview(spark: SparkSession, root: str) -> DataFrame:
    """Each blank life expectancy beside its neighbouring years' values and their mean."""
    return plan.interpolation_preview(_raw(spark, root))


def life_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Years missing inside each country's run of years."""
    return plan.year_gaps(_raw(spark, root))


def life_mixed_status_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries with both Developing and Developed rows, with the count of each."""
    return plan.mixed_status_countries(_raw(spark, root))


# ---- cleaning -----------------------------------------------------------------------------


def life_clean(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned panel as a new table and return it; the raw table is untouched."""
    return write_table(_clean(spark, root), out_path or scratch_path(spark, "life_clean"))


def life_clean_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed, statuses filled and life expectancies filled by the panel cleaning."""
    return plan.life_clean_changes(_raw(spark, root))


def life_linear_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned panel with remaining blanks filled along straight lines."""
    from scour.operators.impute import interpolate_linear

    return interpolate_linear(_clean(spark, root), "life_expectancy", "country", "year", places=1)


# ---- reports -------------------------------------------------------------------------------


def life_range_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest life expectancy per country and their spread, largest first."""
    return plan.life_range_by_country(_clean(spark, root))


def life_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean life expectancy per year over rows with a non-zero value."""
    return plan.life_by_year(_clean(spark, root))


def life_vs_gdp(spark: SparkSession, root: str) -> DataFrame:
    """Mean life expectancy and mean GDP per country where both are positive."""
    return plan.life_vs_gdp(_clean(spark, root))


def life_gdp_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the per-country mean life expectancy and mean GDP."""
    return plan.life_gdp_correlation(_clean(spark, root))


def life_by_gdp_band(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and mean life expectancy for GDP at or above, and at or below, 1500."""
    return plan.life_by_gdp_band(_clean(spark, root))


def life_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries and mean life expectancy per development status."""
    return plan.life_by_status(_clean(spark, root))


def life_vs_bmi(spark: SparkSession, root: str) -> DataFrame:
    """Mean life expectancy and mean BMI per country where both are positive, highest BMI first."""
    return plan.life_vs_bmi(_clean(spark, root))


def cumulative_mortality(spark: SparkSession, root: str) -> DataFrame:
    """Every country-year with its running total of adult mortality."""
    return plan.cumulative_mortality(_clean(spark, root))


def approx_life_median_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of positive life expectancy per year."""
    clean = _clean(spark, root).where(F.col("year").isNotNull())
    rows = clean.withColumn("life", to_decimal("life_expectancy", blank="zero")).where(F.col("life") > 0)
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(F.col("life").cast("double"), 0.5, 10000).alias("median_life"),
    )


# ---- models --------------------------------------------------------------------------------


def life_expectancy_model_fill(spark: SparkSession, root: str) -> DataFrame:
    """Predicted life expectancy for rows still blank after cleaning (least squares)."""
    return modeling.life_model_fill(_clean(spark, root))


def status_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted development status for rows whose status is still blank after cleaning."""
    return modeling.status_predictions(_clean(spark, root))




def life_status_switches(spark: SparkSession, root: str) -> DataFrame:
    """Countries whose development status changes between years, with the year of change."""
    return plan.status_switches(_clean(spark, root))


def life_trend_by_country(spark: SparkSession, root: str) -> DataFrame:
    """First and last known life expectancy of each country, and its yearly trend."""
    return plan.life_trend_by_country(_clean(spark, root))


def life_fill_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well the filling rules would find known statuses and life expectancies again."""
    return plan.life_fill_accuracy(Tables(spark, root).life_expectancy)
