"""Household income jobs: audits of the raw tables, the cleaning pass and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions.text import folded
from scour.operators import audit, dedup, similarity
from scour.operators.aggregate import Agg, agg_rows, group_folded
from scour.operators.profile import column_profile
from scour.operators.repair import strip_header_bom
from scour.plans import income as plan
from scour.sources.sinks import scratch_path, stored, write_table
from scour.sources.tables import Tables


def _raw(spark, root) -> DataFrame:
    return Tables(spark, root).household_income


def _stats(spark, root) -> DataFrame:
    return Tables(spark, root).income_statistics


def _clean(spark, root) -> DataFrame:
    return plan.clean_income(_raw(spark, root))


def _joinable(spark, root) -> DataFrame:
    return plan.clean_income(_raw(spark, root), keep_null_ids=False)


def _detail(spark, root) -> DataFrame:
    return plan.income_detail(_joinable(spark, root), _stats(spark, root))


# ---- audits of the raw tables --------------------------------------------------------


def income_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Location ids held by more than one raw row, with counts (NULL ids never)."""
    return audit.find_duplicate_keys(_raw(spark, root), ["id"])


def stats_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids held by more than one statistics row, with counts."""
    return audit.find_duplicate_keys(_stats(spark, root), ["id"])


def income_surplus_rows(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows that the dedup on ``id`` removes, with their position in their id."""
    out = dedup.surplus_rows(_raw(spark, root), ["id"], "row_id")
    return out.select("row_id", "id", "row_num")


def income_blank_cities(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose city is exactly ``''``."""
    return audit.find_blank(_raw(spark, root), "city")


def income_missing_area(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with both land and water area 0 or NULL."""
    return audit.find_all_missing(_raw(spark, root), ["aland", "awater"]).select("row_id", "aland", "awater")


def state_name_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw state names, compared exactly."""
    return audit.distinct_values(_raw(spark, root), "state_name")


def income_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each raw type occurs, in type order (the NULL type shows 0)."""
    out = audit.value_counts(_raw(spark, root), "type", "count_type")
    return out.orderBy(F.col("type").asc_nulls_first())


def income_stats_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Ids present in only one of the location and statistics tables."""
    known = lambda table, side: table.where(F.col("id").isNotNull()).select("id", F.lit(side).alias("side"))
    both = known(_raw(spark, root), "household_only").unionByName(known(_stats(spark, root), "statistics_only"))
    # one aggregate needs far less memory for its keys than distinct ids of each table that are then joined
    seen = [F.max(F.col("side") == side).alias(side) for side in ("household_only", "statistics_only")]
    found = both.groupBy("id").agg(*seen).where(F.col("household_only") != F.col("statistics_only"))
    return found.select("id", F.when(F.col("household_only"), "household_only").otherwise("statistics_only").alias("side"))


def income_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, blanks, zeros and distinct values of every raw location column."""
    return column_profile(_raw(spark, root))


def state_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """State names spelt in several ways once case and accents are ignored."""
    raw = _raw(spark, root).where(F.col("state_name").isNotNull())
    per_spelling = raw.groupBy("state_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_spelling.groupBy(folded("state_name").alias("_k")).agg(
        F.min("state_name").alias("state_key"),
        F.array_sort(F.collect_list("state_name")).alias("spellings"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return out.where(F.size("spellings") > 1).select("state_key", "spellings", "rows")


def state_typo_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each state spelling, a more common spelling within two edits of it."""
    raw = _raw(spark, root).where(F.col("state_name").isNotNull())
    counts = raw.groupBy(F.col("state_name").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts = stored(counts, "state-spellings")  # read many times below
    best = similarity.more_common_neighbour(counts, "value", "rows", max_distance=2)
    return best.select(
        F.col("value").alias("spelling"), "rows", "suggestion", "suggestion_rows"
    )


def city_spelling_clusters(spark: SparkSession, root: str) -> DataFrame:
    """City spellings within a county that chain together by case, accents or one edit."""
    raw = _raw(spark, root)
    cities = raw.where(F.col("city").isNotNull() & (F.col("city") != "")).groupBy("state_code", "county", "city").agg(
        F.count(F.lit(1)).alias("rows")
    )
    cities = stored(cities, "city-spellings")  # read many times below
    clusters = similarity.spelling_clusters(cities, ["state_code", "county"], "city", max_distance=1)
    return clusters.select("state_code", "county", "city", "cluster", "rows")


def approx_cities_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cities per state, from HyperLogLog sketches merged per state."""
    # a sketch leaves out empty strings, so every city is counted with a prefix
    sketch = Agg(
        "approx_cities",
        {"sk": F.hll_sketch_agg(F.concat(F.lit("="), F.col("city")), 12)},
        lambda p: F.hll_sketch_estimate(F.hll_union_agg(p("sk"))).cast("bigint"),
    )
    return group_folded(_raw(spark, root), ["state_name"], [agg_rows("rows"), sketch])


def approx_income_quantiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of mean income per state over matched statistics."""
    # KLL sketches merge, so each spelling is sketched map-side and only the sketches
    # move; k = 2000 keeps the rank error well under 1% of the rows.
    sketch = Agg(
        "_q",
        {"sk": F.call_function("kll_sketch_agg_bigint", F.col("mean"), F.lit(2000))},
        lambda p: F.call_function("kll_merge_agg_bigint", p("sk")),
    )
    out = group_folded(_detail(spark, root), ["state_name"], [agg_rows("rows"), sketch])

    def q(x):
        return F.call_function("kll_sketch_get_quantile_bigint", F.col("_q"), F.lit(x)).cast("bigint")

    return out.select("state_name", "rows", q(0.25).alias("p25"), q(0.5).alias("p50"), q(0.75).alias("p75"))


# ---- cleaning -------------------------------------------------------------------------


def income_clean(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the cleaned locations as a new table and return it; the raw table is untouched."""
    path = out_path or scratch_path(spark, "income_clean")
    return write_table(_clean(spark, root), path)


def income_clean_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed or changed by each rule of the cleaning pass."""
    return plan.income_clean_changes(_raw(spark, root))


def stats_header_fix(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the statistics table under a header without a mis-decoded byte-order mark."""
    fixed = strip_header_bom(_stats(spark, root))
    path = out_path or scratch_path(spark, "income_statistics")
    return write_table(fixed, path)


# ---- reports ----------------------------------------------------------------------------


def top_states_by_land(spark: SparkSession, root: str) -> DataFrame:
    """Ten states with the most land area, with their water area, over cleaned locations."""
    return plan.top_states_by_land(_clean(spark, root))


def top_states_by_water(spark: SparkSession, root: str) -> DataFrame:
    """Ten states with the most water area, with their land area, over cleaned locations."""
    return plan.top_states_by_water(_clean(spark, root))


def income_detail(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned locations joined with their income statistics rows that hold data (mean not 0)."""
    return _detail(spark, root)


def lowest_income_states(spark: SparkSession, root: str) -> DataFrame:
    """Five states with the lowest mean household income, with their mean median income."""
    return plan.lowest_income_states(_detail(spark, root))


def highest_income_states(spark: SparkSession, root: str) -> DataFrame:
    """Ten states with the highest mean household income, with their mean median income."""
    return plan.highest_income_states(_detail(spark, root))


def income_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Row count and mean incomes per location type with more than 100 matched rows."""
    return plan.income_by_type(_detail(spark, root))


def income_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Mean household income per state and city, highest first, zero means included."""
    return plan.income_by_city(_joinable(spark, root), _stats(spark, root))




def weighted_income_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean income and its spread for the nation and every state, county and city."""
    return plan.weighted_income_rollup(_detail(spark, root))


def income_nearest_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Income of locations without statistics, estimated from the nearest one that has them."""
    return plan.nearest_estimates(_clean(spark, root), _detail(spark, root))
