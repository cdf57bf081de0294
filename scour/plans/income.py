"""US household income: location rows, their income statistics and the reports on them.

Cleaning keeps the lowest ``row_id`` of each location ``id``, fixes two state
misspellings, fills one known place and merges the ``Boroughs`` type. The scheduled
snapshot variant also upper-cases the names and merges ``CPD`` into ``CDP``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scour.functions.text import folded, text_equals
from scour.operators.aggregate import agg_count, agg_rounded_mean, agg_sum, group_folded, sum_rule_counts
from scour.operators.dedup import keep_first, keep_first_of_few
from scour.operators.nearest import nearest_on_sphere
from scour.operators.repair import recode
from scour.sources.sinks import stored

INCOME_COLUMNS = [
    "row_id", "id", "state_code", "state_name", "state_ab", "county", "city", "place",
    "type", "primary", "zip_code", "area_code", "aland", "awater", "lat", "lon",
]
STATISTICS_COLUMNS = ["id", "state_name", "mean", "median", "stdev", "sum_w"]

# Known state misspellings and their fixes (matched ignoring case and accents).
STATE_FIXES = [("georia", "Georgia"), ("alabama", "Alabama")]
# The one location whose place the source left blank, and the place it belongs to.
KNOWN_PLACE = {"county": "Autauga County", "city": "Vinemont", "place": "Autaugaville"}
# Location type variants merged by the interactive pass and by the snapshot job.
TYPE_FIXES = [("Boroughs", "Borough")]
SNAPSHOT_TYPE_FIXES = [("CPD", "CDP"), ("Boroughs", "Borough")]
SNAPSHOT_UPPER_COLUMNS = ["county", "city", "place", "state_name"]


def dedup_locations(df: DataFrame, keep_null_ids: bool = True) -> DataFrame:
    """Keep the lowest ``row_id`` of each non-NULL ``id``; NULL ids all stay (or all go)."""
    return keep_first(df, ["id"], [F.col("row_id").asc()], keep_null_keys=keep_null_ids)


def income_rules(state_fixes=STATE_FIXES, known_place=KNOWN_PLACE, type_fixes=TYPE_FIXES) -> dict[str, Column]:
    """The repair expressions of the interactive cleaning pass, by output column."""
    place_hit = text_equals("county", known_place["county"]) & text_equals("city", known_place["city"])
    return {
        "state_name": recode("state_name", state_fixes),
        "place": F.when(place_hit, F.lit(known_place["place"])).otherwise(F.col("place")),
        "type": recode("type", type_fixes),
    }


def clean_income(df: DataFrame, keep_null_ids: bool = True) -> DataFrame:
    """Dedup on ``id``, then the state, place and type repairs. Idempotent.

    Inputs to a join on ``id`` pass ``keep_null_ids=False``: the same matches, and the
    result stays hash-partitioned on ``id`` from the dedup, so the join does not
    shuffle the locations a second time.
    """
    return dedup_locations(df, keep_null_ids).withColumns(income_rules()).select(*df.columns)


def income_clean_changes(raw: DataFrame) -> DataFrame:
    """How many rows each rule of :func:`clean_income` removed or changed.

    The kept rows carry their old and new values side by side, so the counts come from
    one aggregate over the dedup output plus a row count of the raw table; no join back
    to the raw table is needed.
    """
    kept = dedup_locations(raw)
    rules = income_rules()
    before_after = kept.select(
        *[F.col(c).alias(f"old_{c}") for c in ("state_name", "place", "type")],
        *[expr.alias(f"new_{c}") for c, expr in rules.items()],
    )

    def changed_to(col, value):
        new, old = F.col(f"new_{col}"), F.col(f"old_{col}")
        return (new == F.lit(value)) & ~new.eqNullSafe(old)

    def changed(col):
        return ~F.col(f"new_{col}").eqNullSafe(F.col(f"old_{col}"))

    flags = {
        "state_georia": changed_to("state_name", "Georgia"),
        "state_alabama": changed_to("state_name", "Alabama"),
        "place_autaugaville": changed("place"),
        "type_borough": changed("type"),
    }
    kept_counts = before_after.agg(
        (-F.count(F.lit(1))).alias("duplicate_removed"),
        *[F.sum(F.when(c, 1).otherwise(0)).alias(name) for name, c in flags.items()],
    )
    raw_count = raw.agg(F.count(F.lit(1)).alias("duplicate_removed"))
    return sum_rule_counts([raw_count, kept_counts], ["duplicate_removed", *flags])


def clean_income_snapshot(df: DataFrame, load_ts) -> DataFrame:
    """One scheduled load: stamp, dedup within the load, standardise names and types.

    ``load_ts`` is a timestamp Column or value; every row of the load shares it.
    Few ids repeat within a load, so its rows are not shuffled.
    """
    deduped = keep_first_of_few(df, ["id"], [F.col("row_id").asc()])
    fixed = deduped.withColumn("state_name", recode("state_name", [("georia", "Georgia")]))
    fixed = fixed.withColumns({c: F.upper(F.col(c)) for c in SNAPSHOT_UPPER_COLUMNS})
    fixed = fixed.withColumn("type", recode("type", SNAPSHOT_TYPE_FIXES))
    ts = load_ts if isinstance(load_ts, Column) else F.lit(load_ts).cast("timestamp")
    return fixed.select(*df.columns, ts.alias("time_stamp"))


def income_detail(clean: DataFrame, stats: DataFrame) -> DataFrame:
    """Each cleaned location with its statistics rows whose ``mean`` holds data (not 0)."""
    s = stats.where(F.col("mean") != 0).select(
        F.col("id").alias("_stats_id"),
        F.col("state_name").alias("stats_state_name"),
        "mean", "median", "stdev", "sum_w",
    )
    joined = clean.join(s, clean["id"] == s["_stats_id"], "inner")
    return joined.select(*clean.columns, "stats_state_name", "mean", "median", "stdev", "sum_w")


def state_area_totals(clean: DataFrame) -> DataFrame:
    return group_folded(
        clean,
        ["state_name"],
        [agg_sum("sum_aland", "aland"), agg_sum("sum_awater", "awater")],
    )


def top_states_by_land(clean: DataFrame, k: int = 10) -> DataFrame:
    totals = state_area_totals(clean)
    return totals.orderBy(F.col("sum_aland").desc_nulls_last(), F.col("state_name").asc_nulls_first()).limit(k)


def top_states_by_water(clean: DataFrame, k: int = 10) -> DataFrame:
    totals = state_area_totals(clean)
    return totals.orderBy(F.col("sum_awater").desc_nulls_last(), F.col("state_name").asc_nulls_first()).limit(k)


def state_income_means(detail: DataFrame) -> DataFrame:
    return group_folded(
        detail,
        ["state_name"],
        [agg_rounded_mean("avg_mean", "mean", 2), agg_rounded_mean("avg_median", "median", 2)],
    )


def lowest_income_states(detail: DataFrame, k: int = 5) -> DataFrame:
    means = state_income_means(detail)
    return means.orderBy(F.col("avg_mean").asc_nulls_last(), F.col("state_name").asc_nulls_first()).limit(k)


def highest_income_states(detail: DataFrame, k: int = 10) -> DataFrame:
    means = state_income_means(detail)
    return means.orderBy(F.col("avg_mean").desc_nulls_last(), F.col("state_name").asc_nulls_first()).limit(k)


def income_by_type(detail: DataFrame, min_count: int = 100) -> DataFrame:
    """Count and mean incomes per location type with more than ``min_count`` rows."""
    out = group_folded(
        detail,
        ["type"],
        [
            agg_count("count_type", "type"),
            agg_rounded_mean("avg_mean", "mean", 2),
            agg_rounded_mean("avg_median", "median", 2),
        ],
    )
    return out.where(F.col("count_type") > min_count).orderBy(
        F.col("avg_mean").desc_nulls_last(), F.col("type").asc_nulls_first()
    )


def income_by_city(clean: DataFrame, stats: DataFrame) -> DataFrame:
    """Mean incomes per state and city over every matching statistics row, zeros included."""
    s = stats.select(F.col("id").alias("_stats_id"), "mean", "median")
    joined = clean.join(s, clean["id"] == s["_stats_id"], "inner")
    out = group_folded(
        joined,
        ["state_name", "city"],
        [agg_rounded_mean("avg_mean", "mean", 1), agg_rounded_mean("avg_median", "median", 1)],
    )
    return out.orderBy(
        F.col("avg_mean").desc_nulls_last(),
        F.col("state_name").asc_nulls_first(),
        F.col("city").asc_nulls_first(),
    )


#: Weights are added up as whole millionths, so that every level of a rollup has exactly the sum of the one below.
WEIGHT = "decimal(38,6)"


def weighted_income_rollup(detail: DataFrame) -> DataFrame:
    """Weighted mean income and its spread for the nation and every state, county and city.

    A location's spread counts as well as the distance of its mean from the group's. County
    and city compare ignoring case and accents; each shows one spelling at all levels.
    """
    rows = detail.where(F.col("stdev").isNotNull() & (F.col("sum_w") > 0))
    w, whole = F.col("sum_w").cast("decimal(18,6)"), lambda c: F.col(c).cast("decimal(19,0)")
    square = lambda c: (whole(c) * whole(c)).cast("decimal(20,0)")
    sums = {"_rows": F.count("*"), "_w": F.sum(w), "_wm": F.sum(w * whole("mean")), "_wmm": F.sum(w * square("mean")), "_wss": F.sum(w * square("stdev"))}
    added = [F.sum(c).cast("bigint" if c == "_rows" else WEIGHT).alias(c) for c in sums]
    exact = rows.groupBy("state_code", "county", "city").agg(*(s.cast("bigint" if c == "_rows" else WEIGHT).alias(c) for c, s in sums.items()))
    county, city = folded("county").alias("_county"), folded("city").alias("_city")
    cities = exact.groupBy("state_code", county, city).agg(F.min("county").alias("county"), F.min("city").alias("city"), *added)
    cities = cities.withColumn("county", F.min("county").over(Window.partitionBy("state_code", "_county")))
    counties = cities.groupBy("state_code", "_county").agg(F.min("county").alias("county"), *added)
    states = counties.groupBy("state_code").agg(*added)
    nation = states.groupBy(F.lit("nation").alias("level")).agg(*added)

    # around the nearest whole number to the mean, the sums of squares stay exact and small
    mean = F.col("_wm").cast("double") / F.col("_w").cast("double")
    center = F.round(mean).cast("decimal(12,0)")
    off = (F.col("_wm") - (center * F.col("_w")).cast(WEIGHT)).cast(WEIGHT)
    squares = F.col("_wmm") - (center * (F.col("_wm") + off).cast(WEIGHT)).cast(WEIGHT)
    per_weight = lambda c: c.cast("double") / F.col("_w").cast("double")
    spread = per_weight(squares) + per_weight(F.col("_wss")) - F.pow(per_weight(off), 2)
    out = nation.unionByName(states.withColumn("level", F.lit("state")), allowMissingColumns=True)
    out = out.unionByName(counties.drop("_county").withColumn("level", F.lit("county")), allowMissingColumns=True)
    out = out.unionByName(cities.drop("_county", "_city").withColumn("level", F.lit("city")), allowMissingColumns=True)
    return out.select(
        "level", "state_code", "county", "city", F.col("_rows").alias("rows"), F.col("_w").cast("double").alias("weight"),
        mean.alias("weighted_mean"), F.sqrt(F.greatest(spread, F.lit(0.0))).alias("weighted_stdev"),
    )


def nearest_estimates(clean: DataFrame, detail: DataFrame) -> DataFrame:
    """Mean income of each location without statistics, taken from the nearest one that has them.

    Without a place, or without any donor, the estimate is NULL. Both inputs are computed once."""
    donors = detail.groupBy("row_id").agg(F.first("lat").alias("lat"), F.first("lon").alias("lon"), F.avg("mean").alias("estimated_mean"))
    donors = stored(donors, "income-donors")
    lacking = clean.join(donors.select("row_id"), "row_id", "left_anti").select("row_id", "id", "lat", "lon")
    lacking = stored(lacking, "income-lacking")
    ids = lambda df: df.select(F.col("row_id").alias("id"), "lat", "lon")
    near = nearest_on_sphere(ids(lacking), ids(donors)).select(F.col("id").alias("row_id"), F.col("nearest_id").alias("donor_row_id"), "distance_km")
    incomes = donors.select(F.col("row_id").alias("donor_row_id"), "estimated_mean")
    out = lacking.join(near, "row_id", "left").join(incomes, "donor_row_id", "left")
    return out.select("row_id", "id", "donor_row_id", "distance_km", "estimated_mean")
