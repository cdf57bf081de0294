"""Scheduled snapshot cleaning of the household income table.

Every run copies the **whole** raw table, cleans that copy on its own and stores it as
one partition of the history table (``load_epoch=<seconds>``), stamped with the load
time. Earlier loads are never read or changed, so a run's cost does not grow with the
history, and rerunning a load time (a retry, a restart) replaces just that partition.

:func:`schedule_snapshots` runs the job on a fixed interval with Structured Streaming: a
``rate`` source ticks, and each micro-batch derives its load time from the ticks it
holds. The ticks of a batch are fixed by its offsets in the checkpoint, so a batch
replayed after a failure reuses its load time and rewrites the same partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scour.plans.income import clean_income_snapshot
from scour.sources.sinks import append_stamped
from scour.streaming._time import UTC, load_epoch, ts_literal
from scour.streaming.versions import update_versions

PARTITION = "load_epoch"


def load_snapshot(source: DataFrame, history_path: str, load_ts=None, versions_path: str | None = None) -> None:
    """Clean one full copy of ``source`` stamped ``load_ts`` into its own partition.

    The history table is created by the first load; a load time run again replaces
    only its own partition. Without ``load_ts`` the clock is read once, to the second,
    so every row of the load carries the same time. With ``versions_path``, the versions
    there are then brought up to date (see :mod:`scour.streaming.versions`).
    """
    if load_ts is None:
        load_ts = dt.datetime.now(UTC).replace(microsecond=0)
    cleaned = clean_income_snapshot(source, ts_literal(load_ts)).drop("time_stamp")
    append_stamped(cleaned, history_path, load_ts, "time_stamp", PARTITION)
    if versions_path is not None:
        loaded = source.sparkSession.read.parquet(history_path).where(F.col(PARTITION) == load_epoch(load_ts))
        update_versions(loaded, versions_path, load_ts)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history table without its partition column."""
    return spark.read.parquet(history_path).drop(PARTITION)


def load_history(history: DataFrame) -> DataFrame:
    """The distinct load times present, to confirm when the scheduled job ran.

    Each load is one partition, so this reads only the ``time_stamp`` column.
    """
    return history.select("time_stamp").distinct()


def schedule_snapshots(
    spark: SparkSession,
    source_path: str,
    history_path: str,
    checkpoint_path: str,
    every: str = "2 minutes",
    versions_path: str | None = None,
) -> StreamingQuery:
    """Run :func:`load_snapshot` on the whole source every ``every``."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def run(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(F.max(F.unix_timestamp("timestamp")).alias("t")).first()
        if row is None or row["t"] is None:
            return
        load_ts = dt.datetime.fromtimestamp(row["t"], tz=UTC)
        load_snapshot(spark.read.parquet(source_path), history_path, load_ts, versions_path)

    return (
        ticks.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=every)
        .start()
    )


SNAPSHOT_TEXT_COLUMNS = ["state_name", "county", "city", "place", "type"]


def snapshot_changes(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Per load of the history: rows removed as repeated ids, and rows each
    standardised column changed, comparing every kept row with its raw row by ``row_id``.

    The loads are compared with the raw table in one join on ``row_id``; the per-load
    counts are one aggregate, and the removed rows are the raw row count (one count
    action) minus the rows kept, per load.
    """
    old = raw.select("row_id", *[F.col(c).alias(f"_old_{c}") for c in SNAPSHOT_TEXT_COLUMNS])
    joined = history.select("row_id", "time_stamp", *SNAPSHOT_TEXT_COLUMNS).join(old, "row_id")
    changed = [
        F.sum(F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), 1).otherwise(0)).cast("bigint").alias(f"{c}_changed")
        for c in SNAPSHOT_TEXT_COLUMNS
    ]
    per_load = joined.groupBy("time_stamp").agg(F.count(F.lit(1)).alias("_kept"), *changed)
    raw_rows = raw.count()
    rules = ["duplicate_removed", *[f"{c}_changed" for c in SNAPSHOT_TEXT_COLUMNS]]
    stacked = per_load.select(
        "time_stamp",
        F.explode(
            F.array(
                F.struct(F.lit("duplicate_removed").alias("rule"), (F.lit(raw_rows) - F.col("_kept")).cast("bigint").alias("rows")),
                *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("rows")) for r in rules[1:]],
            )
        ).alias("x"),
    )
    return stacked.select("time_stamp", "x.rule", "x.rows")
