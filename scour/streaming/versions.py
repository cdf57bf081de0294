"""Periods in which a location stayed the same, kept up to date snapshot by snapshot.

Every snapshot is compared with the versions that were valid until then. Those that changed or
disappeared are closed, each load's in a folder of their own, and the valid ones are written
anew into one of two folders in turn. A line in the list of loads publishes both at once, so readers never
see half an update, and a load that is repeated starts from the same state as the first time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.plans.income import INCOME_COLUMNS
from scour.sources.sinks import append_rows, create_table
from scour.streaming._time import load_epoch, ts_literal

VALUES = [c for c in INCOME_COLUMNS if c not in ("row_id", "id")]
_LOADS = "as_of bigint, folder int"


def _loads(spark: SparkSession, path: str) -> DataFrame:
    return create_table(spark, f"{path}/loads", _LOADS)


def _closed(path: str, as_of: int) -> str:
    return f"{path}/closed/closed_by={as_of}"


def _replace(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)


def update_versions(snapshot: DataFrame, path: str, load_ts) -> None:
    """Bring the versions at ``path`` up to date with one cleaned snapshot, taken at ``load_ts``.

    Snapshots come in the order of their times; the latest may be repeated and then
    replaces itself. Rows without an id are left out, and an id occurs once in a snapshot.
    """
    spark, as_of = snapshot.sparkSession, load_epoch(load_ts)
    loads = _loads(spark, path)
    if not loads.where(F.col("as_of") > as_of).isEmpty():
        raise ValueError(f"the versions already hold a later snapshot than {load_ts}")
    before = loads.where(F.col("as_of") < as_of).orderBy(F.desc("as_of")).first()
    now, folder = ts_literal(load_ts), 1 - before.folder if before else 0
    new = snapshot.where(F.col("id").isNotNull())
    if before is None:  # nothing to compare with, and nothing that ended
        valid = new.select("id", *VALUES, now.alias("valid_from"))
        _replace(valid.withColumn("valid_to", now).where(F.lit(False)), _closed(path, as_of))
        _replace(valid, f"{path}/valid-{folder}")
    else:
        old = spark.read.parquet(f"{path}/valid-{before.folder}").select("id", F.struct(*VALUES).alias("old"), "valid_from")
        met = old.join(new.select("id", F.struct(*VALUES).alias("new")), "id", "full_outer")
        # both tables below are written from one join, which holds old values only where they ended
        changed = F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("old"))
        met = met.select("id", "new", "valid_from", changed.alias("ended")).persist(StorageLevel.DISK_ONLY)
        ended = met.where(F.col("ended").isNotNull()).select("id", "ended.*", "valid_from", now.alias("valid_to"))
        since = F.when(F.col("ended").isNull(), F.coalesce("valid_from", now)).otherwise(now)
        _replace(ended, _closed(path, as_of))
        _replace(met.where(F.col("new").isNotNull()).select("id", "new.*", since.alias("valid_from")), f"{path}/valid-{folder}")
        met.unpersist()
    append_rows(spark.createDataFrame([(as_of, folder)], _LOADS).coalesce(1), f"{path}/loads")


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions: the values, ``valid_from`` and ``valid_to``, which is NULL for those still valid."""
    latest = _loads(spark, path).orderBy(F.desc("as_of")).first()
    if latest is None:
        raise ValueError(f"no snapshot has been loaded into {path}")
    valid = spark.read.parquet(f"{path}/valid-{latest.folder}").withColumn("valid_to", F.lit(None).cast("timestamp"))
    closed = spark.read.parquet(f"{path}/closed").where(F.col("closed_by") <= latest.as_of).drop("closed_by")
    return valid.unionByName(closed)


def versions_at(versions: DataFrame, ts) -> DataFrame:
    """The locations as they were at some time."""
    at = ts_literal(ts)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
