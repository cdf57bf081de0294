"""Writing tables.

Parquet files cannot be changed in place, and overwriting a path that the plan is still
reading destroys the input. Every writer here therefore targets a location distinct from
its inputs; a load that replaces data replaces only its own partition.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame reading it back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def backup_table(df: DataFrame, path: str) -> DataFrame:
    """Copy a raw table before cleaning; refuses to overwrite an existing backup."""
    return write_table(df, path, mode="errorifexists")


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows (duplicates kept), matching columns by name."""
    df.write.mode("append").parquet(path)


def create_table(spark: SparkSession, path: str, schema, if_not_exists: bool = True) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path``; keep one that exists."""
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    if existing is not None:
        if not if_not_exists:
            raise FileExistsError(path)
        return existing
    spark.createDataFrame([], schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def append_stamped(df: DataFrame, path: str, load_ts, column: str = "time_stamp", partition: str = "load_epoch") -> None:
    """Store ``df`` as one load stamped ``load_ts``, in its own partition of ``path``.

    All rows share one load time. Writing the same load time again replaces that
    partition instead of appending a second copy.
    """
    from scour.streaming._time import load_epoch, ts_literal

    stamped = df.withColumns({column: ts_literal(load_ts), partition: F.lit(load_epoch(load_ts))})
    replace_partitions(stamped, path, [partition])


def stage_query(df: DataFrame, name: str, materialize: bool = False) -> DataFrame:
    """Hold a query result under a temporary view name for later steps.

    A view is lazy; with ``materialize`` the result is checkpointed to the shared
    checkpoint folder first, so it no longer depends on inputs that later steps change.
    Drop it with ``spark.catalog.dropTempView(name)``.
    """
    staged = df.checkpoint() if materialize else df
    staged.createOrReplaceTempView(name)
    return staged


def replace_contents(df: DataFrame, path: str, staging_path: str | None = None) -> DataFrame:
    """Replace every row of the table at ``path`` with ``df``, which may read ``path``.

    ``df`` is first written to ``staging_path``; the table is then overwritten from the
    staged copy, so the overwrite never deletes data its own plan is still reading. Leave
    ``staging_path`` out only for rows that are stored elsewhere already: they are copied once.
    """
    spark = df.sparkSession
    if staging_path is not None:
        df.write.mode("errorifexists").parquet(staging_path)
        df = spark.read.parquet(staging_path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay.

    Rerunning a load therefore replaces that load instead of doubling it. Loads are kept
    for good, so they are compressed more than Spark does by default.
    """
    (
        df.write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


_LOCAL_SCRATCH: dict[int, str] = {}


def shared_scratch(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A checkpoint directory set on the context instead is used as it is. Only when the
    session names neither (a local test run) is one private folder made per Spark
    context and registered as its checkpoint directory, so ``checkpoint()`` works either
    way.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(conf)
        return conf
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        root = tempfile.mkdtemp(prefix="scour-")
        sc.setCheckpointDir(root)
        _LOCAL_SCRATCH[key] = root
    return _LOCAL_SCRATCH[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique location under the shared scratch folder."""
    return f"{shared_scratch(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    For a result that several later steps read: it is computed once, takes less room
    than a checkpoint, and is not lost with an executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
