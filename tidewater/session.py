"""Session helpers: building a session, shared folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones take a shuffle join.
DEFAULT_BROADCAST_ROWS = 1_000_000


def build_session(master: str = "local[*]", app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive execution is on so that the shuffle partition count, join
    strategy and skewed partitions are re-planned at run time from real sizes;
    scans split files into 256 MB partitions and shuffles aim at 128 MB
    partitions, sizes that fit executor memory with room to spare.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session with no such setting gets a private
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-checkpoints-"))
    # The context keeps its checkpoints in a sub-folder of the one it was given.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for this run's output."""
    return f"{checkpoint_root(spark)}/tidewater-work/{name}-{uuid.uuid4().hex}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; stops reading after limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side's size; otherwise leave the
    choice to the planner (sort-merge join, with adaptive skew handling)."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")
