"""Spark session helpers and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Folders that the innermost ``temporary_tables`` block removes at its end.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


def build_session(master: str | None = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join partitions;
    the session time zone is pinned so date arithmetic on naive timestamps is stable.
    Shuffle partitions default to 8 on a local master; on a cluster the cluster's value
    applies (size it to the shuffled bytes / ~200 MB and let adaptive execution merge
    small partitions).
    """
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    builder = SparkSession.builder.appName(app_name)
    if master:
        # Without a master the one given by spark-submit or the cluster is used.
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job scratch data.

    Uses the session's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh local folder; on a cluster a missing setting is an error, since executors
    cannot share a machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_context_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def _is_context_subdir(path: str) -> bool:
    # setCheckpointDir appends a per-context UUID folder to the configured root.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared directory for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``materialize`` writes inside the block when it ends. What
    must outlive the block is written with ``keep=True``; DataFrames that still read one of
    the other tables can't be used afterwards."""
    written: list[str] = []
    outer = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(outer)
        context = spark.sparkContext
        for path in written:
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str = "materialized", keep: bool = False):
    """Write ``df`` once as a Parquet table in a new folder under the shared directory
    and return the table read back: one job, and the lineage is cut there. Meant for
    intermediate results reused by a larger plan. Inside ``temporary_tables`` the table
    goes with the block, unless ``keep`` is set."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    written = _temporary.get()
    if written is not None and not keep:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
