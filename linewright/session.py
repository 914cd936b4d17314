"""Building a Spark session with settings suited to these jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "linewright", **conf: str
) -> SparkSession:
    """A session with adaptive execution on, UTC time, RocksDB streaming state, and no web UI.

    ``master`` and ``shuffle_partitions`` are left to the launcher and the cluster's
    settings unless given.  Size the latter so that one shuffle partition holds
    roughly 128-256 MB of data; adaptive execution merges smaller ones.  Extra settings are passed as keyword
    arguments with ``__`` for ``.`` (``spark__checkpoint__dir="hdfs:///shared"``).
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpoint files this run wrote are removed once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming state (running totals per key) kept in RocksDB on local disk, not on the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when it is not set."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    context = _context(spark)
    return (context.getCheckpointDir() if context is not None else None) or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; jobs that store tables or stream progress need one."""
    value = checkpoint_dir(spark)
    if not value:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors (for example on HDFS or object storage)"
        )
    return value


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it with its lineage cut."""
    spark = df.sparkSession
    folder = require_checkpoint_dir(spark)
    context = _context(spark)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
