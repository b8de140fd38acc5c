"""Spark session setup, config helpers, and the shared directory for checkpoints and default outputs."""

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only affect performance and cleanup, never results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
TUNING_DEFAULTS = {
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}


def get_session(
    app_name: str = "grantlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` and tuning passed to ``spark-submit`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    set_defaults(spark, TUNING_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs locally rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the adaptive broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    threshold = threshold or spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def prepare_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if there is none.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only a local session falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local_session(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="grantlens-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output location."""
    return f"{prepare_shared_folder(spark).rstrip('/')}/grantlens/{prefix}-{uuid.uuid4().hex}"
