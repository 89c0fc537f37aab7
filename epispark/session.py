"""Where jobs keep the files they write: staged tables, stream checkpoints.

On a cluster the shared folder is the one named by `spark.checkpoint.dir`;
jobs read it from the session and never fall back to a machine-local folder
there.  Only a local-mode session without that setting (tests, a laptop)
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(
        CHECKPOINT_DIR_CONF, None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_CONF} is not set; jobs need a shared folder "
                "that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="epispark-")
        spark.conf.set(CHECKPOINT_DIR_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


# Runtime SQL settings the plans are written for: adaptive execution with
# skew-join splitting and partition coalescing, and a broadcast threshold
# that adaptive execution checks against measured sizes.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
}


def configure_for_scale(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Opt-in: apply SCALE_SETTINGS to a session (and the shuffle partition
    count, e.g. two to three per task slot).  Jobs never call this; the
    session owner decides."""
    for key, value in SCALE_SETTINGS.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
