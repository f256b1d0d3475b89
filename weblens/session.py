"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "spark.weblens.localWorkRoot"


def use_utc(spark: SparkSession) -> None:
    """Report days are UTC calendar days; pin the session time zone so that
    date and timestamp rendering never depends on the machine's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in local runs and tests, a fresh local
    folder is created and registered, so later calls reuse it.
    On a cluster that would split the data over the machines' own disks, so
    there the setting must be given.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="weblens-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
