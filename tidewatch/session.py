"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that write tables (outboxes, reject tables, streaming sinks and
checkpoints) put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that must be shared storage configured by the operator; only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tidewatch",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, AQE with skew-join handling, and Arrow for Python
    stages. The master and the number of shuffle partitions are those of
    ``spark-submit`` and the cluster's defaults unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a fresh temporary folder is created and registered;
    a cluster session without the setting is an error, because a folder
    local to the driver is not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "(for example an object-store prefix) before running jobs")
    root = tempfile.mkdtemp(prefix="tidewatch-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    root = work_root(spark)
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(_join(root, "rdd-checkpoints"))
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run's output."""
    return _join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name
