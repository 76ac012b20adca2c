"""Spark session settings and the shared working folder.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
stream progress live under the folder named by ``spark.checkpoint.dir``.  Only
when that setting is absent and Spark runs in local mode (tests, a laptop) do we
create a private temporary folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[str, str] = {}

# Settings the jobs are designed around: adaptive execution re-plans joins at
# runtime (broadcast only when the measured size of a side is under
# spark.sql.autoBroadcastJoinThreshold, a sort-merge join otherwise, and
# splitting of skewed partitions such as the blockbuster movie's, even where
# that costs an extra shuffle), and UTC keeps calendar logic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratewise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Folder for materialised tables and stream state, shared by all executors.

    Taken from ``spark.checkpoint.dir``.  If unset, a private temporary folder
    is created for local sessions; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster")
        app_id = spark.sparkContext.applicationId
        with _LOCK:
            root = _LOCAL_ROOTS.get(app_id)
            if root is None:
                root = tempfile.mkdtemp(prefix="ratewise-")
                _LOCAL_ROOTS[app_id] = root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root
