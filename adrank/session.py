"""Spark session settings and the shared work folder of a job run."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every adrank job relies on: adaptive execution (runtime re-plan,
# skew-join splitting, partition coalescing), UTC day boundaries and ANSI
# arithmetic so a bad cast fails the job instead of yielding a silent null.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches of up to so many groups a task are merged by hash, not by sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "adrank",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FOLDERS: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors can reach, as named by ``spark.checkpoint.dir``
    (or, failing that, by ``SparkContext.setCheckpointDir``).

    On a cluster the setting must name shared storage (HDFS, S3, ...); a
    machine-local folder would be lost with its executor.  Only a local-mode
    session without either setting gets a private temporary folder, the same
    one for the whole application.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        return base
    app = sc.applicationId
    if app in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[app]
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running adrank jobs on a cluster")
    base = _LOCAL_FOLDERS[app] = tempfile.mkdtemp(prefix="adrank-")
    sc.setCheckpointDir(posixpath.join(base, "checkpoints"))
    return base


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one job run under the shared folder."""
    return posixpath.join(shared_folder(spark), "adrank-runs",
                          f"{name}-{uuid.uuid4().hex[:12]}")
