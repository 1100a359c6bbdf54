"""Session construction and the shared work folder.

Jobs that write tables or files put them under a *shared* folder: the one the
cluster names in ``spark.checkpoint.dir``.  On a cluster every executor must see
that folder, so a machine-local temporary folder is never used there.  Only a
local-mode session without the setting gets a private temporary folder, which
is then also installed as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoint files of datasets the session no longer references are
    # removed by Spark's cleaner.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "martlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes:
    UTC session time zone, ANSI mode, adaptive execution with skew handling."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    with ``setCheckpointDir``).  When it is unset and the session runs in local
    mode, a private folder is created and installed; on a cluster an unset
    folder is an error, since a local path would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root, unique per call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, with
    its lineage cut: later uses read the written result instead of
    recomputing the plan, and a lost executor does not force a recompute."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def share_listing(spark: SparkSession) -> None:
    """Let each task list several folders where there are many.  By default Spark starts a task
    per folder, up to 10,000, which costs more than the listing itself.  The setting stays, as a
    stream lists its source for as long as it runs; a number set by the user is kept."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
