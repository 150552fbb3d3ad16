"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables (loads, staging, models, vector stores) put them under a
run folder inside the cluster's shared checkpoint directory
(``spark.checkpoint.dir``). On a cluster that setting must name shared storage;
only a local-mode session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "farebox",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Without ``master`` and ``shuffle_partitions`` the values of the cluster, or of
    ``spark-submit``, hold.
    """
    builder = SparkSession.builder.appName(app)
    conf = dict(DEFAULT_CONF)
    if master:
        conf["spark.master"] = master
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory, set on local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="farebox-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_root(spark: SparkSession) -> str:
    """A folder for this session's tables, beside the checkpoint directory's files."""
    key = "farebox.work.root"
    existing = spark.conf.get(key, None)
    if existing:
        return existing
    root = f"{checkpoint_root(spark)}/farebox-work-{uuid.uuid4().hex[:12]}"
    spark.conf.set(key, root)
    return root


def table_folder(spark: SparkSession, name: str) -> str:
    """The one place of a table that each run replaces.

    ``spark.farebox.tables.dir`` names the folder for such tables; without it they
    lie in this session's work folder.
    """
    root = spark.conf.get("spark.farebox.tables.dir", None) or f"{work_root(spark)}/tables"
    return f"{root.rstrip('/')}/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


