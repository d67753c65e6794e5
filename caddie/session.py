"""Spark session settings and shared working folders.

Jobs that must cut lineage or keep state (checkpoints, versioned tables,
streaming progress) write under the folder the cluster names in
``spark.checkpoint.dir``.  The library reads that setting from the session; on
a cluster it never invents a machine-local folder.  :func:`build_session` sets
one only when the caller passes it, as tests do.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_local_lock = threading.Lock()

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; the UI server stays off.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "caddie",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be named by ``spark.checkpoint.dir``.  A local-mode
    session runs every task on this machine, so when the setting is missing
    one fresh folder is made for it and recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and tables"
            )
        with _local_lock:
            root = spark.conf.get("spark.checkpoint.dir", None)
            if not root:
                root = tempfile.mkdtemp(prefix="caddie-checkpoints-")
                spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path under the checkpoint root, unique to one run of a job."""
    return f"{checkpoint_root(spark)}/caddie/{job}/{uuid.uuid4().hex}"
