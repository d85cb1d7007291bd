"""Session construction and shared-storage locations.

Jobs that write (keyed tables, archives, stream checkpoints) need a folder
that every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and only filled in when
it is unset (for example in local tests), in which case the session's
warehouse folder is used, which a cluster also keeps on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quillstream",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    All message times are handled as UTC instants, so the session time zone is
    pinned to UTC; adaptive execution re-plans joins and coalesces small
    shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint folder; when
    neither is set, falls back to ``<warehouse>/_checkpoints`` and registers
    it as the checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{checkpoint_root(spark)}/quillstream/{name}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
