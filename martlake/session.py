"""Session settings and the warehouse location.

A cluster names its shared storage in ``spark.checkpoint.dir``; the warehouse
lives beneath it unless ``spark.martlake.warehouse.dir`` names another shared
folder, and falls back to Spark's own ``spark.sql.warehouse.dir``. None of them
is ever a machine-local temporary folder chosen here.
"""

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.martlake.warehouse.dir"

# Settings the jobs are written for: adaptive execution with skew-join splitting,
# UTC timestamps, and ANSI arithmetic so that overflow fails instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    conf = spark.sparkContext.getConf()
    value = conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def is_cluster(spark: SparkSession) -> bool:
    """Whether tasks run on other machines than the driver, or may do so."""
    master = spark.sparkContext.master
    return not master.startswith("local") or master.startswith("local-cluster")


def warehouse_root(spark: SparkSession) -> str:
    """The folder that holds warehouses: the configured one, else under the checkpoint dir."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if shared and not checkpoint_dir(spark) and is_cluster(spark) and shared.startswith(("file:", "/")):
        shared = None  # each machine would write to its own disk
    if not shared:
        raise RuntimeError(
            f"no shared folder for the warehouse: set {WAREHOUSE_CONF} or spark.checkpoint.dir")
    return shared.rstrip("/") + "/martlake"


def new_warehouse_path(spark: SparkSession, name: str = "warehouse") -> str:
    """A fresh warehouse folder for one job run."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
