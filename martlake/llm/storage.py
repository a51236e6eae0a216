"""Tables and files that a job keeps between its steps, in storage that all machines share."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from martlake.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A session on this machine alone may go without one and gets a temporary folder;
    a cluster must name one, since its machines don't see each other's disks.
    """
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="martlake-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def save(frame: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back.

    The lineage ends there: an executor that is lost later costs no step before it.
    """
    path = new_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
