"""Working folders on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

from orderloom.sources.files import make_scratch_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder configured in `spark.checkpoint.dir` or on the SparkContext.

    The setting is optional only in local mode, which falls back to a per-application temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"{tempfile.gettempdir()}/orderloom-{context.applicationId}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for intermediate data that is deleted on application exit."""
    return f"{make_scratch_folder(spark, shared_folder(spark))}/data"
