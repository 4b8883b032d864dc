"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from bondlake.functions.times import utc_now


def unique_name(label: str) -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{label}-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new path under the folder shared by all executors."""
    return f"{_shared_folder(spark)}/bondlake/{unique_name(label)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, truncating its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder as Parquet and read it back, truncating its lineage.

    Prefer this to `checkpoint` for large data that is read selectively.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`. Only a local session may lack it, and then gets a temporary one."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bondlake-"))
    return context.getCheckpointDir()
