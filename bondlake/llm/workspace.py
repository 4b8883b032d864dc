"""Intermediate tables materialized in shared scratch storage between an operator's phases."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from bondlake.llm.arrays import CHUNK_BYTES
from bondlake.scratch import scratch_folder
from bondlake.settings import overridden

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Cap the batch size: executors and Python workers retain the memory of their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": CHUNK_BYTES,
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared scratch storage so Spark can clean up upstream shuffle files."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, label))


class Workspace:
    """A temporary directory for large intermediate tables, deleted when its `with` block exits.

    Results that must outlive the block have to be materialized with the module-level `store`, so
    that they no longer depend on these tables.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def new_path(self, label: str) -> str:
        return f"{self._folder}/{next(self._numbers)}-{label}"

    def store(self, df: DataFrame, label: str) -> DataFrame:
        return _write_and_read_back(df, self.new_path(label))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, _PHASE_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
