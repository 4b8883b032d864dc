"""General-purpose DataFrame utilities."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bondlake.settings import SHUFFLE_PARTITIONS

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns` that, unlike plain `xxhash64`, reflects null positions."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def fingerprint(columns: Sequence[str], where: Column | bool = True) -> Column:
    """Return an order-independent checksum aggregate that matches for equal multisets of rows."""
    return F.abs(F.sum(F.when(F.lit(where), row_hash(columns)).cast("decimal(28)")))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently and return the results by item."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct jobs with `map_concurrently` and return their results in order."""
    return list(map_concurrently(spark, jobs, lambda job: job()).values())
