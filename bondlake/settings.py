"""Session configuration: library settings and overrides of Spark defaults."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from typing import NamedTuple

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Defaults for new sessions. Jobs repeat many short queries across polls and batches, so enlarge
# the codegen cache and skip Python stack inspection on every column expression.
SESSION_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Split a backlog into micro-batches. Raise maxFileAge because, by default, Spark skips files more
# than a week older than the newest one.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}

# JSON Lines repeats every field name, so even the fastest level gives a high compression ratio.
# Gzip files are not splittable, so limit the records per file when writing.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# A stream copies the session config on startup, so only one thread may start a stream at a time.
STREAM_START_LOCK = RLock()


class ConfigurableLimit(NamedTuple):
    """An integer limit that can be overridden in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = ConfigurableLimit("spark.bondlake.hotKeyRows", 20_000)
HOT_KEY_PERCENT = ConfigurableLimit("spark.bondlake.hotKeyPercent", 50)
BROADCAST_BYTES = ConfigurableLimit("spark.bondlake.broadcastBytes", 256 * 2**20)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply only the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def listing_settings(spark: SparkSession) -> dict[str, object]:
    """Return settings that run partition discovery with one task per core instead of per folder."""
    parallelism = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
