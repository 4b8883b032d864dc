"""JSON message topics backed by Kafka, or by folders when no broker is available."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondlake.functions.binding import evaluate_once
from bondlake.functions.json_text import decode_record
from bondlake.functions.times import timestamp, to_utc, utc_now
from bondlake.schema import MESSAGE_SCHEMA, TOPIC_PREFIX
from bondlake.settings import FILE_STREAM_OPTIONS
from bondlake.sources.storage import CommitLog, ConcurrentWriteError, Folder

BATCH_MESSAGES = 100_000_000

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_FILE_MESSAGES = 100_000


class Topics(ABC):
    """Interface for publishing to and consuming from a set of topics."""

    exactly_once: bool
    # Whether reads support column pruning and predicate pushdown on the topic.
    columnar = False

    @abstractmethod
    def publish(self, topic: str, messages: DataFrame, publication_id: str) -> None:
        """Publish the `payload` column. Retries must use the same `publication_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all available messages with schema `MESSAGE_SCHEMA`."""

    @abstractmethod
    def read_stream(self, max_batch_size: int = BATCH_MESSAGES) -> DataFrame:
        """Stream from the earliest offset, with at most `max_batch_size` messages per batch."""


def open_topics(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Topics:
    """Open topics at `kafka://host:port` or in a folder, passing `options` to Spark's connector."""
    if location.startswith("kafka://"):
        return KafkaTopics(spark, location.removeprefix("kafka://"), options)
    return FolderTopics(spark, location, options)


def folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under a folder."""
    options = {**FILE_STREAM_OPTIONS, **(options or {}), "recursiveFileLookup": "true"}
    return (
        spark.readStream.schema(schema).options(**options).parquet(f"{folder}/[^_.]*")
    )


class FolderTopics(Topics):
    """Topics that store each publication as a Parquet folder, atomically and exactly once.

    Each write task maps to a topic partition. A single commit records the publication and each
    partition's next offset, so offsets stay contiguous and unique even if old publications expire.
    """

    exactly_once = True
    columnar = True

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._options = dict(options or {})
        self._file_messages = int(
            self._options.pop("maxRecordsPerFile", _FILE_MESSAGES)
        )

    def publish(self, topic: str, messages: DataFrame, publication_id: str) -> None:
        name = f"{topic}+{publication_id}"
        commits = CommitLog(self._spark, self._folder.child(f"_offsets/{topic}"))
        while True:
            version = commits.version()
            if last_commit := commits.read(version):
                self._folder.reveal(last_commit["staged"], last_commit["name"])
            if last_commit.get("name") == name or self._folder.has(name):
                return
            offsets = last_commit.get("next_offsets", {})
            staged = self._folder.stage(
                self._writer(_numbered(messages, topic, offsets))
            )
            offsets |= self._next_offsets(staged)
            # If a concurrent publisher has claimed these offsets, retry with new ones.
            with suppress(ConcurrentWriteError):
                commits.commit(
                    {"name": name, "staged": staged, "next_offsets": offsets}, version
                )

    def restore(self, messages: DataFrame, name: str) -> None:
        """Restore messages for replay, preserving their topic, partition and offset."""
        self._folder.publish(name, self._writer(messages.select(*MESSAGE_SCHEMA.names)))

    def read(self) -> DataFrame:
        return self._folder.read_published(MESSAGE_SCHEMA)

    def read_stream(self, max_batch_size: int = BATCH_MESSAGES) -> DataFrame:
        """Stream batches of whole files, each file with at most `maxRecordsPerFile` messages."""
        if max_batch_size < self._file_messages:
            raise ValueError(
                f"A batch must hold a file's {self._file_messages} messages"
            )
        max_files = max_batch_size // self._file_messages
        options = {"maxFilesPerTrigger": str(max_files), **self._options}
        return folder_stream(self._spark, self._folder.path, MESSAGE_SCHEMA, options)

    def _writer(self, messages: DataFrame) -> Callable[[str], None]:
        return messages.write.option("maxRecordsPerFile", self._file_messages).parquet

    def _next_offsets(self, staged: str) -> dict[str, int]:
        df = self._spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._folder.child(f"{staged}/*")
        )
        by_partition = df.groupBy(F.col("topic_partition").cast("string"))
        return dict(by_partition.agg(F.max("msg_offset") + 1).collect())


class KafkaTopics(Topics):
    """Kafka topics with at-least-once delivery. Requires the `spark-sql-kafka` package."""

    exactly_once = False

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, topic: str, messages: DataFrame, publication_id: str) -> None:
        values = messages.selectExpr("payload AS value")
        values.write.format("kafka").options(topic=topic, **self._options).save()

    def read(self) -> DataFrame:
        return from_kafka(self._spark.read.load(format="kafka", **self._subscription()))

    def read_stream(self, max_batch_size: int = BATCH_MESSAGES) -> DataFrame:
        options = {"maxOffsetsPerTrigger": str(max_batch_size), **self._subscription()}
        return from_kafka(self._spark.readStream.load(format="kafka", **options))

    def _subscription(self) -> dict[str, str]:
        defaults = {"startingOffsets": "earliest"}
        if not self._options.keys() & {"assign", "subscribe"}:
            defaults["subscribePattern"] = f"{TOPIC_PREFIX}.*"
        return {**defaults, **self._options}


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add the nine parsed payload fields as columns, all null when `readable` is false."""
    parsed = messages.withColumn(
        "record", evaluate_once(decode_record(F.col("payload")))
    )
    return parsed.selectExpr(
        *messages.columns, "record.*", "record IS NOT NULL AS readable"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        to_utc(F.col("timestamp")).alias("produced_at"),
        F.col("value").cast("string").alias("payload"),
    )


def _numbered(
    messages: DataFrame, topic: str, next_offsets: Mapping[str, int]
) -> DataFrame:
    partition_id = F.spark_partition_id()
    partition_ids = range(max(map(int, next_offsets), default=0) + 1)
    start_offsets = ", ".join(f"{next_offsets.get(str(i), 0)}L" for i in partition_ids)
    start_offset = F.zeroifnull(F.get(F.expr(f"array({start_offsets})"), partition_id))
    return messages.select(
        F.lit(topic).alias("topic"),
        partition_id.cast("long").alias("topic_partition"),
        (F.monotonically_increasing_id() % 2**_ROW_BITS + start_offset).alias(
            "msg_offset"
        ),
        timestamp(utc_now()).alias("produced_at"),
        "payload",
    )
