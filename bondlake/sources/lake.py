"""Data lake folder layout and readers for the Bronze, Silver and Gold layers."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondlake.functions.binding import evaluate_once
from bondlake.functions.json_text import (
    decode_record,
    encode_record,
    extract_record_seq,
)
from bondlake.functions.times import to_utc
from bondlake.operators.frames import create_local_df, union_all
from bondlake.schema import (
    FAMILIES,
    GOLD_SCHEMA,
    LONG,
    RECORD_SCHEMA,
    REPORT_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    TABLE_PREFIX,
    TIMESTAMP,
    TOPIC_PREFIX,
    struct_of,
    types_of,
)
from bondlake.settings import FAST_GZIP, FILE_STREAM_OPTIONS
from bondlake.sources.storage import Folder
from bondlake.sources.table import LakeTable

BRONZE_FOLDER = "raw-data/kafka"


class LayerError(RuntimeError):
    """Raised when a layer's folder is missing or unreadable."""

    def __init__(self, folder: str):
        super().__init__(f"The layer in {folder} is missing or unreadable")


def topic_of_table(table: str) -> str:
    """Return the change data capture (CDC) topic for a source table."""
    return TOPIC_PREFIX + table.rsplit(".", 1)[-1]


def topic_of_family(family: Column) -> Column:
    """Return a family's topic, assuming the default source table name."""
    return F.concat(F.lit(TOPIC_PREFIX + TABLE_PREFIX), family)


def family_of_topic(topic: Column) -> Column:
    """Extract the family from a topic name. Inverse of `topic_of_family`."""
    return F.substr(topic, F.lit(len(TOPIC_PREFIX + TABLE_PREFIX) + 1))


def bronze_folder(root: str, topic: str) -> str:
    """Return the Bronze landing path for a topic."""
    _validate_folder_name(topic)
    return f"{root}/{BRONZE_FOLDER}/{topic}"


@dataclass(frozen=True)
class Lake:
    """Maps families and layers to folders.

    Each family has a root, local or on an object store, and roots may be shared. `tables`
    overrides the default source table name, `source_<family>`. Topics derive from table names.
    """

    roots: Mapping[str, str]
    tables: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for family in self.roots:
            _validate_folder_name(family)

    @classmethod
    def under(cls, root: str, families: Iterable[str] = FAMILIES) -> "Lake":
        """Create a lake whose families share one root."""
        return cls(dict.fromkeys(families, root))

    @property
    def families(self) -> tuple[str, ...]:
        return tuple(self.roots)

    def only(self, family: str) -> "Lake":
        return Lake({family: self.roots[family]}, self.tables)

    def table(self, family: str) -> str:
        return self.tables.get(family, TABLE_PREFIX + family)

    def topic(self, family: str) -> str:
        return topic_of_table(self.table(family))

    def topic_roots(self) -> dict[str, str]:
        return {self.topic(family): root for family, root in self.roots.items()}

    def bronze(self, family: str) -> str:
        return bronze_folder(self.roots[family], self.topic(family))

    def silver(self, family: str) -> str:
        return f"{self.roots[family]}/processed-data/{family}/silver"

    def gold(self, family: str) -> str:
        return f"{self.roots[family]}/analytics/{family}/gold"

    def report(self) -> str:
        """Return the path of the cross-family ranking report, under the first family's root."""
        return f"{self.roots[self.families[0]]}/reports/ranking"


def union_families(
    spark: SparkSession,
    families: Iterable[str],
    schema: StructType,
    read_family: Callable[[str], DataFrame],
) -> DataFrame:
    """Read each family and union the results, with `family` followed by the `schema` columns."""
    dfs = [
        read_family(family).select(F.lit(family).alias("family"), *schema.names)
        for family in families
    ]
    if dfs:
        return union_all(dfs)
    return create_local_df(spark, [], struct_of(family=STRING, **types_of(schema)))


def write_records(
    records: DataFrame,
    folder: str,
    max_records_per_file: int = 0,
    compressed: bool = False,
) -> None:
    """Write the nine record fields, plus `seq` if present, to a new folder as JSON Lines."""
    tie_breaker = ["seq"] if "seq" in records.columns else []
    lines = records.select(encode_record(*tie_breaker))
    options = FAST_GZIP if compressed else {}
    lines.write.options(maxRecordsPerFile=max_records_per_file, **options).text(folder)


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines records recursively from a folder, adding `file` and `landed_at`.

    `seq` is null when absent. Lines are parsed the same way as live messages. A malformed line
    yields null in all nine fields, so it fails validation and no partial quote reaches Silver.
    """
    return _parse_records(
        _load(spark.read.format("text").option("lineSep", "\n"), folder)
    )


def stream_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Stream Bronze records as new files arrive. Streaming equivalent of `read_records`.

    Files replaced by compaction before being read are skipped; their lines arrive in a new file.
    """
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS, ignoreMissingFiles=True)
    return union_all(
        _parse_records(
            reader.text(
                f"{lake.bronze(family)}/[^_.]*", lineSep="\n", recursiveFileLookup=True
            )
        ).withColumn("family", F.lit(family))
        for family in lake.families
    )


def read_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all Bronze records with a `family` column, skipping families with no data yet."""
    schema = struct_of(
        seq=LONG, file=STRING, landed_at=TIMESTAMP, **types_of(RECORD_SCHEMA)
    )
    landed_families = [
        family for family in lake.families if Folder(spark, lake.bronze(family)).has()
    ]
    return union_families(
        spark,
        landed_families,
        schema,
        lambda family: read_bronze(spark, lake.bronze(family)),
    )


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the unparsed lines of all Bronze folders under `root` as `topic` and `line_text`."""
    dfs = [
        spark.read.text(
            bronze_folder(root, topic), lineSep="\n", recursiveFileLookup=True
        ).select(F.lit(topic).alias("topic"), F.col("value").alias("line_text"))
        for topic in Folder(spark, f"{root}/{BRONZE_FOLDER}").names()
    ]
    if dfs:
        return union_all(dfs)
    return create_local_df(spark, [], struct_of(topic=STRING, line_text=STRING))


def read_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Read one family's Silver layer. Raises `LayerError` if the folder is missing."""
    return _load(spark.read.schema(SILVER_SCHEMA).format("parquet"), folder)


def read_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Read one family's Gold layer. Raises `LayerError` if the folder is missing."""
    return _load(spark.read.schema(GOLD_SCHEMA).format("parquet"), folder)


def report_table(spark: SparkSession, lake: Lake) -> LakeTable:
    """Return the ranking report table. Commits are atomic and earlier versions stay readable."""
    return LakeTable(spark, lake.report(), REPORT_SCHEMA)


def read_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ranking report, sorted by rank. Raises `LayerError` if it does not exist."""
    table = report_table(spark, lake)
    if not table.version():
        raise LayerError(lake.report())
    return table.read().orderBy("report_rank")


def _parse_records(lines: DataFrame) -> DataFrame:
    line = F.col("value")
    with_metadata = lines.filter(line.startswith("{") | line.rlike(r"\S")).select(
        extract_record_seq(line).alias("seq"),
        F.col("_metadata.file_path").alias("file"),
        to_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
        line,
    )
    decoded = with_metadata.withColumn("record", evaluate_once(decode_record(line)))
    return decoded.select("seq", "file", "landed_at", "record.*")


def _validate_folder_name(name: str) -> None:
    """Guard against path traversal, since topic and family names can come from input data."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(f"{name!r} cannot be the name of a folder of the lake")


def _load(reader: DataFrameReader, folder: str) -> DataFrame:
    try:
        return reader.load(folder, recursiveFileLookup=True)
    except AnalysisException as error:
        raise LayerError(folder) from error
