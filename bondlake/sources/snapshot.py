"""Read and restore snapshots: folders with a Parquet extract of every pipeline stage.

Audits and analytics read the extracts directly. To run a file, table or streaming job against a
snapshot, restore its input stage to the shared scratch folder. This allows a dry run without
touching the production lake.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType

from bondlake.functions.times import timestamp
from bondlake.operators.frames import map_concurrently, shuffle_partitions
from bondlake.operators.ranking import first_per_group
from bondlake.operators.skew import Lookup, join_lookup
from bondlake.schema import (
    BRONZE_SCHEMA,
    FAMILIES,
    LONG,
    MESSAGE_SCHEMA,
    SOURCE_SCHEMA,
    STRING,
    TABLE_PREFIX,
    TIMESTAMP,
    struct_of,
    types_of,
)
from bondlake.scratch import scratch_folder
from bondlake.sources.deliveries import select_preferred_files
from bondlake.sources.lake import Lake, union_families, write_records
from bondlake.sources.source_tables import FolderStore, SourceTable
from bondlake.sources.storage import Folder

# Default cutoff times for splitting a snapshot replay into batches.
YEAR_START = datetime(2026, 1, 1)
MID_JANUARY = datetime(2026, 1, 15)

EXTRACT_SCHEMAS = {
    "csv_files": struct_of(
        file_id=LONG,
        delivery_id=LONG,
        preference=IntegerType(),
        file_path=STRING,
        readable=BooleanType(),
        fetched_at=TIMESTAMP,
    ),
    "csv_lines": struct_of(file_id=LONG, line_no=LONG, raw_line=BinaryType()),
    **{TABLE_PREFIX + family: SOURCE_SCHEMA for family in FAMILIES},
    "source_inserts": struct_of(
        insert_id=LONG,
        source_table=STRING,
        visible_at=TIMESTAMP,
        **types_of(SOURCE_SCHEMA),
    ),
    "capture_cursors": struct_of(
        commit_id=LONG, source_table=STRING, committed_at=TIMESTAMP, cursor_at=TIMESTAMP
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "bronze_quotes": BRONZE_SCHEMA,
}

_LINES_PER_CHUNK = 20_000
_RECORDS_PER_FILE = 100_000


class Snapshot:
    """Provides access to the extracts in `folder`, each named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def fetch_attempts(self) -> DataFrame:
        """Return one row per attempt to fetch a delivery from one of its locations."""
        return self._read("csv_files")

    def file_lines(self) -> DataFrame:
        """Return the raw bytes of every fetched file, one row per line."""
        return self._read("csv_lines")

    def delivered_lines(self) -> DataFrame:
        """Return the lines of each delivery's preferred file, with its `fetched_at`."""
        preferred_files = select_preferred_files(self.fetch_attempts()).select(
            "file_id", "fetched_at"
        )
        return join_lookup(self.file_lines(), preferred_files, ["file_id"])

    def source_tables(self) -> list[SourceTable]:
        store = FolderStore(self.spark, self.folder)
        return [store.table(TABLE_PREFIX + family) for family in FAMILIES]

    def source_rows(self) -> DataFrame:
        """Return the rows of all source tables, with a `family` column."""
        return union_families(self.spark, FAMILIES, SOURCE_SCHEMA, self._source)

    def pending_inserts(self) -> DataFrame:
        """Return pending source table inserts and the time each becomes visible."""
        return self._read("source_inserts")

    def cursor_history(self) -> DataFrame:
        """Return every cursor position committed by change data capture."""
        return self._read("capture_cursors")

    def messages(self) -> DataFrame:
        """Return topic messages as received by a consumer, including redeliveries."""
        return self._read("topic_messages")

    def bronze(self, family: str | None = None) -> DataFrame:
        """Return Bronze records with their lineage columns, optionally filtered by family."""
        records = self._read("bronze_quotes")
        return records if family is None else records.filter(F.col("family") == family)

    def families(self) -> list[str]:
        """Return the families present in Bronze, sorted by name."""
        return sorted(
            row.family for row in self.bronze().select("family").distinct().collect()
        )

    def scratch_lake(self) -> Lake:
        """Create an empty scratch lake for the families present in Bronze."""
        return Lake.under(scratch_folder(self.spark, "lake"), self.families())

    def restore_bronze(self) -> Lake:
        """Restore the Bronze records as JSON Lines to a new scratch lake and return it."""
        lake = self.scratch_lake()
        land_records(self.bronze(), lake, "restored")
        return lake

    def restore_source_tables(self, folder: str) -> dict[str, SourceTable]:
        """Create writable copies of the source tables and return them keyed by family."""
        store = FolderStore(self.spark, folder)

        def restore_table(family: str) -> SourceTable:
            table = store.table(TABLE_PREFIX + family)
            table.create()
            table.append(self._source(family))
            return table

        return map_concurrently(self.spark, FAMILIES, restore_table)

    def restore_locations(self, folder: str) -> list[str]:
        """Restore each delivery's readable primary and fallback files and return the locations."""
        readable_attempts = self.fetch_attempts().filter("readable")
        files = first_per_group(
            readable_attempts.withColumn("is_copy", F.col("preference") > 1),
            ["delivery_id", "is_copy"],
            ["preference", "file_id"],
        )
        self.restore_files(files.select("file_id", "is_copy", "delivery_id"), folder)
        return [f"{folder}/{name}" for name in Folder(self.spark, folder).names()] or [
            folder
        ]

    def fetch_log(self, named_by: str) -> DataFrame:
        """Return fetch times for restored deliveries partitioned by the `named_by` column."""
        delivery = F.concat(F.lit(f"{named_by}="), F.col(named_by).cast("string"))
        return select_preferred_files(self.fetch_attempts()).select(
            delivery.alias("delivery"), "fetched_at"
        )

    def restore_files(self, files: DataFrame, folder: str) -> None:
        """Restore `files` as CSV, partitioned by its other columns or, if none, by `file_id`.

        Large files are written in parallel as multiple part files, each starting with the header.
        """
        partition_columns = [name for name in files.columns if name != "file_id"] or [
            "file_id"
        ]
        num_tasks = shuffle_partitions(files)
        task_id = F.expr(
            f"int(pmod(hash(file_id) + line_no DIV {_LINES_PER_CHUNK}, {num_tasks}))"
        )
        lines = self.file_lines()
        file_lookup = Lookup(files)

        data_lines = file_lookup.join(
            lines.filter("line_no > 1"), ["file_id"]
        ).withColumn("task", task_id)
        first_lines = file_lookup.table.withColumn("line_no", F.lit(1)).withColumn(
            "task", task_id
        )
        part_key = [*files.columns, "task"]
        part_files = (
            data_lines.select(part_key).union(first_lines.select(part_key)).distinct()
        )
        headers = part_files.join(lines.filter("line_no = 1"), "file_id", "left")
        (
            data_lines.unionByName(headers)
            .repartitionById(num_tasks, "task")
            .sortWithinPartitions(*partition_columns, "line_no")
            .select(*partition_columns, F.col("raw_line").cast("string"))
            .write.mode("append")
            .partitionBy(*partition_columns)
            .text(folder)
        )

    def _source(self, family: str) -> DataFrame:
        return self._read(TABLE_PREFIX + family)

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(EXTRACT_SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")


def land_records(records: DataFrame, lake: Lake, subfolder: str) -> None:
    """Write records as gzipped JSON Lines to a new subfolder of their family's Bronze folder."""

    def write_family(family: str) -> None:
        family_records = records.filter(F.col("family") == family)
        write_records(
            family_records,
            f"{lake.bronze(family)}/{subfolder}",
            _RECORDS_PER_FILE,
            compressed=True,
        )

    map_concurrently(records.sparkSession, lake.families, write_family)


def split_by_arrival_time(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split `df` by arrival time into one batch before each cutoff and one for the remainder."""
    batches = []
    for cutoff in cutoffs:
        is_before_cutoff = F.col(time_column) < timestamp(cutoff)
        batches.append(df.filter(is_before_cutoff))
        df = df.filter(~is_before_cutoff)
    return [*batches, df]
