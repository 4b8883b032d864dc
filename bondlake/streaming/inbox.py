"""Streaming ingestion of quote files from an inbox folder into the family tables."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlake.functions.routing import loads_into
from bondlake.ingest.loads import filter_family_quotes
from bondlake.operators.frames import map_concurrently
from bondlake.schema import FAMILIES, LONG, STRING, TABLE_PREFIX, struct_of
from bondlake.settings import FILE_STREAM_OPTIONS
from bondlake.sources.deliveries import numbered_lines, scan_files
from bondlake.sources.quote_files import get_valid_quotes, parsed_once, rejected
from bondlake.sources.source_tables import FolderTable, conform_to_source_schema
from bondlake.sources.storage import Folder, quarantine
from bondlake.sources.table import LakeTable
from bondlake.streaming.runner import MicroBatchId, start_stream

_COUNTS = (
    "data_lines",
    "rejected_lines",
    *(f"{family}_rows" for family in FAMILIES),
    "unrouted_lines",
)


class InboxLoader:
    """Appends each incoming file exactly once to the family tables in `tables_folder`.

    Rows are timestamped with their file's fetch time. `log_folder` stores the rejected lines
    and a log of the loaded files. Each table tracks its last committed batch, so a batch replayed
    after a crash is appended only to the tables that have not committed it.
    """

    def __init__(self, spark: SparkSession, tables_folder: str, log_folder: str):
        self._spark = spark
        root = Folder(spark, tables_folder)
        self.tables = {
            family: FolderTable(root, TABLE_PREFIX + family) for family in FAMILIES
        }
        self.quarantine_folder = f"{log_folder}/quarantine"
        schema = struct_of(
            delivery=STRING, file_id=STRING, **dict.fromkeys(_COUNTS, LONG)
        )
        self.file_log = LakeTable(spark, f"{log_folder}/files", schema)

    def start(
        self,
        inbox: str,
        checkpoint: str,
        *,
        fetch_log: DataFrame | None = None,
        max_files_per_batch: int = 10_000,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Stream from `inbox`. Files must be complete on arrival, so stage them elsewhere first."""
        for table in self.tables.values():
            table.create()
        options = {**FILE_STREAM_OPTIONS, "maxFilesPerTrigger": max_files_per_batch}
        reader = self._spark.readStream.options(**options)
        file_stream = scan_files(Folder(self._spark, inbox), reader)
        return start_stream(
            file_stream, partial(self._load, fetch_log), checkpoint, interval
        )

    def loaded_deliveries(self) -> DataFrame:
        """Return the total, rejected, loaded and unrouted data line counts per delivery."""
        counts = (F.sum(name).alias(name) for name in _COUNTS)
        return self.file_log.read().groupBy("delivery").agg(*counts)

    def _load(
        self, fetch_log: DataFrame | None, batch_df: DataFrame, batch: MicroBatchId
    ) -> None:
        with numbered_lines(batch_df, fetch_log) as lines, parsed_once(lines) as parsed:
            quarantine(rejected(parsed), self.quarantine_folder, str(batch))
            quotes = get_valid_quotes(parsed).withColumnRenamed(
                "fetched_at", "dt_update"
            )

            def append_family_quotes(family: str) -> None:
                family_df = conform_to_source_schema(
                    filter_family_quotes(quotes, family)
                )
                self.tables[family].append_batch(family_df, batch.stream, batch.number)

            map_concurrently(self._spark, self.tables, append_family_quotes)
            self.file_log.append_batch(
                _count_lines_per_file(lines, parsed), batch.stream, batch.number
            )


def _count_lines_per_file(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Count each file's lines by outcome.

    Headers are included but not counted, so header-only files are logged with zero counts.
    """
    headers = lines.filter("line_no = 1").select("delivery", "file_id", "line_no")
    is_data = F.col("line_no") > 1
    is_accepted = is_data & F.isnull("reason")
    routes = [is_accepted & loads_into(family, F.col("tipo")) for family in FAMILIES]
    conditions = [
        is_data,
        F.isnotnull("reason"),
        *routes,
        is_accepted & ~reduce(or_, routes),
    ]
    return (
        parsed.unionByName(headers, allowMissingColumns=True)
        .groupBy("delivery", "file_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for condition, name in zip(conditions, _COUNTS)
            )
        )
    )
