"""End-to-end pipeline: files, source tables, topics, Bronze, Silver, Gold and ranking report."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.cursors import CursorLog, CapturePosition
from bondlake.capture.transport import carry_to_bronze, land_pending
from bondlake.functions.routing import loads_into
from bondlake.functions.times import epoch_millis
from bondlake.ingest.loads import (
    delivered_quotes,
    get_family_tables,
    replace_tables,
    require_quotes,
)
from bondlake.operators.frames import map_concurrently, run_concurrently
from bondlake.operators.verification import expect_count
from bondlake.plans.refresh import (
    build_layers,
    read_combined_gold,
    publish_report,
    verify_layers,
)
from bondlake.sources.lake import Lake, read_records
from bondlake.sources.source_tables import SourceStore
from bondlake.sources.storage import CommitLog, Folder
from bondlake.sources.topics import Topics


class Pipeline:
    """Runs all stages, reconciling row counts between them and saving progress in `state_folder`.

    An interrupted run resumes after its load stage; the later stages are safe to rerun. A run
    after a completed one is a full reload: all rows are republished, and Silver deduplicates
    them.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: SourceStore,
        topics: Topics,
        lake: Lake,
        state_folder: str,
    ):
        self._spark = spark
        self._store = store
        self._topics = topics
        self._lake = lake
        self._state_folder = state_folder
        self._progress = CommitLog(spark, f"{state_folder}/progress")

    def run(
        self,
        locations: Sequence[str],
        fetch_log: DataFrame | None = None,
        allow_empty: bool = False,
    ) -> DataFrame:
        """Process the deliveries at `locations` through all stages and return the stored report.

        Each quote is timestamped with its file's fetch time, so later deliveries take precedence.
        Input with no quotes can truncate the source tables only if `allow_empty` is set.
        """
        if not self._progress.read():
            load_state = self._load(locations, fetch_log, allow_empty)
            self._progress.commit(load_state, self._progress.version())
        carry_to_bronze(
            self._spark, self._store, self._topics, self._lake, self._state_folder
        )
        report = self._refine(self._progress.read())
        self._progress.commit({}, self._progress.version())
        return report

    def _load(
        self, locations: Sequence[str], fetch_log: DataFrame | None, allow_empty: bool
    ) -> dict[str, tuple[int, int | None]]:
        """Overwrite the source tables and return each family's row count and Bronze watermark."""
        tables = get_family_tables(self._store, self._lake.tables)
        quarantine_folder = f"{self._state_folder}/quarantine"
        with delivered_quotes(
            self._spark, locations, quarantine_folder, fetch_log=fetch_log
        ) as quotes:
            if not allow_empty:
                require_quotes(quotes, tables)
            count_exprs = (
                F.count_if(loads_into(name, F.col("tipo"))).alias(name)
                for name in tables
            )
            timestamped_df = quotes.withColumnRenamed("fetched_at", "dt_update")
            overwrite_tables = partial(replace_tables, timestamped_df, tables, None)
            expected_counts, _ = run_concurrently(
                self._spark, quotes.agg(*count_exprs).first, overwrite_tables
            )
        if Folder(self._spark, self._state_folder).has("cursors"):
            # Drain messages from earlier captures so they are not counted as part of this load.
            land_pending(self._topics, self._lake, self._state_folder)

        def prepare_capture(family: str) -> tuple[int, int | None]:
            table = tables[family]
            expect_count(
                f"rows in {table.name}", table.read().count(), expected_counts[family]
            )
            # Reset the capture cursor, since fetch times may be earlier than its position.
            CursorLog(self._spark, f"{self._state_folder}/cursors", table.name).save(
                CapturePosition()
            )
            return expected_counts[family], self._last_landing(family)

        return map_concurrently(self._spark, self._lake.families, prepare_capture)

    def _refine(self, load_state: dict[str, tuple[int, int | None]]) -> DataFrame:
        lake = self._lake
        layer_counts = build_layers(self._spark, lake, self._bronze)

        def verify_family(family: str) -> None:
            (expected_count, watermark), landed_count = (
                load_state[family],
                layer_counts[family].raw,
            )
            if watermark is not None:
                is_new = epoch_millis(F.col("landed_at")) > watermark
                landed_count = self._bronze(family).filter(is_new).count()
            if not self._topics.exactly_once:
                landed_count = min(landed_count, expected_count)
            expect_count(
                f"records of this load in {lake.bronze(family)}",
                landed_count,
                expected_count,
            )
            verify_layers(self._spark, lake, family, layer_counts[family])

        map_concurrently(self._spark, lake.families, verify_family)
        return publish_report(read_combined_gold(self._spark, lake), lake)

    def _last_landing(self, family: str) -> int | None:
        """Return the latest Bronze file modification time in epoch ms, without opening files."""
        folder = self._lake.bronze(family)
        if not Folder(self._spark, folder).has():
            return None
        files_df = self._spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        return files_df.agg(F.unix_millis(F.max("modificationTime"))).first()[0]

    def _bronze(self, family: str) -> DataFrame:
        return read_records(self._spark, self._lake.only(family))
