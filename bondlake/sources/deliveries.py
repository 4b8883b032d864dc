"""Read quote file deliveries as numbered lines, with fallback across source locations.

A location is a single file or a folder. Each folder entry is one delivery: either a file or a
subfolder of files that each have a header. Copies of a delivery are matched by name. If every
location is a single file, they are treated as copies of one delivery regardless of name.
"""

import codecs
import logging
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from bondlake.functions.times import to_utc
from bondlake.operators.frames import cached, union_all
from bondlake.operators.ranking import first_per_group
from bondlake.operators.skew import Lookup
from bondlake.settings import defaults, listing_settings
from bondlake.sources.storage import Folder

log = logging.getLogger(__name__)

_SPLIT_KEY = ["file_id", "split_start"]
_IGNORE_BAD_FILES_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}
# File extensions that Spark decompresses, mapped to Arrow codec names (empty if unsupported).
_CODECS = {
    "gz": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "deflate": "",
    "lz4": "",
    "snappy": "",
}
_NAME_HASHES = 4096


class NoReadableSourceError(RuntimeError):
    """Raised when none of the quote file locations is readable."""


def select_preferred_files(fetch_attempts: DataFrame) -> DataFrame:
    """Return the highest-priority readable fetch attempt for each delivery."""
    return first_per_group(
        fetch_attempts.filter("readable"), ["delivery_id"], ["preference", "file_id"]
    )


@contextmanager
def open_deliveries(
    spark: SparkSession, locations: Sequence[str], fetch_log: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the lines of all deliveries, reading each from the first location with a complete copy.

    `locations` are in priority order, e.g. the publisher's folder, then a local mirror. Each is
    scanned once, or twice if it contains any unreadable files. Copies are never merged.

    Each line includes its `delivery` and `fetched_at`. The latter defaults to the file's
    modification time and can be overridden by a `fetch_log` with these two columns.
    """
    scans = dict(_scan_reachable_locations(spark, locations))
    is_single_delivery = all(folder.is_file() for folder in scans)
    with ExitStack() as caches:
        line_dfs, found_deliveries = [], []
        for folder, raw_lines in scans.items():
            location_scan = _LocationScan(
                folder, is_single_delivery, found_deliveries, fetch_log, caches
            )
            if result := location_scan.read(raw_lines):
                lines, manifest = result
                line_dfs.append(_assign_line_numbers(lines, manifest))
                found_deliveries.append(
                    manifest.table.filter("is_whole").select("delivery")
                )
        if not line_dfs:
            raise NoReadableSourceError(
                f"No quote file can be read in {', '.join(locations)}"
            )
        yield union_all(line_dfs)


def scan_files(
    location: Folder, reader: DataFrameReader | DataStreamReader
) -> DataFrame:
    """Read every line at a location as raw bytes, with file, delivery and split metadata."""
    with defaults(location.spark, listing_settings(location.spark)):
        text_df = reader.text(location.path, lineSep="\n", recursiveFileLookup=True)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        _delivery_name(location).alias("delivery"),
        to_utc(F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").cast("binary").alias("raw_line"),
    )


@contextmanager
def numbered_lines(
    raw_lines: DataFrame, fetch_log: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Add line numbers to `scan_files` output, yielding the same schema as `open_deliveries`."""
    with cached(_with_positions(raw_lines)) as lines:
        splits = _summarize_splits(lines).withColumn("is_whole", F.lit(True))
        yield _assign_line_numbers(
            lines, Lookup(_compute_split_offsets(splits, fetch_log))
        )


def _scan_reachable_locations(
    spark: SparkSession, locations: Sequence[str]
) -> Iterator[tuple[Folder, DataFrame]]:
    for location in locations:
        try:
            folder = Folder(spark, location)
            raw_lines = scan_files(folder, spark.read)
        except (AnalysisException, Py4JJavaError) as error:
            log.warning("Cannot open %s: %s", location, error)
        else:
            yield folder, raw_lines


@dataclass(frozen=True)
class _LocationScan:
    """Scans one location for deliveries not already `found` at a higher-priority location."""

    folder: Folder
    one_delivery: bool
    found: list[DataFrame]
    fetch_log: DataFrame | None
    caches: ExitStack

    def read(self, raw_lines: DataFrame) -> tuple[DataFrame, Lookup] | None:
        """Return cached lines and their split manifest, or None if nothing is needed or usable."""
        if (delivery_filter := self._needed()) is None:
            return None
        try:
            lines = self._kept(raw_lines, delivery_filter)
            return lines, self._manifest(
                _summarize_splits(lines).withColumn("is_whole", F.lit(True))
            )
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
        return self._read_around_bad_files(delivery_filter)

    def _read_around_bad_files(
        self, delivery_filter: Column
    ) -> tuple[DataFrame, Lookup] | None:
        """Rescan, skipping unreadable files, and detect incomplete reads from expected sizes."""
        reader = self.folder.spark.read.options(**_IGNORE_BAD_FILES_OPTIONS)
        lines = self._kept(scan_files(self.folder, reader), delivery_filter)
        expected_sizes = _min_expected_bytes(self._listing().filter(delivery_filter))
        stats = (
            _summarize_splits(lines)
            .unionByName(expected_sizes, allowMissingColumns=True)
            .repartition("delivery")
        )

        file_window = Window.partitionBy("delivery", "file_id")
        # Allow for the byte-order mark, which Spark's reader strips.
        is_fully_read = F.sum("bytes").over(file_window) >= F.max("size").over(
            file_window
        ) - len(codecs.BOM_UTF8)
        stats = stats.withColumn("is_read", F.ifnull(is_fully_read, F.lit(False)))
        stats = stats.withColumn(
            "is_whole", F.min("is_read").over(Window.partitionBy("delivery"))
        )
        manifest = self._manifest(
            stats,
            F.expr("min_by(file_id, is_read) AS bad"),
            F.expr("count_if(is_whole) AS whole"),
        )
        log.warning(
            "Left to the next location: files such as %s", manifest.measured["bad"]
        )
        return (lines, manifest) if manifest.measured["whole"] else None

    def _needed(self) -> Column | None:
        """Build a hash-based filter for the missing deliveries, or return None if there are none.

        The filter allows a few false positives. Spark uses it for file pruning, so redundant
        copies are rarely read.
        """
        if not self.found:
            return F.lit(True)
        name_hash = F.pmod(F.hash("delivery"), F.lit(_NAME_HASHES))
        missing_hashes = (
            self._not_found(self._listing()).agg(F.collect_set(name_hash)).first()[0]
        )
        return name_hash.isin(missing_hashes) if missing_hashes else None

    def _listing(self) -> DataFrame:
        spark = self.folder.spark
        with defaults(spark, listing_settings(spark)):
            reader = spark.read.options(
                recursiveFileLookup=True, **_IGNORE_BAD_FILES_OPTIONS
            )
            return self._named(reader.load(self.folder.path, "binaryFile"))

    def _kept(self, raw_lines: DataFrame, delivery_filter: Column) -> DataFrame:
        lines = _with_positions(self._named(raw_lines).filter(delivery_filter))
        return self.caches.enter_context(cached(lines))

    def _manifest(self, splits: DataFrame, *metrics: Column) -> Lookup:
        return Lookup(
            self._not_found(_compute_split_offsets(splits, self.fetch_log)), *metrics
        )

    def _named(self, df: DataFrame) -> DataFrame:
        name = F.lit("") if self.one_delivery else _delivery_name(self.folder)
        return df.withColumn("delivery", name)

    def _not_found(self, df: DataFrame) -> DataFrame:
        return (
            df.join(union_all(self.found), "delivery", "left_anti")
            if self.found
            else df
        )


def _min_expected_bytes(files: DataFrame) -> DataFrame:
    """Return the minimum byte count of a complete read of each file (null for corrupt archives)."""
    extension = F.substring_index("_metadata.file_name", ".", -1)
    codec = F.map_from_arrays(F.lit([*_CODECS]), F.lit([*_CODECS.values()]))[extension]
    id_columns = [F.col("_metadata.file_path").alias("file_id"), "delivery"]

    @F.arrow_udf("long")
    def decompressed_size(archives: pa.Array, codec_names: pa.Array) -> pa.Array:
        def count_bytes(archive: pa.Scalar, codec_name: str) -> int | None:
            if not codec_name:
                raise ValueError(
                    "Only gzip, bzip2 and zstd files can be checked for completeness"
                )
            try:
                stream = pa.CompressedInputStream(
                    pa.BufferReader(archive.as_buffer()), codec_name
                )
                return sum(map(len, iter(lambda: stream.read(2**20), b"")))
            except OSError:
                return None

        return pa.array(map(count_bytes, archives, codec_names.to_pylist()), pa.int64())

    listed_sizes = files.select(
        *id_columns, F.when(codec.isNull(), F.col("length")).alias("size")
    )
    decompressed_sizes = files.filter(codec.isNotNull()).select(
        *id_columns, decompressed_size("content", codec)
    )
    return listed_sizes.union(decompressed_sizes)


def _delivery_name(location: Folder) -> Column:
    """Extract the first URI segment below `location`, falling back to the last segment."""
    scheme_and_host = r"\A[^/]*+(?://[^/]*+)?+"
    pattern = f"{scheme_and_host}(?:/[^/]++){{0,{location.depth()}}}/([^/]*)"
    return F.regexp_extract("_metadata.file_path", pattern, 1)


def _with_positions(raw_lines: DataFrame) -> DataFrame:
    """Add a `position` ID, consecutive within a split because one task reads it sequentially."""
    return raw_lines.withColumn("position", F.monotonically_increasing_id())


def _summarize_splits(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_SPLIT_KEY, "delivery", "fetched_at").agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("raw_line") + 1).alias("bytes"),
    )


def _compute_split_offsets(splits: DataFrame, fetch_log: DataFrame | None) -> DataFrame:
    """Compute line number offsets from per-split counts to avoid shuffling a file to one task."""
    running_window = Window.partitionBy("delivery", "file_id").orderBy("split_start")
    preceding_lines = F.sum("line_count").over(running_window) - F.col("line_count")
    offsets = splits.withColumn("shift", preceding_lines + 1 - F.col("first_position"))
    if fetch_log is None:
        return offsets
    latest_fetches = fetch_log.groupBy("delivery").agg(
        F.max("fetched_at").alias("logged_at")
    )
    joined = offsets.join(latest_fetches, "delivery", "left")
    return joined.withColumn("fetched_at", F.coalesce("logged_at", "fetched_at"))


def _assign_line_numbers(lines: DataFrame, manifest: Lookup) -> DataFrame:
    complete_df = manifest.join(
        lines.drop("delivery", "fetched_at"), _SPLIT_KEY
    ).filter("is_whole")
    return complete_df.selectExpr(
        "file_id", "position + shift AS line_no", "raw_line", "delivery", "fetched_at"
    )
