"""Compact and purge the Bronze folders in place, without changing Silver."""

import logging
import math
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.binding import evaluate_once
from bondlake.functions.json_text import decode_record, extract_record_seq
from bondlake.operators.frames import cached, fingerprint, map_concurrently
from bondlake.operators.skew import join_skewed
from bondlake.operators.verification import VerificationError, expect_count
from bondlake.plans.silver import has_prices
from bondlake.schema import QUOTE_KEY, NUMERIC_COLUMNS, VERSION_COLUMNS
from bondlake.scratch import unique_name
from bondlake.sources.lake import BRONZE_FOLDER, bronze_folder
from bondlake.sources.storage import CommitLog, Folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Upkeep:
    """File and line counts of one topic's folder before and after compaction."""

    files_before: int
    lines_before: int
    files_after: int
    lines_after: int


def compact_bronze(
    spark: SparkSession,
    root: str,
    *,
    purge: bool = False,
    max_records_per_file: int = 1_000_000,
) -> dict[str, Upkeep]:
    """Compact every topic under a lake's `root` into a few large files. Needs exclusive access.

    Lines are preserved verbatim, regardless of the writer. `purge` drops records that lack a price
    and those superseded by a valid record with a later timestamp. Malformed lines are always kept.
    Without `purge`, large files from earlier compactions are neither read nor rewritten.

    The new files are verified and published before the old ones are moved to the topic's
    `_superseded` folder. An interruption in between leaves duplicate lines until the next run
    completes the swap.
    """

    def compact_topic(topic: str) -> Upkeep:
        return _compact_folder(
            Folder(spark, bronze_folder(root, topic)), purge, max_records_per_file
        )

    report = map_concurrently(
        spark, Folder(spark, f"{root}/{BRONZE_FOLDER}").names(), compact_topic
    )
    log.info("Upkeep of Bronze: %s", report)
    return report


def _compact_folder(folder: Folder, purge: bool, max_records_per_file: int) -> Upkeep:
    swap_log = CommitLog(folder.spark, folder.child("_upkeep"))
    _finish_swap(folder, swap_log)
    version, entries = swap_log.version(), folder.names()
    compacted = {
        name: (file_count, line_count)
        for name, (file_count, line_count) in swap_log.read(version)
        .get("compacted", {})
        .items()
        if name in entries
        and not purge
        and line_count <= file_count * max_records_per_file < 2 * line_count
    }
    file_count, line_count = (
        sum(counts[i] for counts in compacted.values()) for i in range(2)
    )
    entries = [name for name in entries if name not in compacted]
    if not entries:
        return Upkeep(file_count, line_count, file_count, line_count)

    with cached(_read_parsed_lines(folder, entries)) as lines:
        before = _compute_folder_stats(lines)
        expected_count = before.worth_keeping if purge else before.lines
        retained = (_worth_keeping(lines) if purge else lines).select("value")
        repartitioned = retained.repartition(
            max(math.ceil(expected_count / max_records_per_file), 1)
        )
        staged = folder.stage(
            repartitioned.write.option("maxRecordsPerFile", max_records_per_file).text
        )

    after = _compute_folder_stats(_read_parsed_lines(folder, [f"{staged}/*"]))
    expect_count(
        f"lines in the new files of {folder.path}", after.lines, expected_count
    )
    if after.silver != before.silver:
        raise VerificationError(f"The new files of {folder.path} would change Silver")
    name = unique_name("compacted")
    swap = {"staged": staged, "name": name, "replaces": entries}
    swap_log.commit(
        {"swap": swap, "compacted": {**compacted, name: (after.files, after.lines)}},
        version,
    )
    _finish_swap(folder, swap_log)
    return Upkeep(
        file_count + before.files,
        line_count + before.lines,
        file_count + after.files,
        line_count + after.lines,
    )


def _finish_swap(folder: Folder, swap_log: CommitLog) -> None:
    version = swap_log.version()
    state = swap_log.read(version)
    if not (swap := state.pop("swap", None)):
        return
    if not folder.reveal(swap["staged"], swap["name"]):
        raise VerificationError(f"The new files of {folder.path} have gone")
    for entry in swap["replaces"]:
        folder.set_aside(entry, shelf=swap["name"])
    swap_log.commit(state, version)


def _read_parsed_lines(folder: Folder, entries: list[str]) -> DataFrame:
    paths = list(map(folder.child, entries))
    line = F.col("value")
    lines = folder.spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        line,
        F.xxhash64("_metadata.file_path").alias("file"),
        extract_record_seq(line).alias("seq"),
        evaluate_once(decode_record(line)).alias("record"),
    )
    return lines.selectExpr(
        "value", "file", "seq", "record.*", "record IS NULL AS unreadable"
    )


def _version_timestamp() -> Column:
    """Wrap a valid record's timestamp in a struct, so a null timestamp is kept and sorts first."""
    return F.when(has_prices(), F.struct("dt_update"))


def _worth_keeping(lines: DataFrame) -> DataFrame:
    valid = lines.filter(has_prices())
    latest_timestamps = valid.groupBy(*QUOTE_KEY).agg(
        F.max("dt_update").alias("dt_update")
    )
    latest_records = join_skewed(
        valid, latest_timestamps, latest_timestamps.columns, "left_semi"
    )
    return latest_records.unionByName(lines.filter("unreadable"))


class _FolderStats(NamedTuple):
    """File and line counts of a folder, and a fingerprint of the Silver rows it produces."""

    files: int
    lines: int
    worth_keeping: int
    silver: Decimal | None


def _compute_folder_stats(lines: DataFrame) -> _FolderStats:
    per_timestamp = lines.groupBy(*QUOTE_KEY, _version_timestamp().alias("stamp")).agg(
        F.count("*").alias("copies"),
        F.max(F.when(has_prices(), F.struct(*VERSION_COLUMNS, *NUMERIC_COLUMNS))).alias(
            "winner"
        ),
    )
    per_key = per_timestamp.filter("stamp IS NOT NULL").groupBy(*QUOTE_KEY)
    latest_records = per_key.agg(
        F.max(F.struct("winner", "copies")).alias("top")
    ).select(*QUOTE_KEY, "top.*")
    latest_count, silver_digest = latest_records.agg(
        F.sum("copies"), fingerprint([*QUOTE_KEY, "winner"])
    ).first()
    totals = lines.selectExpr(
        "count(DISTINCT file)", "count(*)", "count_if(unreadable)"
    ).first()
    file_count, line_count, malformed_count = totals
    return _FolderStats(
        file_count, line_count, malformed_count + (latest_count or 0), silver_digest
    )
