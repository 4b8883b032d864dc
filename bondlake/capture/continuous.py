"""Continuous change data capture (CDC) that polls while loads are still committing.

All rows in a load share one update timestamp but become visible incrementally, possibly over hours,
and a slow load can commit after a later one. Advancing a cursor past a timestamp would skip the
rest of that load, so no timestamp is ever treated as complete. Each poll detects new rows from the
commit log for folder tables, or from per-timestamp row counts for other tables.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.cursors import CursorLog, CapturePosition, is_after_cursor
from bondlake.capture.polling import publish_rows
from bondlake.functions.times import epoch_micros, timestamp
from bondlake.operators.frames import fingerprint, map_concurrently
from bondlake.operators.skew import Lookup, repeat_rows
from bondlake.schema import FIELDS, LONG, SOURCE_SCHEMA, STRING, struct_of, types_of
from bondlake.scratch import checkpoint, unique_name
from bondlake.sources.source_tables import FolderTable, SourceTable
from bondlake.sources.table import LakeTable
from bondlake.sources.topics import Topics

log = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(milliseconds=500)
SWEEP_INTERVAL = timedelta(minutes=1)

_MICROSECOND = timedelta(microseconds=1)
_STATE_SCHEMA = struct_of(
    **types_of(SOURCE_SCHEMA), stamp_micros=LONG, copies=LONG, kind=STRING
)
_SENT, _COUNTED = "sent", "counted"


class TableWatcher:
    """Publishes each timestamped row of a table exactly once as it becomes visible.

    Resumes from the saved cursor. A cursor saved by batch polling may fall partway through a load,
    so rows at that timestamp are republished. `sweep_interval` affects only how quickly
    late-arriving database rows are detected, not whether they are captured.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: SourceTable,
        topics: Topics,
        cursor_dir: str,
        sweep_interval: timedelta = SWEEP_INTERVAL,
        clock: Callable[[], float] = time.monotonic,
    ):
        self._table = table
        self._topics = topics
        self._cursors = CursorLog(spark, cursor_dir, table.name)
        self._state = LakeTable(
            spark, f"{self._cursors.path}/watch", _STATE_SCHEMA, ["kind"]
        )
        if isinstance(table, FolderTable):
            self._feed: _ChangeFeed = _CommitLogFeed(table, self._state)
        else:
            self._feed = _RowCountFeed(table, self._state, sweep_interval, clock)

    def poll(self) -> bool:
        """Publish rows that became visible since the last poll. Return False if nothing changed."""
        self._finish_publication()
        if not self._cursors.position.watched:
            self._take_over()
        start = self._state.marks().get("start")
        has_changes = self._feed.look(start and datetime.fromisoformat(start))
        self._finish_publication()
        return has_changes

    def _take_over(self) -> None:
        cursor = self._cursors.position.cursor
        cleared_marks = dict.fromkeys(self._state.marks())
        marks = {
            **cleared_marks,
            "start": cursor and (cursor - _MICROSECOND).isoformat(),
        }
        self._state.commit(self._state.version(), replacing=None, marks=marks)
        self._cursors.save(CapturePosition(cursor, watched=True))

    def _finish_publication(self) -> None:
        marks = self._state.marks()
        if not (publication_id := marks.get("publication")):
            return
        pending_df = self._feed.pending(marks)
        if max_timestamp := pending_df.agg(F.max("dt_update")).first()[0]:
            publish_rows(pending_df, self._table, self._topics, publication_id)
            cursor = max(max_timestamp, self._cursors.position.cursor or max_timestamp)
            self._cursors.save(CapturePosition(cursor, watched=True))
            log.info(
                "Published the changes of %s as %s", self._table.name, publication_id
            )
        self._state.commit(
            self._state.version(), marks={"publication": None, "start": None}
        )


def watch_tables(
    spark: SparkSession,
    tables: Iterable[SourceTable],
    topics: Topics,
    cursor_dir: str,
    *,
    interval: timedelta = POLL_INTERVAL,
    sweep_interval: timedelta = SWEEP_INTERVAL,
) -> Iterator[bool]:
    """Poll the tables every `interval` for as long as the caller iterates.

    After each poll, yields whether any table changed.
    """
    watcher_args = (topics, cursor_dir, sweep_interval)
    watchers = [TableWatcher(spark, table, *watcher_args) for table in tables]
    while True:
        next_poll = time.monotonic() + interval.total_seconds()
        yield any(map_concurrently(spark, watchers, TableWatcher.poll).values())
        time.sleep(max(0.0, next_poll - time.monotonic()))


class _ChangeFeed(ABC):
    """Strategy for detecting new rows in a source table."""

    @abstractmethod
    def look(self, start: datetime | None) -> bool:
        """Return whether the table changed, committing a pending `publication` to the state if so.

        On the first call, rows with a timestamp at or before `start` are treated as published.
        """

    @abstractmethod
    def pending(self, marks: dict[str, Any]) -> DataFrame:
        """Return the rows of the pending publication. The result is stable across restarts."""


class _CommitLogFeed(_ChangeFeed):
    """Reads only the directories committed since the last poll, tracked by table version."""

    def __init__(self, table: FolderTable, state: LakeTable):
        self._table = table
        self._state = state

    def look(self, start: datetime | None) -> bool:
        last_version = self._state.marks().get("version") or 0
        version = self._table.version()
        if version == last_version:
            return False
        marks = {
            "after": last_version,
            "version": version,
            "publication": unique_name("poll"),
        }
        self._state.commit(self._state.version(), marks=marks)
        return self._table.has_changed(last_version, version)

    def pending(self, marks: dict[str, Any]) -> DataFrame:
        start = marks["start"] and datetime.fromisoformat(marks["start"])
        added_df, replaced_df = self._table.changes(
            marks["after"], marks["version"], start
        )
        if replaced_df is None:
            return added_df
        return repeat_rows(
            _diff_row_counts(
                _with_unit_count(added_df), _with_unit_count(replaced_df), FIELDS
            ),
            "copies",
        )


class _RowCountFeed(_ChangeFeed):
    """Pushes per-timestamp row counts down to the source and reads timestamps whose count changed.

    The state is an append-only log of published rows and count deltas. Between full scans, only
    timestamps from the last active one onward are counted. If a timestamp from before the capture
    start gains rows, all of its rows are published, because the earlier ones were never recorded.
    """

    def __init__(
        self,
        table: SourceTable,
        state: LakeTable,
        sweep_interval: timedelta,
        clock: Callable[[], float],
    ):
        self._table = table
        self._state = state
        self._sweep_interval = sweep_interval.total_seconds()
        self._clock = clock
        self._next_sweep = clock()
        self._quiet_until: datetime | None = None
        self._digest = None

    def look(self, start: datetime | None) -> bool:
        is_full_scan = self._clock() >= self._next_sweep
        since = None if is_full_scan else self._quiet_until
        counts_df = self._table.stamp_counts(since)
        if not is_full_scan and _digest(counts_df) == self._digest:
            return False

        counts_df = checkpoint(counts_df)
        saved_counts_df = self._state.read([(_COUNTED,)]).filter(is_after_cursor(since))
        count_deltas = Lookup(
            _diff_row_counts(counts_df, saved_counts_df, ["dt_update"])
        )
        active_timestamp = F.when(is_after_cursor(start), F.col("dt_update"))
        num_changed, min_timestamp = count_deltas.table.agg(
            F.count("*"), F.min(active_timestamp)
        ).first()
        if num_changed:
            self._record(count_deltas, min_timestamp)
        elif self._state.marks().get("start"):
            self._state.commit(self._state.version(), marks={"start": None})
        if is_full_scan:
            min_timestamp = (
                min_timestamp or counts_df.agg(F.max("dt_update")).first()[0]
            )
            self._quiet_until = min_timestamp and min_timestamp - _MICROSECOND
            self._next_sweep = self._clock() + self._sweep_interval
        self._digest = _digest(counts_df.filter(is_after_cursor(self._quiet_until)))
        return num_changed > 0

    def pending(self, marks: dict[str, Any]) -> DataFrame:
        pending_df = self._state.load(marks["folders"]).filter(F.col("kind") == _SENT)
        return repeat_rows(pending_df.select(*FIELDS, "copies"), "copies")

    def _record(self, count_deltas: Lookup, min_timestamp: datetime | None) -> None:
        state_df = count_deltas.table.withColumn("kind", F.lit(_COUNTED))
        if min_timestamp:
            since = min_timestamp - _MICROSECOND
            is_recent = F.col("stamp_micros") > epoch_micros(timestamp(since))
            input_dfs = (
                _with_unit_count(
                    self._table.read_since(since).filter(is_after_cursor(since))
                ),
                self._state.read([(_SENT,)]).filter(is_recent),
            )
            source_df, sent_df = (
                count_deltas.join(df, ["dt_update"], "left_semi") for df in input_dfs
            )
            unsent_df = _diff_row_counts(source_df, sent_df, FIELDS).filter(
                "copies > 0"
            )
            unsent_df = unsent_df.withColumn("kind", F.lit(_SENT))
            state_df = state_df.unionByName(unsent_df, allowMissingColumns=True)
        state_df = self._state.load([]).unionByName(state_df, allowMissingColumns=True)
        self._state.merge_appends()
        version = self._state.version()
        staged_dirs = self._state.stage(
            state_df.withColumn("stamp_micros", epoch_micros(state_df.dt_update))
        )
        marks = {"folders": staged_dirs, "publication": unique_name("poll")}
        self._state.commit(version, staged_dirs, marks=marks)


def _digest(counts_df: DataFrame) -> object:
    return counts_df.agg(fingerprint(counts_df.columns)).first()[0]


def _with_unit_count(df: DataFrame) -> DataFrame:
    return df.withColumn("copies", F.lit(1))


def _diff_row_counts(
    left_df: DataFrame, right_df: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Return the nonzero per-key differences in `copies` (`left_df` minus `right_df`)."""
    signed_counts_df = left_df.select(*keys, "copies").union(
        right_df.selectExpr(*keys, "-copies")
    )
    return (
        signed_counts_df.groupBy(*keys)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies <> 0")
    )
