"""Cursors that track change capture progress for each source table."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.times import timestamp
from bondlake.operators.ranking import newest
from bondlake.sources.storage import CommitLog


def get_current_cursors(
    history_df: DataFrame, table_names: list[str]
) -> dict[str, datetime | None]:
    """Return each table's last saved cursor (not necessarily the highest), or None after a reset."""
    filtered_df = history_df.filter(F.col("source_table").isin(table_names))
    latest_rows = newest(
        filtered_df, ["source_table"], ["committed_at", "commit_id"]
    ).collect()
    return dict.fromkeys(table_names) | {
        row.source_table: row.cursor_at for row in latest_rows
    }


def is_after_cursor(cursor: datetime | None) -> Column:
    """Return a predicate for rows updated after `cursor`. Null timestamps never match.

    The column is compared directly with a literal so that the source can use its index.
    """
    updated_at = F.col("dt_update")
    return (
        updated_at.isNotNull()
        if cursor is None
        else updated_at.isNotNull() & (updated_at > timestamp(cursor))
    )


@dataclass(frozen=True)
class CapturePosition:
    """Capture progress: rows up to `cursor` are published, and the rest up to `target` are in flight.

    `publication` identifies the in-flight batch so that a restart does not publish duplicates.
    `watched` is true if the position was saved by continuous capture, which tracks published rows.
    """

    cursor: datetime | None = None
    target: datetime | None = None
    publication: str | None = None
    watched: bool = False


class CursorLog:
    """Commit log of one table's capture positions, stored under `folder/<table>`."""

    def __init__(self, spark: SparkSession, folder: str, table: str):
        self.path = f"{folder}/{table}"
        self._log = CommitLog(spark, f"{self.path}/positions")
        self._version = self._log.version()
        entry = self._log.read(self._version)
        timestamps = {name: entry.pop(name, None) for name in ("cursor", "target")}
        self.position = CapturePosition(
            **entry,
            **{
                name: text and datetime.fromisoformat(text)
                for name, text in timestamps.items()
            },
        )

    def save(self, position: CapturePosition) -> None:
        """Commit a position. Fails if another process has updated this table's cursor."""
        entry = {
            name: value.isoformat() if isinstance(value, datetime) else value
            for name, value in asdict(position).items()
        }
        self._log.commit(entry, self._version)
        self._version += 1
        self.position = position

    def adopt(self, cursor: datetime | None) -> None:
        """Initialize the log from an external cursor if no position has been saved yet."""
        if not self._version:
            self.save(CapturePosition(cursor))


def import_cursors(
    history_df: DataFrame, table_names: list[str], folder: str
) -> dict[str, datetime | None]:
    """Initialize cursor logs from the cursor history of another capture process."""
    cursors = get_current_cursors(history_df, table_names)
    for table, cursor in cursors.items():
        CursorLog(history_df.sparkSession, folder, table).adopt(cursor)
    return cursors
