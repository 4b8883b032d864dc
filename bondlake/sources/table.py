"""A versioned table with atomic partition overwrites.

Spark's overwrite deletes before it writes, so a crash during an upsert would lose existing rows.
Instead, every write goes to new folders and takes effect when a small commit file lists them.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondlake.operators.frames import null_safe_join, create_local_df
from bondlake.settings import FAST_GZIP
from bondlake.sources.storage import CommitLog, Folder

# Partition column values, as strings.
Partition = tuple[str, ...]

MERGE_FOLDERS = 32

_MERGED = "-merged"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOSSLESS_JSON = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"json": {**_LOSSLESS_JSON, **FAST_GZIP}}


class LakeTable:
    """A single-writer table stored under `path` as folders of Parquet or gzipped JSON Lines.

    Partition values are listed in the commit file, so partition by low-cardinality columns
    such as family and month. A commit can include `marks`, small metadata values that record
    a job's progress atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._data = Folder(spark, f"{path}/data")
        self._log = CommitLog(spark, f"{path}/commits")

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._log.version()

    def marks(self) -> dict[str, Any]:
        return self._log.read().get("marks", {})

    def folders(self, version: int | None = None) -> list[str]:
        """Return the table's data folders at `version`, which defaults to the latest."""
        return self._log.read(version).get("folders", [])

    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition_values, self.folders()))

    def retired_folders(self) -> list[str]:
        """Return paths unreferenced by the current version, safe to delete while no job runs."""
        unreferenced = set(self._folders_of("write=*")) - set(self.folders())
        return [self._data.child(folder) for folder in sorted(unreferenced)]

    def replaced_between(self, start_version: int, end_version: int) -> list[str]:
        """Return the folders replaced between two versions that still exist in storage."""
        replaced = set(self.folders(start_version)) - set(self.folders(end_version))
        return sorted(filter(self._data.has, replaced))

    def added_between(self, start_version: int, end_version: int) -> list[str]:
        return sorted(set(self.folders(end_version)) - set(self.folders(start_version)))

    def changed_since(self, version: int) -> set[Partition]:
        """Return the partitions that were written or emptied after `version`."""
        return set(
            map(
                _parse_partition_values,
                set(self.folders()) ^ set(self.folders(version)),
            )
        )

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        folders = self.folders(version)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_values(folder) in partitions
            ]
        return self.load(folders)

    def load(self, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders, whether committed or only staged."""
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).format(self.file_format)
        paths = [self._data.child(folder) for folder in folders]
        df = reader.load(paths, basePath=self._data.path, mode="FAILFAST")
        return df.select(*self.schema.names)

    def partition_values(self) -> Column:
        """Return an array column of each row's partition values."""
        values = (
            f"nvl(string(`{name}`), '{_NULL_PARTITION}')" for name in self.partition_by
        )
        return F.expr(f"array({', '.join(values)})")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct table partitions that the rows of `df` belong to."""
        partitions_df = (
            df.select(*self.partition_by).distinct().select(self.partition_values())
        )
        return {tuple(values) for (values,) in partitions_df.collect()}

    def is_in(self, partitions: Iterable[Partition]) -> Column:
        """Return a predicate matching rows in any of `partitions`."""
        partition_keys = ["\0".join(partition) for partition in partitions]
        return F.array_join(self.partition_values(), "\0").isin(partition_keys)

    def append(self, df: DataFrame) -> None:
        self.merge_appends()
        self.replace(df, partitions=())

    def append_batch(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it was committed before a restart."""
        if batch_id > self.marks().get(stream_id, -1):
            self.merge_appends()
            self.replace(df, partitions=(), marks={stream_id: batch_id})

    def merge_appends(self) -> None:
        """Compact data folders to keep the folder list short, without changing any rows.

        Compaction is tiered: a partition's folders are merged once enough of them accumulate at
        the same level, so each row is rewritten only a logarithmic number of times.
        """
        version, tiers = self.version(), defaultdict(list)
        for folder in self.folders(version):
            tiers[
                folder.split("/")[0].count(_MERGED), _parse_partition_values(folder)
            ].append(folder)
        eligible = {
            key: folders
            for key, folders in tiers.items()
            if len(folders) >= MERGE_FOLDERS
        }
        if not eligible:
            return
        level, _ = min(eligible)
        to_compact = [
            folder for key in eligible if key[0] == level for folder in eligible[key]
        ]
        df = self.load(to_compact).hint("rebalance", *self.partition_by)
        staged_folders = self.stage(df, suffix=_MERGED * (level + 1))
        state = self._log.read(version)
        retained_folders = sorted(set(state["folders"]) - set(to_compact))
        self._log.commit(
            {**state, "folders": [*retained_folders, *staged_folders]}, version
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        version = self.version()
        self.commit(version, self.stage(self.clustered(df)), partitions, marks)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        keep: Column | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys and rewriting only their partitions.

        `keys` must determine the partition. A row that fails `keep` acts as a delete for its key.
        """
        partitions = self.partitions_of(df) if self.partition_by else {()}
        if not partitions:
            if marks:
                self.commit(self.version(), marks=marks)
            return
        unchanged = null_safe_join(
            self.read(partitions), df.select(*keys), keys, "left_anti"
        )
        upserts = df if keep is None else df.filter(keep)
        merged = unchanged.unionByName(upserts.select(*self.schema.names))
        # Without the rebalance, an unpartitioned table's file count would grow with every upsert.
        self.replace(
            merged if self.partition_by else merged.hint("rebalance"), partitions, marks
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to write fewer files. Large partitions are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def stage(
        self, df: DataFrame, max_records_per_file: int = 0, suffix: str = ""
    ) -> list[str]:
        """Write `df` to uncommitted folders without repartitioning, and return the folders."""
        name = f"write={uuid.uuid4().hex}{suffix}"
        df.to(self.schema).write.save(
            self._data.child(name),
            format=self.file_format,
            partitionBy=list(self.partition_by),
            maxRecordsPerFile=max_records_per_file,
            **_WRITE_OPTIONS.get(self.file_format, {}),
        )
        return self._folders_of(name)

    def commit(
        self,
        after: int,
        staged_folders: Sequence[str] = (),
        replacing: Collection[Partition] | None = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit staged folders on top of version `after`.

        `replacing` lists the partitions to overwrite; None overwrites the whole table.
        """
        state = self._log.read(after)
        retained_folders = [
            folder
            for folder in state.get("folders", [])
            if replacing is not None
            and _parse_partition_values(folder) not in replacing
        ]
        marks = {**state.get("marks", {}), **(marks or {})}
        self._log.commit(
            {"folders": [*retained_folders, *staged_folders], "marks": marks}, after
        )

    def _folders_of(self, pattern: str) -> list[str]:
        return self._data.names(
            "/".join([pattern, *(f"{name}=*" for name in self.partition_by)])
        )


def _parse_partition_values(folder: str) -> Partition:
    return tuple(unquote(part.split("=", 1)[1]) for part in folder.split("/")[1:])
