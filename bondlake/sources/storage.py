"""Folder and metadata file utilities for any Hadoop file system. No operation deletes data."""

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondlake.scratch import unique_name


class Folder:
    """A folder, given as a local path or a URI such as `s3a://bucket/prefix`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._to_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def depth(self) -> int:
        """Return the number of segments in the folder's absolute path."""
        return self._fs.makeQualified(self._entry("")).depth()

    def has(self, name: str = "") -> bool:
        """Return whether the named entry exists, or the folder itself if `name` is omitted."""
        return self._fs.exists(self._entry(name))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._entry("")).isFile()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob pattern, excluding hidden entries."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._entry(pattern)) or []
        paths = [status.getPath().toString().split("/")[-depth:] for status in matches]
        return sorted(
            "/".join(parts) for parts in paths if not parts[-1].startswith(("_", "."))
        )

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Stage the output of `write` and publish it as the subfolder `name`, at most once.

        A small claim file is the commit point. Once it exists, a retry after a crash skips the
        write and only completes the rename, which object stores perform file by file.
        """
        claim_path = f"_claims/{name}"
        if self.has(f"{claim_path}.absorbed"):
            return
        if not self.has(claim_path):
            self.publish_json(claim_path, self.stage(write))
        if not self.reveal(self.read_json(claim_path), name):
            # The folder was published earlier but has since been deleted externally.
            self.reveal(self.stage(write), name)

    def stage(self, write: Callable[[str], None]) -> str:
        """Call `write` on a new hidden staging folder and return the folder's name."""
        staging_name = _pending_name()
        write(self.child(staging_name))
        return staging_name

    def reveal(self, staging_name: str, name: str) -> bool:
        """Rename a staging folder or resume a partial rename. Return False if neither exists."""
        if not self.has(name):
            return self.has(staging_name) and self._rename(staging_name, name)
        for remaining_path in self.names(f"{staging_name}/*"):
            self._rename(remaining_path, remaining_path.replace(staging_name, name))
        return True

    def set_aside(self, name: str, shelf: str) -> None:
        """Archive an entry that was merged into another under `_superseded/<shelf>`.

        Readers skip that folder, and `publish` will not recreate the entry. This is idempotent.
        """
        if self.has(f"_claims/{name}") and not self.has(f"_claims/{name}.absorbed"):
            self.publish_json(f"_claims/{name}.absorbed", shelf)
        if self.has(name):
            self._rename(name, f"_superseded/{shelf}/{name}")

    def read_published(self, schema: StructType) -> DataFrame:
        """Read all entries as Parquet folders. The result is empty if nothing is published yet."""
        return self.spark.read.schema(schema).parquet(*map(self.child, self.names()))

    def publish_json(self, name: str, document: Any) -> bool:
        """Atomically create a small JSON file. If it exists, leave it as is and return False."""
        staging_name = _pending_name()
        stream = self._fs.create(self._entry(staging_name), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        return self._rename(staging_name, name)

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _rename(self, source: str, target: str) -> bool:
        if self.has(target):
            return False
        self._fs.mkdirs(self._entry(target).getParent())
        if not self._fs.rename(self._entry(source), self._entry(target)):
            raise OSError(f"Cannot rename {self.child(source)} to {target}")
        return True

    def _entry(self, name: str):
        return self._to_path(self.child(name))


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same version."""


class CommitLog:
    """A log of versioned JSON documents. The latest is the current state; version 0 is empty."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def version(self) -> int:
        """Find the latest version by exponential search, since a long log is slow to list."""
        step = 1
        while step:
            if self._folder.has(self._name(self._last_seen + step)):
                self._last_seen += step
                step *= 2
            else:
                step //= 2
        return self._last_seen

    def read(self, version: int | None = None) -> dict[str, Any]:
        version = self.version() if version is None else version
        return self._folder.read_json(self._name(version)) if version else {}

    def commit(self, document: dict[str, Any], after: int) -> None:
        """Commit `document` as version `after + 1`, failing if that version already exists."""
        if not self._folder.publish_json(self._name(after + 1), document):
            raise ConcurrentWriteError(
                f"{self._folder.path} has changed since version {after}"
            )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"


def quarantine(df: DataFrame, folder: str, run_id: str | None = None) -> DataFrame:
    """Write `df` as Parquet under `folder/run=<run_id>` and return the stored rows.

    Each call creates a new run unless `run_id` is given; a given run is written only once.
    """
    target = Folder(df.sparkSession, folder)
    name = f"run={run_id or unique_name('batch')}"
    target.publish(name, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(target.child(name))


def _pending_name() -> str:
    return f"_pending-{uuid.uuid4().hex}"
