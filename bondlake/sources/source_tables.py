"""Per-family source tables, backed by a JDBC database or lake folders."""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.times import epoch_micros, month_start, timestamp, utc_now
from bondlake.operators.skew import join_skewed
from bondlake.schema import (
    DATE,
    DATE_COLUMNS,
    FIELDS,
    JSON_NAMES,
    QUOTE_KEY,
    LONG,
    NUMERIC_COLUMNS,
    SOURCE_SCHEMA,
    struct_of,
    types_of,
)
from bondlake.sources.storage import Folder
from bondlake.sources.table import LakeTable

_DERBY_VARCHAR = 32_672


def conform_to_source_schema(
    df: DataFrame, default_timestamp: datetime | None = None
) -> DataFrame:
    """Select and cast the nine columns of the source schema.

    Extra columns are dropped and missing ones are null, except `dt_update`, which defaults to
    `default_timestamp` or the current time. As with a SQL column default, explicit nulls are kept.
    """
    input_columns = {name.lower() for name in df.columns}
    missing_columns = {
        name: F.lit(None) for name in FIELDS if name not in input_columns
    }
    if "dt_update" in missing_columns:
        missing_columns["dt_update"] = timestamp(default_timestamp or utc_now())
    return df.withColumns(missing_columns).selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in SOURCE_SCHEMA
        )
    )


class SourceTable(ABC):
    """A table of the nine quote fields, with no primary key. Writes must match `SOURCE_SCHEMA`."""

    name: str

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows with `df`, preserving the table definition."""

    @abstractmethod
    def upsert(self, df: DataFrame) -> None:
        """Atomically upsert `df`, which must have one row per key, replacing all matching rows."""

    def read_around(self, quotes: DataFrame) -> DataFrame:
        """Read the rows that share a quote date with `quotes`. May return a superset."""
        return self.read()

    def read_since(self, since: datetime | None) -> DataFrame:
        """Read the rows updated after `since`, or all rows if None. May return a superset."""
        return self.read()

    def stamp_counts(self, since: datetime | None) -> DataFrame:
        """Count rows per non-null `dt_update` as `copies`, only after `since` if given."""
        updated_at = F.col("dt_update")
        updated_df = self.read_since(since).filter(
            updated_at.isNotNull() if since is None else updated_at > timestamp(since)
        )
        return updated_df.groupBy(updated_at).agg(F.count("*").alias("copies"))


class SourceStore(ABC):
    """Storage backend for source tables."""

    @abstractmethod
    def table(self, name: str) -> SourceTable:
        """Return a handle to the named table, which may not exist yet."""

    @abstractmethod
    def query(self, sql: str) -> DataFrame:
        """Run a query against the store's tables in its native SQL dialect."""

    def read(self, table_or_query: str) -> DataFrame:
        """Read a table by name, or run the argument as a query if it has more than one word."""
        if len(table_or_query.split()) > 1:
            return self.query(table_or_query)
        return self.table(table_or_query).read()


def open_store(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> SourceStore:
    """Open a store from a JDBC URL (using Spark JDBC `options`) or a folder path."""
    if location.startswith("jdbc:"):
        return DatabaseStore(spark, location, options or {})
    return FolderStore(spark, location)


class FolderStore(SourceStore):
    """Stores source tables as lake tables. Plain `NAME.parquet` extracts are read-only."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def table(self, name: str) -> SourceTable:
        if self._folder.has(f"{name}.parquet"):
            return ExtractTable(self._folder, name)
        return FolderTable(self._folder, name)

    def query(self, sql: str) -> DataFrame:
        table_names = {entry.removesuffix(".parquet") for entry in self._folder.names()}
        for name in table_names & set(re.findall(r"\w+", sql)):
            self.table(name).read().createOrReplaceTempView(name)
        return self._folder.spark.sql(sql)


class FolderTable(SourceTable):
    """A source table partitioned by quote month, so upserts rewrite only affected partitions.

    Spark cannot prune Parquet row groups on a TIMESTAMP_NTZ column, so `dt_update` is also stored
    as epoch microseconds to avoid a full table scan on each poll.
    """

    def __init__(self, store: Folder, name: str):
        self.name = name
        self._path = store.child(name)
        schema = struct_of(
            **types_of(SOURCE_SCHEMA), stamp_micros=LONG, quote_month=DATE
        )
        self._table = LakeTable(store.spark, self._path, schema, ["quote_month"])

    def create(self) -> None:
        if not self._table.version():
            self._table.commit(
                after=0, marks={"definition": SOURCE_SCHEMA.simpleString()}
            )

    def read(self) -> DataFrame:
        return self.read_since(None)

    def read_since(self, since: datetime | None) -> DataFrame:
        if not self._table.version():
            raise FileNotFoundError(f"There is no source table in {self._path}")
        df = self._table.read()
        return df.select(*FIELDS) if since is None else self._stamped_after(df, since)

    def version(self) -> int:
        return self._table.version()

    def has_changed(self, from_version: int, to_version: int) -> bool:
        return self._table.folders(from_version) != self._table.folders(to_version)

    def changes(
        self, from_version: int, to_version: int, since: datetime | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows added between two versions and the rows they replaced, if any.

        Both are filtered to rows with a non-null `dt_update`, later than `since` if given.
        """
        table = self._table
        added_df = self._stamped_after(
            table.load(table.added_between(from_version, to_version)), since
        )
        replaced = table.replaced_between(from_version, to_version)
        return added_df, (
            self._stamped_after(table.load(replaced), since) if replaced else None
        )

    def read_around(self, quotes: DataFrame) -> DataFrame:
        partitions = self._table.partitions_of(self._with_month(quotes))
        return self._table.read(partitions).select(*FIELDS)

    def append(self, df: DataFrame) -> None:
        self._table.append(self._as_stored(df))

    def append_batch(self, df: DataFrame, feed: str, batch_id: int) -> None:
        """Idempotently append a feed's batch, skipping it if committed before a restart."""
        self._table.append_batch(self._as_stored(df), feed, batch_id)

    def replace(self, df: DataFrame) -> None:
        self._table.replace(self._as_stored(df))

    def upsert(self, df: DataFrame) -> None:
        updates_df = self._as_stored(df)
        partitions = self._table.partitions_of(updates_df)
        # Unlike other lake tables, this one allows duplicate keys, so the join may be skewed.
        unchanged_df = join_skewed(
            self._table.read(partitions),
            updates_df.select(*QUOTE_KEY),
            QUOTE_KEY,
            "left_anti",
        )
        self._table.replace(unchanged_df.unionByName(updates_df), partitions)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self._with_month(df).withColumn(
            "stamp_micros", epoch_micros(F.col("dt_update"))
        )

    @staticmethod
    def _stamped_after(df: DataFrame, since: datetime | None) -> DataFrame:
        updated_micros = F.col("stamp_micros")
        condition = (
            updated_micros.isNotNull()
            if since is None
            else updated_micros > epoch_micros(timestamp(since))
        )
        return df.filter(condition).select(*FIELDS)

    @staticmethod
    def _with_month(df: DataFrame) -> DataFrame:
        return df.withColumn("quote_month", month_start(F.col("data_base")))


class ExtractTable(SourceTable):
    """A read-only Parquet extract of a source table."""

    def __init__(self, store: Folder, name: str):
        self.name = name
        self._spark = store.spark
        self._path = store.child(f"{name}.parquet")

    def create(self) -> None:
        """Do nothing, since the extract already exists."""

    def read(self) -> DataFrame:
        return self._spark.read.schema(SOURCE_SCHEMA).parquet(self._path)

    def append(self, df: DataFrame) -> None:
        raise PermissionError(f"{self._path} is a read-only extract")

    replace = upsert = append


class DatabaseStore(SourceStore):
    """Stores source tables in PostgreSQL or another JDBC database.

    The `numPartitions` option limits the number of concurrent connections per read or write.
    """

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        self.spark = spark
        self.url = url
        self.options = {
            "numPartitions": "8",
            "fetchsize": "10000",
            "batchsize": "10000",
            **options,
            "preferTimestampNTZ": "true",
        }

    def table(self, name: str) -> SourceTable:
        return DatabaseTable(self, name)

    def query(self, sql: str) -> DataFrame:
        return self._reader().option("query", sql).load()

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC connection for statements Spark cannot issue, committing on success."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        if "driver" in self.options:
            jdbc.DriverRegistry.register(self.options["driver"])
        properties = jvm.java.util.Properties()
        properties.putAll(self.options)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.options)


class DatabaseTable(SourceTable):
    """A JDBC table using the JSON field names. `dt_update` has a default and an index for CDC."""

    def __init__(self, store: DatabaseStore, name: str):
        if not re.fullmatch(r"(\w+\.)?\w+", name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.name = name
        self._store = store
        self._is_derby = store.url.startswith("jdbc:derby:")

    def create(self) -> None:
        if self._exists():
            return
        column_types = {
            **dict.fromkeys(NUMERIC_COLUMNS, "DOUBLE PRECISION"),
            **dict.fromkeys(DATE_COLUMNS, "TIMESTAMP"),
            "tipo": "CLOB" if self._is_derby else "TEXT",
            "dt_update": "TIMESTAMP DEFAULT CURRENT_TIMESTAMP",
        }
        columns = ", ".join(
            f"{_quote_identifier(name)} {sql_type}"
            for name, sql_type in column_types.items()
        )
        index_name = f"idx_{self.name.rsplit('.', 1)[-1]}_dt_update"
        self._store.execute(
            f"CREATE TABLE {self.name} ({columns})",
            f"CREATE INDEX {index_name} ON {self.name} ({_quote_identifier('dt_update')})",
        )

    def read(self) -> DataFrame:
        return self._read_where("1 = 1")

    def read_since(self, since: datetime | None) -> DataFrame:
        return (
            self.read()
            if since is None
            else self._read_where(_updated_after_predicate(since))
        )

    def stamp_counts(self, since: datetime | None) -> DataFrame:
        """Push the aggregation down to the database, which can use the `dt_update` index."""
        updated_at = _quote_identifier("dt_update")
        counts = self._store.query(
            f"SELECT {updated_at}, COUNT(*) AS copies FROM {self.name}"
            f" WHERE {_updated_after_predicate(since)} GROUP BY {updated_at}"
        )
        return counts.selectExpr("dt_update", "bigint(copies) AS copies")

    def append(self, df: DataFrame) -> None:
        self._write(df, self.name, "append")

    def replace(self, df: DataFrame) -> None:
        self._store.execute(f"TRUNCATE TABLE {self.name}")
        self.append(df)

    def upsert(self, df: DataFrame) -> None:
        """Write to a staging table in parallel, then merge it in a single transaction."""
        if (
            self._is_derby
            and not df.filter(F.octet_length("tipo") > _DERBY_VARCHAR).isEmpty()
        ):
            raise ValueError(
                f"Derby cannot compare bond names of over {_DERBY_VARCHAR} bytes"
            )
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(map(_quote_identifier, FIELDS))
        merge_condition = " AND ".join(
            f"{self._comparable(f'delivered.{_quote_identifier(name)}', name)}"
            f" = {self._comparable(f'existing.{_quote_identifier(name)}', name)}"
            for name in QUOTE_KEY
        )
        # Deduplicate on insert, since a retried task may have staged its rows twice.
        distinct_columns = ", ".join(
            self._comparable(_quote_identifier(name), name) for name in FIELDS
        )
        self._write(df, staging_table, "errorifexists")
        try:
            self._store.execute(
                f"DELETE FROM {self.name} AS existing"
                f" WHERE EXISTS (SELECT 1 FROM {staging_table} AS delivered WHERE {merge_condition})",
                f"INSERT INTO {self.name} ({columns})"
                f" SELECT DISTINCT {distinct_columns} FROM {staging_table}",
            )
        finally:
            self._store.execute(f"DROP TABLE {staging_table}")

    def _exists(self) -> bool:
        with self._store.transaction() as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            schema, _, table = name.rpartition(".")
            return metadata.getTables(
                None, schema or connection.getSchema(), table, None
            ).next()

    def _read_where(self, condition: str) -> DataFrame:
        """Read the rows matching `condition`, balanced across JDBC partitions.

        Partitions by quote date. If that is skewed (e.g. a single day's load), uses maturity date
        when it gives a more even split.
        """
        store = self._store
        num_partitions = int(store.options["numPartitions"])
        max_share, ranges = self._date_ranges("data_base", condition, num_partitions)
        if max_share > 2 / num_partitions:
            by_maturity = self._date_ranges(
                "data_vencimento", condition, num_partitions
            )
            max_share, ranges = min((max_share, ranges), by_maturity)
        predicates = [f"{condition} AND ({date_range})" for date_range in ranges] or [
            condition
        ]
        reader = store.spark.read
        df = reader.jdbc(
            store.url, self.name, predicates=predicates, properties=store.options
        )
        return conform_to_source_schema(df)

    def _date_ranges(
        self, field: str, condition: str, num_partitions: int
    ) -> tuple[float, list[str]]:
        """Return the largest day's share of rows and date predicates that cover each row once."""
        column = _quote_identifier(field)
        day = f"CAST({column} AS DATE)"
        daily_counts = self._store.query(
            f"SELECT {day} AS calendar_day, COUNT(*) AS quotes FROM {self.name}"
            f" WHERE {condition} AND {column} IS NOT NULL GROUP BY {day}"
        )
        counts = dict(sorted(daily_counts.collect()))
        total = sum(counts.values())
        partition_starts = {}
        for date, preceding_rows in zip(counts, accumulate(counts.values(), initial=0)):
            partition_starts.setdefault(
                (2 * preceding_rows + counts[date]) * num_partitions // (2 * total),
                date,
            )
        bounds = [
            f"'{date.isoformat()} 00:00:00'" for date in partition_starts.values()
        ][1:]
        if not bounds:
            return float(total > 1), []
        return max(counts.values()) / total, [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in zip(bounds, bounds[1:])
            ),
            f"{column} >= {bounds[-1]}",
        ]

    def _comparable(self, column: str, field: str) -> str:
        """Derby cannot compare its unbounded text type."""
        is_clob = self._is_derby and field == "tipo"
        return f"CAST({column} AS VARCHAR({_DERBY_VARCHAR}))" if is_clob else column

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        renamed_df = df.select(*FIELDS).toDF(*(JSON_NAMES[name] for name in FIELDS))
        renamed_df.write.jdbc(self._store.url, table, mode, self._store.options)


def _quote_identifier(field: str) -> str:
    return f'"{JSON_NAMES[field]}"'


def _updated_after_predicate(since: datetime | None) -> str:
    """Build a SQL predicate matching `dt_update` after `since`, or any non-null value if None."""
    updated_at = _quote_identifier("dt_update")
    if since is None:
        return f"{updated_at} IS NOT NULL"
    return f"{updated_at} > '{since.isoformat(' ', 'microseconds')}'"
