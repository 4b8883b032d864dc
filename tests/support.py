"""Builders of small inputs, and comparison of results. All quotes are made up for the tests."""

import json
import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bondlake.definitions import load_sql_definition
from bondlake.operators.frames import create_local_df
from bondlake.schema import (
    BRONZE_SCHEMA,
    CSV_NAMES,
    JSON_NAMES,
    MESSAGE_SCHEMA,
    SOURCE_SCHEMA,
)

HEADER = ";".join(CSV_NAMES.values())
NOON = datetime(2025, 6, 2, 12)
MATURITY = date(2030, 1, 1)
IPCA_TOPIC = "postgres-source_ipca"


class SimulatedCrash(RuntimeError):
    """Raised by tests to simulate a process crash."""


def crash(*_, **__):
    raise SimulatedCrash


def millis(day: date) -> int:
    return (day - date(1970, 1, 1)) // timedelta(milliseconds=1)


def record(**changes) -> dict:
    """Build a valid Bronze record, applying `changes` as field overrides."""
    return {
        "family": "ipca",
        "landed_at": NOON,
        "compramanha": 5.0,
        "vendamanha": 5.1,
        "pucompramanha": 100.0,
        "puvendamanha": 99.0,
        "pubasemanha": 98.0,
        "data_vencimento": millis(MATURITY),
        "data_base": millis(NOON.date()),
        "tipo": "Papel IPCA+",
        "dt_update": 1000,
        **changes,
    }


def source_row(**changes) -> dict:
    timestamps = {
        "data_vencimento": datetime(2030, 1, 1),
        "data_base": datetime(2025, 6, 2),
    }
    return {**record(**timestamps, dt_update=NOON), **changes}


def payload(**changes) -> str:
    values = record(**changes)
    return json.dumps(
        {json_name: values[name] for name, json_name in JSON_NAMES.items()}
    )


def message(offset: int, text: str | None = "{}", **changes) -> dict:
    position = {"topic": IPCA_TOPIC, "topic_partition": 0, "msg_offset": offset}
    return {**position, "produced_at": NOON, "payload": text, **changes}


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def bronze(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a Bronze DataFrame, defaulting `seq` to each record's 1-based position."""
    return make_df(
        spark, [{"seq": i, **row} for i, row in enumerate(records, 1)], BRONZE_SCHEMA
    )


def source_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, SOURCE_SCHEMA)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, rows, MESSAGE_SCHEMA)


def csv_line(
    bond_name: str = "Papel IPCA+", day: str = "02/06/2025", price: str = "100,00"
) -> str:
    return f"{bond_name};01/01/2030;{day};5,00;5,10;{price};99,00;98,00"


def write_csv(
    path: Path, *lines: str, header: str = HEADER, encoding: str = "latin-1"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\r\n" for line in (header, *lines)).encode(encoding)
    )
    return str(path)


def data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(name).orderBy(name).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def connect_duckdb(snapshot_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for parquet_path in snapshot_dir.glob("*.parquet"):
        connection.read_parquet(str(parquet_path)).create_view(parquet_path.stem)
    return connection


def run_sql_definition(snapshot_dir: Path, definition_name: str) -> pd.DataFrame:
    """Run one of the library's SQL definitions in DuckDB, for use in a brute-force check."""
    with connect_duckdb(snapshot_dir) as connection:
        return connection.sql(load_sql_definition(definition_name)).df()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert rows are equal as multisets, with a 1e-9 float tolerance and NaN equal to NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(_same_value, a, e))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, snapshot_dir: Path, sql: str) -> None:
    with connect_duckdb(snapshot_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    rounded = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded
