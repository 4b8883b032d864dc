"""Builders of small corpora. All texts are made up for the tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "ROW_KEY",
    "row_result",
    "spans",
    "count",
    "pool",
    "_range",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words such that texts from different seeds share no multi-word phrases."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(num_words))


def document_table(
    texts: Iterable[str | None], ids: Iterable | None = None
) -> pa.Table:
    texts = pa.array(list(texts), pa.string())
    ids = (
        pa.array(range(len(texts)), pa.int64()) if ids is None else pa.array(list(ids))
    )
    return pa.table({"doc_id": ids, "text": texts})


def documents(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs default to a sequence from 0."""
    return spark.createDataFrame(document_table(texts, ids)).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *output_cols)}
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_sorted(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries, sorted by `sort_cols` (default `doc_id`) with nulls last."""
    assert len(set(df.columns)) == len(df.columns)
    sort_keys = [(name, "ascending") for name in sort_cols or ["doc_id"]]
    return df.toArrow().sort_by(sort_keys).to_pylist()


def sample_rows(
    data_root: Path, table: str = "documents", scale: str = "sf0.01"
) -> list[dict]:
    arrow_table = pq.read_table(data_root / scale / f"{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()
