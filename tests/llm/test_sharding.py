import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bondlake.llm.queries import document_shards
from bondlake.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm import support


def brute_force_assignments(
    rows: list[dict], ring: HashRing
) -> dict[int, tuple[int, int]]:
    """Assign each row a (shard, slot), probing one node per round until a shard has capacity."""
    capacities = ring.capacities(len(rows))
    loads = Counter()
    assignments = {}
    points = [point for point, _ in ring.nodes]
    probe_order = sorted(
        (bisect_left(points, row["point"]) % len(points), row["point"], row["doc_id"])
        for row in rows
    )
    for offset in range(len(points)):
        for start_node, _, doc_id in probe_order:
            _, shard = ring.nodes[(start_node + offset) % len(points)]
            if doc_id not in assignments and loads[shard] < capacities[shard]:
                assignments[doc_id] = shard, loads[shard]
                loads[shard] += 1
    return assignments


def assert_balanced_and_gapless(rows: list[dict], n_shards: int) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in rows if row["shard"] == i)
        for i in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) <= min(map(len, slots_by_shard)) + 1
    )


@pytest.mark.parametrize(
    "ring", [HashRing(7, virtual_nodes=5), HashRing(5, virtual_nodes=1, slack=0.25)]
)
def test_rows_overflow_clockwise_with_skewed_keys(spark, ring):
    docs_df = support.documents(
        spark, ["hot" if i % 3 == 0 else f"text {i}" for i in range(500)]
    )
    docs_df = docs_df.withColumn("point", F.xxhash64("text"))
    rows = support.collect_sorted(assign_shards(docs_df, ring, "text"))
    assert {
        row["doc_id"]: (row["shard"], row["slot"]) for row in rows
    } == brute_force_assignments(rows, ring)
    assert max(Counter(row["shard"] for row in rows).values()) == max(
        ring.capacities(500)
    )


def test_adding_shard_reassigns_few_rows(spark):
    docs_df = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (
        support.collect_sorted(assign_shards(docs_df, HashRing(n_shards)))
        for n_shards in (24, 25)
    )
    assert_balanced_and_gapless(after, 25)
    # At least 4% of rows must move to fill the new shard. Modulo hashing would reassign 96%.
    assert sum(a["shard"] != b["shard"] for a, b in zip(before, after)) < 0.08 * len(
        before
    )


def test_handles_edge_case_rows(spark):
    texts = [None, None, "", "twice", "twice", "long " * 200_000]
    docs_df = support.documents(spark, texts, [None, 1, 2, 3, 3, None])
    docs_df = support.with_conflicting_columns(docs_df, "slot")
    rows = support.collect_sorted(assign_shards(docs_df, HashRing(4), "text"))
    assert Counter(row["text"] for row in rows) == Counter(texts)
    assert_balanced_and_gapless(rows, 4)
    support.assert_conflicting_columns_preserved(rows)


def test_writes_each_row_once_with_contiguous_slots_per_file(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = support.documents(
        spark, [None, "", *["hot"] * 100, *map(str, range(200))]
    )
    sharded_df = assign_shards(
        support.with_conflicting_columns(docs_df), HashRing(3), "text"
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=25)

    written_rows = []
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        slots = [row["slot"] for row in rows]
        assert slots == list(range(slots[0], slots[-1] + 1)) and len(slots) <= 25
        written_rows += [
            row | {"shard": int(file.parent.name.removeprefix("shard="))}
            for row in rows
        ]
    assert sorted(
        written_rows, key=lambda row: row["doc_id"]
    ) == support.collect_sorted(sharded_df)


def test_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(support.documents(spark, []), HashRing(3))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sharded_df.collect() == [] and not any((tmp_path / "shards").glob("shard=*"))


def test_query_preserves_sample_documents_and_balances_shards(spark, data_root):
    rows = support.collect_sorted(document_shards(spark, str(data_root / "sf0.01")))
    texts = [doc["text"].encode() for doc in support.sample_rows(data_root)]
    assert [(row["size"], row["text_crc32"]) for row in rows] == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert_balanced_and_gapless(rows, 24)
