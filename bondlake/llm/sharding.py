"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A row maps to the first node clockwise from its
key's hash. If that node's shard is full, the row overflows to the next node whose shard has spare
capacity. As a result, no shard exceeds its capacity, and adding a shard moves few rows.

Rows on the same node differ only by rank, so overflow is computed from per-node row counts.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bondlake.llm.corpus import KeyedRows
from bondlake.llm.workspace import store
from bondlake.operators.frames import create_local_df
from bondlake.operators.ordered import RangePartitionedGroups


class SlotAllocation(NamedTuple):
    """Maps a node's rows, starting at `first_rank`, to `shard` slots starting at `first_slot`."""

    node: int
    first_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded shard loads.

    With a `slack` of 0, row counts differ by at most one. Higher slack moves fewer rows.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                f"A ring needs shards and nodes, and no negative slack: {self}"
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """Each node's (hash, shard) in ring order. Hashes do not depend on the other shards."""
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def home_node(self, key_hash: Column) -> Column:
        """Return the index of the first node at or after a 64-bit hash."""
        node_hashes = np.array([node_hash for node_hash, _ in self.nodes])

        def find_nodes(hashes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(node_hashes, hashes.to_numpy()) % len(node_hashes)
            )

        return F.arrow_udf(find_nodes, "long")(key_hash)

    def capacities(self, num_rows: int) -> list[int]:
        base_capacity, remainder = divmod(
            num_rows + math.ceil(num_rows * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def grants(self, counts: Mapping[int, int]) -> Iterator[SlotAllocation]:
        """Allocate slots to each node's rows, trying every home shard before any overflow."""
        capacities = self.capacities(sum(counts.values()))
        loads = [0] * self.shards
        pending, probe_offset = dict(sorted(counts.items())), 0
        while pending:
            for node, num_rows in pending.items():
                _, shard = self.nodes[(node + probe_offset) % len(self.nodes)]
                if allocated := min(num_rows, capacities[shard] - loads[shard]):
                    yield SlotAllocation(
                        node, counts[node] - num_rows, shard, loads[shard]
                    )
                    loads[shard] += allocated
                    pending[node] -= allocated
            pending, probe_offset = {
                node: n for node, n in pending.items() if n
            }, probe_offset + 1


def assign_shards(
    docs: DataFrame, ring: HashRing, ring_key: str = "doc_id"
) -> DataFrame:
    """Assign each row to a shard by hashing its `ring_key` column.

    Rows with equal keys, including null, get consecutive slots in one shard unless it reaches
    capacity. They are ordered by `doc_id`, and each duplicate row gets its own slot.

    Returns `docs` with `shard`, `slot` (contiguous from 0) and `home_shard`, which differs from
    `shard` for overflow rows. Existing columns with these names are replaced. Empty input produces
    empty output.
    """
    keyed = KeyedRows(docs, "doc_id", ring_key)
    hashed = keyed.select(F.xxhash64(ring_key).alias("point"))
    hashed = store(
        hashed.withColumn("node", ring.home_node(F.col("point"))), "ring-points"
    )
    # This collect and the broadcast below hold at most one row per ring node.
    counts = dict(hashed.groupBy("node").count().collect())

    node_groups = RangePartitionedGroups(["node"], ["point", "key"])
    ranked = node_groups.running_sum(hashed, "number", F.lit(1))
    rank = F.col("number") - 1
    allocation = F.element_at(
        F.filter("grants", lambda entry: entry["first_rank"] <= rank), -1
    )
    assignments = ranked.join(
        F.broadcast(_allocate_slots_by_node(hashed, ring, counts)), "node"
    ).select(
        "key",
        allocation["shard"].alias("shard"),
        (allocation["first_slot"] + rank - allocation["first_rank"]).alias("slot"),
        "home_shard",
    )
    return keyed.attach(assignments)


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet partitioned by `shard`.

    Each file holds up to `rows_per_file` consecutive slots in order. Rows are range-partitioned, so
    multiple tasks can write a large shard. Empty shards have no `shard=<number>` directory.
    """
    writer = sharded_docs.orderBy("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _allocate_slots_by_node(
    df: DataFrame, ring: HashRing, counts: Mapping[int, int]
) -> DataFrame:
    by_node = {node: [] for node in counts}
    for node, *allocation in ring.grants(counts):
        by_node[node].append(tuple(allocation))
    schema = StructType.fromDDL(
        "node long, home_shard int,"
        " grants array<struct<first_rank: long, shard: int, first_slot: long>>"
    )
    rows = [
        (node, ring.nodes[node][1], allocations)
        for node, allocations in by_node.items()
    ]
    return create_local_df(df.sparkSession, rows, schema)
