"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF shingles.

Exact duplicates are collapsed first. Each distinct text is sketched with consistent weighted
sampling, and texts that match on a whole band of samples share a locality-sensitive hashing (LSH)
bucket. Members are first compared with the bucket's leader (its minimum key), which links a cluster
of any size with one comparison per member. If a bucket still spans several clusters, members
outside the largest one are compared with all other members. The resulting clusters are the same as
those from an all-pairs comparison within each bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm import arrays
from bondlake.llm.components import connected_components
from bondlake.llm.corpus import Corpus
from bondlake.llm.shingles import ShingleSets, TfIdf
from bondlake.llm.weighted_sampling import sample_sets
from bondlake.llm.words import combine_hashes
from bondlake.llm.workspace import Workspace, store
from bondlake.scratch import checkpoint

_ROUNDING_TOLERANCE = 1e-9
# Per-row overhead used when sizing tiles: each probe scans its whole tile, however short its text.
_ROW_BYTES = 2500


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 24,
    band_size: int = 6,
    tile_bytes: int = 250_000,
) -> DataFrame:
    """Cluster documents into connected components of pairs with similarity >= `threshold`.

    Every edge is verified on the full texts. A pair with similarity `s` is missed with probability
    `(1 - s ** band_size) ** bands`, by default 0.07% at 0.8. A task compares two blocks of about
    `tile_bytes` of text each; this setting does not affect the result.

    Returns `docs` with the following columns, overwriting any with the same name:

    - `class_id`: the cluster's minimum `doc_id`, or a row number if IDs are not unique integers;
    - `keep`: true for one row per cluster, the one with the minimum `doc_id`.

    Each null text forms its own cluster, and a text with no words only matches identical texts.
    Repeated rows are treated as duplicates of each other. Empty input produces empty output.
    """
    corpus = Corpus(docs)
    digests = corpus.texts.select("key", F.unhex(F.sha2("text", 256)).alias("digest"))
    with Workspace(docs.sparkSession, "near-dedup") as workspace:
        digests = workspace.store(digests.filter("text IS NOT NULL"), "digests")
        canonical_keys = workspace.store(
            digests.groupBy("digest").agg(F.min("key").alias("key")), "firsts"
        )
        texts = workspace.store(
            _join_texts(canonical_keys, corpus.texts), "distinct-texts"
        )
        matcher = _SimilarityMatcher(
            TfIdf.fit(texts, shingle_words), threshold, bands, band_size
        )
        labelled = _with_cluster_labels(
            canonical_keys, _cluster_texts(texts, matcher, tile_bytes, workspace)
        )
        clusters = digests.join(labelled.drop("key"), "digest").select("key", "label")
        clusters = store(
            _with_cluster_labels(corpus.select(), clusters), "near-duplicates"
        )
    return corpus.attach(
        clusters.selectExpr("key", "label AS class_id", "key = label AS keep")
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    weights: TfIdf
    threshold: float
    bands: int
    band_size: int

    def buckets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute one LSH bucket hash per band for each text with at least one word."""
        for chunk in arrays.chunk_text_batches(batches):
            shingles = self.weights.weigh(chunk)
            keys = chunk["key"].filter(np.diff(shingles.offsets) > 0)
            non_empty = shingles._replace(offsets=np.unique(shingles.offsets))
            samples = sample_sets(non_empty, self.bands * self.band_size).ravel()
            band_starts = np.arange(0, len(samples), self.band_size)
            buckets = combine_hashes(samples, band_starts, range(self.band_size)).view(
                np.int64
            )
            offsets = self.bands * np.arange(len(keys) + 1)
            yield pa.record_batch(
                {"key": keys, "buckets": arrays.to_list_array(buckets, offsets)}
            )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the probes with the targets in each tile and yield edges between matches."""
        for batch in arrays.rebatch_by_group(
            arrays.chunk_text_batches(batches), "tile"
        ):
            shingles = self.weights.weigh(batch)
            keys, labels = batch["key"].to_numpy(), batch["label"].to_numpy()
            is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
            tile_offsets = arrays.find_run_offsets(batch["tile"].to_numpy())
            edges = []
            for start, end in zip(tile_offsets, tile_offsets[1:]):
                offsets = shingles.offsets[start : end + 1]
                tile_slice = slice(offsets[0], offsets[-1])
                tile = ShingleSets(
                    shingles.hashes[tile_slice],
                    shingles.values[tile_slice],
                    offsets - offsets[0],
                )
                pairs = self._joining_pairs(
                    tile, is_probe[start:end], labels[start:end].copy()
                )
                edges += [
                    {"a": keys[start + a], "b": keys[start + b]} for a, b in pairs
                ]
            yield pa.RecordBatch.from_pylist(
                edges, pa.schema({"a": pa.int64(), "b": pa.int64()})
            )

    def _joining_pairs(
        self, shingles: ShingleSets, is_probe: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield only the similar pairs needed to merge their clusters."""
        unique_hashes, columns = np.unique(shingles.hashes, return_inverse=True)
        total_weights = np.add.reduceat(shingles.values, shingles.offsets[:-1])
        for probe in np.flatnonzero(is_probe):
            is_candidate = ~is_probe & (labels != labels[probe])
            if not is_candidate.any():
                continue
            probe_slice = slice(*shingles.offsets[probe : probe + 2])
            probe_vector = np.zeros(len(unique_hashes))
            probe_vector[columns[probe_slice]] = shingles.values[probe_slice]
            intersection = np.add.reduceat(
                np.minimum(probe_vector[columns], shingles.values),
                shingles.offsets[:-1],
            )
            similarity = intersection / (
                total_weights + total_weights[probe] - intersection
            )
            matches = np.flatnonzero(
                is_candidate & (similarity >= self.threshold - _ROUNDING_TOLERANCE)
            )
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            yield from ((probe, target) for target in matches[first_indices])
            labels[np.isin(labels, matched_labels)] = labels[probe]


def _cluster_texts(
    texts: DataFrame, matcher: _SimilarityMatcher, tile_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return `key` and cluster `label` per distinct text, omitting each cluster's minimum key."""
    rare_freqs = workspace.store(
        matcher.weights.rare_frequencies(texts), "rare-frequencies"
    )
    texts_with_freqs = texts.join(rare_freqs, "key", "left")
    sketches = texts_with_freqs.mapInArrow(
        matcher.buckets, "key long, buckets array<long>"
    )
    members = _find_candidate_buckets(workspace.store(sketches, "sketches"), workspace)
    candidates = workspace.store(
        _join_texts(members, texts).join(rare_freqs, "key", "left"), "candidate-texts"
    )

    def find_similar_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
        df = probes.withColumn("is_probe", F.lit(True))
        df = df.unionByName(targets.withColumn("is_probe", F.lit(False)))
        tiles = _build_comparison_tiles(
            workspace.store(df.join(candidates, "key"), "comparisons"), tile_bytes
        )
        return tiles.mapInArrow(matcher.links, "a long, b long")

    non_leaders = members.filter("key <> leader")
    member_targets = non_leaders.selectExpr(
        "leader AS group", "key", "key AS label"
    ).distinct()
    leader_probes = member_targets.selectExpr(
        "group", "group AS key", "group AS label"
    ).distinct()
    labels = connected_components(find_similar_pairs(leader_probes, member_targets))

    labelled = _with_cluster_labels(
        non_leaders.selectExpr("bucket AS group", "key"), labels
    )
    cluster_sizes = labelled.groupBy("group", "label").count()
    mixed_buckets = cluster_sizes.groupBy("group").agg(
        F.expr("max(struct(count, label)).label AS largest"),
        F.expr("count(*) AS classes"),
    )
    mixed_buckets = checkpoint(mixed_buckets.filter("classes > 1"))
    if mixed_buckets.isEmpty():
        return labels
    unresolved = labelled.join(mixed_buckets, "group")
    extra_edges = find_similar_pairs(unresolved.filter("label <> largest"), unresolved)
    return connected_components(extra_edges.union(labels))


def _find_candidate_buckets(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return `bucket`, `key` and `leader` (minimum key) for buckets with at least two members."""
    entries = sketches.select("key", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("key").alias("leader"), F.count("*").alias("size")
    )
    # Materialise first so the join below is a plain join whose skewed buckets Spark can split.
    leaders = workspace.store(
        bucket_stats.filter("size > 1").drop("size"), "bucket-leaders"
    )
    return workspace.store(entries.join(leaders, "bucket"), "bucket-members")


def _build_comparison_tiles(df: DataFrame, tile_bytes: int) -> DataFrame:
    """Split each group into probe blocks and target blocks, with one tile per probe/target pair."""
    is_probe = F.col("is_probe")
    row_bytes = F.octet_length("text") + _ROW_BYTES

    def count_blocks(condition: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(condition, row_bytes)) / tile_bytes),
            F.count_if(condition),
        )

    grids = df.groupBy("group").agg(
        count_blocks(is_probe).alias("rows"), count_blocks(~is_probe).alias("cols")
    )
    same_side_blocks = F.when(is_probe, F.col("rows")).otherwise(F.col("cols"))
    other_side_blocks = F.when(is_probe, F.col("cols")).otherwise(F.col("rows"))
    replicated = df.join(checkpoint(grids), "group").withColumns(
        {
            "own": F.pmod(F.xxhash64("key"), same_side_blocks),
            "other": F.explode(F.sequence(F.lit(0), other_side_blocks - 1)),
        }
    )
    tile_id = F.when(is_probe, F.xxhash64("group", "own", "other"))
    tile_id = tile_id.otherwise(F.xxhash64("group", "other", "own"))
    payload_columns = ["text", "rare_hashes", "rare_dfs"]
    tiled = replicated.select(
        tile_id.alias("tile"), "key", "label", "is_probe", *payload_columns
    )
    return tiled.repartition("tile").sortWithinPartitions("tile", "key")


def _join_texts(keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Semi-join `texts` to `keys`, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(
        keys.select("key").distinct().hint("shuffle_hash"), "key", "left_semi"
    )


def _with_cluster_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "key", "left").withColumn(
        "label", F.coalesce("label", "key")
    )
