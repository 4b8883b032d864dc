"""Exact byte-level substring deduplication using suffix arrays.

1. Split the corpus into shards within each partition. Build a suffix array and a longest common
   prefix (LCP) array for each shard to find its local duplicates.
2. Merge the shards' arrays by binary search, first with adjacent shards and then across the
   cluster, with one partition of the keys per task. Merging every suffix would shuffle 200 times
   the corpus size. Instead, each window selects one suffix based only on its content, its
   minimizer, and only those are merged, keyed on their 32-byte prefix (`head`). Equal windows
   select suffixes with equal prefixes, so no duplicates are missed.
3. For each group of equal prefixes (a `tie`), fetch the surrounding passages and build one new
   suffix array over them to verify matches byte by byte.
4. If a tie group is too large for a shard, sort it globally by the bytes after the prefix, then by
   the bytes before it. After each sort, split it into shards with their own suffix arrays, and
   carry forward only the parts of a passage that match one at a shard boundary. Compare the
   windows that remain after both sorts by 128-bit fingerprint.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm import arrays, repeats
from bondlake.llm.corpus import Corpus, utf8
from bondlake.llm.suffix_arrays import MAX_SHARD_BYTES
from bondlake.llm.suffix_shards import (
    PASSAGE_SCHEMA,
    SPAN_SCHEMA,
    ShardedSuffixMatcher,
    cut_passages,
)
from bondlake.llm.workspace import Workspace, store
from bondlake.operators.frames import shuffle_partitions, union_all
from bondlake.operators.skew import Lookup

_SUFFIXES_PER_MERGE = 250_000


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 130_000,
    tie_bytes: int = 500_000,
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Matches never cross document
    boundaries. Each suffix array covers `shard_bytes`, plus up to `tie_bytes` to avoid splitting a
    tie group. Neither setting affects the result.

    Returns `docs` with these columns, replacing any existing columns of the same name:

    - `removed_spans`: the maximal removed spans, as byte offsets `[start, end)`;
    - `kept_bytes`: the remaining bytes of the UTF-8 text;
    - `kept_text`: the remaining text as a string, dropping any partially removed characters.

    Null text is treated as empty, and a text may be longer than a shard. Each row is a separate
    document regardless of `doc_id`, so duplicate rows match each other. Empty input produces empty
    output.
    """
    if (
        min(length, shard_bytes) < 1
        or shard_bytes + max(length, tie_bytes) > MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"Sizes must be positive, and a shard at most {MAX_SHARD_BYTES} bytes"
        )
    corpus = Corpus(docs)
    matcher = ShardedSuffixMatcher(length, shard_bytes)
    with Workspace(docs.sparkSession, "suffix-dedup") as workspace:
        candidate_spans = workspace.store(
            _merge_shards(corpus.texts, matcher), "stretches"
        )
        local_spans = candidate_spans.filter("head IS NULL").select(
            "key", "start", "end"
        )
        ties = candidate_spans.filter("head IS NOT NULL").withColumn(
            "tie", F.xxhash64("head")
        )
        passages = workspace.store(_extract_passages(corpus.texts, ties), "passages")
        spans = local_spans.unionByName(
            _resolve_ties(passages, ties, matcher, tie_bytes, workspace)
        )
        spans = store(repeats.group_spans_by_document(spans), "repeated-bytes")

    def build_output_columns(doc_matches: Column) -> dict[str, Column]:
        schema = (
            f"removed_spans {repeats.SPANS_TYPE}, kept_bytes binary, kept_text binary"
        )
        deduped = F.arrow_udf(_remove_spans, schema)(
            utf8(F.col("text")), doc_matches["spans"]
        )
        return {
            "removed_spans": deduped["removed_spans"],
            "kept_bytes": deduped["kept_bytes"],
            "kept_text": deduped["kept_text"].cast("string"),
        }

    return corpus.attach(spans, build_output_columns)


def _merge_shards(texts: DataFrame, matcher: ShardedSuffixMatcher) -> DataFrame:
    """Return spans that repeat within their shard or share a `head` prefix with another span."""
    corpus_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    estimated_minimizers = 2 * corpus_bytes / (matcher.length - matcher.head_bytes + 2)
    num_partitions = max(
        shuffle_partitions(texts), math.ceil(estimated_minimizers / _SUFFIXES_PER_MERGE)
    )

    runs = texts.mapInArrow(
        lambda batches: matcher.combine(matcher.index(batches)), SPAN_SCHEMA
    )
    # The first span per `head` in a run represents the rest, which are salted and passed through.
    partitioned = runs.repartition(
        num_partitions, "head", F.when(~F.col("first"), F.xxhash64("key", "start"))
    )
    return partitioned.mapInArrow(matcher.find_ties, SPAN_SCHEMA)


def _extract_passages(texts: DataFrame, ties: DataFrame) -> DataFrame:
    spans = F.collect_list(F.struct("tie", "start", "end")).alias("stretches")
    texts_with_spans = texts.join(ties.groupBy("key").agg(spans), "key")
    return texts_with_spans.mapInArrow(cut_passages, f"tie long, {PASSAGE_SCHEMA}")


def _resolve_ties(
    passages: DataFrame,
    ties: DataFrame,
    matcher: ShardedSuffixMatcher,
    tie_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    sizes = ties.groupBy("tie").agg(
        F.sum(F.col("end") - F.col("start")).alias("tie_size")
    )
    large_ties = Lookup(
        sizes.filter(F.col("tie_size") > tie_bytes), F.count("*").alias("ties")
    )
    with_sizes = large_ties.join(passages, ["tie"], "left")
    non_skewed = (
        with_sizes.filter("tie_size IS NULL")
        .repartition("tie")
        .sortWithinPartitions("tie")
    )
    resolved = non_skewed.mapInArrow(
        matcher.resolve_ties, "key long, start int, end int"
    )
    if not large_ties.measured["ties"]:
        return resolved
    skewed = with_sizes.filter("tie_size IS NOT NULL").select("key", "start", "text")
    return resolved.unionByName(_resolve_large_ties(skewed, matcher, workspace))


def _resolve_large_ties(
    passages: DataFrame, matcher: ShardedSuffixMatcher, workspace: Workspace
) -> DataFrame:
    spans = []
    fits_in_shard = matcher.shard_bytes + 2 * matcher.length <= MAX_SHARD_BYTES
    for backwards in (False, True) if fits_in_shard else ():
        add_sort_keys = partial(matcher.add_sides, backwards=backwards)
        with_sort_keys = passages.mapInArrow(
            add_sort_keys, f"{PASSAGE_SCHEMA}, side binary"
        )
        # Keep identical passages adjacent while allowing large groups to span multiple tasks.
        sorted_passages = with_sort_keys.orderBy("side", F.xxhash64("text"), "key")
        narrow_passages = partial(matcher.narrow, backwards=backwards)
        narrowed = sorted_passages.mapInArrow(
            narrow_passages, "key long, start int, end int, text binary"
        )
        narrowed = workspace.store(narrowed, "narrowed")
        spans.append(narrowed.filter("text IS NULL").drop("text"))
        passages = narrowed.filter("text IS NOT NULL").drop("end")
    windows = passages.mapInArrow(matcher.fingerprint, repeats.WINDOW_SCHEMA)
    return union_all([*spans, repeats.repeated_windows(windows)])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [
        _cut_chunk(texts[rows], spans[rows]) for rows in arrays.slice_texts(texts)
    ]
    return pa.concat_arrays(chunks)


def _cut_chunk(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    doc_indices, starts, ends = repeats.merge_spans(
        *arrays.flatten_struct_lists(spans, "start", "end")
    )
    removed_spans = repeats.build_span_lists(doc_indices, starts, ends, len(texts))
    doc_starts = offsets[doc_indices]
    doc_sizes = offsets[doc_indices + 1] - offsets[doc_indices]
    kept_bytes = repeats.remove_byte_spans(
        data, offsets, doc_starts + starts, doc_starts + ends
    )

    # Expand spans to character boundaries. UTF-8 uses up to three continuation bytes (10xxxxxx).
    for _ in range(3):
        starts -= (starts > 0) & (data[doc_starts + starts] >> 6 == 2)
        ends += (ends < doc_sizes) & (
            data.take(doc_starts + ends, mode="clip") >> 6 == 2
        )
    doc_indices, starts, ends = repeats.merge_spans(doc_indices, starts, ends)
    kept_text = repeats.remove_byte_spans(
        data, offsets, offsets[doc_indices] + starts, offsets[doc_indices] + ends
    )
    return pa.StructArray.from_arrays(
        [removed_spans, kept_bytes, kept_text],
        ["removed_spans", "kept_bytes", "kept_text"],
    )
