"""A toxicity classifier regularised with counterfactual logit pairing (Garg et al., 2019).

When abuse in the training data targets particular groups, a standard classifier learns that
mentioning those groups is toxic. To counter this, identity terms in labelled sentences are
swapped, and any resulting change in a sentence's logit is penalised.

The model is linear in the presence and density of each word or word stem. Weights are
non-negative, so harmless words never offset toxic content elsewhere in a text.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm import arrays
from bondlake.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from bondlake.llm.logistic import SparseRows, fit_logistic, sigmoid
from bondlake.llm.words import TokenizedTexts
from bondlake.llm.workspace import store

_STEM_LENGTHS = (4, 5, 6, 7)
# Density is occurrences per _DENSITY_PER words, with _DENSITY_SMOOTHING added to the word count.
_DENSITY_PER, _DENSITY_SMOOTHING = 200, 50
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
_PAIR_BATCH_SIZE = 10_000
_VECTOR_SCHEMA = "toxic boolean, entries array<struct<column: long, value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over lowercase words and word stems (prefixes with a trailing hyphen).

    Each feature has two weights: one for presence and one for density.
    """

    features: tuple[str, ...]
    weights: tuple[tuple[float, float], ...]
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` to `docs`, replacing any columns with those names.

        Each row is scored independently on its full `text`. Null or empty text is scored from the
        bias alone. Empty input returns an empty DataFrame.
        """
        features = pa.array(self.features, pa.string())
        weights = np.ravel(self.weights)

        def predict_proba(texts: pa.Array) -> pa.Array:
            chunks = [
                _build_feature_matrix(texts[rows], features)
                for rows in arrays.slice_texts(texts)
            ]
            logits = (
                np.concatenate([chunk.times(weights) for chunk in chunks]) + self.bias
            )
            return pa.array(sigmoid(logits))

        scored_df = docs.withColumn(
            "score", F.arrow_udf(predict_proba, "double")(_sanitize_text())
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train a model on `docs` and `labels`, where `labels` has `doc_id` and `toxic` (0 or 1).

    `pairing` is the weight of the counterfactual penalty; 0 disables it. The model is fitted on at
    most `max_examples` labelled documents, sampled by id hash, using every feature significantly
    associated with toxicity in that sample. Only those features' values are collected.

    Rows with a null id or label are ignored. For duplicate ids, the document is toxic if any label
    is, and the lexicographically greatest text is used. With no labels, every text scores 0.5.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_df = labels_by_doc.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_df = sampled_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    joined_df = docs.select("doc_id", _sanitize_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    examples = store(
        joined_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")),
        "examples",
    )

    features = _select_toxic_features(examples)
    vectoriser = _Vectoriser(
        pa.array(features, pa.string()), IdentityTermSwapper(identity_terms)
    )
    vectors_df = examples.mapInArrow(vectoriser.vectorise, _VECTOR_SCHEMA)
    vector_counts = vectors_df.groupBy(*vectors_df.columns).count().toArrow()

    labelled, pairs = (
        vector_counts.filter(pc.field("toxic").is_null() == is_pair)
        for is_pair in (False, True)
    )
    labelled = labelled.take(
        np.repeat(np.arange(len(labelled)), labelled["count"].to_numpy())
    )
    weights, bias = fit_logistic(
        _vectors_to_matrix(labelled, np.ones(len(labelled)), 2 * len(features)),
        labelled["toxic"].to_numpy().astype(float),
        _vectors_to_matrix(
            pairs, np.sqrt(pairs["count"].to_numpy()), 2 * len(features)
        ),
        pairing,
    )
    feature_weights = zip(features, weights.reshape(-1, 2).tolist())
    nonzero_weights = {
        feature: tuple(pair) for feature, pair in feature_weights if any(pair)
    }
    return ToxicityModel(tuple(nonzero_weights), tuple(nonzero_weights.values()), bias)


@dataclass(frozen=True)
class _Vectoriser:
    features: pa.Array
    swaps: IdentityTermSwapper

    def vectorise(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a feature vector per example and an unlabelled difference vector per swap."""
        for chunk in arrays.chunk_text_batches(batches):
            yield _matrix_to_batch(
                chunk["toxic"], _build_feature_matrix(chunk["text"], self.features)
            )
            pairs = (
                pair
                for text in chunk["text"].to_pylist()
                for pair in self.swaps.pairs(text)
            )
            while pair_batch := list(islice(pairs, _PAIR_BATCH_SIZE)):
                yield from self._differences(pair_batch)

    def _differences(self, pairs: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(original) for original, _ in pairs], int)
        for pair_slice in arrays.slice_by_size(sizes, arrays.CHUNK_BYTES):
            matrices = (
                _build_feature_matrix(pa.array(texts), self.features)
                for texts in zip(*pairs[pair_slice])
            )
            yield _matrix_to_batch(
                pa.nulls(len(pairs[pair_slice]), pa.bool_()),
                _subtract_matrices(*matrices),
            )


def _sanitize_text() -> Column:
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _extract_word_features(
    texts: pa.Array,
) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Return the vocabulary's features by type, and each word's vocabulary id and text index."""
    data, offsets = arrays.flatten_bytes(texts)
    byte_map = np.array(
        [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
    )
    words = TokenizedTexts(arrays.to_binary_array(byte_map[data], offsets))
    vocabulary, word_ids = words.vocabulary()
    lower = pc.utf8_lower(vocabulary.view(pa.string()))
    feature_groups = [lower]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lower, 0, length), "-", ""
        )
        feature_groups.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(lower), length), stems, None)
        )
    return feature_groups, word_ids, arrays.offsets_to_parent_indices(words.offsets)


def _count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and count of each distinct cell, skipping negative column indices."""
    cells = np.sort(rows[columns >= 0] << 32 | columns[columns >= 0])
    run_offsets = arrays.find_run_offsets(cells)
    return *np.divmod(cells[run_offsets[:-1]], 2**32), np.diff(run_offsets)


def _build_feature_matrix(texts: pa.Array, features: pa.Array) -> SparseRows:
    """Build a sparse matrix with one row per text and presence and density columns per feature."""
    feature_groups, word_ids, text_indices = _extract_word_features(texts)
    feature_ids = np.stack(
        [
            pc.index_in(group, features).fill_null(-1).to_numpy()
            for group in feature_groups
        ]
    )
    matched_words = np.flatnonzero((feature_ids.max(axis=0) >= 0)[word_ids])
    matched_features = feature_ids[:, word_ids[matched_words]].ravel()
    rows, columns, counts = _count_cells(
        np.tile(text_indices[matched_words], len(feature_groups)), matched_features
    )
    densities = (
        counts * _DENSITY_PER / (np.bincount(text_indices)[rows] + _DENSITY_SMOOTHING)
    )
    return SparseRows(
        (len(texts), 2 * len(features)),
        np.repeat(rows, 2),
        np.column_stack([2 * columns, 2 * columns + 1]).ravel(),
        np.column_stack([np.ones(len(rows)), densities]).ravel(),
    )


def _subtract_matrices(left: SparseRows, right: SparseRows) -> SparseRows:
    all_cells = np.concatenate(
        [matrix.rows << 32 | matrix.columns for matrix in (left, right)]
    )
    cells, inverse = np.unique(all_cells, return_inverse=True)
    values = np.bincount(inverse, np.concatenate([left.values, -right.values])).astype(
        float
    )
    return SparseRows(
        left.shape, *np.divmod(cells[values != 0], 2**32), values[values != 0]
    )


def _matrix_to_batch(labels: pa.Array, matrix: SparseRows) -> pa.RecordBatch:
    entries = pa.StructArray.from_arrays(
        [matrix.columns, matrix.values], ["column", "value"]
    )
    offsets = np.searchsorted(matrix.rows, np.arange(len(labels) + 1))
    return pa.record_batch(
        {"toxic": labels, "entries": arrays.to_list_array(entries, offsets)}
    )


def _vectors_to_matrix(
    vectors: pa.Table, scales: np.ndarray, num_columns: int
) -> SparseRows:
    entries = vectors["entries"].combine_chunks()
    rows, columns, values = arrays.flatten_struct_lists(entries, "column", "value")
    return SparseRows((len(vectors), num_columns), rows, columns, values * scales[rows])


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunk_text_batches(batches):
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        feature_groups, word_ids, text_indices = _extract_word_features(chunk["text"])
        for group in map(pc.dictionary_encode, feature_groups):
            rows, columns, _ = _count_cells(
                text_indices, group.indices.fill_null(-1).to_numpy()[word_ids]
            )
            size = len(group.dictionary)
            counts = [
                np.bincount(columns[mask[rows]], minlength=size)
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [group.dictionary, *counts], ["feature", "toxic", "clean"]
            )


def _select_toxic_features(examples: DataFrame) -> list[str]:
    """Select features significantly more common in toxic than in clean texts, using a G-test."""
    toxic_total, clean_total = examples.selectExpr(
        "count_if(toxic)", "count_if(!toxic)"
    ).first()
    counts_df = examples.mapInArrow(
        _count_features, "feature string, toxic long, clean long"
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.zeroifnull(n * F.log(F.try_divide(n, n_pos + n_neg)))
            for n in (n_pos, n_neg)
        )

    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        toxic_total - toxic, clean_total - clean
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(toxic_total), F.lit(clean_total))
    )
    scored_df = counts_df.groupBy("feature").agg(
        F.when(toxic * clean_total > clean * toxic_total, g_statistic).alias("evidence")
    )
    significant_df = scored_df.filter(F.col("evidence") > _MIN_G_STATISTIC).orderBy(
        F.desc("evidence"), "feature"
    )
    return [row["feature"] for row in significant_df.collect()]
