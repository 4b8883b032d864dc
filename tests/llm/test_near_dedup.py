import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bondlake.llm.arrays import mix64
from bondlake.llm.components import connected_components
from bondlake.llm.near_dedup import group_near_duplicates
from bondlake.llm.queries import near_duplicate_classes
from bondlake.llm.shingles import ShingleSets, TfIdf
from bondlake.llm.weighted_sampling import sample_sets
from tests.llm import support


def tf_idf(texts: list[str], shingle_size: int) -> list[Counter]:
    counts = []
    for words in (text.encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        counts.append(Counter(tuple(words[i : i + shingle_size]) for i in starts))
    doc_freq = Counter(shingle for doc_counts in counts for shingle in doc_counts)

    def idf(frequency: float) -> float:
        return 1 + math.log(len(texts) / frequency)

    return [
        Counter(
            {
                shingle: (1 + math.log(tf)) * idf(doc_freq[shingle]) / idf(1)
                for shingle, tf in doc_counts.items()
            }
        )
        for doc_counts in counts
    ]


def brute_force_clusters(
    texts: list[str], threshold: float = 0.8, shingle_size: int = 5
) -> list[int]:
    """Return each text's cluster ID, based on exact pairwise weighted Jaccard similarity."""
    unique_texts = list(dict.fromkeys(texts))
    labels = {text: texts.index(text) for text in unique_texts}
    for (a, weights_a), (b, weights_b) in combinations(
        zip(unique_texts, tf_idf(unique_texts, shingle_size)), 2
    ):
        overlap = sum(
            min(weights_a[shingle], weights_b[shingle])
            for shingle in weights_a.keys() & weights_b.keys()
        )
        if (
            overlap
            and overlap / (weights_a.total() + weights_b.total() - overlap) >= threshold
        ):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                text: min_label if label == max_label else label
                for text, label in labels.items()
            }
    return [labels[text] for text in texts]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 1], [1, 1, 1, 0]),
        ([1, 1, 1, 1], [0.5, 0.5, 0.5, 0.5]),
        ([1, 0.2, 3, 1], [2.5, 1, 1, 1]),
        ([0.1, 7, 0, 0.6], [0.3, 5, 2, 0.6]),
    ],
)
def test_sample_collision_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second], float)
    hashes = mix64(np.nonzero(weights)[1].astype(np.uint64) + np.uint64(99))
    offsets = np.array([0, np.count_nonzero(first), len(hashes)])
    samples = sample_sets(ShingleSets(hashes, weights[weights > 0], offsets), 20_000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (samples[0] == samples[1]).mean() == pytest.approx(similarity, abs=0.012)


@pytest.mark.parametrize("max_common", [500_000, 150, 1])
def test_tf_idf_weights_use_exact_frequencies(spark, max_common):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("aAabbcdefghij", k=rng.randrange(40))) for _ in range(60)
    ]
    docs = support.documents(spark, texts).withColumnRenamed("doc_id", "key")
    model = TfIdf.fit(docs, 2, max_common)
    docs_with_freqs = (
        docs.join(model.rare_frequencies(docs), "key", "left").toArrow().sort_by("key")
    )
    _, weights, offsets = model.weigh(pa.concat_batches(docs_with_freqs.to_batches()))
    for actual, expected in zip(np.split(weights, offsets[1:-1]), tf_idf(texts, 2)):
        assert sorted(actual) == pytest.approx(sorted(expected.values()))


def test_clusters_are_stable_when_large_unrelated_documents_are_added(spark):
    templated = [
        f"{support.random_text(1, 400)} {support.random_text(seed, 40)}"
        for seed in range(2, 6)
    ]
    near_duplicates = [
        support.random_text(6, 400),
        apply_random_edits(support.random_text(6, 400), random.Random(4), 1),
    ]
    unrelated = [support.random_text(seed, 210_000) for seed in range(10, 20)]
    for texts in (templated + near_duplicates, templated + near_duplicates + unrelated):
        result = group_near_duplicates(support.documents(spark, texts)).drop("text")
        cluster_ids = [row["class_id"] for row in support.collect_sorted(result)]
        assert cluster_ids == [0, 1, 2, 3, 4, 4, *range(6, len(texts))]


def test_tiling_preserves_transitive_and_borderline_matches(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(support.random_text(1, 300), rng, rng.randrange(2, 7))
        for _ in range(70)
    ]
    chain_text = support.random_text(2, 300)
    texts += [chain_text := apply_random_edits(chain_text, rng, 3) for _ in range(25)]
    texts += [support.random_text(seed, 60) for seed in range(10, 150)] + [
        chain_text
    ] * 60
    rng.shuffle(texts)
    result = group_near_duplicates(
        support.documents(spark, texts), bands=64, tile_bytes=20_000
    )
    expected = brute_force_clusters(texts)
    assert [row["class_id"] for row in support.collect_sorted(result)] == expected
    assert 150 < len(set(expected)) < 210


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 400)
    path = nodes[:200]
    hub = nodes[200]
    leaves = nodes[201:]
    edges = [
        *zip(path, path[1:]),
        *((hub, leaf) for leaf in leaves),
        (hub, hub),
        (leaves[0], hub),
    ]
    result = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = (path, [hub, *leaves])
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_handles_edge_case_rows(spark):
    long_text = support.random_text(1, 80_000)
    texts = [
        None,
        None,
        "",
        "",
        " ",
        "two words",
        "Two\nwords",
        "twice",
        "twice",
        long_text,
    ]
    texts += [
        f"{long_text[:100_000]} {support.random_text(2, 60_000)}",
        f"{long_text} more",
    ]
    docs = support.documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 9, None])
    result = group_near_duplicates(support.with_conflicting_columns(docs, "keep"))
    rows = support.collect_sorted(result, "doc_id", "keep")
    cluster_ids = [row["class_id"] for row in rows]
    assert [cluster_ids.index(label) for label in cluster_ids] == [
        0,
        1,
        2,
        2,
        4,
        5,
        5,
        7,
        7,
        9,
        10,
        9,
    ]
    assert [i for i, row in enumerate(rows) if not row["keep"]] == [3, 6, 7, 11]
    support.assert_conflicting_columns_preserved(rows)


def test_empty_corpus_returns_no_rows(spark):
    assert group_near_duplicates(support.documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    texts = [row["text"] for row in support.sample_rows(data_root, scale="sf0.001")]
    rows = support.collect_sorted(
        near_duplicate_classes(spark, str(data_root / "sf0.001"))
    )
    assert [row["class_id"] for row in rows] == brute_force_clusters(texts)
    assert all(row["keep"] == (row["doc_id"] == row["class_id"]) for row in rows)
