import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bondlake.llm import repeats
from bondlake.llm.queries import repeated_byte_removal
from bondlake.llm.suffix_arrays import build_lcp_array, merge_runs, build_suffix_array
from bondlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import support

BYTES = st.sampled_from([0, 1, 128, 255])


def brute_force_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and remaining bytes of each text, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for data, windows in zip(encoded, windows_by_doc):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(rows: list[dict], length: int) -> None:
    expected = brute_force_dedup([row["text"] for row in rows], length)
    assert [(row["removed_spans"], row["kept_bytes"]) for row in rows] == expected


@settings(deadline=None, database=None)
@given(st.lists(BYTES, max_size=60), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, n_repeats):
    text = bytes(pattern * n_repeats)[:400]
    data = np.frombuffer(text, np.uint8)
    suffix_array, ranks = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    assert suffix_array[ranks].tolist() == list(range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array).tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.tuples(BYTES, BYTES), min_size=1).map(sorted), min_size=1))
def test_merge_runs_is_stable(runs):
    keys = [key for run in runs for key in run]
    run_ids = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
    order = merge_runs(np.array(keys, np.uint8), run_ids)
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)


@pytest.mark.parametrize(
    ("length", "shard_bytes", "tie_bytes"),
    [(13, 90, 5000), (13, 90, 1), (5, 7, 60), (70, 300, 400)],
)
def test_detects_cross_shard_duplicates_on_all_code_paths(
    spark, length, shard_bytes, tie_bytes
):
    rng = random.Random(length)
    alphabet = "abcdefghé" if length < 8 else "abé"
    passage = "".join(rng.choices(alphabet, k=3 * length))

    def generate_text() -> str:
        start = rng.randrange(2 * length)
        shared_substring = passage[start : start + rng.randrange(2 * length)]
        return "".join(
            [
                *rng.choices(alphabet, k=30),
                shared_substring,
                *rng.choices(alphabet, k=40),
            ]
        )

    docs_df = support.documents(
        spark, [generate_text() for _ in range(60)] + [passage] * 20
    )
    result_df = remove_repeated_bytes(docs_df, length, shard_bytes, tie_bytes)
    assert_matches_brute_force(support.collect_sorted(result_df), length)


@pytest.mark.parametrize("common_bytes", [150, 400])
def test_common_passage_does_not_emit_one_row_per_window(
    spark, monkeypatch, common_bytes
):
    def spy_repeated_windows(windows_df):
        row_counts.append(windows_df.count())
        return original_repeated_windows(windows_df)

    row_counts = []
    original_repeated_windows = repeats.repeated_windows
    monkeypatch.setattr(repeats, "repeated_windows", spy_repeated_windows)
    passage = support.random_text(0, 99)[:common_bytes]
    texts = [
        support.random_text(n, 25) + passage + support.random_text(n + 5000, 25)
        for n in range(1, 3001)
    ]
    result_df = remove_repeated_bytes(support.documents(spark, texts), tie_bytes=50_000)
    assert_matches_brute_force(support.collect_sorted(result_df), 200)
    assert 0 < sum(row_counts) < len(texts)


def test_handles_edge_case_rows(spark):
    exact_length, too_short, duplicate_text = (
        support.random_text(seed, 99)[:n] for seed, n in enumerate([200, 199, 300])
    )
    cross_doc_text = support.random_text(3, 99)[:200]
    texts = [
        None,
        "",
        f"<{exact_length}>",
        f"[{exact_length}]",
        f"<{too_short}>",
        f"[{too_short}]",
        duplicate_text,
        duplicate_text,
    ]
    texts += [
        cross_doc_text[:100],
        cross_doc_text[100:],
        cross_doc_text,
        "x" * 200,
        "y" * 201,
    ]
    texts += [support.random_text(4, 60_000) + duplicate_text + "z" * 300_000]
    docs_df = support.documents(
        spark, texts, [0, 1, 2, 3, 4, 5, 6, 6, 7, 8, 9, 10, 11, None]
    )
    result_df = remove_repeated_bytes(
        support.with_conflicting_columns(docs_df, "kept_bytes")
    )
    rows = support.collect_sorted(result_df)
    assert [len(row["removed_spans"]) for row in rows] == [
        0,
        0,
        1,
        1,
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert_matches_brute_force(rows, 200)
    support.assert_conflicting_columns_preserved(rows)


def test_kept_text_drops_partial_utf8_characters(spark):
    # In UTF-8, é and © share their last byte, and € and ₤ share their first two bytes.
    docs_df = support.documents(spark, ["aé shared €b", "c© shared ₤d"])
    rows = support.collect_sorted(remove_repeated_bytes(docs_df, length=8))
    assert [row["kept_bytes"] for row in rows] == [b"a\xc3\xacb", b"c\xc2\xa4d"]
    assert [row["kept_text"] for row in rows] == ["ab", "cd"]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(support.documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    texts = [row["text"] for row in support.sample_rows(data_root, scale="sf0.001")]
    rows = support.collect_sorted(
        repeated_byte_removal(spark, str(data_root / "sf0.001"))
    )
    assert [tuple(row.values())[1:] for row in rows] == [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(
            map(len, map(str.encode, texts)), brute_force_dedup(texts, 200)
        )
    ]
