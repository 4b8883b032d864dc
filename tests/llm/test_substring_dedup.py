import random
from collections import Counter

import pytest

from bondlake.definitions import load_sql_definition
from bondlake.llm.queries import repeated_word_removal
from bondlake.llm.substring_dedup import DifferenceCover, remove_repeated_words
from tests.llm import support
from tests.support import assert_matches_sql


def assert_matches_brute_force(rows: list[dict], window: int) -> None:
    tokenized = [(row["text"] or "").encode().split() for row in rows]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, tokenized, ngrams_by_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        expected_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert (row["n_words"], row["kept_text"].encode().split()) == (
            len(words),
            expected_words,
        )
        spans = [range(span["start"], span["end"]) for span in row["removed_spans"]]
        assert [i for span in spans for i in span] == sorted(removed_indices)


def test_detects_full_window_duplicates_at_any_offset_and_ignores_shorter_ones(spark):
    texts = []
    for offset in range(22):
        for n_words in (35, 34):
            for padding in (offset, 3):
                prefix, suffix = (
                    support.random_text(2 * len(texts) + i, padding)
                    for i in (1000, 1001)
                )
                texts.append(
                    f"{prefix} {support.random_text(n_words + 2 * offset, n_words)} {suffix}"
                )
    rows = support.collect_sorted(
        remove_repeated_words(support.documents(spark, texts))
    )
    assert [len(row["removed_spans"]) for row in rows] == [1, 1, 0, 0] * 22
    assert_matches_brute_force(rows, 35)


@pytest.mark.parametrize(
    "cover", [DifferenceCover(7, (1, 2, 4)), DifferenceCover(1, (0,))]
)
def test_matches_brute_force_on_small_vocabulary(spark, cover):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "A", "é"], k=rng.randrange(60))) for _ in range(80)
    ]
    result_df = remove_repeated_words(support.documents(spark, texts), 8, cover)
    assert_matches_brute_force(support.collect_sorted(result_df), 8)


def test_handles_edge_case_rows(spark):
    passage = support.random_text(1, 35)
    duplicate_text = support.random_text(2, 40)
    whitespace_variant = passage.replace(" ", "\t\r\n \x0b")
    texts = [
        None,
        "",
        " \n",
        f" first\n{passage} last\n",
        whitespace_variant,
        duplicate_text,
        duplicate_text,
    ]
    texts += [passage.replace(" ", "\xa0", 1), "x " * 35, "y " * 36]
    texts += [f"{support.random_text(3, 100_000)} {duplicate_text}"]
    docs_df = support.documents(spark, texts, [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, None])
    rows = support.collect_sorted(
        remove_repeated_words(support.with_conflicting_columns(docs_df, "n_words"))
    )
    assert [row["kept_text"] for row in rows[:7]] == [
        "",
        "",
        " \n",
        " first\nlast\n",
        "",
        "",
        "",
    ]
    assert_matches_brute_force(rows, 35)
    support.assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert remove_repeated_words(support.documents(spark, [])).collect() == []


def test_rejects_difference_cover_that_could_miss_matches(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="period"):
        remove_repeated_words(support.documents(spark, []), window=20)


def test_query_matches_reference_sql(spark, data_root):
    sample_dir = data_root / "sf0.01"
    result_df = repeated_word_removal(spark, str(sample_dir))
    assert_matches_sql(
        result_df, sample_dir, load_sql_definition("repeated_word_removal")
    )
