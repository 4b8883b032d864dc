import random
from collections import Counter

import pytest

from bondlake.definitions import load_sql_definition
from bondlake.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from bondlake.llm.quality_rules import evaluate_quality
from bondlake.llm.queries import quality_verdicts
from tests.llm import support
from tests.support import assert_matches_sql

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@pytest.fixture(scope="module")
def quality_labels(data_root) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in support.sample_rows(data_root, "labels")
    }


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(1)
    accuracy_on_good = (0.95, 0.9, 0.7, 0.85, 0.6)
    accuracy_on_bad = (0.8, 0.6, 0.9, 0.75, 0.55)

    def sample_votes() -> tuple[int, ...]:
        label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        return tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)

    model = fit_label_model(Counter(sample_votes() for _ in range(50_000)), voters=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    assert model.probability((ABSTAIN,) * 5) == pytest.approx(model.good_share)


def test_label_model_warns_when_not_converged():
    with pytest.warns(UserWarning, match="not converged"):
        fit_label_model({(GOOD, BAD): 50, (BAD, BAD): 50}, voters=2, max_steps=1)


def test_single_rule_violation_does_not_reject_document_in_clean_corpus(
    spark, data_root, quality_labels
):
    docs = support.sample_rows(data_root)
    clean_texts = [
        doc["text"] for doc in docs if quality_labels.get(doc["doc_id"]) == 1
    ]
    long_text = next(text for text in clean_texts if len(text) > 2000)
    noisy_text = long_text.replace(",", "&,").replace(".", "*.")
    rows = support.collect_sorted(
        evaluate_quality(support.documents(spark, [noisy_text, *clean_texts])).docs
    )
    assert (rows[0]["objections"], rows[0]["kept"]) == (["symbols"], True)
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "a b c a b c d",
        "é🙂 <#>\n \n \nx\nx\nx\r\n",
        "a a a a",
        "a a a a",
        "a b c",
    ]
    texts += [f"{support.random_text(1, 50_000)} " * 2]
    docs_df = support.documents(spark, texts, [0, 1, 2, 3, 4, 4, 5, None])
    rows = support.collect_sorted(
        evaluate_quality(support.with_conflicting_columns(docs_df, "kept")).docs
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows[:-1]] == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (7, 7, 0, 0, 6),
        (5, 8, 3, 1, 0),
        (4, 4, 0, 0, 4),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
    ]
    assert rows[-1]["n_words"] == rows[-1]["n_repeat_words"] == 100_000
    assert all(
        row["base_failed"] and not row["kept"] and 0 <= row["quality"] <= 1
        for row in rows
    )
    support.assert_conflicting_columns_preserved(rows)


def test_base_thresholds_are_inclusive(spark):
    repeated_text = support.random_text(1, 25)
    texts = [support.random_text(2, 49), support.random_text(2, 50)]
    texts += [
        f"{repeated_text} {support.random_text(3, n_unique)} {repeated_text}"
        for n_unique in (49, 50)
    ]
    rows = support.collect_sorted(
        evaluate_quality(support.documents(spark, texts)).docs
    )
    assert [row["base_failed"] for row in rows] == [True, False, True, False]


def test_handles_empty_input(spark):
    result = evaluate_quality(support.documents(spark, []))
    assert result.docs.collect() == [] and 0.5 < result.model.good_share < 1


def test_query_matches_reference_sql_and_held_out_labels(
    spark, data_root, quality_labels
):
    sample_dir = data_root / "sf0.01"
    result_df = quality_verdicts(spark, str(sample_dir))
    counts_df = result_df.drop("kept", "quality")
    assert_matches_sql(
        counts_df, sample_dir, load_sql_definition("base_quality_counts")
    )
    labeled_rows = [
        row
        for row in result_df.filter("!base_failed").collect()
        if row.doc_id in quality_labels
    ]
    confusion_matrix = Counter(
        (quality_labels[row.doc_id], row.kept) for row in labeled_rows
    )
    assert (
        confusion_matrix[0, False] > 10
        and confusion_matrix[0, True] == confusion_matrix[1, False] == 0
    )
