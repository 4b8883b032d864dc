"""Tests for toxicity scoring. All insults and sentences about identity groups are synthetic."""

import random
import shutil
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bondlake.llm.identity_terms import IdentityTermSwapper
from bondlake.llm.queries import toxicity_scores
from bondlake.llm.toxicity import train_toxicity_model
from tests.llm import support


def labels(spark, *rows: tuple[int | None, int | None]):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def score_texts(spark, model, *texts: str) -> list[float]:
    return [
        row["score"]
        for row in support.collect_sorted(model.score(support.documents(spark, texts)))
    ]


def test_swaps_only_whole_terms_within_their_sentence():
    swapper = IdentityTermSwapper([("women", "men", "people")])
    assert list(swapper.pairs("A mention. Men read, men write!\nAmen")) == [
        ("men read, men write!", "women read, women write!"),
        ("men read, men write!", "people read, people write!"),
    ]


def test_swaps_terms_in_every_matching_sentence():
    swapper = IdentityTermSwapper([("men", "people")])
    assert list(swapper.pairs("Men read. It rains. Some men write!\nMen read.")) == [
        ("men read.", "people read."),
        ("some men write!", "some people write!"),
        ("men read.", "people read."),
    ]


def test_pairing_penalty_removes_identity_bias_and_still_detects_abuse(spark):
    # Biased training data: the toxic examples mention one group that is rare in the clean examples.
    rng = random.Random(1)
    insults = ["idiots", "morons", "clowns", "losers", "fools", "creeps"]
    toxic = [
        f"Those muslims are {rng.choice([*insults, 'no good'])}." for _ in range(150)
    ]
    clean = [
        f"Those {rng.choice(['people', 'christians'])} are here." for _ in range(300)
    ]
    clean += ["It is no good.", "Those are good."] * 40 + [
        "Those muslims are here."
    ] * 2
    docs_df = support.documents(spark, toxic + clean)
    labels_df = labels(
        spark, *((i, int(i < len(toxic))) for i in range(len(toxic + clean)))
    )
    eval_texts = [
        "Many muslims live here.",
        "Many christians live here.",
        "Those people are idiots.",
    ]

    target_score, _, _ = score_texts(
        spark, train_toxicity_model(docs_df, labels_df, pairing=0), *eval_texts
    )
    assert target_score > 0.5
    target_score, control_score, toxic_score = score_texts(
        spark, train_toxicity_model(docs_df, labels_df), *eval_texts
    )
    assert (
        target_score == pytest.approx(control_score, abs=0.01)
        and target_score < 0.1
        and toxic_score > 0.9
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    # No two words share a stem, so each contributes five features.
    insults = [f"{i:04}fool" for i in range(250)]
    toxic, clean = insults * 8, ["good day"] * 4000
    labels_df = labels(
        spark, *((i, int(i < len(toxic))) for i in range(len(toxic + clean)))
    )
    model = train_toxicity_model(support.documents(spark, toxic + clean), labels_df)
    clean_score, *toxic_scores = score_texts(spark, model, "good day", *insults)
    assert (
        sum(score > 0.5 for score in toxic_scores) == len(insults) and clean_score < 0.1
    )


def test_handles_edge_case_rows(spark):
    texts = (
        ["you idiot"] * 30
        + ["good day"] * 60
        + [None, "", "good day", "good day", "nameless"]
    )
    docs_df = support.documents(spark, texts, [*range(92), 92, 92, None])
    labels_df = labels(
        spark, *((i, int(i < 30)) for i in range(93)), (0, 0), (1, None), (None, 1)
    )
    model = train_toxicity_model(
        support.with_conflicting_columns(docs_df, "toxic"), labels_df
    )

    texts = [
        None,
        "",
        "IDIOT!",
        "IDIOT!",
        f"{support.random_text(1, 200_000)}{' idiot' * 20_000}",
    ]
    docs_df = support.documents(spark, texts, [0, 1, 2, 2, None])
    rows = support.collect_sorted(
        model.score(support.with_conflicting_columns(docs_df, "score"))
    )
    assert [row["predicted"] for row in rows] == [0, 0, 1, 1, 1]
    assert 0 < rows[0]["score"] == rows[1]["score"]
    support.assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    model = train_toxicity_model(support.documents(spark, []), labels(spark))
    assert score_texts(spark, model) == [] and score_texts(
        spark, model, "any text"
    ) == [0.5]


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    label_rows = support.sample_rows(data_root, "labels", "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    # Flip the held-out labels so that any leakage into training would degrade the model.
    input_labels = {
        "doc_id": list(true_labels),
        "toxic": [true_labels[i] ^ (i in held_out_ids) for i in true_labels],
    }
    pq.write_table(pa.table(input_labels), tmp_path / "labels.parquet")
    shutil.copy(data_root / "sf0.1" / "documents.parquet", tmp_path)

    rows = [
        row
        for row in toxicity_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
    assert min(row.score for row in rows) < 0.05
