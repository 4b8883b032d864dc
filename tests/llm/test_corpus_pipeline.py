from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from bondlake.llm.workspace import store
from tests.llm import support


def sentences(seed: int, count: int) -> str:
    """Generate synthetic text that resembles English prose."""
    alphabetic_text = support.random_text(seed, 7 * count).translate(
        str.maketrans("0123456789", "aeioulnrst")
    )
    words = iter(alphabetic_text.split())
    return " ".join(
        "The {} {} of {} {} {} and {} {}.".format(*chunk) for chunk in zip(*[words] * 7)
    )


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    clean_texts = [sentences(seed, 40) for seed in range(20)]
    passage = sentences(100, 7)
    benchmark_text = sentences(101, 3)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    dirty_texts = {
        20: None,
        21: sentences(21, 40).upper().replace(" ", "### | "),
        22: clean_texts[0],
        23: f"{clean_texts[1]} The end.",
        24: f"{sentences(24, 20)}\n{passage}",
        25: f"{passage}\t{sentences(25, 20)}",
        26: passage,
        27: f"{sentences(27, 20)} {benchmark_text.lower()}",
    }
    long_text = sentences(28, 5000)
    texts = [*clean_texts, *dirty_texts.values(), clean_texts[2], long_text, ""]
    docs = support.documents(spark, texts, [*range(28), 2, None, 20])
    docs = support.with_conflicting_columns(
        docs, "kept", "keep", "others", "contaminated"
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))

    dropped_ids, input_rows = {}, support.collect_sorted(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, str(tmp_path)), name)
        assert result.dtypes == docs.dtypes
        output_rows = support.collect_sorted(result)
        id_counts = [
            Counter(row["doc_id"] for row in rows) for rows in (input_rows, output_rows)
        ]
        dropped_ids[name], docs, input_rows = (
            sorted(id_counts[0] - id_counts[1]),
            result,
            output_rows,
        )
    assert list(dropped_ids.values()) == [[20, 21], [2, 22, 23], [26], [27]]
    deduped_texts = [f"{sentences(24, 20)}\n", f"\t{sentences(25, 20)}"]
    assert [row["text"] for row in output_rows] == [
        *clean_texts,
        *deduped_texts,
        long_text,
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "mine"
        for row in output_rows
    )
    support.assert_conflicting_columns_preserved(output_rows)

    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {row["doc_id"] for row in output_rows}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_table = support.document_table([])
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    pq.write_table(
        empty_table.rename_columns(["item_id", "text"]), tmp_path / "benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
