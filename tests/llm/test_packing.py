import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bondlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_split,
    pack_bins_by_dot_product,
    pack_pieces,
)
from bondlake.llm.queries import packed_pieces
from bondlake.llm.tokens import DEFAULT_TOKENIZER, WordwiseEncoder
from tests.llm import support

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "a",
    "Zed",
    "é",
    "'",
    "'s",
    "'ll",
]
FRAGMENTS += [
    "s",
    ".",
    "!?",
    "7",
    "42",
    "_",
    "@",
    "[",
    "`",
    "{",
    "\0",
    "語",
    "🙂",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")


@pytest.fixture(scope="module")
def encoder(definition) -> WordwiseEncoder:
    return WordwiseEncoder(definition)


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_validate_sequences(
    limits: SequenceLimits, pieces: list[dict]
) -> dict[int, list[dict]]:
    """Group pieces by sequence ID, asserting contiguous offsets and all three sequence limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [piece["offset"] for piece in sequence] == offsets
        assert total_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece["loss_tokens"] for piece in sequence) <= limits.loss_tokens
    return sequences


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_wordwise_encoder_rejects_unsupported_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    with pytest.raises(ValueError, match="byte-level"):
        WordwiseEncoder(tokenizer_json).encode(pa.array(["text"]))


def test_bin_packing_pairs_items_with_complementary_demands():
    # Two long prompts with short completions, and two the other way around. Packing by token count
    # alone would pair the first two items and leave the other two in separate bins.
    demands = np.array([[50, 50, 48, 48], [1, 1, 1, 1], [2, 2, 45, 45]])
    order, bins = pack_bins_by_dot_product(demands, np.array([100, 4, 50]))
    assert [set(order[bins == bin_id]) for bin_id in set(bins)] == [{0, 2}, {1, 3}]


def test_instruction_data_round_trips_with_all_limits_active(spark, ids_of):
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    examples = [
        {
            "doc_id": i,
            "prompt": support.random_text(i, i * 7 % 40),
            "text": support.random_text(-i, i * 5 % 23),
        }
        for i in range(200)
    ]
    docs_df = spark.createDataFrame(pa.Table.from_pylist(examples))
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, limits, prompt_column="prompt"),
        limits,
        pool_size=100,
    )
    pieces = support.collect_sorted(packed_df, "doc_id", "start")
    rows_by_id = {
        row["sequence_id"]: row
        for row in assemble_sequences(packed_df, limits, -1).collect()
    }

    for sequence_id, sequence in group_and_validate_sequences(limits, pieces).items():
        lengths = [piece["length"] for piece in sequence]
        assert rows_by_id[sequence_id]["segment_lengths"] == lengths
        assert rows_by_id[sequence_id]["input_ids"][sum(lengths) :] == [-1] * (
            96 - sum(lengths)
        )
        assert not any(rows_by_id[sequence_id]["loss_mask"][sum(lengths) :])
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        tokens = list(zip(*rows_by_id[piece["sequence_id"]][2:]))
        tokens_by_doc[piece["doc_id"]] += tokens[
            piece["offset"] : piece["offset"] + piece["length"]
        ]
    assert list(tokens_by_doc.values()) == [
        [(token, False) for token in ids_of(example["prompt"])]
        + [(token, True) for token in [*ids_of(example["text"]), 0]]
        for example in examples
    ]


def test_handles_edge_case_rows(spark, ids_of):
    texts = [None, "", "twice", "twice", support.random_text(1, 30_000)]
    docs_df = support.with_conflicting_columns(
        support.documents(spark, texts, [0, 1, 2, 2, None]), "ids"
    )
    pieces_df = tokenize_and_split(docs_df)
    packed_df = pack_pieces(support.with_conflicting_columns(pieces_df, "offset"))
    rows = support.collect_sorted(packed_df, "doc_id", "start")
    group_and_validate_sequences(SequenceLimits(), rows)
    expected = [token for text in texts for token in [*ids_of(text), 0]]
    assert (
        np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist() == expected
    )
    support.assert_conflicting_columns_preserved(rows)


def test_rows_with_same_doc_id_are_distributed_across_pools(spark):
    pieces_df = tokenize_and_split(support.documents(spark, ["same"] * 400, [7] * 400))
    rows = support.collect_sorted(pack_pieces(pieces_df, pool_size=100))
    assert len(rows) == 400 and {row["sequence_id"] % 4 for row in rows} == {0, 1, 2, 3}


def test_handles_empty_input(spark):
    packed_df = pack_pieces(tokenize_and_split(support.documents(spark, [])))
    assert assemble_sequences(packed_df).collect() == []


def test_query_covers_all_tokens_with_low_padding(spark, data_root, ids_of):
    pieces = support.collect_sorted(
        packed_pieces(spark, str(data_root / "sf0.01")), "doc_id", "start"
    )
    expected = []
    for doc in support.sample_rows(data_root):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected.append(
                (doc["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    assert [tuple(piece.values())[:5] for piece in pieces] == expected
    sequences = group_and_validate_sequences(SequenceLimits(), pieces)
    assert sum(piece["length"] for piece in pieces) > 0.98 * 1024 * len(sequences)
