"""Tests for preference pair formatting. All chat turns are synthetic."""

import os
import random
from itertools import compress, takewhile
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from bondlake.llm.preferences import format_paired_turns, format_preferences
from bondlake.llm.tokens import DEFAULT_TOKENIZER
from tests.llm import support

OPENING, CLOSING = "<|im_start|>", "<|im_end|>"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    chat_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    chat_tokenizer.add_tokens([OPENING, CLOSING])
    return chat_tokenizer


def make_turns_df(spark, *rows: tuple):
    df = spark.createDataFrame(
        list(rows), "conv_id long, turn long, role string, text string"
    )
    return support.with_conflicting_columns(df, "side", "prompt", "chosen")


def format_chat(messages: list[tuple[str, str]]) -> str:
    return "".join(f"{OPENING}{role}\n{text}{CLOSING}\n" for role, text in messages)


@pytest.mark.parametrize(("large", "turns_per_row"), [(False, 1024), (True, 7)])
def test_prompt_and_completions_decode_to_both_conversations(
    spark, request, tokenizer, large, turns_per_row
):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(1)

    def generate_messages(count: int) -> list[tuple[str, str]]:
        texts = ["Yes.", "Não, obrigado.", " two\n\nlines ", ""]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(count)
        ]

    prefixes = [generate_messages(rng.randrange(4)) for _ in range(40)] + [
        generate_messages(80)
    ]
    pairs = [
        [prefix + generate_messages(rng.randrange(4)) for _ in range(2)]
        for prefix in prefixes
    ]
    rows_by_side = [
        [
            (i, turn, *message)
            for i, pair in enumerate(pairs)
            for turn, message in enumerate(pair[side])
        ]
        for side in range(2)
    ]
    chosen_df, rejected_df = (make_turns_df(spark, *rows) for rows in rows_by_side)
    result_df = format_preferences(chosen_df, rejected_df, turns_per_row=turns_per_row)
    rows = support.collect_sorted(result_df, "conv_id", "part")
    assert max(row["prompt_turns"] for row in rows) <= turns_per_row

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row["conv_id"] == conv_id]
        sequence_columns = [
            name for name in result_df.columns if isinstance(rows[0][name], str | list)
        ]
        merged = {
            name: [item for part in parts for item in part[name]]
            for name in sequence_columns
        }
        prefix_len = len(
            list(takewhile(lambda turns: turns[0] == turns[1], zip(*pair)))
        )
        assert sum(part["prompt_turns"] for part in parts) == prefix_len
        completions = {"chosen": pair[0][prefix_len:], "rejected": pair[1][prefix_len:]}
        for name, messages in {"prompt": pair[0][:prefix_len], **completions}.items():
            assert (
                "".join(merged[name])
                == tokenizer.decode(merged[f"{name}_ids"])
                == format_chat(messages)
            )
        for name, messages in completions.items():
            target_text = tokenizer.decode(
                list(compress(merged[f"{name}_ids"], merged[f"{name}_mask"]))
            )
            assert target_text == "".join(
                text + CLOSING for role, text in messages if role == "assistant"
            )


def test_handles_edge_case_rows(spark, tokenizer):
    long_text = support.random_text(1, 50_000)
    chosen = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", f"a{CLOSING}"),
    ]
    rejected = [(1, 10, "user", "hi"), (1, 30, "assistant", long_text)]
    chosen += [(2, None, None, None), (2, 0, "user", "b"), (2, 0, "system", "a")]
    rejected += [(2, 0, None, ""), (2, 1, "system", "a"), (2, 2, "user", "b")]
    chosen += [(None, 0, "assistant", "alone")]
    result_df = format_preferences(
        make_turns_df(spark, *chosen), make_turns_df(spark, *rejected)
    )
    rows = support.collect_sorted(result_df, "conv_id")
    assert [
        (row["prompt"], row["chosen"], row["rejected"], row["usable"]) for row in rows
    ] == [
        (
            format_chat([("user", "hi")]),
            format_chat([chosen[2][2:]]),
            format_chat([("assistant", long_text)]),
            True,
        ),
        (format_chat([("unknown", ""), ("system", "a"), ("user", "b")]), "", "", False),
        ("", format_chat([("assistant", "alone")]), "", False),
    ]
    assert rows[0]["chosen_ids"].count(tokenizer.token_to_id(CLOSING)) == 1


@pytest.mark.parametrize("large", [False, True])
def test_turn_without_side_is_included_in_both_conversations(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rows = [(1, None, turn, "system", "be brief") for turn in range(-8, 0)]
    rows += [(1, "prompt", 0, "user", "hi"), (1, "chosen", 0, "user", "hi")]
    rows += [
        (1, "chosen", 1, "assistant", "yes"),
        (1, "rejected", 1, "assistant", "no"),
    ]
    rows += [(1, None, 2, "user", "why?")]
    schema = "conv_id long, side string, turn long, role string, text string"
    paired_df = support.with_conflicting_columns(
        spark.createDataFrame(rows, schema), "said", "place"
    )
    (row,) = format_paired_turns(paired_df).collect()
    assert row.prompt == format_chat([("system", "be brief")] * 8 + [("user", "hi")])
    assert row.chosen == format_chat([("assistant", "yes"), ("user", "why?")])
    assert row.rejected == format_chat([("assistant", "no"), ("user", "why?")])


def test_query_plan_has_single_shuffle(spark, capsys):
    turns_df = spark.range(4).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", "'a' AS text"
    )
    format_preferences(turns_df, turns_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_empty_input(spark):
    assert (
        format_preferences(make_turns_df(spark), make_turns_df(spark)).collect() == []
    )
