"""Format chosen/rejected conversation pairs for preference training.

The common prefix of turns is the prompt, which is rendered and tokenized once. The remaining turns
on each side are its completion, with a loss mask that covers only the assistant's messages.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm import arrays
from bondlake.llm.tokens import SharedEncoder, WordwiseEncoder
from bondlake.operators.frames import union_all
from bondlake.operators.ordered import OrderedGroups, apply_group_windows
from bondlake.operators.skew import detect_hot_keys

_SIDES = ("chosen", "rejected")
_ENCODED_SCHEMA = "ids array<int>, mask array<boolean>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, role, newline, text, `closing`, newline.

    The two special tokens use the first two IDs after the vocabulary, so message text cannot inject
    a turn boundary.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            suffix = F.lit(f"{self.closing}\n")
            return F.concat(
                F.lit(self.opening), turn["role"], F.lit("\n"), turn["text"], suffix
            )

        return F.array_join(F.transform(turns, render_turn), "")

    def encode(self, encoder: WordwiseEncoder, conversations: pa.Array) -> pa.Array:
        """Encode conversations as `ids` with a loss `mask` on assistant text and closing tokens."""
        turns = conversations.flatten()
        roles, num_turns = turns.field("role"), len(turns)
        texts = pa.concat_arrays(
            [roles, turns.field("text"), pa.array(["\n"], roles.type)]
        )
        ids, offsets = encoder.encode(texts)
        ids = np.append(ids, encoder.vocabulary_size + np.arange(2)).astype(np.int32)
        offsets = np.append(offsets, offsets[-1] + np.arange(1, 3))

        # Each turn consists of six token spans, referenced here by their indices in `offsets`.
        role, text = np.arange(2 * num_turns).reshape(2, -1)
        newline, opening, closing = (
            np.full(num_turns, 2 * num_turns + i) for i in range(3)
        )
        span_indices = np.column_stack(
            [opening, role, newline, text, closing, newline]
        ).ravel()
        is_assistant = pc.equal(roles, self.assistant).to_numpy(zero_copy_only=False)
        span_loss_mask = np.outer(
            is_assistant, [False, False, False, True, True, False]
        ).ravel()

        lengths = np.diff(offsets)[span_indices]
        conv_offsets = arrays.lengths_to_offsets(lengths)[
            6 * arrays.get_list_offsets(conversations)
        ]
        columns = ids[arrays.ranges(offsets[span_indices], lengths)], np.repeat(
            span_loss_mask, lengths
        )
        list_arrays = [arrays.to_list_array(values, conv_offsets) for values in columns]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "mask"])


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Apply `format_paired_turns` to separate chosen and rejected tables (no `side` required)."""
    turns = union_all(
        df.select("conv_id", F.lit(side).alias("side"), "turn", "role", "text")
        for side, df in zip(_SIDES, (chosen, rejected))
    )
    return format_paired_turns(turns, template, tokenizer, turns_per_row)


def format_paired_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from a table of `conv_id`, `side`, `turn`, `role` and `text`.

    `side` is `chosen` or `rejected`; any other value, including null, assigns the turn to both.
    Turns are shuffled once, and shared content compresses well when both sides are stored nearby.

    Returns one row per `conv_id` and `part`. A pair has only part 0 unless it exceeds
    `turns_per_row` turns, in which case each column continues in the next part. The columns are:

    - `prompt_turns`, `prompt` and `prompt_ids`: the longest common prefix of turns;
    - `chosen`, `chosen_ids` and `chosen_mask`: that side's completion, and likewise for `rejected`;
    - `usable`: whether both completions in the row contain an assistant turn.

    Turns are sorted by `turn` (nulls first), then by role and text. Only the relative order of turn
    numbers matters, and duplicate rows are dropped. Null text is treated as empty, a null role as
    unknown, and a null ID as an ordinary key. A side that is missing or ends within the prompt has
    an empty completion. Other columns are ignored. Empty input produces empty output.
    """
    message = F.struct(
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    messages = turns.select("conv_id", "side", "turn", message.alias("said"))
    assigned_sides = F.when(F.col("side").isin(*_SIDES), F.array("side")).otherwise(
        F.lit([*_SIDES])
    )

    def align_and_split_turns(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        by_side = replace(groups, keys=["conv_id", "side"], order=["turn", "said"])
        exploded = df.withColumn("side", F.explode(assigned_sides)).distinct()
        numbered = by_side.running_sum(exploded, "place", F.lit(1))
        aligned = numbered.groupBy("conv_id", "place").agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("said"))).alias(side)
                for side in _SIDES
            )
        )
        is_mismatch = ~F.col("chosen").eqNullSafe(F.col("rejected"))
        compared = groups.running_sum(aligned, "differences", is_mismatch.cast("int"))
        step = F.struct("place", (F.col("differences") == 0).alias("shared"), *_SIDES)
        part = F.floor((F.col("place") - 1) / turns_per_row).alias("part")
        steps = F.sort_array(F.collect_list(step)).alias("steps")
        return compared.groupBy("conv_id", part).agg(steps)

    by_position = OrderedGroups(["conv_id"], ["place"])
    parts = apply_group_windows(
        messages,
        by_position,
        detect_hot_keys(messages, ["conv_id"]),
        align_and_split_turns,
    )
    prompt = F.filter("steps", lambda step: step["shared"])["chosen"]
    completion_steps = F.filter("steps", lambda step: ~step["shared"])
    completions = [
        F.array_compact(completion_steps[side]).alias(side) for side in _SIDES
    ]
    pairs = parts.select("conv_id", "part", prompt.alias("prompt"), *completions)
    return _apply_chat_template(
        pairs, template, SharedEncoder(turns.sparkSession, tokenizer)
    )


def _apply_chat_template(
    pairs: DataFrame, template: ChatTemplate, shared_encoder: SharedEncoder
) -> DataFrame:
    def encode(conversations: pa.Array) -> pa.Array:
        text_offsets = arrays.flatten_bytes(conversations.flatten().field("text"))[1]
        sizes = np.diff(text_offsets[arrays.get_list_offsets(conversations)])
        chunks = arrays.slice_by_size(sizes, arrays.CHUNK_BYTES)
        return pa.concat_arrays(
            [template.encode(shared_encoder.get(), conversations[c]) for c in chunks]
        )

    def has_assistant_turn(side: str) -> Column:
        return F.array_contains(F.col(side)["role"], template.assistant)

    encoded = {
        name: F.arrow_udf(encode, _ENCODED_SCHEMA)(name) for name in ("prompt", *_SIDES)
    }
    columns = {
        "prompt_turns": F.size("prompt"),
        "prompt": template.render(F.col("prompt")),
        "prompt_ids": encoded["prompt"]["ids"],
    }
    for side in _SIDES:
        columns[side] = template.render(F.col(side))
        columns |= {
            f"{side}_{field}": encoded[side][field] for field in ("ids", "mask")
        }
    columns["usable"] = has_assistant_turn("chosen") & has_assistant_turn("rejected")
    return pairs.select(
        "conv_id", "part", *(value.alias(name) for name, value in columns.items())
    )
