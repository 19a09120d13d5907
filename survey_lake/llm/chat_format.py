"""Render conversations as training text with a loss mask, using only Spark expressions.

Turns are collected, sorted and merged into *messages*: consecutive turns with the same role. The format is

    <|turn|>user<|text|>first turn<|more|>second turn</s><|turn|>assistant<|text|>answer</s>

Control strings inside roles and texts are escaped with a backslash, so input cannot inject a marker and
``parse_turns`` recovers every turn exactly.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.operators.ordered import previous_value, scan_groups

_MESSAGES_SCHEMA = "array<struct<role string, texts array<string>>>"
_RENDERED_SCHEMA = (
    "struct<size long, pieces array<string>, spans array<struct<start long, end long>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers placed before a role, before its text, between merged turns and after a message.

    ``reserved`` lists the tokenizer's other control strings, which must not appear unescaped in any text.
    """

    opening: str = "<|turn|>"
    body: str = "<|text|>"
    more: str = "<|more|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or any(
            len(c) < 2 or "\\" in c for c in self.controls
        ):
            raise ValueError(
                "control strings must differ, and have two or more characters and no backslash"
            )
        for left, right in product(self.controls, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"the control strings {left} and {right} can overlap")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that need escaping."""
        return self.opening, self.body, self.more, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Insert a backslash after each backslash and after the first character of each control string."""
        first_char_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    turns_per_part: int = 512,
) -> DataFrame:
    """Render each conversation as rows of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The spans are zero-based, end-exclusive code point
    ranges covering the texts of ``trained_role``. A new part starts at every multiple of ``turns_per_part``,
    so that a very long conversation is distributed across tasks. A message may continue into the next part,
    and concatenating the parts always gives the same rendered text.

    A null role or text is treated as empty. Turns with a null ``turn`` come last, in a null ``part``. Ties
    are ordered by role and text, and duplicate rows are all rendered. Rows with a null ``conv_id`` form one
    conversation. Empty input returns no rows.
    """
    turn = F.struct(
        "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    turns = turns.select(
        "conv_id",
        F.expr(f"turn div {turns_per_part}").alias("part"),
        turn.alias("turn"),
    )
    parts_df = (
        turns.unionByName(_find_message_continuations(turns), allowMissingColumns=True)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            *[
                (F.count_if(F.col("open_at") == side) > 0).alias(f"open_at_{side}")
                for side in ("start", "end")
            ],
        )
    )

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        texts = F.array(template.escape(turn["text"]))
        merged_message = last_message.withField(
            "texts", F.concat(last_message["texts"], texts)
        )
        with_merged_message = F.concat(
            F.slice(messages, 1, F.size(messages) - 1), F.array(merged_message)
        )
        with_new_message = F.concat(
            messages,
            F.array(F.struct(turn["role"].alias("role"), texts.alias("texts"))),
        )
        return F.when(
            last_message["role"] == turn["role"], with_merged_message
        ).otherwise(with_new_message)

    def build_fragments(
        message: Column, is_continuation: Column, continues_in_next: Column
    ) -> Column:
        header = F.concat(
            F.lit(template.opening),
            template.escape(message["role"]),
            F.lit(template.body),
        )
        last_index = F.size(message["texts"]) - 1
        return F.transform(
            message["texts"],
            lambda text, index: F.struct(
                F.when((index == 0) & ~is_continuation, header)
                .otherwise(template.more)
                .alias("before"),
                text.alias("text"),
                F.when((index == last_index) & ~continues_in_next, template.closing)
                .otherwise("")
                .alias("after"),
                (message["role"] == trained_role).alias("trained"),
            ),
        )

    def flatten_messages(messages: Column) -> Column:
        def expand_message(message: Column, index: Column) -> Column:
            is_first = index == 0
            is_last = index == F.size(messages) - 1
            return build_fragments(
                message,
                is_first & F.col("open_at_start"),
                is_last & F.col("open_at_end"),
            )

        return F.flatten(F.transform(messages, expand_message))

    def append_fragment(acc: Column, fragment: Column) -> Column:
        start = acc["size"] + F.length(fragment["before"])
        end = start + F.length(fragment["text"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + F.length(fragment["after"])).alias("size"),
            F.concat(
                acc["pieces"],
                F.array(fragment["before"], fragment["text"], fragment["after"]),
            ).alias("pieces"),
            F.when(fragment["trained"], with_span)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    def finalize(acc: Column) -> Column:
        return F.array(
            F.struct(
                F.array_join(acc["pieces"], "").alias("text"),
                acc["spans"].alias("loss_spans"),
            )
        )

    fragments = F.aggregate(
        "turns", F.array().cast(_MESSAGES_SCHEMA), merge_turn, flatten_messages
    )
    initial_acc = F.struct(F.lit(0), F.array(), F.array()).cast(_RENDERED_SCHEMA)
    return parts_df.select(
        "conv_id",
        "part",
        F.inline_outer(F.aggregate(fragments, initial_acc, append_fragment, finalize)),
    )


def _find_message_continuations(turns: DataFrame) -> DataFrame:
    """Return a row for each start or end of a part where a message spans the boundary. No text is read."""
    turn_and_role = F.struct("turn.turn", "turn.role")
    boundaries_df = turns.groupBy("conv_id", "part").agg(
        F.min(turn_and_role).alias("first"), F.max(turn_and_role).alias("last")
    )
    boundaries_df = scan_groups(
        boundaries_df,
        ["conv_id"],
        [F.asc_nulls_last("part")],
        before=previous_value(F.struct("part", "last.role")),
    )
    continuations_df = boundaries_df.where("before.role = first.role")
    return continuations_df.selectExpr(
        "conv_id", "stack(2, before.part, 'end', part, 'start') AS (part, open_at)"
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into each turn's ``role`` and ``text``, as they were before merging and escaping."""
    opening, body, more, closing = map(re.escape, template.controls[:4])

    def parse_message(role_and_body: Column) -> Column:
        role = template.unescape(role_and_body[0]).alias("role")
        return F.transform(
            F.split(role_and_body[1], more),
            lambda turn_text: F.struct(
                role, template.unescape(turn_text).alias("text")
            ),
        )

    messages = F.regexp_extract_all(text, F.lit(f"(?s){opening}(.*?){closing}"), 1)
    return F.flatten(
        F.transform(
            F.transform(messages, lambda message: F.split(message, body)), parse_message
        )
    )


def extract_loss_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the text covered by the loss mask, concatenated and unescaped."""
    span_texts = F.transform(
        spans,
        lambda span: F.substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return template.unescape(F.array_join(span_texts, ""))


def audit(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each rendered conversation and compute counts and digests to reconcile against its source.

    The metrics are ``n_turns``, ``turns_sha256`` (role and text of each turn, each followed by a newline),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. A digest requires the whole conversation in one row.
    """
    loss_text = extract_loss_text(F.col("text"), F.col("loss_spans"), template).alias(
        "loss"
    )
    parts = F.sort_array(
        F.collect_list(F.struct(F.isnull("part"), "part", "text", loss_text))
    ).alias("parts")
    concatenated_cols = [
        F.array_join(f"parts.{name}", "").alias(name) for name in ("text", "loss")
    ]
    conversations_df = (
        formatted_df.groupBy("conv_id").agg(parts).select("conv_id", *concatenated_cols)
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations_df.withColumn(
        "turns", parse_turns(F.col("text"), template)
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
