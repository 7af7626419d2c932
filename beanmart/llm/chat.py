"""Format conversation turns as training texts with a loss mask, and parse those texts back into turns.

Turns are collected and sorted as structs, merged by an array aggregation and concatenated, all in Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from beanmart.llm.expressions import (
    bind_once,
    null_to_empty,
    int_divide,
    with_struct_fields,
)
from beanmart.operators.joins import broadcast_if_small, weigh
from beanmart.operators.ordering import with_running_aggregates
from beanmart.runtime import checkpoint

TRAINED_ROLES = ("assistant",)
TURNS_PER_PART = 1024

# Ties between turns are broken by a text prefix of this length and then by the text's hash, to keep sort keys small.
_TIEBREAK_CHARS = 64


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    A conversation is ``begin``, its turns and ``end``. A turn is ``turn_start``, the role, ``role_end``, the text and
    ``turn_end``. Between the texts of merged turns stands ``text_break``. ``reserved`` lists further strings that a
    tokenizer treats as special, and that no text may therefore contain.
    """

    begin: str = "<s>"
    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    text_break: str = "<|im_break|>"
    turn_end: str = "<|im_end|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        pairs = product(self.controls, repeat=2)
        has_overlap = any(
            first.endswith(second[:size])
            for first, second in pairs
            for size in range(1, len(second))
        )
        if has_overlap or any(
            first in second for first, second in permutations(self.controls, 2)
        ):
            raise ValueError(
                "no control string may contain another, or end as one begins: a text could complete it"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.turn_start,
            self.role_end,
            self.text_break,
            self.turn_end,
            self.end,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash, and break each control string with a backslash after its first character."""
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Collection[str] = TRAINED_ROLES,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id``, ``part``, ``text``, ``loss_spans``.

    Consecutive turns with the same role share a header. The spans (zero-based ``start`` and ``length``, in code points)
    cover exactly the texts of ``trained_roles``. Conversations are split into parts of ``turns_per_part`` turns, each a
    separate training text, so a very long conversation is distributed across tasks regardless of its turn numbering.

    A null role or text is treated as empty. Null turn numbers sort last, and turns with a null ``conv_id`` form one
    conversation. Ties are broken by role, text prefix and text hash; duplicate rows are preserved.
    Other columns are ignored, and empty input produces no rows.
    """
    single_part, multi_part = _collect_turns(turns, turns_per_part)
    return _render(single_part.unionByName(multi_part), template, trained_roles)


def parse_chats(
    formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Invert ``format_chats``: add the original ``turns`` (``role``, ``text``) and the unescaped ``loss_text``."""

    def parse_block(block: Column) -> Column:
        role = substring_index(
            substring_index(block, template.role_end, 1), template.turn_start, -1
        )
        texts = split(
            substring_index(block, template.role_end, -1),
            re.escape(template.text_break),
        )
        return transform(
            texts,
            lambda text: struct(
                template.unescape(role).alias("role"),
                template.unescape(text).alias("text"),
            ),
        )

    blocks = F.filter(
        split("text", re.escape(template.turn_end)),
        lambda block: block.contains(template.role_end),
    )
    span_texts = transform(
        "loss_spans", lambda span: substring("text", span["start"] + 1, span["length"])
    )
    turns = flatten(transform(blocks, parse_block))
    loss_text = template.unescape(array_join(span_texts, ""))
    return with_struct_fields(
        formatted, struct(turns.alias("turns"), loss_text.alias("loss_text"))
    )


def round_trip_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations, parse them back and hash the result, to verify that formatting is lossless.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (of the text in the loss spans), and ``formatted_chars``. Partial digests cannot
    be merged, so the few multi-part conversations are reassembled before hashing.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )

    def render_and_parse(parts: DataFrame) -> DataFrame:
        return parse_chats(_render(parts, DEFAULT_TEMPLATE, TRAINED_ROLES)).select(
            "conv_id",
            "part",
            F.size("turns").cast("bigint").alias("n_turns"),
            F.length("text").cast("bigint").alias("formatted_chars"),
            array_join(lines, "").alias("transcript"),
            "loss_text",
        )

    def concat_parts(name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", name)))[name], ""
        ).alias(name)

    single_part, multi_part = map(
        render_and_parse, _collect_turns(turns, turns_per_part)
    )
    sums = [F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")]
    reassembled = multi_part.groupBy("conv_id").agg(
        *sums, concat_parts("transcript"), concat_parts("loss_text")
    )
    return reassembled.unionByName(single_part.drop("part")).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _collect_turns(
    turns: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Return single-part and multi-part conversations, each as ``conv_id``, ``part`` and sorted ``turns``."""
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    role = null_to_empty("role").alias("role")
    text = null_to_empty("text").alias("text")
    sort_key = struct(
        isnull("turn"),
        "turn",
        role,
        substring(text, 1, _TIEBREAK_CHARS),
        xxhash64(text),
    )
    df = turns.select(
        "conv_id", struct(sort_key.alias("order"), role, text).alias("turn")
    )

    def to_single_part(short_turns: DataFrame) -> DataFrame:
        sorted_turns = sort_array(collect_list("turn")).alias("turns")
        return short_turns.groupBy("conv_id").agg(
            lit(0).cast("bigint").alias("part"), sorted_turns
        )

    turn_counts = df.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = checkpoint(turn_counts.filter(col("count") > turns_per_part))
    if not long_convs.rows:
        return to_single_part(df), to_single_part(df.limit(0))
    ends = with_running_aggregates(long_convs, [col("long_id")], {"end": col("count")})
    starts = broadcast_if_small(
        weigh(ends.select("long_id", (col("end") - col("count")).alias("start")))
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    return to_single_part(df.join(starts, is_long, "anti")), _split_into_parts(
        df.join(starts, is_long), turns_per_part
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Number the turns of all long conversations in one range-partitioned sort, and collect them by part.

    ``start`` is the total turn count of all preceding conversations. Duplicate rows are collapsed into one row with
    a count, and expanded again within each part.
    """
    deduplicated = checkpoint(turns.groupBy("conv_id", "start", "turn").count())
    numbered = with_running_aggregates(
        deduplicated, [col("start"), col("turn.order")], {"end": col("count")}
    )
    run_end = col("end") - col("start")
    part_start = col("part") * turns_per_part
    run_start = run_end - col("count")
    part_ids = sequence(
        int_divide(run_start, turns_per_part), int_divide(run_end - 1, turns_per_part)
    )
    copies = (
        least(run_end, part_start + turns_per_part) - greatest(run_start, part_start)
    ).cast("int")
    runs = sort_array(collect_list(struct("turn", copies.alias("copies"))))
    expanded = flatten(
        transform(runs, lambda run: array_repeat(run["turn"], run["copies"]))
    )
    return (
        numbered.withColumn("part", explode(part_ids))
        .groupBy("conv_id", "part")
        .agg(expanded.alias("turns"))
    )


def _render(
    parts: DataFrame, template: ChatTemplate, trained_roles: Collection[str]
) -> DataFrame:
    pieces = _pieces(_merge_same_role(col("turns")), template, trained_roles)
    return with_struct_fields(parts, bind_once(pieces, _concatenate)).drop("turns")


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive same-role turns of a sorted array into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last = try_element_at(blocks, lit(-1))
        is_same_role = last["role"] == turn["role"]
        preceding = when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        texts = when(
            is_same_role, concat(last["texts"], array(turn["text"]))
        ).otherwise(array(turn["text"]))
        return concat(
            preceding, array(struct(turn["role"].alias("role"), texts.alias("texts")))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _pieces(
    blocks: Column, template: ChatTemplate, trained_roles: Collection[str]
) -> Column:
    """Build the ordered array of output pieces, each with its ``text`` and an ``is_trained`` flag."""

    def make_piece(text: Column | str, is_trained: Column | bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(is_trained).alias("is_trained"))

    def render_block(block: Column) -> Column:
        def render_text(text: Column, index: Column) -> Column:
            suffix = when(
                index == F.size(block["texts"]) - 1, template.turn_end
            ).otherwise(template.text_break)
            return array(
                make_piece(template.escape(text), block["role"].isin(*trained_roles)),
                make_piece(suffix),
            )

        header = concat(
            lit(template.turn_start),
            template.escape(block["role"]),
            lit(template.role_end),
        )
        return concat(
            array(make_piece(header)), flatten(transform(block["texts"], render_text))
        )

    body = flatten(transform(blocks, render_block))
    return concat(
        array(make_piece(template.begin)), body, array(make_piece(template.end))
    )


def _concatenate(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        length = F.length(piece["text"])
        span = array(struct(acc["length"].alias("start"), length.alias("length")))
        spans = when(
            piece["is_trained"] & (length > 0), concat(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct((acc["length"] + length).alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, length: int>>>"
    )
    spans = aggregate(pieces, initial, accumulate_spans)["spans"]
    return struct(
        array_join(pieces["text"], "").alias("text"), spans.alias("loss_spans")
    )
