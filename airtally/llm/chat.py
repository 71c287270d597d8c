"""Chat formatting by prefix-target expansion, using native Spark expressions.

A turn is formatted as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. Text is
escaped to prevent marker injection: a backslash is inserted into every `<|`, and one more is added
wherever only backslashes separate a `<` and a `|`. Other backslashes, such as those in code, are
preserved. Roles are URL-encoded, which leaves standard role names unchanged.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lead,
    least,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from airtally.llm.storage import store_aggregate

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SHARD_BYTES = 16 << 20


def expand_replies(
    turns: DataFrame,
    target_role: str = "assistant",
    *,
    train_end_marker: bool = False,
    keep_unanswered: bool = False,
    share_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build one example per reply, with earlier turns as context and loss on that reply only.

    `turns` has `conv_id`, `turn`, `role` and `text`. The result has `conv_id`, `example` (0-based),
    `n_turns`, `is_last`, the formatted `text`, and the loss mask as the 0-based code point range
    [`loss_start`, `loss_end`). The mask includes the reply's end marker if `train_end_marker` is
    set. Turns after the last reply are dropped unless `keep_unanswered` is set, in which case a
    final example holds the whole conversation with an empty mask.

    Turns are ordered by `turn` (nulls last), with ties broken by role and text, and are not
    deduplicated. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input gives empty output. Nothing is
    truncated, so each conversation must fit in a single string, like its last example.

    The texts are shuffled once, before the expansion. Output size is quadratic in conversation
    length, so long conversations are salted: each shard produces about `share_bytes` of examples.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sharded_turns = _replicate_to_shards(
        turns.select("conv_id", "turn", role, text), target_role, share_bytes
    )
    sharded_turns = sharded_turns.withColumns(
        {
            "head": concat(lit(TURN_START), url_encode("role"), lit("\n")),
            "body": escape("text"),
        }
    )
    suffix = f"{TURN_END}\n"
    shard_keys = ["conv_id", "share", "shares"]
    turn_window = Window.partitionBy(*shard_keys).orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = sharded_turns.withColumns(
        {
            "n_turns": row_number().over(turn_window),
            "end": F.sum(length("head") + length("body") + len(suffix)).over(
                cumulative_window
            ),
            "closes": lead("role").over(turn_window).isNull(),
        }
    )

    is_reply = col("role") == target_role
    body_end = col("end") - len(suffix)
    loss_end = body_end + (len(TURN_END) if train_end_marker else 0)
    example_bounds = struct(
        "n_turns",
        "end",
        when(is_reply, body_end - length("body"))
        .otherwise(col("end"))
        .alias("loss_start"),
        when(is_reply, loss_end).otherwise(col("end")).alias("loss_end"),
    )
    ends_example = is_reply | (col("closes") & lit(keep_unanswered))
    formatted_turn = struct(
        "n_turns", concat("head", "body", lit(suffix)).alias("written")
    )
    conversations = turns_with_offsets.groupBy(*shard_keys).agg(
        array_join(sort_array(collect_list(formatted_turn))["written"], "").alias(
            "transcript"
        ),
        sort_array(collect_list(when(ends_example, example_bounds))).alias("cuts"),
    )
    examples = conversations.select(
        *shard_keys,
        "transcript",
        size("cuts").alias("examples"),
        posexplode("cuts").alias("example", "cut"),
    )
    return examples.where("example % shares = share").select(
        "conv_id",
        "example",
        "cut.n_turns",
        (col("example") == col("examples") - 1).alias("is_last"),
        left("transcript", col("cut.end").cast("int")).alias("text"),
        "cut.loss_start",
        "cut.loss_end",
    )


def _replicate_to_shards(
    turns: DataFrame, target_role: str, share_bytes: int
) -> DataFrame:
    """Replicate each turn to every shard (`share`) of its conversation; most have one shard."""
    reply_count = count_if(col("role") == target_role)
    total_bytes = F.sum(
        octet_length("role") + octet_length("text") + len(TURN_START + TURN_END)
    )
    num_shards = least(
        reply_count, ceil(total_bytes / 2 * reply_count / share_bytes)
    ).alias("shares")
    shard_counts = turns.groupBy(col("conv_id").alias("long_id")).agg(num_shards)
    long_conversations = store_aggregate(
        shard_counts.where("shares > 1"), "long-conversations"
    )
    return (
        turns.join(
            long_conversations, col("conv_id").eqNullSafe(col("long_id")), "left"
        )
        .fillna(1, "shares")
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    )


def escape(text: Column | str) -> Column:
    """Escape text so that it cannot be parsed as a turn marker."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column | str) -> Column:
    """Reverse `escape`, restoring the exact original text."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(transcript: Column | str) -> Column:
    """Parse a formatted transcript into an array of turns (`role`, `text`)."""

    def parse_turn(formatted_turn: Column) -> Column:
        header = substring_index(formatted_turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            unescape(substr(formatted_turn, length(header) + 2)).alias("text"),
        )

    return transform(
        array_remove(split(transcript, rf"{re.escape(TURN_END)}\n"), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start, end = (col(name).cast("int") for name in ("loss_start", "loss_end"))
    return unescape(substr("text", start + 1, end - start))
