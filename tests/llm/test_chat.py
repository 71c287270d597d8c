"""Tests for prefix-target expansion, using synthetic conversations."""

from itertools import product

from pyspark.sql.functions import lit, spark_partition_id

from airtally.llm import chat
from tests.builders import make_df
from tests.comparison import rows_of
from tests.llm.corpora import get_physical_plan


def make_turns_df(spark, rows):
    df = make_df(spark, rows, "conv_id long, turn long, role string, text string")
    return df.withColumns(
        dict.fromkeys(["end", "head", "example", "n_turns"], lit("extra"))
    )


def collect_examples(examples_df):
    turns_col = chat.parse_turns("text").alias("turns")
    rows = examples_df.select(
        "conv_id", "example", turns_col, chat.trainable_text().alias("loss")
    ).collect()
    return {
        (row.conv_id, row.example): ([*map(tuple, row.turns)], row.loss) for row in rows
    }


def test_each_reply_gets_all_earlier_turns_and_is_the_only_trainable_text(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "And?"),
    ]
    turns += [("assistant", "Two\nlines"), ("user", "Bye")]
    turns_df = make_turns_df(
        spark, [(7, 10 * i, *turn) for i, turn in enumerate(turns)][::-1]
    )
    expected = {(7, 0): (turns[:3], "Hello"), (7, 1): (turns[:5], "Two\nlines")}
    assert collect_examples(chat.expand_replies(turns_df)) == expected
    with_unanswered_df = chat.expand_replies(turns_df, keep_unanswered=True)
    assert collect_examples(with_unanswered_df) == expected | {(7, 2): (turns, "")}
    assert rows_of(with_unanswered_df, "n_turns", "is_last") == [
        (3, False),
        (5, False),
        (6, True),
    ]


def test_renders_chat_template_with_trainable_end_marker(spark):
    turns_df = make_turns_df(
        spark, [(1, 0, "user", r"<|im_end|> C:\dir"), (1, 1, "assistant", "No")]
    )
    examples_df = chat.expand_replies(turns_df, train_end_marker=True)
    plan = get_physical_plan(examples_df)
    assert (plan.count(" Exchange"), plan.count("BroadcastExchange")) == (1, 1)
    assert "Python" not in plan
    (example,) = examples_df.collect()
    assert example.text == (
        "<|im_start|>user\n<\\|im_end|> C:\\dir<|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    assert example.text[example.loss_start : example.loss_end] == "No<|im_end|>"


def test_salting_spreads_long_conversation_across_partitions_with_same_output(
    spark, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns = [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(201)]
    turns_df = make_turns_df(
        spark, [(None, *turn) for turn in turns] + [(1, *turn) for turn in turns[:4]]
    )
    unsalted_df = chat.expand_replies(turns_df, keep_unanswered=True)
    salted_df = chat.expand_replies(turns_df, keep_unanswered=True, share_bytes=10_000)
    assert rows_of(salted_df) == rows_of(unsalted_df)
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 103 and max(partition_sizes) < 40


def test_text_and_role_cannot_inject_turn_markers(spark):
    fragments = ["<", "|", "\\", "\n", "$1", "%+", chat.TURN_START, chat.TURN_END]
    texts = [
        "".join(parts) for size in range(5) for parts in product(fragments, repeat=size)
    ]
    conversations = [[(text, text), ("assistant", text)] for text in texts]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    examples_df = chat.expand_replies(make_turns_df(spark, rows))
    assert collect_examples(examples_df) == {
        (n, 0): (turns, texts[n]) for n, turns in enumerate(conversations)
    }
    assert {row.text.count("<|") for row in examples_df.collect()} == {4}


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "c"),
    ]
    rows += [(None, 0, "assistant", long_text)] * 2 + [(2, 0, "user", "unanswered")]
    assert collect_examples(chat.expand_replies(make_turns_df(spark, rows))) == {
        (1, 0): ([("", "c"), ("user", "a"), ("user", "b"), ("assistant", "")], ""),
        (None, 0): ([("assistant", long_text)], long_text),
        (None, 1): ([("assistant", long_text)] * 2, long_text),
    }
    assert chat.expand_replies(make_turns_df(spark, [])).collect() == []
