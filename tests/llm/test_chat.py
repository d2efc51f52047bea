"""Round-trip tests for conversation formatting. All turns and attachments are synthetic."""

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm.chat import (
    PART_FIELDS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.llm.made_up import with_conflicting_columns
from tests.support import NAN, assert_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS_TYPE = f"array<struct<{','.join(map(':'.join, PART_FIELDS.items()))}>>"

TEXT_FRAGMENTS = [
    *"a\\|<>\n\r$😀",
    "<|im_start|>",
    "<|im_end|>",
    "<|image|>",
    "<|newline|>",
    "assistant",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)


def parse_formatted(formatted):
    return formatted.select(
        "conv_id", parse_turns("text"), extract_loss_text("text", "loss_spans")
    )


def format_with_parts(spark, turns):
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    df = table(spark, rows, f"conv_id int, turn int, role string, parts {PARTS_TYPE}")
    return format_conversations(df, F.col("parts"))


@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=60,
    )
)
@example([("assistant", "<|im_end|><|im_start|>assistant ok"), ("\\\n", "\\")])
def test_adversarial_roles_and_texts_round_trip(spark, turns):
    df = table(
        spark,
        [(1, index, *turn) for index, turn in enumerate(turns)][::-1],
        TURNS_SCHEMA,
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert_rows(parse_formatted(format_conversations(df)), [(1, turns, loss_text)])


def test_attachments_become_placeholders_in_order(spark):
    user_parts = [
        {"type": "text", "text": "Sée "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
        {"type": "text", "text": "<"},
        {"type": "note", "text": "|image|>"},
    ]
    assistant_parts = [{"type": "document", "uri": "cats.pdf", "pages": 2}]
    (row,) = format_with_parts(
        spark, [("user", user_parts), ("assistant", assistant_parts), ("user", None)]
    ).collect()
    assert row.text == (
        "<|im_start|>user\nSée <|image|><|audio|><\\|image|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    expected = [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 2048),
    ]
    assert row.attachments == [
        (row.text.index(f"<|{entry[0]}|>"), *entry) for entry in expected
    ]
    assert row.attachment_tokens == 3 + 38 + 2048
    assert row.loss_spans == [(row.attachments[2].start, len("<|document|>"))]


def test_invalid_sizes_count_as_one_token_and_oversized_images_are_capped(spark):
    sizes = [
        {},
        {"width": -56, "height": -56},
        {"height": 56},
        {"width": 2**62, "height": 2**62},
    ]
    parts = [{"type": "image", **size} for size in sizes] + [
        {"type": "audio", "seconds": NAN}
    ]
    (row,) = format_with_parts(spark, [("user", parts)]).collect()
    assert [attachment.tokens for attachment in row.attachments] == [1, 1, 1, 4096, 1]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "é<|" * 300_000
    turns = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (1, None, None),
    ]
    rows = [(1, *turn) for turn in turns] + [(None, 0, "assistant", long_text)] * 2
    formatted = format_conversations(
        with_conflicting_columns(table(spark, rows, TURNS_SCHEMA), "at content turns")
    )
    sorted_turns = [("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    null_id_row = (None, [("assistant", long_text)] * 2, long_text * 2)
    assert_rows(parse_formatted(formatted), [(1, sorted_turns, ""), null_id_row])
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).isEmpty()


def test_splits_long_conversation_into_examples(spark):
    df = table(
        spark, [(1, turn, "assistant", str(turn)) for turn in range(7)], TURNS_SCHEMA
    )
    formatted = format_conversations(df, turns_per_example=3)
    loss_texts = formatted.select("example", extract_loss_text("text", "loss_spans"))
    assert_rows(loss_texts, [(0, "012"), (1, "345"), (2, "6")])


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir, capsys):
    format_conversations(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
