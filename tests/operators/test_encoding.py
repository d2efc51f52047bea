"""Tests for vocabulary fitting, label encoding and one-hot encoding."""

from hypothesis import example, given
from hypothesis import strategies as st

from modelyard.operators.encoding import encode, fit_vocabulary, with_one_hot_flags
from tests.support import assert_rows, table


@given(st.lists(st.none() | st.text(max_size=3), min_size=40))
@example(
    ["\uffff", "\U0001f600", "é", "e\u0301", "", " ", "B", "a", None, "a", '"', "\\"]
)
def test_label_encoding_follows_code_point_order(spark, any_size, words):
    codes = {word: code for code, word in enumerate(sorted(set(words) - {None}))}
    df = table(spark, enumerate(words), "id int, word string")
    encoded_df = encode(df, fit_vocabulary(df, ["word"]), ["word"])
    assert_rows(
        encoded_df, [(row_id, codes.get(word, -1)) for row_id, word in enumerate(words)]
    )


def test_encoding_is_noop_without_string_columns(spark):
    df = spark.range(3)
    assert_rows(encode(df, fit_vocabulary(df, []), []), df)


def test_one_hot_drops_first_category_of_each_column(spark):
    columns = ["many", "single", "none"]
    rows = [(word, "only", None) for word in ("a", "b", "c", None)]
    df = table(spark, rows, "many string, single string, none string")
    encoded_df = with_one_hot_flags(df, fit_vocabulary(df, columns), columns)
    assert_rows(
        encoded_df.select("many", "flags", "flags_set"),
        [
            ("a", [0, 0], []),
            ("b", [1, 0], ["many_b"]),
            ("c", [0, 1], ["many_c"]),
            (None, [0, 0], []),
        ],
    )
