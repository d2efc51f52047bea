"""Tests for fingerprint similarity on edited and unrelated texts. All texts are synthetic."""

import pytest

from modelyard.llm.fingerprints import (
    fingerprint_similarity,
    piecewise_hash,
    with_fingerprints,
)
from tests.llm.made_up import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows, table


def hash_similarities(spark, pairs):
    df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    return [
        value
        for _, value in sorted(
            df.select("n", fingerprint_similarity("a", "b")).collect()
        )
    ]


def text_similarities(spark, pairs):
    return hash_similarities(
        spark, [[piecewise_hash(text.encode()) for text in pair] for pair in pairs]
    )


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    cases = {
        ("4:ABCD:XY", "4:ABD:Z"): 0.75,
        ("4:ABCD:XY", "8:XZ:Q"): 0.5,
        ("8:XZ:Q", "4:ABCD:XY"): 0.5,
        ("4:AB:AB", "16:AB:AB"): 0.0,
        ("2::", "2::"): 1.0,
        ("2::", "2:A:A"): 0.0,
        ("2:A:A", None): None,
    }
    assert hash_similarities(spark, cases) == list(cases.values())


@pytest.mark.parametrize("length", [60, 1_000, 200_000])
def test_edits_at_any_position_slightly_reduce_similarity(spark, length):
    text = random_text(length, "text")
    extra = random_text(length // 8, "extra")
    middle = len(text) // 2
    edited = [
        extra + text,
        text[:middle] + extra + text[middle:],
        text[: -len(extra)] + extra,
    ]
    *edited_scores, unrelated_score = text_similarities(
        spark, [(text, other) for other in (*edited, random_text(length, "other"))]
    )
    assert all(0.7 < score < 1 for score in edited_scores) and unrelated_score < 0.2


@pytest.mark.parametrize("unit", ["a", "\0", "ab ", random_text(30, "line")])
def test_fingerprint_length_is_bounded_for_repetitive_text(unit):
    assert len(piecewise_hash(unit.encode() * 20_000)) < 530


def test_handles_nulls_empty_text_and_duplicates(spark):
    documents = [(1, None), (2, ""), (None, "é"), (None, "é")]
    df = with_conflicting_columns(make_documents(spark, documents), "fingerprint")
    char_hash = piecewise_hash("é".encode())
    expected = [
        (1, None, "2::"),
        (2, "", "2::"),
        (None, "é", char_hash),
        (None, "é", char_hash),
    ]
    assert_rows(with_fingerprints(df), expected)
    assert with_fingerprints(make_documents(spark, [])).isEmpty()
