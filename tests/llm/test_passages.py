"""Tests that passage deduplication removes only repeated passages. All texts are synthetic."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.passages import (
    ChunkingConfig,
    chunk_digests,
    drop_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.made_up import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows


def digests(text):
    return set(chunk_digests(text.encode(), ChunkingConfig())[0])


def test_gear_hash_matches_recurrence():
    data = np.frombuffer(random_text(50, "gear").encode(), np.uint8)
    rolling_hash, expected = 0, []
    for position in range(len(data)):
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(data[position : position + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = random_text(1_000, "before")
    suffix = random_text(1_000, "after")
    original = digests(f"{prefix} {suffix}")
    assert (
        0
        < len(original - digests(f"{prefix} inserted {suffix}"))
        < 15
        < len(original) / 20
    )


@settings(max_examples=300)
@given(st.integers(), st.integers(0, 40), st.integers(0, 40))
def test_texts_with_common_51_word_passage_share_a_digest(
    seed, prefix_words, suffix_words
):
    passage = " ".join(
        random.Random(seed).choices(["a", "I", "of", "the", "wording"], k=51)
    )
    left, right = (
        f"{random_text(prefix_words, n)} {passage} {random_text(suffix_words, -n)}"
        for n in (1, 2)
    )
    assert digests(left) & digests(right)


def test_keeps_repeated_passage_only_in_first_document(spark, any_size):
    passage = random_text(120, "passage")
    phrase = random_text(24, "phrase")
    texts = {
        n: f"{random_text(30 + n, n)} {passage}\n{random_text(40, -n)}"
        for n in range(1, 30)
    }
    texts |= {
        n: f"{random_text(50, n)} {phrase} {random_text(50, -n)}" for n in range(30, 40)
    }
    rows = remove_repeated_passages(make_documents(spark, texts.items())).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for doc_id, text, removed_chars, spans in rows:
        original = texts[doc_id]
        if not 1 < doc_id < 30:
            assert (text, removed_chars, spans) == (original, 0, [])
            continue
        ((start, length),) = spans
        assert (
            text == original[:start] + original[start + length :]
            and removed_chars == length
        )
        removed = original[start : start + length].strip()
        assert removed in passage and len(removed.split()) >= 120 - 26


def test_preserves_edge_case_rows_and_drops_full_duplicates(spark):
    text = random_text(100, "text")
    long_text = random_text(100_000, "long")
    passage = random_text(60, "twice")
    cjk_text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5000), k=200)))
    unchanged = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, f"{passage} {passage}"),
    ]
    unchanged += [
        (5, long_text),
        (6, "short copy"),
        (7, "short copy"),
        (8, cjk_text),
        (9, "other text"),
    ]
    duplicates = [
        (9, text.replace(" ", "\n")),
        (10, long_text),
        (10, long_text),
        (11, cjk_text),
    ]
    df = with_conflicting_columns(
        make_documents(spark, unchanged + duplicates), "row spans version"
    )
    assert_rows(
        drop_repeated_passages(df), [(*row, *["extra"] * 3) for row in unchanged]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_removal_udf_appears_once_in_query_plan(spark, capsys):
    drop_repeated_passages(
        make_documents(spark, [(1, random_text(60, 1)), (2, random_text(60, 1))])
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
