"""Tests for near-duplicate clustering against a brute-force reference. All texts are synthetic."""

import re
from itertools import combinations

import pandas as pd
import pytest

from modelyard.llm import jobs, tiles
from modelyard.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from tests.llm.made_up import (
    make_documents,
    least_reachable,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def brute_force_clusters(texts, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left, right):
        if not 0 < 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            return False
        overlap = len(left & right)
        return 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    cluster_ids = least_reachable(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_sample_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").text
    assert_rows(
        jobs.near_duplicate_documents(spark, medium_dir),
        brute_force_clusters(texts.to_dict(), 2),
    )


def test_handles_threshold_boundaries_short_texts_and_edge_cases(spark):
    ten_shingles = "a b c d e f g h i j k"
    words = random_words(60_000, "long")
    texts = [
        ten_shingles,
        ten_shingles[:-4],
        ten_shingles[6:],
        "ONE",
        "one\n",
        "É",
        "é",
        "a b",
        "a b",
        None,
        "",
        " \t",
    ]
    texts += [" ".join(words), " ".join(words[:55_000]), " ".join(words[:30_000])]
    expected = brute_force_clusters(dict(enumerate(texts)), 2)
    assert [row[2] for row in expected[:3]] == [0, 0, 2]

    duplicates = [(1, texts[1]), (None, ten_shingles), (20, "x y"), (20, "one")]
    df = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), *duplicates]), "id kept signature"
    )
    expected += [
        expected[1],
        (None, 10, None, True),
        (20, 1, 3, False),
        (20, 1, 3, False),
    ]
    assert_rows(near_duplicate_groups(df, MinHash(shingle_words=2)), expected)


def test_finds_pairs_not_involving_first_bucket_member(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_ROWS", 4)
    prefix = random_text(100, "common")
    sliding_words = random_words(150, "drifting")
    texts = {n: f"{prefix} {random_text(20, n)}" for n in range(40)}
    texts |= {100 + n: f"{prefix} {random_text(20, n)} more" for n in range(20, 40)}
    texts |= {200 + n: " ".join(sliding_words[8 * n : 8 * n + 100]) for n in range(7)}
    high_collision_config = MinHash(shingle_words=2, bands=12, band_rows=1)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts.items()), high_collision_config
    )
    assert_rows(groups_df, brute_force_clusters(texts, 2))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = random_text(200, "kept")
    rows = [
        (2, text),
        (2, text),
        (5, f"{text} end"),
        (7, None),
        (None, text),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows), "row kept")
    )
    assert_rows(
        deduplicated_df, [(*row, "extra", "extra") for row in (rows[0], *rows[3:])]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="percent"):
        MinHash(percent=101)
