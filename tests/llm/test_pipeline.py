"""Tests for the corpus pipeline stages, using synthetic documents with known data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from modelyard.workspace import materialize
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.support import table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
OTHER_SYLLABLES = "sch ein ung ich ber keit ach öst".split()


@pytest.fixture(scope="module")
def results(spark):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    passage = random_text(80, "passage")
    texts = {n: random_text(150, n) for n in range(20)}
    texts |= {n: random_text(150, n, OTHER_SYLLABLES) for n in range(20, 40)}
    texts |= {50: None, 51: "", 52: "404", 53: texts[0], 54: f"{texts[1]} again"}
    texts |= {
        n: f"{random_text(90, n)} {passage} {random_text(90, -n)}" for n in (60, 61)
    }
    texts |= {62: random_text(30_000, "long"), None: random_text(50, "no id")}
    rows = [
        (
            doc_id,
            text,
            {0: "en", 1: "de"}.get(index // 20),
            ("a", "b", None)[index % 3],
            None,
        )
        for index, (doc_id, text) in enumerate(texts.items())
    ]
    df = with_conflicting_columns(
        table(spark, [*rows, rows[2]], SCHEMA), "row score size version"
    )
    outputs = {"input": df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, "unused"))
        outputs[name] = df.collect()
    return outputs


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(results):
    *columns, _ = (tuple(rows[0].asDict()) for rows in results.values())
    assert len(set(columns)) == 1


def test_language_id_drops_only_unidentified_documents(results):
    assert ids(results["input"]) - ids(results["language_id"]) == Counter([50, 51, 52])


def test_near_dedup_keeps_one_document_per_cluster(results):
    assert ids(results["language_id"]) - ids(results["near_dedup"]) == Counter(
        [2, 53, 54]
    )


def test_substring_dedup_removes_only_second_occurrence(results):
    before = {row.doc_id: row.text for row in results["near_dedup"]}
    after = results["substring_dedup"]
    assert [row.doc_id for row in after if row.text != before[row.doc_id]] == [61]
    assert len(after) == len(before) and all(
        row.n_chars == len(row.text) for row in after
    )


def test_mixing_upsamples_documents_and_every_copy_is_packed(results):
    assert max(ids(results["mixing"]).values()) == 3
    assert ids(chunk for chunk in results["packing"] if chunk.start == 0) == ids(
        results["mixing"]
    )


def test_empty_corpus_returns_no_chunks(spark, tables):
    tables.add("documents", [])
    assert corpus_pipeline.run(spark, tables.dir).isEmpty()
