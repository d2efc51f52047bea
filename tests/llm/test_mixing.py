"""Tests that mixing meets its targets with exponentially tilted rates. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from modelyard.llm import jobs, mixing
from modelyard.llm.mixing import mix_sources, plan_mix, round_rates, source_targets
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows, table

SCHEMA = "doc_id bigint, source string, text string"


def test_redistributes_shortfall_to_other_sources():
    sizes = np.array([10.0, 90, 900, 0, 50])
    weights = np.array([3.0, 1, 2, 3, 0])
    assert list(source_targets(sizes, weights, 1_000, 3)) == [30, 270, 700, 0, 0]
    assert list(source_targets(sizes, weights, 9_000, 3)) == [30, 270, 2_700, 0, 0]


def test_rounding_preserves_total_and_is_unbiased():
    rng = np.random.default_rng(0)
    word_counts = rng.integers(1, 500, 200)
    rates = rng.uniform(0, 3, 200)
    rounded = np.array(
        [round_rates(rates, word_counts, rng.random(200)) for _ in range(400)]
    )
    assert np.abs(rounded - rates).max() < 1
    assert np.abs(rounded @ word_counts - rates @ word_counts).max() < 20
    assert np.abs(rounded.mean(axis=0) - rates)[word_counts > 30].max() < 0.15


def test_sample_corpus_mix_meets_targets(spark, medium_dir):
    documents = pd.read_parquet(f"{medium_dir}/documents.parquet")
    plan = jobs.source_mix(spark, medium_dir).toPandas().merge(documents)
    assert list(plan["size"]) == [len(text.encode().split()) for text in plan.text]
    assert len(plan) == len(documents) and (plan.taken <= 3 * plan["size"]).all()
    weights = np.resize([1, 2, 3], plan.source.nunique())
    for weight, (_, group) in zip(weights / weights.sum(), plan.groupby("source")):
        (target,) = group.target.unique()
        assert target == pytest.approx(weight * plan["size"].sum())
        assert set(group.source_size) == {group["size"].sum()}
        assert group.rate @ group["size"] == pytest.approx(target, rel=1e-5)
        assert group.taken.sum() == pytest.approx(target, rel=0.01)
        tilts = (np.log(group.rate) / group["size"])[group.rate < 3]
        assert list(tilts) == pytest.approx([tilts.mean()] * len(tilts))


@pytest.mark.parametrize(("share", "max_copies"), [(1.0, 3), (0.5, 1), (2.99, 3)])
def test_batched_rounding_of_skewed_source_is_independent_of_partitioning(
    spark, monkeypatch, share, max_copies
):
    monkeypatch.setattr(mixing, "LOT_DOCUMENTS", 50)
    rng = random.Random(0)
    rows = [
        (n, "hot" if n % 4 else "cold", "w " * rng.randint(1, 99)) for n in range(600)
    ]
    df = table(spark, rows, SCHEMA)
    weights = {"hot": 1, "cold": 1}
    plan = plan_mix(df, weights, share, max_copies).toPandas()
    for _, group in plan.groupby("source"):
        assert group.taken.sum() == pytest.approx(group.target.max(), rel=0.01)
    mixed_df = mix_sources(df.repartition(5), weights, share, max_copies)
    assert Counter(row[0] for row in mixed_df.collect()) == Counter(
        plan.doc_id.repeat(plan.copies)
    )
    assert plan.copies.max() <= max_copies


def test_handles_edge_case_rows(spark):
    long_text = "w " * 300_000
    documents = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, "z", "c"),
        (2, "z", None),
        (3, "é", ""),
    ]
    documents = with_conflicting_columns(
        table(spark, [*documents, (1, "A", long_text)], SCHEMA),
        "size copies row version",
    )
    plan = plan_mix(documents, jobs.rising_weights).drop("source", "rate", "copies")
    duplicate_row = (1, 2, 4, 12.0, 6)
    empty_rows = [(2, 0, 1, 3.0, 0), (3, 0, 0, 0.0, 0)]
    long_row = (1, 300_000, 300_000, 299_990.0, 300_000)
    assert_rows(
        plan,
        [duplicate_row, duplicate_row, (None, 1, 1, 3.0, 3), *empty_rows, long_row],
    )

    mixed_df = mix_sources(documents, {None: 1, "é": 1})
    assert mixed_df.columns == documents.columns
    assert_rows(
        mixed_df.select("text", "copies"), [("a b", "extra")] * 6 + [("", "extra")]
    )


def test_accepts_empty_input_and_rejects_too_many_sources(spark):
    assert plan_mix(table(spark, [], SCHEMA), jobs.rising_weights).isEmpty()
    with pytest.raises(ValueError, match="sources"):
        plan_mix(
            table(spark, [(1, "a", "x"), (2, "b", "y")], SCHEMA), {}, max_sources=1
        )
