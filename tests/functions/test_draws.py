"""Tests for the distributions and partition independence of keyed random numbers."""

import pytest

from modelyard.functions.draws import KeyedRandom
from tests.support import assert_rows


def test_draws_have_expected_moments_and_are_uncorrelated(spark):
    rng = KeyedRandom(["id"], seed=1)
    columns_means_variances = [
        (rng.uniform("a", 2, 8), 5, 3),
        (rng.normal("b", 10, 2), 10, 4),
        (rng.exponential("c", 5), 5, 25),
        (rng.poisson("d", 15), 15, 15),
        (rng.choice("e", 4), 1.5, 1.25),
        (rng.bernoulli("f", 0.3), 0.3, 0.21),
    ]
    columns, means, variances = zip(*columns_means_variances)
    sample = spark.range(50_000).select(*columns).toDF(*"abcdef").toPandas()
    assert list(sample.mean()) == pytest.approx(means, rel=0.03)
    assert list(sample.var()) == pytest.approx(variances, rel=0.05)
    assert (sample.corr().abs() > 0.02).sum().sum() == len(columns)


def test_draws_depend_only_on_key_and_seed(spark):
    draw = KeyedRandom(["id"], seed=1).uniform("a")
    df = spark.range(100)
    assert_rows(df.repartition(7).select("id", draw), df.select("id", draw))
    assert df.where(draw == KeyedRandom(["id"], seed=2).uniform("a")).isEmpty()
