"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression on text statistics gives each document a log-likelihood ratio (its
evidence). This evidence updates a prior derived from the document's location: the corpus informs
the host, the host's other paths inform the path, and the path's other documents inform the
document. Each level is shrunk towards its parent, with a strength estimated from the variance
between hosts, or between paths within a host. Sparse sites therefore fall back to the corpus
prior, and no document's evidence is counted twice.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName, as_column
from modelyard.llm.texts import map_texts
from modelyard.operators.joins import salted_join
from modelyard.workspace import Save, materialize, scratch_tables

# Bytes are counted per class. All other bytes, such as those of accented letters, share one class.
_BYTE_CLASSES = (string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation)
_CLASS_OF_BYTE = np.array(
    [
        sum(i for i, chars in enumerate(_BYTE_CLASSES, 1) if chr(b) in chars)
        for b in range(256)
    ]
)

_REG_PARAM = 1e-4
_MAX_EVIDENCE = 30.0
_MIN_RATE = 1e-6

# Prior strength is a pseudo-count of documents, between 1 and this value.
_MAX_PRIOR_STRENGTH = 1e6


def shape_features(text: bytes) -> list[float]:
    """Compute language-independent character, length and repetition features for a text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    class_fractions = np.bincount(_CLASS_OF_BYTE, counts) / max(len(text), 1)
    words, lines = text.split(), text.splitlines()
    n_words = max(len(words), 1)
    log_words = math.log1p(len(words))
    lengths = np.fromiter(map(len, words), np.int64)
    return [
        *np.sqrt(class_fractions).tolist(),
        log_words,
        1 / (1 + log_words),
        math.log1p(lengths.sum() / n_words),
        np.count_nonzero(lengths <= 3) / n_words,
        len(set(words)) / n_words,
        (
            len(set(zip(words, words[1:], words[2:]))) / max(len(words) - 2, 1)
            if words[2:]
            else 1.0
        ),
        len(set(lines)) / max(len(lines), 1),
    ]


def _log_odds(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    return F.log(clipped / (1 - clipped))


def _posterior_probability(prior: Column, evidence: Column) -> Column:
    return 1 / (1 + F.exp(-evidence - _log_odds(prior)))


def _fit_evidence(train_df: DataFrame) -> tuple[Column, float]:
    """Return the fitted log-likelihood ratio over ``features`` and the smoothed positive rate."""
    n_pos, total = train_df.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    prior = (n_pos + 1) / (total + 2)
    if n_pos in (0, total):
        return F.lit(0.0), prior
    vectors_df = train_df.select("label", array_to_vector("features").alias("features"))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(vectors_df)
    terms = (
        weight * F.col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray())
    )
    evidence = sum(terms, F.lit(model.intercept - math.log(n_pos / (total - n_pos))))
    return (
        F.least(F.greatest(evidence, F.lit(-_MAX_EVIDENCE)), F.lit(_MAX_EVIDENCE)),
        prior,
    )


def _prior_strength(groups_df: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the method of moments.

    Under a beta-binomial model, the groups' overdispersion around their parent's rate is
    proportional to ``1 / (strength + 1)``.
    """
    size = F.col("size").cast("double")
    good = F.col("good")
    total, dof = F.sum(size), F.count("*") - 1
    variance = F.sum(good) / total * (1 - F.sum(good) / total)
    sum_of_squares = F.sum(good * good / size) - F.sum(good) ** 2 / total
    parent_stats_df = groups_df.groupBy(*parent_cols).agg(
        (sum_of_squares - dof * variance).alias("excess"),
        (variance * (total - F.sum(size * size) / total - dof)).alias("greatest"),
    )
    excess, max_excess = parent_stats_df.agg(F.sum("excess"), F.sum("greatest")).first()
    if not max_excess or excess <= max_excess / _MAX_PRIOR_STRENGTH:
        return _MAX_PRIOR_STRENGTH
    return max(max_excess / excess - 1, 1.0)


def _smoothed_rate(
    good: Column, size: Column, prior: Column, strength: float
) -> Column:
    return (good + strength * prior) / (size + strength)


def _site_posteriors(
    scored_df: DataFrame, prior: float, save: Save
) -> tuple[DataFrame, float]:
    """Return counts, prior and rates per ``site`` (host and path), and the path prior strength."""
    good, size = F.col("good"), F.col("size")
    probability = _posterior_probability(F.lit(prior), F.col("evidence"))
    agg_exprs = F.sum(probability).alias("good"), F.count("*").alias("size")
    paths = save(scored_df.groupBy("host", "site").agg(*agg_exprs))
    hosts = save(
        paths.groupBy("host").agg(F.sum(good).alias("good"), F.sum(size).alias("size"))
    )
    host_strength = _prior_strength(hosts, [])
    path_strength = _prior_strength(paths, ["host"])

    joined_df = salted_join(
        paths, hosts.toDF("host", "host_good", "host_size"), ["host"]
    )
    host_good = F.col("host_good")
    host_size = F.col("host_size")
    path_prior = _smoothed_rate(
        host_good - good, host_size - size, F.lit(prior), host_strength
    )
    posteriors_df = joined_df.select(
        "site",
        good,
        size,
        path_prior.alias("path_prior"),
        _smoothed_rate(host_good, host_size, F.lit(prior), host_strength).alias(
            "host_rate"
        ),
        _smoothed_rate(good, size, path_prior, path_strength).alias("path_rate"),
    )
    return save(posteriors_df), path_strength


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    label_col: str = "quality",
    threshold: float = 0.5,
) -> DataFrame:
    """Estimate the probability that each document is high quality, training on all ``labels``.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a 0/1 ``label_col``.
    For web pages, derive ``host`` and ``path`` with :mod:`modelyard.llm.urls`. The result has
    ``doc_id``, ``score``, ``kept`` (``score >= threshold``), the text's ``evidence``,
    ``host_rate`` and ``path_rate``.

    Null text is treated as empty, and long text is not truncated. A null host or path forms its
    own group. Null labels and labels with unknown or null ids are ignored, and labels are
    deduplicated. Unless both classes are present, the evidence is zero and every score is the
    smoothed positive rate. Duplicate rows each get a result, and other columns are ignored.
    """
    site_key = [
        F.array(as_column(part).cast("string")).cast("string") for part in (host, path)
    ]
    features_df = documents.select(
        "doc_id",
        F.xxhash64(site_key[0]).alias("host"),
        F.xxhash64(*site_key).alias("site"),
        map_texts(shape_features, "text", "array<float>").alias("features"),
    )
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    with scratch_tables(documents.sparkSession) as save:
        features_df = save(features_df)
        train_df = features_df.join(valid_labels.distinct(), "doc_id").select(
            "label", "features"
        )
        evidence, prior = _fit_evidence(save(train_df))
        scored_df = save(
            features_df.select("doc_id", "host", "site", evidence.alias("evidence"))
        )
        sites_df, strength = _site_posteriors(scored_df, prior, save)

        others_good = F.col("good") - _posterior_probability(
            F.lit(prior), F.col("evidence")
        )
        doc_prior = _smoothed_rate(
            others_good, F.col("size") - 1, F.col("path_prior"), strength
        )
        score = _posterior_probability(doc_prior, F.col("evidence"))
        return materialize(
            salted_join(scored_df, sites_df, ["site"]).select(
                "doc_id",
                score.alias("score"),
                (score >= threshold).alias("kept"),
                "evidence",
                "host_rate",
                "path_rate",
            )
        )
