"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) on hashed byte
n-grams. An SVM for two related languages is trained on only those two, so it learns the features
that distinguish them rather than those that distinguish their family from others.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.draws import KeyedRandom
from modelyard.llm.shipping import broadcast_model
from modelyard.llm.texts import map_texts
from modelyard.workspace import create_local_df, staged

UNDETERMINED = "und"

# Closely related languages, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_BYTES_AT_ONCE = 1 << 20
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)

# Each training text is augmented with excerpts of these word counts, to handle short inputs.
_EXCERPT_WORDS = (1, 1, 2, 2, 3, 5, 8, 20)

# Texts from both classes are also blended at this ratio, so that mixed-language text is
# classified as its dominant language.
_PRIMARY_TEXT_WEIGHT = 0.7

_PENALTY = 2.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Sigmoid slope mapping a margin to a confidence: 0.5 at the decision boundary, 0.98 at margin 1.
_CONFIDENCE_SCALE = 4.0

# A sparse vector as (indices, values).
Features = tuple[np.ndarray, np.ndarray]


def gram_features(text: bytes) -> Features:
    """Return the square roots of a text's relative n-gram frequencies as a sparse unit vector."""
    words = (
        text.decode(errors="replace").lower().encode().translate(_LETTERS_ONLY).split()
    )
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = 0
    for start in range(0, len(data), _BYTES_AT_ONCE):
        chunk = data[start : start + _BYTES_AT_ONCE + _MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        ngrams = [chunk]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[offset:])
        hashes = (
            np.concatenate([ngram[:_BYTES_AT_ONCE] for ngram in ngrams])
            * _NGRAM_HASH_BASE
        )
        counts += np.bincount(
            hashes >> (32 - _FEATURE_BITS), minlength=1 << _FEATURE_BITS
        )
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


def fit_svm(examples: Sequence[Features], labels: np.ndarray) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss, using dual coordinate descent.

    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    The examples are sparse unit vectors, and ``labels`` holds 1 or -1 for each.
    """
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(examples))
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = labels[i] * (weights[indices] @ values) - 1 + ridge * duals[i]
            step = max(-duals[i], -gradient / (1 + ridge))
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights.astype(np.float32)


def _vote_one_vs_one(count: int, margins: np.ndarray) -> tuple[int, float]:
    """Return the top-voted class out of ``count``, and a confidence based on its minimum margin.

    ``margins`` follows the order of ``combinations``. Ties go to the larger minimum margin.
    """
    if count == 1:
        return 0, 1.0
    scores = [[] for _ in range(count)]
    for (left, right), margin in zip(
        itertools.combinations(range(count), 2), margins.tolist()
    ):
        scores[left].append(margin)
        scores[right].append(-margin)
    best = max(
        range(count),
        key=lambda i: (sum(margin > 0 for margin in scores[i]), min(scores[i])),
    )
    return best, (1 + math.tanh(_CONFIDENCE_SCALE * min(scores[best]) / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, and SVM weight matrices with one column per class pair."""

    families: Sequence[Sequence[str]]
    between_families: np.ndarray
    within_family: Sequence[np.ndarray]

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and the product of both stages' confidences."""
        if not self.families:
            return UNDETERMINED, 0.0
        indices, values = gram_features(text)
        margins = values @ self.between_families.take(indices, axis=0)
        family, family_confidence = _vote_one_vs_one(len(self.families), margins)
        margins = values @ self.within_family[family].take(indices, axis=0)
        language, language_confidence = _vote_one_vs_one(
            len(self.families[family]), margins
        )
        return self.families[family][language], family_confidence * language_confidence


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _extract_examples(text: bytes) -> list[tuple[bytes, bytes]]:
    words = text.split()
    starts = (
        xxhash.xxh32_intdigest(text, seed) % len(words) for seed in itertools.count()
    )
    excerpts = (
        b" ".join(words[i : i + size]) for i, size in zip(starts, _EXCERPT_WORDS)
    )
    features = map(gram_features, (text, *excerpts))
    return [
        (indices.astype(np.uint16).tobytes(), values.tobytes())
        for indices, values in features
    ]


def _sample_examples(
    labelled: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Build examples from the ``limit`` distinct texts per language with the lowest random keys.

    A prefilter keeps only about twice that many, which avoids ranking all of a language's texts.
    """
    rates = (
        {"lang": lang, "rate": (2 * limit + 10) / count}
        for lang, count in counts.items()
    )
    rates_df = create_local_df(labelled.sparkSession, rates, "lang string, rate double")
    keyed = labelled.withColumn(
        "draw", KeyedRandom(["text"], seed=0).uniform("language sample")
    )
    candidates = (
        keyed.join(F.broadcast(rates_df), "lang").filter("draw < rate").distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    examples = map_texts(
        _extract_examples, "text", "array<struct<positions:binary,values:binary>>"
    )
    sampled = candidates.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return sampled.select("lang", "rank", examples.alias("examples"))


def _deserialize_features(example: Mapping[str, bytes]) -> Features:
    indices = np.frombuffer(example["positions"], np.uint16).astype(np.intp)
    return indices, np.frombuffer(example["values"], np.float32)


def _blend_features(primary: Features, other: Features) -> Features:
    """Blend two feature vectors to simulate a mixed text dominated by ``primary``."""
    frequencies = np.zeros(1 << _FEATURE_BITS, np.float32)
    for (indices, values), weight in (
        (primary, _PRIMARY_TEXT_WEIGHT),
        (other, 1 - _PRIMARY_TEXT_WEIGHT),
    ):
        frequencies[indices] += weight * values**2
    return np.flatnonzero(frequencies), np.sqrt(frequencies[frequencies > 0])


def _fit_pairwise_svm(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("rank", "ascending"), ("lang", "ascending")])
    labelled, full_texts = [], {1: [], -1: []}
    for label, serialized in zip(
        rows["sign"].to_pylist(), rows["examples"].to_pylist()
    ):
        full_text, *excerpts = map(_deserialize_features, serialized)
        labelled += [(example, label) for example in (full_text, *excerpts)]
        full_texts[label].append(full_text)
    rng = np.random.default_rng(0)
    for label, texts in full_texts.items():
        indices = rng.integers(len(full_texts[-label]), size=len(texts))
        labelled += [
            (_blend_features(text, full_texts[-label][i]), label)
            for text, i in zip(texts, indices)
        ]
    examples, labels = zip(*labelled)
    weights = fit_svm(examples, np.array(labels))
    return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})


def _iter_class_pairs(
    families: Sequence[Sequence[str]],
) -> Iterator[tuple[Sequence[str], Sequence[str]]]:
    yield from itertools.combinations(families, 2)
    for languages in families:
        yield from itertools.combinations(([language] for language in languages), 2)


def fit_language_model(
    documents: DataFrame,
    texts_per_side: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_machines: int = 2_000,
) -> LanguageModel:
    """Train a language classifier on rows with a non-null ``lang`` and a letter in ``text``.

    Each SVM is fitted in its own task, on about ``texts_per_side`` full texts per class. These are
    sampled by hash from the distinct texts, so duplicates, ids and row order have no effect. Each
    SVM takes 128 KiB. Raises ``ValueError`` if more than ``max_machines`` SVMs are needed.
    """
    labelled = documents.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_to_family = {
        lang: (name,) for name, members in families.items() for lang in members
    }
    counts_df = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.take(max_machines + 2))
    by_family = defaultdict(list)
    for language in sorted(counts):
        by_family[lang_to_family.get(language, language)].append(language)
    groups = list(by_family.values())
    pair_counts = [math.comb(len(classes), 2) for classes in (groups, *groups)]
    if sum(pair_counts) > max_machines:
        raise ValueError(
            f"over {max_machines} machines are needed; group the labels into families"
        )

    weights = np.zeros((1 << _FEATURE_BITS, sum(pair_counts)), np.float32)
    assignments = [
        {
            "lang": lang,
            "duel": pair_id,
            "sign": label,
            "quota": math.ceil(texts_per_side / len(langs)),
        }
        for pair_id, class_pair in enumerate(_iter_class_pairs(groups))
        for langs, label in zip(class_pair, (1, -1))
        for lang in langs
    ]
    schema = "lang string, duel int, sign int, quota int"
    assignments_df = create_local_df(documents.sparkSession, assignments, schema)
    with staged(_sample_examples(labelled, counts, texts_per_side)) as sample:
        train_df = sample.join(F.broadcast(assignments_df), "lang").filter(
            "rank <= quota"
        )
        svms = train_df.groupBy("duel").applyInArrow(
            _fit_pairwise_svm, "duel int, weights binary"
        )
        for pair_id, weight_bytes in svms.collect():
            weights[:, pair_id] = np.frombuffer(weight_bytes, np.float32)
    between, *within = map(
        np.ascontiguousarray, np.hsplit(weights, np.cumsum(pair_counts)[:-1])
    )
    return LanguageModel(groups, between, within)


def _predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document as a ``row`` struct, alongside its ``lang_pred`` and ``score``."""
    model_bc = broadcast_model(documents.sparkSession, model)
    prediction = map_texts(
        lambda text: model_bc.value.predict(text), "text", "lang string, score double"
    )
    predictions = documents.select(
        F.struct("*").alias("row"),
        prediction.alias("guess"),
        _has_letter().alias("has_letter"),
    )
    return predictions.select(
        "row",
        F.when(F.col("has_letter"), F.col("guess.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("guess.score")).otherwise(0.0).alias("score"),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Duplicate rows get the same prediction, and exact ties go to the first label.
    """
    row = (
        F.col("row")
        .withField("lang_pred", F.col("lang_pred"))
        .withField("score", F.col("score"))
    )
    return _predict_languages(documents, model).select(row.alias("row")).select("row.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Filter to documents whose language is identified with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot make predictions, so in that case
    only texts without letters are dropped.
    """
    if not model.families:
        return documents.filter(_has_letter())
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return _predict_languages(documents, model).filter(is_identified).select("row.*")
