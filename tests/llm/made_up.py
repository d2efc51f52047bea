"""Synthetic data for the corpus tests, and a reference implementation of connected components."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def random_words(
    count: int, seed: object, syllables: Iterable[str] = SYLLABLES
) -> list[str]:
    """Generate ``count`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_pool = list(syllables)
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(count)
    ]


def random_text(count: int, seed: object, syllables: Iterable[str] = SYLLABLES) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(random_words(count, seed, syllables))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose ``names`` are likely to collide with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names.split(), F.lit("extra")))


def least_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
