"""Near-duplicate embedding detection using E8 lattice hashing.

Exact duplicates are merged first. The distinct vectors are hashed into cells and shuffled only to
cells they share with another vector. Cosine similarity is verified per tile. Each tile emits only
per-vector link counts and enough edges to preserve connectivity, so large clusters never emit all
of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.components import connected_components, with_component
from modelyard.llm.lattice import LatticeHash
from modelyard.llm.tiles import Tile, compare_in_tiles, find_min_connected_ids
from modelyard.operators.joins import salted_join
from modelyard.workspace import Save, materialize, scratch_tables

# Composite deduplication key: two hashes of a vector and its label.
_DIGEST_COLUMNS = ["digest", "checksum"]


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of L2-normalized vectors, and their original dimensions."""
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


def _hash_to_cells(hashing: LatticeHash, threshold: float) -> Column:
    """Compute a vector's cell keys for each hash table, namespaced by label and dimension."""

    def hash_batch(vectors: pa.Array, namespaces: pa.Array) -> pa.Array:
        unit_vectors, dimensions = _normalize_vectors(vectors)
        keys = np.empty(
            (len(unit_vectors), hashing.tables, 1 + hashing.probes), np.int64
        )
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            keys[mask] = hashing.cells(unit_vectors[mask, :dimension], threshold)
        keys ^= namespaces.to_numpy()[:, None, None]
        offsets = (
            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1] * keys.shape[2]
        )
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    return F.arrow_udf(hash_batch, "array<long>")(
        "vector", F.xxhash64("label", F.size("vector"))
    )


def _first_collision_mask(
    table: int,
    cells: np.ndarray,
    leads: np.ndarray,
    members: np.ndarray,
    wins_tie: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs that did not collide in an earlier hash table.

    If both vectors probe each other's home cell in this table, ``wins_tie`` selects which
    direction is kept, so that the pair is counted once.
    """

    def collides(queries: np.ndarray, targets: np.ndarray, table_id: int) -> np.ndarray:
        return (cells[queries, table_id] == cells[targets, table_id, :1]).any(axis=1)

    remaining = np.arange(len(leads))
    for earlier in range(table):
        left, right = leads[remaining], members[remaining]
        remaining = remaining[
            ~(collides(left, right, earlier) | collides(right, left, earlier))
        ]
        if not len(remaining):
            break
    return remaining[
        wins_tie[remaining] | ~collides(leads[remaining], members[remaining], table)
    ]


def _verify_candidate_pairs(
    tables: int, threshold: float, batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched vector's linked row count and minimum connected id, per tile."""
    unit_vectors, _ = _normalize_vectors(batch["vector"])
    cells = batch["cells"].flatten().to_numpy().reshape(len(batch), tables, -1)
    ids, digests, copies, table = (
        batch[n].to_numpy() for n in ("id", "digest", "copies", "table")
    )
    for leads, members in tiles:
        rows, columns = np.nonzero(
            unit_vectors[leads] @ unit_vectors[members].T >= threshold
        )
        left, right = leads[rows], members[columns]
        if (left == right).all():
            continue
        new_pairs = _first_collision_mask(
            table[left[0]], cells, left, right, digests[left] < digests[right]
        )
        if len(new_pairs):
            left, right = left[new_pairs], right[new_pairs]
            matched, endpoints = np.unique(np.r_[left, right], return_inverse=True)
            link_counts = np.bincount(endpoints, copies[np.r_[right, left]]).astype(
                np.int64
            )
            min_ids = find_min_connected_ids(ids[matched], *np.split(endpoints, 2))
            key_columns = {
                name: batch[name].take(matched) for name in (*_DIGEST_COLUMNS, "id")
            }
            yield pa.record_batch(
                {**key_columns, "least": min_ids, "links": link_counts}
            )


def _find_similarity_edges(
    vectors: DataFrame, hashing: LatticeHash, threshold: float, save: Save
) -> DataFrame:
    cells_per_table = 1 + hashing.probes
    assignments = vectors.select(
        "id", "checksum", F.posexplode("cells").alias("place", "bucket")
    )
    assignments = assignments.withColumn(
        "is_lead", F.col("place") % cells_per_table == 0
    )
    sizes = F.count_if("is_lead").alias("n_leads"), F.count("*").alias("n_members")
    buckets = save(
        assignments.groupBy("bucket")
        .agg(*sizes)
        .filter("n_leads > 0 AND n_members > 1")
    )
    members = (
        salted_join(assignments, buckets, ["bucket"])
        .filter("n_leads > 0")
        .withColumn("table", F.floor(F.col("place") / cells_per_table))
        .join(vectors, ["id", "checksum"])
    )
    schema = "digest long, checksum int, id long, least long, links long"
    row_bytes = 8 * (F.size("vector") + F.size("cells"))
    verify = partial(_verify_candidate_pairs, hashing.tables, threshold)
    return save(compare_in_tiles(members, verify, schema, row_bytes))


def near_duplicate_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, hashing: LatticeHash = LatticeHash()
) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored. For each row, returns
    ``vec_id``, ``n_links`` (the number of other rows it matches), ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether it has that id). Similarity is computed in
    double precision.

    Null, empty, zero and non-finite vectors never match, nor do rows with a null label or id.
    Vectors of different dimensions never match each other. Duplicate rows match each other, and
    rows with the same id belong to the same component.
    """
    if not -1 < threshold < 1:
        raise ValueError(f"the threshold must lie between -1 and 1, not at {threshold}")
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & _is_valid_vector(vector)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, F.xxhash64("label", vector)).alias("digest"),
        F.hash("label", vector).alias("checksum"),
        F.struct("label", vector.alias("vector")).alias("content"),
    )
    with scratch_tables(embeddings.sparkSession) as save:
        dedup_aggs = F.min("id").alias("id"), F.any_value("content").alias("content")
        by_digest = rows.filter("digest IS NOT NULL").groupBy(_DIGEST_COLUMNS)
        deduped = by_digest.agg(*dedup_aggs, F.count("*").alias("copies"))
        hashed = deduped.select("*", "content.*").withColumn(
            "cells", _hash_to_cells(hashing, threshold)
        )
        hashed = save(hashed.drop("content", "label"))
        links = _find_similarity_edges(hashed, hashing, threshold, save)

        link_totals = links.groupBy(_DIGEST_COLUMNS).agg(F.sum("links").alias("links"))
        n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
        with_totals = hashed.join(link_totals, _DIGEST_COLUMNS, "left")
        canonical = save(
            with_totals.select(*_DIGEST_COLUMNS, F.col("id").alias("original"), n_links)
        )
        members = save(
            salted_join(rows.drop("content"), canonical, _DIGEST_COLUMNS).drop(
                *_DIGEST_COLUMNS
            )
        )
        edges = links.select("id", "least").union(members.select("id", "original"))
        return materialize(
            with_component(members, connected_components(edges, save)).select(
                F.col("id").alias("vec_id"),
                F.zeroifnull("n_links").alias("n_links"),
                F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )
