"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature over the word shingles of each document. Documents with identical
   shingle sets are exact duplicates, and only one representative goes on to the next steps.
2. Bucket documents whose signatures match on a whole band. Buckets with the same minimum id are
   merged, so that near duplicates are not compared again for every band.
3. Compare every member of a bucket with the member that has the minimum id. This resolves a
   cluster of near duplicates in a few comparisons per document, regardless of cluster size.
4. If a bucket still spans several connected components, compare the members outside its largest
   component with all other members, so every candidate edge between components is checked.

Comparisons filter on signatures first and then verify with the full shingle sets. Both stages run
in tiles of bounded size that return at most one row per member instead of one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.components import connected_components, with_component
from modelyard.llm.texts import hash_texts, map_texts, iter_utf8_texts
from modelyard.llm.tiles import Tile, compare_in_tiles, find_min_connected_ids
from modelyard.operators.joins import apply_bloom_filter, salted_join
from modelyard.workspace import Save, materialize, scratch_tables

_SHINGLE_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512

# The estimated similarity may fall below the threshold by this many standard deviations.
_SLACK = 4.5

# Signatures store only the low bits of each MinHash value.
_MINHASH_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the default bands, the false negative rate is about
    1 in 100,000 at exactly 80 percent similarity, and below 1 in 100 million at 85 percent.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"sizes must be positive and percent at most 100: {self}")

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions for a pair to be verified."""
        threshold = self.percent / 100
        std_dev = math.sqrt(self.hashes * threshold * (1 - threshold))
        return math.floor(self.hashes * threshold - _SLACK * std_dev)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingles of the ASCII-lowercased text as sorted 64-bit hashes.

    A text shorter than ``shingle_words`` yields one shingle, and a text without words yields none.
    """
    word_hashes = hash_texts(text.lower().split())
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for shift in range(1, width):
        shingles = shingles * _SHINGLE_BASE + word_hashes[shift : shift + len(shingles)]
    ordered = np.sort(shingles)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def _compute_sketch(settings: MinHash) -> Column:
    """Compute each text's shingle count, set digest and signature, using multiply-add hashing."""
    rng = np.random.default_rng(settings.seed)
    multipliers, addends = rng.integers(
        2**32, size=(2, settings.hashes), dtype=np.uint32
    )
    multipliers |= 1

    def sketch_text(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = shingle_set(text, settings.shingle_words)
        if not len(shingles):
            return 0, None, None
        keys = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(settings.hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            hashed += addends
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            min_hashes.astype(_MINHASH_DTYPE).tobytes(),
        )

    return map_texts(
        sketch_text, "text", "struct<n_shingles:long,digest:binary,signature:binary>"
    )


def _build_lsh_buckets(
    signatures: DataFrame, settings: MinHash, save: Save
) -> DataFrame:
    """Return ``bucket`` (its minimum id) and ``id`` for documents that collide on any band."""
    band_bytes = settings.band_rows * _MINHASH_DTYPE.itemsize
    band_keys = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(settings.bands)
    )
    banded = signatures.select("id", F.explode(F.array(*band_keys)).alias("band"))
    id_ranges = banded.groupBy("band").agg(
        F.min("id").alias("bucket"), F.max("id").alias("last")
    )
    buckets = save(id_ranges.filter("bucket < last").drop("last"))
    return save(
        salted_join(banded, buckets, ["band"])
        .select("bucket", "id")
        .dropna()
        .distinct()
    )


def _filter_by_signature_similarity(
    settings: MinHash, batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield the members whose signature is similar to one from a different component."""
    packed = b"".join(iter_utf8_texts(batch["signature"]))
    signatures = np.frombuffer(packed, _MINHASH_DTYPE).reshape(-1, settings.hashes)
    components = batch["component"].to_numpy()
    is_candidate = np.zeros(len(batch), bool)
    for leads, members in tiles:
        n_matches = (signatures[leads, None] == signatures[members]).sum(
            axis=2, dtype=np.int32
        )
        similar = n_matches >= settings.least_agreement
        similar &= components[leads, None] != components[members]
        is_candidate[leads[similar.any(axis=1)]] = is_candidate[
            members[similar.any(axis=0)]
        ] = True
    yield batch.select(["bucket", "id", "component", "is_lead", "n_shingles"]).filter(
        is_candidate
    )


def _meets_jaccard_threshold(
    leads: Sequence[np.ndarray], members: Sequence[np.ndarray], percent: int
) -> np.ndarray:
    """Return a lead-by-member mask of pairs with exact Jaccard similarity >= ``percent``."""
    sizes = np.array([len(shingles) for shingles in (*leads, *members)])
    vocabulary, codes = np.unique(
        np.concatenate([*leads, *members]), return_inverse=True
    )
    *codes_by_lead, member_codes = np.split(codes, sizes[: len(leads)].cumsum())
    member_sizes = sizes[len(leads) :]
    intersections = np.empty((len(leads), len(members)), np.int64)
    for row, lead_codes in zip(intersections, codes_by_lead):
        in_lead = np.zeros(len(vocabulary), bool)
        in_lead[lead_codes] = True
        row[:] = np.add.reduceat(
            in_lead.take(member_codes), member_sizes.cumsum() - member_sizes
        )
    return 100 * intersections >= percent * (
        sizes[: len(leads), None] + member_sizes - intersections
    )


def _verify_candidate_pairs(
    settings: MinHash, batch: pa.RecordBatch, tiles: Iterator[Tile]
) -> Iterator[pa.RecordBatch]:
    """Yield enough edges to connect the components whose members meet the Jaccard threshold."""
    shingle_sets = [
        np.frombuffer(packed, np.uint64)
        for packed in iter_utf8_texts(batch["shingles"])
    ]
    components = batch["component"].to_numpy()
    for leads, members in tiles:
        tile_sets = (
            [shingle_sets[row] for row in indices] for indices in (leads, members)
        )
        lead_idx, member_idx = np.nonzero(
            _meets_jaccard_threshold(*tile_sets, settings.percent)
        )
        endpoints = components[np.r_[leads[lead_idx], members[member_idx]]]
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "one": nodes,
                "other": find_min_connected_ids(nodes, *np.split(node_idx, 2)),
            }
        )


def _with_bucket_counts(
    members: DataFrame, save: Save, *extra_aggs: Column
) -> DataFrame:
    """Add the per-bucket counts used to plan tiles, and drop buckets without a lead."""
    aggs = (
        F.count_if("is_lead").alias("n_leads"),
        F.count("*").alias("n_members"),
        *extra_aggs,
    )
    bucket_counts = save(members.groupBy("bucket").agg(*aggs).filter("n_leads > 0"))
    return salted_join(members, bucket_counts, ["bucket"]).filter("n_leads > 0")


def _find_similarity_edges(
    members: DataFrame,
    signatures: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHash,
    save: Save,
) -> DataFrame:
    """Compare each lead with its bucket's members and return edges between matching components."""
    candidates = compare_in_tiles(
        members.join(signatures, "id"),
        partial(_filter_by_signature_similarity, settings),
        "bucket long, id long, component long, is_lead boolean, n_shingles long",
        F.length("signature"),
    )
    max_shingles = F.max("n_shingles").alias("most_shingles")
    with_sets = _with_bucket_counts(
        save(candidates.distinct()), save, max_shingles
    ).join(shingle_sets, "id")
    verify = partial(_verify_candidate_pairs, settings)
    return compare_in_tiles(
        with_sets, verify, "one long, other long", 8 * F.col("most_shingles")
    )


def _select_cross_component_candidates(members: DataFrame, save: Save) -> DataFrame:
    """Select multi-component buckets, marking members outside the largest component as leads."""
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_leads"),
    )
    joined = salted_join(members, save(bucket_stats.filter("n_leads > 0")), ["bucket"])
    return joined.filter("n_leads > 0").withColumn(
        "is_lead", F.col("component") != F.col("largest")
    )


def _find_components(
    texts: DataFrame, sketches: DataFrame, settings: MinHash, save: Save
) -> DataFrame:
    """Map documents to their connected component, omitting each component's minimum id."""
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.any_value(name).alias(name) for name in ("n_shingles", "signature")
    )
    canonical = save(
        valid_sketches.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )
    by_digest = canonical.select("digest", F.col("id").alias("original"))
    exact_duplicates = salted_join(
        valid_sketches.select("digest", "id"), by_digest, ["digest"]
    )
    exact_duplicates = save(exact_duplicates.filter("id != original").drop("digest"))

    def serialize_shingles(text: bytes) -> bytes:
        return shingle_set(text, settings.shingle_words).tobytes()

    members = _build_lsh_buckets(canonical, settings, save)
    ids = members.select("id")
    candidates = apply_bloom_filter(texts, ids, "id").join(
        ids.distinct(), "id", "left_semi"
    )
    shingle_sets = save(
        candidates.select(
            "id", map_texts(serialize_shingles, "text", "binary").alias("shingles")
        )
    )
    signatures = save(apply_bloom_filter(canonical.drop("digest"), ids, "id"))

    singletons = members.withColumns(
        {"component": F.col("id"), "is_lead": F.expr("id = bucket")}
    )
    edges = _find_similarity_edges(
        _with_bucket_counts(singletons, save), signatures, shingle_sets, settings, save
    )
    components = connected_components(edges.union(exact_duplicates), save)

    labelled = save(with_component(members.filter("id != bucket"), components))
    cross_edges = _find_similarity_edges(
        _select_cross_component_candidates(labelled, save),
        signatures,
        shingle_sets,
        settings,
        save,
    )
    cross_edges = save(cross_edges.filter("one != other"))
    if cross_edges.isEmpty():
        return components
    return connected_components(components.union(cross_edges), save)


def near_duplicate_groups(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the near-duplicate cluster, and that document is kept.
    Rows with a null id, a null text or no words match nothing and are kept. Rows that share an id
    count as one document that can match through any of their texts; each gets its own output row.
    Texts are never truncated, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    with scratch_tables(documents.sparkSession) as save:
        sketches = save(
            texts.select("id", _compute_sketch(settings).alias("s")).select("id", "s.*")
        )
        components = _find_components(texts, sketches, settings, save)
        return materialize(
            with_component(sketches.select("id", "n_shingles"), components).select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                F.col("component").alias("component_id"),
                F.col("id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Keep the lowest-id document of each :func:`near_duplicate_groups` cluster, with all columns.

    Among rows that share an id, the one whose text sorts first is kept. Null-id rows are all kept.
    """
    duplicate_ids = (
        near_duplicate_groups(documents, settings).filter("NOT kept").select("doc_id")
    )
    keyed_rows = documents.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    grouped = keyed_rows.join(duplicate_ids, "doc_id", "left_anti").groupBy("doc_id")
    deduplicated = grouped.agg(
        F.min_by("row", F.struct("row.text")).alias("row")
    ).select("row.*")
    return deduplicated.union(documents.filter("doc_id IS NULL"))
