"""Pairwise comparison within hash buckets of any size, using tiles of bounded size.

Some members of a bucket are marked as leads, and each lead must be compared with every member.
Both sides are hash-partitioned into blocks by id. A tile pairs one block from each side, so a
skewed bucket is spread across the cluster, while a small bucket fits in one tile and shuffles
each row only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 256
BLOCK_BYTES = 4 << 20

# Row indices, within a batch, of a tile's leads and of the members to compare them with.
Tile = tuple[np.ndarray, np.ndarray]
Comparison = Callable[[pa.RecordBatch, Iterator[Tile]], Iterator[pa.RecordBatch]]


def _assign_tiles(block_rows: Column) -> Column:
    """Return a member's tile assignments, each flagged with its sides of the comparison."""
    n_lead_blocks, n_blocks = (
        F.ceil(F.col(c) / block_rows) for c in ("n_leads", "n_members")
    )
    lead_block = F.when(
        F.col("is_lead"), F.pmod(F.xxhash64("id", F.lit("lead")), n_lead_blocks)
    )
    block = F.pmod(F.xxhash64("id"), n_blocks)

    def build_assignment(row: Column, column: Column) -> Column:
        return F.struct(
            F.xxhash64("bucket", row, column).alias("tile"),
            row.eqNullSafe(lead_block).alias("leads"),
            (column == block).alias("follows"),
        )

    def build_range(count: Column) -> Column:
        return F.sequence(F.lit(0).cast("long"), count - 1)

    member_tiles = F.transform(
        build_range(n_lead_blocks), lambda row: build_assignment(row, block)
    )
    other_blocks = F.array_remove(build_range(n_blocks), block)
    lead_tiles = F.transform(
        other_blocks, lambda column: build_assignment(lead_block, column)
    )
    return F.when(F.col("is_lead"), F.concat(member_tiles, lead_tiles)).otherwise(
        member_tiles
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = batch["tile"].to_numpy()
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_start = _tile_starts(combined)[-1]
        yield combined.slice(0, last_start)
        pending = [combined.slice(last_start)]
    yield from pending


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[Tile]:
    leads, members = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("leads", "follows")
    )
    for start, end in pairwise([*_tile_starts(batch), len(batch)]):
        tile = start + np.flatnonzero(leads[start:end]), start + np.flatnonzero(
            members[start:end]
        )
        if all(map(len, tile)):
            yield tile


def find_min_connected_ids(
    ids: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's connected component.

    ``one`` and ``other`` hold the edge endpoints as indices into ``ids``. A tile can emit this
    result instead of its pairs to get the same connectivity with one row per member.
    """
    min_ids = ids.copy()
    while (min_ids[one] != min_ids[other]).any():
        edge_min = np.minimum(min_ids[one], min_ids[other])
        np.minimum.at(min_ids, one, edge_min)
        np.minimum.at(min_ids, other, edge_min)
    return min_ids


def compare_in_tiles(
    members: DataFrame, compare: Comparison, schema: str, row_bytes: Column
) -> DataFrame:
    """Run ``compare`` on every lead-member pair in a bucket exactly once, including self-pairs.

    ``members`` has the columns ``bucket``, ``id`` and ``is_lead``, the bucket's ``n_leads`` (at
    least 1) and ``n_members``, and any columns that ``compare`` reads. ``row_bytes`` is the size
    of the bucket's largest member; larger members mean fewer rows per block.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, _rebatch_by_tile(batches)):
            if results := list(compare(batch, _iter_tiles(batch))):
                yield pa.concat_batches(results)

    block_rows = F.least(F.ceil(BLOCK_BYTES / row_bytes), F.lit(BLOCK_ROWS))
    tiled = members.select("*", F.inline(_assign_tiles(block_rows))).drop(
        "n_leads", "n_members"
    )
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, schema)
    )
