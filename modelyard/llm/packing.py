"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than
a sequence are split. The chunks are hash-partitioned into shards of several hundred sequences,
and each shard is packed independently, leaving at most one of its sequences half empty.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.shipping import broadcast_model
from modelyard.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, read_tokenizer
from modelyard.operators.joins import find_hot_key_hashes

LOT_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 64
_DOCUMENT_BATCH_SIZE = 512


class OpenWindows:
    """Partially filled context windows, indexed by remaining capacity in a segment tree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._windows = defaultdict(list)

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        tree[node] = remaining if self._windows[remaining] else 0
        while node := node // 2:
            tree[node] = tree[2 * node + 1] or tree[2 * node]

    def add(self, window: int, remaining: int) -> None:
        """Register a window with capacity for ``remaining`` more tokens."""
        self._windows[remaining].append(window)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` with its remaining capacity, or return None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._refresh(remaining)
        return window, remaining


def best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack chunks by best fit in the given order, and return the window and offset of each."""
    windows = OpenWindows(capacity)
    n_windows = 0
    placements = []
    for length in lengths:
        window, remaining = windows.take_tightest(length) or (n_windows, capacity)
        n_windows += window == n_windows
        placements.append((window, capacity - remaining))
        if remaining > length:
            windows.add(window, remaining - length)
    return placements


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    eos = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    itemsize = TOKEN_ID_DTYPE.itemsize
    for batch in batches:
        encoded = enumerate(ids + eos for ids in encoder.value.encode(batch["text"]))
        while chunks := [
            (
                row,
                start,
                len(ids) // itemsize,
                ids[start * itemsize : (start + capacity) * itemsize],
            )
            for row, ids in islice(encoded, _DOCUMENT_BATCH_SIZE)
            for start in range(0, len(ids) // itemsize, capacity)
        ]:
            row_indices, *columns = map(pa.array, zip(*chunks))
            names = ["doc_id", "start", "doc_tokens", "ids"]
            yield pa.record_batch([batch["doc_id"].take(row_indices), *columns], names)


def _pack_shard(chunks: pa.Table, capacity: int, n_shards: int) -> pa.Table:
    tiebreakers = ("draw", "doc_id", "start", "doc_tokens")
    chunks = chunks.sort_by(
        [("length", "descending"), *((name, "ascending") for name in tiebreakers)]
    )
    windows, offsets = np.array(best_fit(chunks["length"].to_pylist(), capacity)).T
    assigned = chunks.append_column(
        "sequence_id", [windows * n_shards + chunks["lot"].to_numpy()]
    )
    return assigned.append_column("offset", [offsets])


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token ``end_id``, and pack it into sequences.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that
    sequence. The result is independent of row order and partitioning, unless an id is a hot key
    with tens of thousands of rows: those are salted by input partition to spread them over shards.

    A null or empty text yields only the EOS token; a long one yields full sequences and a
    remainder. Duplicate rows are each packed, ids may be null, and other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text").toDF(
        "doc_id", "text"
    )
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_OVERHEAD_BYTES
    n_shards = math.ceil((texts.agg(F.sum(row_bytes)).first()[0] or 1) / LOT_BYTES)
    encoder = broadcast_model(spark, TextEncoder(read_tokenizer(spark, tokenizer_path)))

    is_hot_key = F.xxhash64("doc_id").isin(find_hot_key_hashes(texts, ["doc_id"]))
    salt = F.when(is_hot_key, F.spark_partition_id())
    tokenize = partial(_tokenize_and_split, encoder, sequence_tokens, end_id)
    chunks = (
        texts.mapInArrow(
            tokenize, "doc_id long, start long, doc_tokens long, ids binary"
        )
        .withColumn("length", (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long"))
        .withColumn("draw", F.xxhash64("doc_id", "start", "ids", salt))
        .withColumn("lot", F.pmod("draw", F.lit(n_shards)))
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, sequence_tokens, n_shards)

    schema_df = chunks.withColumns(
        dict.fromkeys(["sequence_id", "offset"], F.lit(None).cast("long"))
    )
    packed = chunks.groupBy("lot").applyInArrow(pack, schema_df.schema)
    return packed.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def assemble_sequences(
    chunks: DataFrame, sequence_tokens: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per training sequence.

    The columns are ``sequence_id``, ``n_tokens`` before padding, ``ids``, and the ``doc_ids`` and
    ``offsets`` of its chunks. A sequence is padded unless its length is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - F.col("n_tokens")
    )
    padding = F.repeat(
        F.lit(np.array([padding_id], TOKEN_ID_DTYPE).tobytes().hex()),
        pad_length.cast("int"),
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, F.unhex(padding)).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
