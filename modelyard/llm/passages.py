"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text. A chunk ends after every word whose hash is the
minimum in a sliding window of words, so boundaries depend only on local content: an insertion
shifts only the nearby boundaries. Chunks are then deduplicated by digest.

In a large corpus almost every short chunk occurs elsewhere by chance. A chunk's digest therefore
also covers as many of the following chunks as are needed to reach the minimum passage length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import with_pushdown_barrier
from modelyard.llm.texts import hash_texts, iter_utf8_texts, join_decisions
from modelyard.operators.joins import salted_join
from modelyard.workspace import materialize, scratch_tables

# One random value per byte. A byte is shifted out of the 16-bit hash after 16 steps.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([b])) >> 16 for b in range(256)], np.uint16
)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# UTF-8 lead bytes of Chinese and Japanese, which have no spaces: each character counts as a word.
_FIRST_CJK_LEAD, _LAST_CJK_LEAD = 0xE3, 0xE9

_TEXT_BATCH_SIZE = 512
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and minimum passage length for deduplication.

    Chunks have at most ``window_words`` words, and about half as many on average. Passages shorter
    than ``min_words`` are never removed. Either end of a duplicate passage may fall in a chunk that
    is not duplicated, so the defaults guarantee detection for passages of 51 words or more.
    """

    window_words: int = 9
    min_words: int = 25

    def __post_init__(self) -> None:
        if min(self.window_words, self.min_words) < 1:
            raise ValueError(f"sizes must be positive: {self}")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte using a doubling prefix scan."""
    hashes = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    non_space = data != ord(" ")
    mid_word = np.zeros(len(data) + 1, bool)
    can_extend_word = non_space & ((data < _FIRST_CJK_LEAD) | (data > _LAST_CJK_LEAD))
    mid_word[1:-1] = non_space[:-1] & can_extend_word[1:]
    return (
        np.flatnonzero(non_space & ~mid_word[:-1]),
        np.flatnonzero(non_space & ~mid_word[1:]) + 1,
    )


def _find_chunk_boundaries(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the chunk boundaries as word offsets, including the start and end of the text."""
    is_boundary = np.zeros(len(word_hashes) + 1, bool)
    is_boundary[[0, -1]] = True
    if len(word_hashes) >= window:
        min_offsets = np.lib.stride_tricks.sliding_window_view(
            word_hashes, window
        ).argmin(axis=1)
        is_boundary[min_offsets + np.arange(1, len(min_offsets) + 1)] = True
    return np.flatnonzero(is_boundary)


def chunk_digests(text: bytes, chunking: ChunkingConfig) -> np.ndarray:
    """Return a 3-row array of each chunk's digest and the byte offset and length that it covers.

    Tabs and line breaks are normalized to spaces. The last few chunks of a text are too close to
    the end to get their own digest, but earlier digests cover them.
    """
    text = text.translate(_WHITESPACE_TO_SPACE)
    data = np.frombuffer(text, np.uint8)
    word_starts, word_ends = _word_bounds(data)
    boundaries = _find_chunk_boundaries(
        gear_hashes(data)[word_ends - 1], chunking.window_words
    )
    end_idx = np.searchsorted(boundaries, boundaries + chunking.min_words)
    end_idx = end_idx[end_idx < len(boundaries)]
    first_words = boundaries[: len(end_idx)]
    if len(end_idx) and end_idx[-1] < len(boundaries) - 1:
        first_words = np.append(first_words, first_words[-1])
        end_idx = np.append(end_idx, len(boundaries) - 1)
    starts = word_starts[first_words]
    ends = word_ends[boundaries[end_idx] - 1]
    passages = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.stack([hash_texts(passages).view(np.int64), starts, ends - starts])


def _chunk_rows(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            sub_batch = batch.slice(start, _TEXT_BATCH_SIZE)
            chunks = [
                chunk_digests(text, chunking)
                for text in iter_utf8_texts(sub_batch["text"])
            ]
            row_indices = np.repeat(
                np.arange(len(sub_batch)), [arr.shape[1] for arr in chunks]
            )
            digests, starts, lengths = np.hstack(chunks)
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(row_indices),
                    "version": sub_batch["version"].take(row_indices),
                    "digest": digests,
                    "start": starts.astype(np.int32),
                    "length": lengths.astype(np.int32),
                }
            )


def _find_duplicate_spans(documents: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each document's sorted byte ``spans`` that also occur in a lower-id document."""
    texts = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        F.col("text").alias("text"),
    )
    schema = "doc_id long, version int, digest long, start int, length int"
    with scratch_tables(documents.sparkSession) as save:
        chunks = save(texts.mapInArrow(partial(_chunk_rows, chunking), schema))
        id_range = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        shared = save(
            chunks.groupBy("digest").agg(*id_range).filter("first < last").drop("last")
        )
        duplicates = salted_join(chunks, shared, ["digest"]).filter("first < doc_id")
        spans = F.sort_array(F.collect_set(F.struct("start", "length")))
        return materialize(
            duplicates.groupBy("doc_id", "version").agg(spans.alias("spans"))
        )


def remove_spans(
    text: bytes, spans: Iterable[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the sorted byte ``spans`` from a text.

    Returns the remaining text and the start and length, in characters, of each removed span.
    Trailing whitespace is removed with each span; leading whitespace keeps adjacent words separate.
    """
    merged: list[list[int]] = []
    for start, length in spans:
        end = start + length
        while text[end : end + 1].isspace():
            end += 1
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    segments = []
    removed = []
    byte_pos = 0
    char_pos = 0
    for start, end in merged:
        segments.append(text[byte_pos:start].decode(errors="replace"))
        removed.append(
            (
                char_pos + len(segments[-1]),
                len(text[start:end].decode(errors="replace")),
            )
        )
        byte_pos, char_pos = end, sum(removed[-1])
    return "".join(segments) + text[byte_pos:].decode(errors="replace"), removed


def _remove_spans_batch(
    texts: pa.Array, starts: pa.Array, lengths: pa.Array
) -> pa.Array:
    spans = (column.to_numpy(zero_copy_only=False) for column in (starts, lengths))
    results = [
        (
            None
            if row_starts is None
            else remove_spans(text, zip(row_starts.tolist(), row_lengths.tolist()))
        )
        for text, row_starts, row_lengths in zip(iter_utf8_texts(texts), *spans)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "removed": _SPANS_TYPE}))


def _remove_duplicate_spans(
    documents: DataFrame, chunking: ChunkingConfig
) -> DataFrame:
    """Return each document as a ``row`` struct with deduplicated text, plus ``removed`` spans."""
    duplicates = _find_duplicate_spans(documents, chunking)
    joined = join_decisions(
        documents, duplicates, doc_id=F.col("doc_id"), version=F.hash("text")
    )
    remove_udf = F.arrow_udf(
        _remove_spans_batch, "text string, removed array<struct<start:int,length:int>>"
    )
    text_to_edit = F.when(F.col("spans").isNotNull(), F.col("row.text"))
    edited = joined.select(
        "row", remove_udf(text_to_edit, "spans.start", "spans.length").alias("cut")
    )
    return edited.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row"),
        F.coalesce("cut.removed", F.array()).alias("removed"),
    )


def remove_repeated_passages(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed_spans`` per row.

    A duplicate passage is kept in the document with the lowest id and removed from all others.
    Spans are zero-based code point offsets into the original text. Duplicates within a document,
    or among rows that share an id, are left unchanged, as are null and empty texts and rows with
    a null id. Texts of any length are processed in full, and other columns are ignored.
    """
    removed_chars = F.aggregate(
        "removed.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return _remove_duplicate_spans(documents, chunking).select(
        "row.doc_id",
        "row.text",
        removed_chars.alias("removed_chars"),
        F.col("removed").alias("removed_spans"),
    )


def drop_repeated_passages(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate passages as in :func:`remove_repeated_passages`, preserving all columns.

    Documents that consist entirely of duplicate passages are dropped.
    """
    should_keep = (F.size("removed") == 0) | F.col("row.text").rlike(r"\S")
    flagged = _remove_duplicate_spans(documents, chunking).select(
        "row", with_pushdown_barrier(should_keep).alias("stays")
    )
    return flagged.filter("stays").select("row.*")
