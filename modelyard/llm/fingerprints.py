"""Fuzzy fingerprints using context-triggered piecewise hashing (CTPH).

See Kornblum, "Identifying Almost Identical Files Using Context Triggered Piecewise Hashing"
(2006). A rolling hash over a seven-byte window triggers a chunk boundary about once per block.
Each chunk contributes one signature character, so an edit changes only nearby characters.

The fingerprint format is ``block size:signature:signature at twice the block size``. Texts of
similar length therefore share a block size, at which they are compared by edit distance.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName
from modelyard.llm.texts import map_texts

_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
_WINDOW_BYTES = 7
_ROLLING_HASH_BASE = np.uint32(0x9E3779B1)
_MIN_BLOCK_SIZE = 2

# Start with the smallest block size expected to yield at most _USUAL_CHUNKS chunks. Repetitive
# text may still yield far more or fewer, in which case the block size is doubled or halved.
_USUAL_CHUNKS = 96
_FEWEST_CHUNKS = 12
_MOST_CHUNKS = 256


def _rolling_hashes(text: bytes) -> np.ndarray:
    """Compute the polynomial hash of the window ending at each byte."""
    padded = np.frombuffer(bytes(_WINDOW_BYTES - 1) + text, np.uint8).astype(np.uint32)
    hashes = np.ones(len(text), np.uint32)
    for offset in range(_WINDOW_BYTES):
        hashes += padded[offset : offset + len(text)]
        hashes *= _ROLLING_HASH_BASE
    return hashes


def piecewise_hash(text: bytes) -> str:
    """Compute a text's fingerprint. Chunks cover every byte, and signatures are never truncated."""
    hashes = _rolling_hashes(text)[:-1]

    def is_boundary(block_size: int) -> np.ndarray:
        return hashes < 2**32 // block_size

    def build_signature(block_size: int) -> str:
        bounds = (
            [0, *(np.flatnonzero(is_boundary(block_size)) + 1).tolist(), len(text)]
            if text
            else []
        )
        digests = (
            xxhash.xxh32_intdigest(text[start:end]) for start, end in pairwise(bounds)
        )
        return "".join(
            [_BASE64_ALPHABET[digest % len(_BASE64_ALPHABET)] for digest in digests]
        )

    block_size = _MIN_BLOCK_SIZE
    while block_size * _USUAL_CHUNKS < len(text):
        block_size *= 2
    while (
        block_size > _MIN_BLOCK_SIZE
        and np.count_nonzero(is_boundary(block_size)) < _FEWEST_CHUNKS
    ):
        block_size //= 2
    while np.count_nonzero(is_boundary(block_size)) >= _MOST_CHUNKS:
        block_size *= 2
    return (
        f"{block_size}:{build_signature(block_size)}:{build_signature(2 * block_size)}"
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Fingerprint the full text in at most about 500 characters. Null is treated as empty."""
    return map_texts(piecewise_hash, text, "string")


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute normalized Levenshtein similarity (0 to 1) at the smallest common block size.

    Returns 1 for equal fingerprints, 0 if they share no block size, and null if either is null.
    """

    def get_field(column: ColumnOrName, position: int) -> Column:
        return F.split_part(column, F.lit(":"), F.lit(position))

    left_size = get_field(left, 1).cast("long")
    right_size = get_field(right, 1).cast("long")
    left_sig = F.when(left_size < right_size, get_field(left, 3)).otherwise(
        get_field(left, 2)
    )
    right_sig = F.when(right_size < left_size, get_field(right, 3)).otherwise(
        get_field(right, 2)
    )
    max_length = F.greatest(F.length(left_sig), F.length(right_sig), F.lit(1))
    incompatible = (left_size > 2 * right_size) | (right_size > 2 * left_size)
    return F.when(incompatible, 0.0).otherwise(
        1 - F.levenshtein(left_sig, right_sig) / max_length
    )


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text`` without a shuffle.

    Null and empty texts get ``2::``, and identical texts get identical fingerprints. Other columns
    are preserved.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))
