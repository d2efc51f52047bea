"""Encode texts as token ids with a ``tokenizers`` file, caching the ids of each word.

A byte-level tokenizer splits text on a fixed pattern and never merges across the splits. Texts
can therefore be pre-split wherever that pattern is guaranteed to split, and the ids of the
resulting words can be cached. All other tokenizers receive the full texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from modelyard import filesystem
from modelyard.llm.texts import iter_utf8_texts

TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_AT_ONCE = 4 << 20
_WORDS_PER_CALL = 200
_MAX_REMEMBERED_WORDS = 1_500_000
_MAX_CACHED_WORD_BYTES = 48


def _byte_class(*ranges: bytes) -> bytes:
    """Build a translation table that maps bytes in the inclusive ranges to 1 and others to 0."""
    return bytes(
        any(bounds[0] <= byte <= bounds[-1] for bounds in ranges) for byte in range(256)
    )


# Leading UTF-8 bytes of characters that are guaranteed not to be whitespace.
_VISIBLE = _byte_class(b"!~", b"\xc3\xe0", b"\xe4\xf4")
_ALPHANUMERIC = _byte_class(b"09", b"AZ", b"az")
_TRAILING_PUNCTUATION = _byte_class(b"!", b",", b".", b":;", b"?")


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition. A path without a scheme is treated as a local file."""
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return filesystem.read_bytes(spark, uri).decode()


def _splits_into_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )


def _word_starts(text: bytes) -> np.ndarray:
    """Return a mask of the byte offsets where the text can safely be split.

    These are a space before a word, punctuation after a word, and a newline between punctuation
    and a word.
    """
    data = np.frombuffer(text, np.uint8)
    is_visible, is_alnum, is_punct = (
        np.frombuffer(text.translate(table), bool)
        for table in (_VISIBLE, _ALPHANUMERIC, _TRAILING_PUNCTUATION)
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    starts[1:-1] |= is_alnum[:-1] & is_punct[1:]
    starts[2:-1] |= is_punct[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return starts


def _split_at_offsets(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``content`` at the 64-bit ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids, treating special tokens as plain text.

    When broadcast, each Python worker reuses its own instance and bounded cache across tasks.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_into_words(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._remembered = pa.table(
            dict.fromkeys(["word", "ids"], pa.array([], pa.large_binary()))
        )

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text, or empty bytes for null."""
        # Each task has one core, so the tokenizer's own threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = self._encode_by_words if self._by_words else self._encode_whole
        batch, batch_bytes = [], 0
        for text in iter_utf8_texts(texts):
            batch.append(
                text if text.isascii() else text.decode(errors="replace").encode()
            )
            batch_bytes += len(text)
            if batch_bytes >= _BYTES_AT_ONCE:
                yield from encode(batch)
                batch, batch_bytes = [], 0
        yield from encode(batch)

    def _encode_whole(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        for text in texts:
            ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            yield np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_by_words(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts = _word_starts(joined)
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = _split_at_offsets(joined, word_offsets).dictionary_encode()
        _, offsets, ids = self._look_up(words.dictionary).take(words.indices).buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            ids[start:end].to_pybytes() for start, end in pairwise(id_offsets.tolist())
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        indices = pc.index_in(self._remembered["word"], value_set=words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [*self._remembered["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": new_words, "ids": new_ids}))
        return ids.take(np.r_[hits, misses].argsort())

    def _remember(self, entries: pa.Table) -> None:
        """Cache short words. When full, evict the newest entries, as common words appear early."""
        if len(self._remembered) > _MAX_REMEMBERED_WORDS:
            self._remembered = self._remembered.slice(0, _MAX_REMEMBERED_WORDS * 3 // 4)
        is_short = pc.less_equal(
            pc.binary_length(entries["word"]), _MAX_CACHED_WORD_BYTES
        )
        if len(cacheable := entries.filter(is_short)):
            self._remembered = pa.concat_tables([self._remembered, cacheable])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids per word using each token's byte length."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        all_ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            all_ids += encoding.ids
        ids = np.array(all_ids, TOKEN_ID_DTYPE)
        word_ends = pc.binary_length(words).to_numpy().cumsum()
        token_ends = np.searchsorted(
            self._token_bytes[ids].cumsum(), word_ends, "right"
        )
        return _split_at_offsets(ids, np.r_[0, token_ends] * TOKEN_ID_DTYPE.itemsize)
