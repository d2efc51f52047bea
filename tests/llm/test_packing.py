"""Tests that packing preserves every token with little padding. All texts are synthetic."""

import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm import jobs, packing, tokens
from modelyard.llm.packing import assemble_sequences, best_fit, pack_documents
from modelyard.llm.tokens import TextEncoder
from tests.llm.made_up import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 .,!?:'\n\t\r\0é中😀\xa0\u2003\u3000\x85\x1c",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.fixture(scope="module")
def ids_of():
    return reference_encoder(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(jobs.default_tokenizer()).read_text())


@settings(max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
    )
)
def test_cached_word_encoding_matches_reference_tokenizer(
    encoder, ids_of, monkeypatch, texts
):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 60)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 200)
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert list(map(as_ids, encoded)) == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words, and more."
    (packed,) = TextEncoder(Path(path).read_text()).encode(pa.array([text]))
    assert as_ids(packed) == reference_encoder(path)(text)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    bin_usage = {}
    for length, (bin_id, offset) in zip(lengths, best_fit(lengths, 16), strict=True):
        expected_offset = max(
            (used for used in bin_usage.values() if used + length <= 16), default=0
        )
        assert offset == expected_offset == bin_usage.get(bin_id, 0)
        bin_usage[bin_id] = offset + length


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, small_dir, ids_of):
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id").text
    expected = []
    for doc_id, text in texts.items():
        ids = np.array([*ids_of(text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    chunks = jobs.packed_pieces(spark, small_dir).toPandas().sort_values("offset")
    assert sorted(chunks.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    lengths = chunks.groupby("sequence_id").length
    assert (lengths.cumsum() - chunks.length).equals(chunks.offset)
    assert lengths.sum().max() == 2048 and lengths.sum().mean() > 0.98 * 2048


def test_edge_case_rows_round_trip_through_sequences(spark, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "LOT_BYTES", 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, random_text(20_000, 4)),
    ]
    df = with_conflicting_columns(make_documents(spark, rows), "ids start length lot")
    chunks_df = pack_documents(df, jobs.default_tokenizer(), sequence_tokens=100)
    assert_rows(
        chunks_df, pack_documents(df.repartition(3), jobs.default_tokenizer(), 100)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 100, 7).collect()
    }
    ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for chunk in chunks_df.orderBy("start").collect():
        ids = as_ids(sequences[chunk.sequence_id].ids)
        ids_by_doc[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert ids_by_doc == {
        n: [*ids_of(text), 1] * rows.count((n, text)) for n, text in rows
    }
    for sequence in sequences.values():
        pad_length = (
            0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        )
        assert as_ids(sequence.ids)[sequence.n_tokens :] == [7] * pad_length


def test_duplicate_rows_are_distributed_across_batches(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(packing, "LOT_BYTES", 100)
    duplicates_df = spark.range(40, numPartitions=4).selectExpr(
        "1 AS doc_id", "'same' AS text"
    )
    chunks = pack_documents(duplicates_df, jobs.default_tokenizer()).collect()
    assert len(chunks) == 40 and len({chunk.sequence_id for chunk in chunks}) == 4


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_documents(spark, []), jobs.default_tokenizer()).isEmpty()
