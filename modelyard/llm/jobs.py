"""Jobs that run the corpus operators on tables in a data directory, with production settings."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.chat import format_conversations
from modelyard.llm.embeddings import near_duplicate_embeddings
from modelyard.llm.fingerprints import with_fingerprints
from modelyard.llm.language import fit_language_model, identify_languages
from modelyard.llm.minhash import MinHash, near_duplicate_groups
from modelyard.llm.mixing import Source, plan_mix
from modelyard.llm.packing import pack_documents
from modelyard.llm.pages import extract_main_text
from modelyard.llm.passages import remove_repeated_passages
from modelyard.llm.quality import score_quality
from modelyard.sources.tables import read_table

__all__ = [
    "document_fingerprints",
    "document_languages",
    "document_quality",
    "documents_without_repeats",
    "formatted_conversations",
    "near_duplicate_documents",
    "near_duplicate_vectors",
    "packed_pieces",
    "page_texts",
    "source_mix",
]

_TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to a folder that holds {_TOKENIZER_FILE}")
    return f"{os.environ['TOKENIZER_DIR']}/{_TOKENIZER_FILE}"


def rising_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign weights to the sources in order, cycling through 1, 2 and 3."""
    return dict(zip(sources, cycle((1.0, 2.0, 3.0))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix using ``rising_weights`` and at most three copies per text."""
    return plan_mix(read_table(spark, data_dir, "documents"), rising_weights)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, with priors from its source and language.

    The documents have no URL, so the source is used as the host and the language as the path,
    mirroring the layout of multilingual sites.
    """
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, labels, host="source", path="lang")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, with the loss applied to assistant turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fuzzy fingerprint for every document."""
    documents = read_table(spark, data_dir, "documents")
    return with_fingerprints(documents).select("doc_id", "fingerprint")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80 percent of their word bigrams."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page and add its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.93."""
    return near_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its checksum."""
    documents = read_table(spark, data_dir, "documents")
    pieces = pack_documents(documents, tokenizer_path or default_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% and flagging the rest as held out."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    texts = documents.select("doc_id", "held_out", "text")
    return identify_languages(texts, model).drop("text")
