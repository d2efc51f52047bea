"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Intermediate results are written to shared storage and read back, so losing an executor
never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.jobs import default_tokenizer, rising_weights
from modelyard.llm.language import drop_unidentified, fit_language_model
from modelyard.llm.minhash import drop_near_duplicates
from modelyard.llm.mixing import mix_sources
from modelyard.llm.packing import pack_documents
from modelyard.llm.passages import drop_repeated_passages
from modelyard.sources.tables import read_table
from modelyard.workspace import materialize, scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    The filter uses only the text, so documents with no label, id or source can still pass.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the first.

    Duplicate rows are kept once. Documents with no words or no id pass through unclustered.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``.

    Documents left empty are dropped. Rows with null or empty input text, or no id, pass through.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to reach source weights of 1, 2, 3, 1 and so on.

    A null source sorts last. Texts with no words are kept once; duplicate rows are sampled alike.
    """
    return mix_sources(docs, rising_weights)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences.

    Null or empty text yields a chunk containing only the end-of-document token.
    """
    return pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as save:
        for _, stage in preprocessing_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
