"""Tests for language identification on held-out data. The toy languages are synthetic."""

import zlib
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from modelyard.llm import jobs, language
from modelyard.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.made_up import make_documents, random_text, with_conflicting_columns
from tests.support import assert_rows, table

# Two of the languages share most of their syllables, and one belongs to no known family.
SYLLABLES = {
    "es": "la de que con por ción".split(),
    "pt": "la de que con por ção".split(),
    "de": "sch ein ung ich ber keit".split(),
    "xx": "zu zzy kwa xi oo yp".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, random_text(40, n, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(30)
    ]
    invalid_rows = [(None, "no label"), ("fr", None), ("it", "1234")]
    return table(spark, rows + rows[:1] * 50 + invalid_rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(
        with_conflicting_columns(labelled, "rank draw rate"), texts_per_side=20
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    documents = pd.read_parquet(f"{medium_dir}/documents.parquet")
    result = jobs.document_languages(spark, medium_dir).toPandas().merge(documents)
    assert list(result.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in result.doc_id
    ]
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.98


def test_distinguishes_languages_in_same_family(spark, model):
    assert model.families == [["de"], ["es", "pt"], ["xx"]]
    held_out = [
        (lang, random_text(15, -n, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(1, 9)
    ]
    result_df = identify_languages(
        table(spark, held_out, "lang string, text string"), model
    )
    assert_rows(result_df.select("lang_pred", "text"), held_out)


def test_predicts_dominant_language_of_mixed_text(model):
    for dominant, other in permutations(SYLLABLES, 2):
        text = f"{random_text(100, 1, SYLLABLES[other])} {random_text(300, 2, SYLLABLES[dominant])}"
        assert model.predict(text.encode())[0] == dominant


def test_model_is_independent_of_partitioning_and_duplicates(labelled, model):
    refitted = fit_language_model(labelled.distinct().repartition(3), texts_per_side=20)
    np.testing.assert_array_equal(refitted.between_families, model.between_families)


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = (
        random_text(2_000, 1, SYLLABLES["es"])
        + " "
        + random_text(200_000, 2, SYLLABLES["de"])
    )
    df = make_documents(
        spark, [(1, None), (2, ""), (3, "12 ?!"), (None, long_text), (1, None)]
    )
    result_df = identify_languages(
        with_conflicting_columns(df, "score row guess"), model
    )
    assert result_df.columns == ["doc_id", "text", "score", "row", "guess", "lang_pred"]
    assert_rows(
        result_df.select("doc_id", "lang_pred", result_df.score > 0),
        [*((n, "und", False) for n in (1, 1, 2, 3)), (None, "de", True)],
    )


def test_features_are_independent_of_block_size(monkeypatch):
    text = random_text(100, "blocks").encode()
    expected = language.gram_features(text)
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 7)
    np.testing.assert_array_equal(language.gram_features(text), expected)


def test_drops_documents_with_unidentified_language(spark, model):
    valid_row = (1, random_text(30, "kept", SYLLABLES["pt"]))
    df = make_documents(
        spark,
        [valid_row, (2, "Этот текст придуман для проверки"), (3, None), (4, "42")],
    )
    assert_rows(
        drop_unidentified(with_conflicting_columns(df, "score"), model),
        [(*valid_row, "extra")],
    )
    assert drop_unidentified(df.limit(0), model).isEmpty()


def test_single_language_and_empty_models(spark, labelled):
    df = make_documents(spark, [(1, "ein"), (2, "?")])
    german_model, empty_model = (
        fit_language_model(labelled.where(f"lang = '{n}'")) for n in ("de", "none")
    )
    assert_rows(
        identify_languages(df, german_model).select("lang_pred"), [("de",), ("und",)]
    )
    assert_rows(identify_languages(df, empty_model).select("lang_pred"), [("und",)] * 2)
    assert_rows(drop_unidentified(df, empty_model), [(1, "ein")])


def test_raises_when_max_machines_is_exceeded(labelled):
    with pytest.raises(ValueError, match="machines"):
        fit_language_model(labelled, max_machines=3)


def test_prediction_udf_appears_once_in_query_plan(spark, model, capsys):
    drop_unidentified(make_documents(spark, [(1, "ein")]), model).explain()
    assert capsys.readouterr().out.count("on_batch(") == 1
