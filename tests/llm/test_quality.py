"""Tests for quality scoring, using held-out labels and the priors of synthetic sites."""

import pytest

from modelyard.llm.quality import score_quality
from modelyard.llm.urls import host_of, path_of, section_of
from modelyard.sources.tables import read_table
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.support import apply_column_function, assert_rows, table

PAGES_SCHEMA = "doc_id bigint, url string, text string"
LABELS_SCHEMA = "doc_id bigint, quality int"

# Synthetic text labelled good and bad equally often, so only the site prior determines its class.
BORDERLINE_TEXT = "12 34 56"


def corrupted_text(seed):
    """Return random text corrupted with hash symbols."""
    return random_text(60, seed).replace(" ", "### ")


def score_pages(spark, pages, labels):
    df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "score host site features evidence"
    )
    return score_quality(
        df, table(spark, labels, LABELS_SCHEMA), host_of("url"), section_of("url")
    )


def test_predicts_held_out_labels(spark, medium_dir):
    documents_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    result = score_quality(
        documents_df, labels_df.where("doc_id % 3 > 0"), "source", "lang"
    ).toPandas()
    held_out = result.merge(labels_df.toPandas()).query("doc_id % 3 == 0")
    assert len(result) == documents_df.count()
    assert (held_out.kept == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_classifies_borderline_texts_by_smoothed_site_priors(spark, any_size):
    hosts = [f"{name}{n}.test" for name in ("good", "bad") for n in range(3)]
    sections = {
        f"{host}/{section}": host.startswith("good")
        for host in hosts
        for section in "ab"
    }
    sections["good0.test/forum"] = False
    examples = [
        (site, is_good) for site, is_good in sections.items() for _ in range(20)
    ]
    examples += [("sparse.test/a", False)]
    pages = [
        (n, f"http://{site}/{n}", random_text(60, n) if is_good else corrupted_text(n))
        for n, (site, is_good) in enumerate(examples)
    ]
    labels = [(n, int(is_good)) for n, (_, is_good) in enumerate(examples)]
    test_sites = [
        "good0.test/a",
        "good0.test/forum",
        "good1.test/new",
        "bad1.test/new",
        "one.test",
    ]
    pages += [
        (1_000 + n, f"http://{site}/x", BORDERLINE_TEXT)
        for n, site in enumerate(test_sites)
    ]
    labels += [(1_000 + n, label) for n in range(5) for label in (0, 1)]

    rows_by_id = {
        row.doc_id: row for row in score_pages(spark, pages, labels).collect()
    }
    assert [rows_by_id[1_000 + n].kept for n in range(4)] == [True, False, True, False]
    assert rows_by_id[1_004].score == pytest.approx(0.5, abs=0.05)
    assert (
        rows_by_id[1_003].host_rate
        < 0.1
        < rows_by_id[len(examples) - 1].host_rate
        < 0.5
    )
    assert [rows_by_id[n].kept for n in range(len(examples))] == [
        is_good for _, is_good in examples
    ]


def test_scores_all_edge_case_rows(spark):
    pages = [
        (n, "a.test/x/", corrupted_text(n) if n % 2 else random_text(60, n))
        for n in range(20)
    ]
    edge_cases = [
        pages[0],
        (None, None, random_text(200_000, "long")),
        (30, "", None),
        (31, "", ""),
    ]
    labels = [(n, 1 - n % 2) for n in range(20)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (99, 0),
    ]
    result = score_pages(spark, pages + edge_cases, labels).toPandas()
    assert len(result) == 24 and result.score.between(0, 1).all()
    assert result[result.doc_id == 0].score.nunique() == 1
    assert result[result.doc_id >= 30].score.nunique() == 1


@pytest.mark.parametrize(("labels", "share"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    result_df = score_pages(
        spark, [(1, "a.test", "x"), (2, "b.test", corrupted_text(2))], labels
    )
    assert_rows(result_df.select("score"), [(share,)] * 2)


def test_empty_input_returns_no_scores(spark):
    assert score_pages(spark, [], []).isEmpty()


def test_parses_url_host_path_and_section(spark):
    expected = {
        "HTTPS://me@Www.A.test:80/news/2020/x/?q=/1#/2": (
            "www.a.test",
            "/news/2020/x",
            "news",
        ),
        "a.test/page": ("a.test", "/page", ""),
        "http://[::1]:8/a b/c": ("[::1]", "/a b/c", "a b"),
        "": (None, "", ""),
        None: (None, None, None),
    }
    for index, function in enumerate((host_of, path_of, section_of)):
        assert apply_column_function(spark, function, expected) == {
            url: parts[index] for url, parts in expected.items()
        }
