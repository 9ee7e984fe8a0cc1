"""Test reports on small synthetic inputs against hand-computed results."""

import math

import pytest

from pubworks.plans import enrichment, impact, keywords, vocabulary
from pubworks.plans.consolidate import standardize_names
from pubworks.plans.costs import estimate_cost
from pubworks.plans.keyphrases import get_top_phrases
from pubworks.plans.network import CoauthorNetwork
from pubworks.sources.schemas import CATEGORIES, DOCUMENTS, MASTER
from tests.building import make_df, make_table_df, values


def test_cost_estimate_uses_average_response_length_for_every_row(spark):
    tagged_row = {"title": "a b", "abstract": "c", "keywords": "x, y"}
    estimate = estimate_cost(
        make_table_df(spark, MASTER, tagged_row, {"title": "d"})
    ).first()
    assert tuple(estimate) == pytest.approx((2, 4, 1, 2.0, 4e-7, 1.6e-6, 2e-6))
    assert estimate_cost(make_table_df(spark, MASTER)).first() == (
        0,
        0,
        0,
        None,
        0.0,
        None,
        None,
    )


def test_trailing_numeric_keyword_is_not_merged_across_articles(spark):
    raw_keywords = ["Aged, 80", None, "Male"]
    result_df = keywords.keyword_table(
        make_table_df(spark, MASTER, *({"keywords": text} for text in raw_keywords))
    )
    assert sorted(result_df.drop("title").collect()) == [
        (0, 0, "Aged"),
        (0, 1, "80"),
        (2, 0, "Male"),
    ]


def test_only_model_task_retries_failed_keywords(spark):
    rows = [{"keywords": text, "clean_flag": 1} for text in ("done", " !ERROR", " ")]
    assert enrichment.summarize_progress(
        make_table_df(spark, MASTER, *rows)
    ).collect() == [
        ("keywords", 3, 2, 1),
        ("annotator", 3, 1, 2),
        ("title", 3, 0, 3),
    ]


def test_standardize_names_merges_case_variants_but_not_typos(spark):
    names = ["Ann B. Lee", "ANN LEE", "Anne Lee", None]
    result_df = standardize_names(
        make_table_df(spark, MASTER, *({"author_name": name} for name in names))
    )
    assert values(result_df, "standardized_name") == [
        "Ann Lee",
        "Ann Lee",
        "Anne Lee",
        None,
    ]


def test_tag_titles_matches_substrings_in_vocabulary_order(spark):
    terms_df = make_df(
        spark, "term_order int, term string", enumerate(["Heart", "Lung", "Ear"])
    )
    works_df = make_df(spark, "title string", [("HEART failure",), ("Sleep",)])
    assert values(
        vocabulary.tag_titles(works_df, terms_df), "keywords", by="title"
    ) == ["Heart; Ear", ""]


def test_first_matching_term_takes_precedence_over_exact_match(spark):
    terms = [
        {"term": "Heart Failure", "category": "X"},
        {"term": "Heart", "category": "Y"},
    ]
    master_df = make_table_df(spark, MASTER, {"keywords": "heart, heartburn, zinc"})
    result_df = vocabulary.categorize_keywords(
        master_df, make_table_df(spark, CATEGORIES, *terms)
    )
    assert values(result_df, "category", by="keyword") == ["X", "Y", None]


def test_phrases_are_scored_by_tf_idf(spark):
    documents_df = make_table_df(
        spark, DOCUMENTS, {"text": "Ear, ear and the eye"}, {"text": "eye"}, {}
    )
    idf = 1 + math.log(3 / 2)
    phrases_df = get_top_phrases(documents_df, "doc_id").filter("doc_id = 1")
    assert values(phrases_df, "phrase", by="place") == [
        "ear",
        "ear ear",
        "ear eye",
        "eye",
    ]
    assert values(phrases_df, "score", by="place") == pytest.approx(
        [2 * idf, idf, idf, 1]
    )


def test_scorecard_counts_each_visible_publication_once(spark):
    citations = {"a": 10, "b": 10, "c": 3, "d": 3, "e": -1}
    rows = [
        {"author_name": "Ann", "title": title, "citations": n}
        for title, n in citations.items()
    ]
    ignored_rows = [
        rows[2] | {"citations": 99},
        rows[0] | {"title": "hidden", "hide_row": 1},
    ]
    scorecard = impact.build_author_scorecards(
        make_table_df(spark, MASTER, *rows, *ignored_rows), 2025
    ).first()
    assert (scorecard.n_publications, scorecard.total_citations, scorecard.h_index) == (
        5,
        26,
        3,
    )
    assert scorecard.top_title == "a"


def test_tied_authors_have_same_rank(spark, many_partitions):
    citations = {"Ann": 5, "Bo": 5, "Cy": 1}
    rows = [
        {"author_name": a, "title": a, "pub_year": 2021, "citations": citations[a]}
        for a in citations
    ]
    ranking_df = impact.rank_authors_by_cohort(
        make_table_df(spark, MASTER, *rows), 2025
    )
    assert values(ranking_df, "place", by="author_name") == [1, 1, 3]


def test_coauthor_edge_weight_decreases_with_team_size(spark):
    articles = [("10.1/a", 2001, "Ann Bo Cy"), ("doi:10.1/B", 2005, "Ann Bo")]
    rows = [
        {"doi": doi, "pub_year": year, "author_name": name}
        for doi, year, names in articles
        for name in names.split()
    ]
    assert sorted(
        CoauthorNetwork(make_table_df(spark, MASTER, *rows)).ties(2025).collect()
    ) == [
        ("Ann", "Bo", 2, 1.5, 2001, 2005),
        ("Ann", "Cy", 1, 0.5, 2001, 2001),
        ("Bo", "Cy", 1, 0.5, 2001, 2001),
    ]
