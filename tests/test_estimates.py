"""Check queries with no SQL equivalent against brute force on generated and edge-case tables."""

from collections import defaultdict

import pytest

from pubworks.queries.impact import citation_quantiles_approx
from pubworks.queries.keywords import keyword_reach_approx, related_articles
from pubworks.queries.linkage import names_match_roster
from tests import plain


@pytest.fixture(params=["generated", "odd"])
def data_dir(request, tables, odd_tables):
    return odd_tables if request.param == "odd" else tables("sf0.01")


def test_names_match_nearest_roster_row_by_edit_distance(spark, data_dir):
    roster = plain.read_rows(data_dir, "faculty_roster")
    roster_keys = {
        row["row_id"]: plain.person_key(row["listed_name"]) for row in roster
    }
    names = {
        row["author_name"] for row in plain.read_rows(data_dir, "elements_export")
    } - {None}

    def find_nearest_match(key: str | None) -> tuple:
        candidates = {
            n: k
            for n, k in roster_keys.items()
            if key and k and abs(len(key) - len(k)) <= 2
        }
        distances = [
            (plain.edit_distance(key, candidate), n)
            for n, candidate in candidates.items()
        ]
        n_edits, row_id = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        return row_id, n_edits

    expected = [
        (name, *find_nearest_match(plain.person_key(name))) for name in sorted(names)
    ]
    assert sorted(names_match_roster(spark, data_dir).collect()) == expected


def test_related_articles_are_ranked_by_jaccard_similarity(spark, data_dir):
    keyword_sets = {
        n: plain.keyword_set(row["keywords"])
        for n, row in plain.read_articles(data_dir).items()
    }
    actual = defaultdict(list)
    for row in related_articles(spark, data_dir).orderBy("place").collect():
        assert row.similarity == plain.jaccard(
            keyword_sets[row.row_id], keyword_sets[row.related_row_id]
        )
        actual[row.row_id].append((row.place, row.similarity))
    for row_id, keywords in keyword_sets.items():
        scores = sorted(
            (
                plain.jaccard(keywords, keyword_sets[n])
                for n in keyword_sets
                if n != row_id
            ),
            reverse=True,
        )
        assert actual[row_id] == [
            (rank, s) for rank, s in enumerate(scores[:5], 1) if s >= 0.25
        ]


def test_keyword_reach_estimates_are_within_tolerance(spark, data_dir):
    rows_by_keyword = defaultdict(list)
    for row in plain.read_rows(data_dir, "elements_export"):
        for keyword in plain.keyword_set(row["keywords"]):
            rows_by_keyword[keyword].append(row)
    actual = keyword_reach_approx(spark, data_dir).collect()
    assert {row.keyword: row.n_rows for row in actual} == {
        k: len(v) for k, v in rows_by_keyword.items()
    }
    for row in actual:
        for estimate, column in (
            (row.approx_authors, "author_name"),
            (row.approx_titles, "title"),
        ):
            exact = len(
                {record[column] for record in rows_by_keyword[row.keyword]} - {None}
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_citation_quantiles_are_within_rank_tolerance(spark, data_dir):
    citations_by_year = defaultdict(list)
    for row in plain.read_articles(data_dir).values():
        has_valid_citations = row["citations"] is not None and row["citations"] >= 0
        if has_valid_citations and row["pub_year"] in range(1950, 2026):
            citations_by_year[row["pub_year"]].append(row["citations"])
    actual = citation_quantiles_approx(spark, data_dir).collect()
    expected_counts = {
        year: len(citations) for year, citations in citations_by_year.items()
    }
    assert {row.pub_year: row.n_articles for row in actual} == expected_counts
    for row in actual:
        ranked, n = (
            list(enumerate(sorted(citations_by_year[row.pub_year]), 1)),
            row.n_articles,
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in [
                c for rank, c in ranked if abs(rank - quantile * n) <= 0.01 * n + 1
            ]
