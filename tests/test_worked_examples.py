"""Test report tie-breaking and null handling on synthetic records with hand-computed results."""

import json
import math

import pytest

from pubworks.functions.text import STOP_WORDS
from pubworks.operators.columns import MISSING_MARKERS
from pubworks.queries.catalog import QUERIES
from pubworks.sources.schemas import (
    ATTENTION,
    EXPORT,
    HEADINGS,
    MASTER,
    ORCID,
    PUBMED,
    REPLIES,
    RESPONSES,
    ROSTER,
    SCOPUS,
)
from tests.building import NOON, write_table


@pytest.fixture
def given(tmp_path):
    """Return a helper that writes an input table from column names and row tuples."""

    def write_input(table, columns: str, *rows: tuple) -> None:
        write_table(tmp_path, table, *(dict(zip(columns.split(), row)) for row in rows))

    return write_input


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query returns exactly the expected rows, in any order."""

    def assert_query_rows(query_name: str, *expected: tuple) -> None:
        actual = map(tuple, QUERIES[query_name].run(spark, str(tmp_path)).collect())
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

    return assert_query_rows


def test_missing_markers_and_stop_words_shared_with_reference_sql():
    markers = "|#N/A|#N/A N/A|#NA|-1.#IND|-1.#QNAN|-NaN|-nan|1.#IND|1.#QNAN|<NA>|N/A|NA|NULL|NaN"
    assert "|".join(MISSING_MARKERS) == f"{markers}|None|n/a|nan|null"
    assert " ".join(STOP_WORDS) == (
        "about after among an and as at but by for from how in is no not of on or the these to "
        "under was we were with"
    )


def test_export_change_report(given, expect):
    given(
        MASTER,
        "author_name title hide_row",
        ("A", "T: s"),
        ("A", "Old", 1),
        ("N/A", "X"),
    )
    given(
        EXPORT,
        "author_name title subtitle",
        *[("A", " T", "s "), ("a", "T", "NAN"), ("a", "T", " "), ("A", None, "s")],
    )
    expect("export_change_report", ("A", "Old", "gone", 1, 2), ("a", "T", "new", 2, 2))


def test_master_scrape_upsert(given, expect):
    given(
        MASTER,
        "author_name title orcid",
        ("Ann B. Lee", "T"),
        ("Bo", "T", "b"),
        ("Bo", None),
    )
    given(
        SCOPUS,
        "author_name title orcid abstract",
        *[("ann lee, MD", "T", "N/A"), ("Ann Lee", "T", "a", "first")],
        *[("Ann Lee", "T", "z", "second"), ("Bo", None, "y", "untitled")],
    )
    expect(
        "master_scrape_upsert",
        (1, None, "a", None, "first", True),
        (2, None, "b", None, "first", True),
        (3, None, None, None, None, False),
    )


def test_attention_unmatched(given, expect):
    given(MASTER, "doi title", (None, "Sleep!"), ("10.1/a", "A"), ("doi:10.1/A", "?"))
    attention_rows = [
        ("NA", "Sleep!"),
        ("10.1/A", "sleep"),
        (None, "SLEEP"),
        (None, "!"),
    ]
    given(ATTENTION, "doi title", *attention_rows)
    expect(
        "attention_unmatched",
        (2, "10.1/A", "sleep", "doi", 2),
        (3, None, "SLEEP", "title", 1),
        (4, None, "!", "none", None),
    )


def test_top_attention_articles(given, expect):
    tied = [(NOON, f"10.1/{suffix}", "A; A ;", 2.0) for suffix in "dcba"]
    superseded = [
        (NOON, "10.1/e", "A", 9.0),
        (NOON.replace(day=9), "10.1/E", "A", math.nan),
    ]
    ignored = [
        (NOON, "10.1/a", "B", 5.0),
        (NOON, None, "A", 7.0),
        (NOON, "10.1/f", None, 7.0),
    ]
    columns = "exported_at doi institution_authors attention_score"
    given(ATTENTION, columns, *tied, *superseded, *ignored)
    expected = [
        ("A", rank, f"10.1/{suffix}", None, 2.0, None)
        for rank, suffix in enumerate("abc", 1)
    ]
    expect("top_attention_articles", *expected)


def test_source_coverage(given, expect):
    given(EXPORT, "doi", ("10.1/a",), ("10.1/A",), ("10.1/b",), ("10.1/c",), (None,))
    given(ATTENTION, "doi", ("doi:10.1/a",))
    given(PUBMED, "doi", ("DOI not found",))
    given(SCOPUS, "doi", ("10.1/d",))
    expect(
        "source_coverage",
        (True, True, False, False, 1, 0.25),
        (True, False, False, False, 2, 0.5),
        (False, False, False, True, 1, 0.25),
    )


def test_author_year_trend(given, expect):
    given(
        MASTER,
        "author_name title pub_year citations hide_row",
        *[
            ("A", "T", 2001, 9, 1),
            ("A", "T", 2019, 4),
            ("A", "T", 2020, 9),
            ("A", "U", 2024, -1),
        ],
        *[("A", "V", 2099, 9), ("B", "V", None, 9)],
    )
    empty_years = [("A", year, 0, 0, 1, 1) for year in range(2020, 2024)]
    recent_years = [("A", 2024, 1, 0, 2, 2), ("A", 2025, 0, 0, 2, 1)]
    expect("author_year_trend", ("A", 2019, 1, 4, 1, 1), *empty_years, *recent_years)


def test_journal_year_rollup(given, expect):
    given(
        MASTER,
        "title journal pub_year news_mentions citations attention_score",
        *[("a", " J", 2020, 1, 3, 1.0), ("b", "J", 2020, 0, -1, 2.0), ("a", "K", 2020)],
        *[("c", " ", 1900, None, None, math.nan), (None, "K", 2020)],
    )
    expect(
        "journal_year_rollup",
        ("journal_year", "J", 2020, 2, 1, 3, 1.5),
        ("journal_year", "(unknown)", 0, 1, 0, 0, None),
        ("journal", "J", -1, 2, 1, 3, 1.5),
        ("journal", "(unknown)", -1, 1, 0, 0, None),
        ("total", "(all)", -1, 3, 1, 3, 1.5),
    )


def test_author_id_conflicts(given, expect):
    given(
        MASTER,
        "author_name orcid scopus_id",
        *[
            ("a", "1", "5.0"),
            ("B", "1", "6"),
            ("a", "NA", "5"),
            (None, "1", "6"),
            ("B", "2"),
        ],
    )
    expect(
        "author_id_conflicts",
        ("orcid", "1", "B", 1, 2, 2, True),
        ("orcid", "1", "a", 1, 2, 1, False),
        ("orcid", "2", "B", 1, 1, 2, True),
    )


def test_keyword_year_trends(given, expect):
    given(
        MASTER,
        "title pub_year keywords",
        *[
            ("a", 2020, "X, x"),
            ("b", 2020, "x, 2,4-D"),
            ("c", 2020, "!ERROR"),
            ("d", 2021, "x"),
        ],
        *[("e", 2023, "x"), ("f", None, "x")],
    )
    expect(
        "keyword_year_trends",
        *[("x", 2020, 2, 1.0, 2), ("2,4-d", 2020, 1, 0.5, 1)],
        *[("x", 2021, 1, 1.0, -1), ("x", 2023, 1, 1.0, 1)],
    )


def test_keyword_experts(given, expect):
    citations = {"f": 0, "e": 7, "d": None, "c": -5, "b": 0, "a": 0}
    rows = [(name, "T", "X, x", count) for name, count in citations.items()]
    rows += [("f", "U", "x"), ("a", "T", "x", 9)]
    given(MASTER, "author_name title keywords citations", *rows)
    expect(
        "keyword_experts",
        *[("x", 1, "f", 2, 0), ("x", 2, "e", 1, 7), ("x", 3, "a", 1, 0)],
        *[("x", 4, "b", 1, 0), ("x", 5, "c", 1, 0)],
    )


def test_vocabulary_tree_rollup(given, expect):
    given(
        HEADINGS,
        "line_text",
        *zip(["Rib", " ", "A1.2", "RIB", "A1.3", "Hip", "A1.2", "Toe"]),
    )
    given(
        MASTER,
        "author_name title keywords hide_row",
        *[("A", "T", "rib, hip"), (None, "U", "hip, toe"), ("B", "V", "rib", 1)],
    )
    expect(
        "vocabulary_tree_rollup", ("A1", 1, 2, 1), ("A1.2", 2, 2, 1), ("A1.3", 2, 1, 1)
    )


def test_model_keyword_audit(given, expect):
    given(HEADINGS, "line_text", *zip(["Rib", "A1", "Hip, Left", "A2", "Toe"]))
    duplicate_reply = (5, "keywords", 200, "RIB, Left, left, NA")
    ignored = [(1, "keywords", 500, "Toe"), (2, "title", 200, "Z")]
    replies = [duplicate_reply, duplicate_reply, (3, "keywords", 200, "Left, Toe")]
    given(REPLIES, "reply_id task http_status reply", *replies, *ignored)
    expect("model_keyword_audit", ("left", 2, 3, True), ("toe", 1, 3, False))


def test_tagger_agreement(given, expect):
    given(
        REPLIES,
        "title task http_status reply",
        *[
            ("T", "keywords", 200),
            ("T", "keywords", 200, "a, B"),
            ("T", "keywords", 200, "z"),
        ],
        ("T", "annotator", 200, "-- MeSH Terms --\nb\nc, d\n--\na"),
        *[
            ("U", "keywords", 200, "NA"),
            ("U", "annotator", 200, "-- MeSH Terms --\nunclosed"),
        ],
        *[
            ("V", "keywords", 200, "a"),
            (None, "keywords", 200, "a"),
            (None, "annotator", 200, ""),
        ],
    )
    expect("tagger_agreement", ("T", 2, 3, 1, 0.25), ("U", 0, 0, 0, None))


def test_harvest_refetch_list(given, expect):
    given(ROSTER, "listed_name orcid scopus_id", ("Ann , MD", "o", "1.0"), (" ", "N/A"))
    throttled = (1, "orcid_works", "o", 429)
    given(
        RESPONSES,
        "response_id endpoint request_key http_status body",
        *[throttled] * 2,
        *[(2, "scopus_search", "1", 200, "{}"), (3, "scopus_search", "1", 200)],
        (
            4,
            "author_search",
            "Ann",
            200,
            '{"data": [{"authorId": "7"}, {"authorId": "8"}]}',
        ),
        (5, "author_search", "Ann", 500),
        (6, "author_search", "Stranger", 200, '{"data": [{"authorId": "9"}]}'),
    )
    expect(
        "harvest_refetch_list",
        ("orcid_works", "o", "failed", 1),
        ("scopus_search", "1", "unreadable", 2),
        ("author_papers", "7", "never", 0),
    )


def test_scholar_publications(given, expect):
    given(ROSTER, "listed_name", ("Ann, MD",), ("Bo",), (None,))
    papers = [
        {"year": 2019},
        {"title": "Undated"},
        {"year": 2020},
        {"year": 2099, "venue": ""},
    ]
    given(
        RESPONSES,
        "endpoint request_key http_status body",
        ("author_search", "Ann", 200, '{"data": [{"authorId": "7"}]}'),
        ("author_search", "Bo", 200, '{"data": [{"authorId": ""}, {"authorId": "7"}]}'),
        ("author_papers", "7", 200, json.dumps({"data": papers})),
    )
    expect(
        "scholar_publications",
        (1, 2, "Ann, MD", "7", None, 2020, "N/A"),
        (1, 3, "Ann, MD", "7", None, 2099, ""),
    )


def test_scopus_publications(given, expect):
    given(ROSTER, "given_names last_name scopus_id", ("MARY-JO  b.", "LEE", "1.0"))
    base_entry = {"dc:title": "It‚Äôs m<sup>2</sup>", "prism:coverDate": "2021-03-09"}
    unfetched_entry = {"dc:title": "", "dc:identifier": "ID:6"}
    entries = [base_entry | {"dc:identifier": "ID:5"}, base_entry, {}, unfetched_entry]
    keywords = {"author-keywords": {"author-keyword": [{"$": "a"}, {}, {"$": "b"}]}}
    record = {
        "item": {
            "bibrecord": {"head": {"abstracts": "© On", "citation-info": keywords}}
        }
    }
    given(
        RESPONSES,
        "endpoint request_key http_status body",
        ("scopus_search", "1", 200, json.dumps({"search-results": {"entry": entries}})),
        (
            "scopus_abstract",
            "5",
            200,
            json.dumps({"abstracts-retrieval-response": record}),
        ),
    )
    author = ("Mary-jo B. Lee", None, "1")
    expect(
        "scopus_publications",
        (1, 0, *author, "It’s m2", "N/A", "N/A", "2021", "N/A", "N/A", "a; ; b", "On"),
        (1, 2, *author, *["N/A"] * 8),
        (1, 3, *author, "", *["N/A"] * 5, None, None),
    )


def test_pubmed_orcid_combine(given, expect):
    given(
        PUBMED,
        "row_id full_name title keywords",
        (9, "A", "T", "['a', 'b'] "),
        (8, "B", "NA"),
    )
    given(
        ORCID, "author title journal_title", ("C", "T"), ("D", "T.", "J"), ("E", None)
    )
    expect(
        "pubmed_orcid_combine",
        ("pubmed", 9, "A", "T", None, None, None, "a; b"),
        ("pubmed", 8, "B", None, None, None, None, ""),
        ("orcid", 2, "D", "T.", "J", None, None, ""),
    )
