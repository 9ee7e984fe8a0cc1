"""Tests for flattening stored responses and consolidating harvests, using synthetic responses."""

import json
import random
import time
from html.parser import HTMLParser
from itertools import count, takewhile

import pytest

from pubworks.jobs import harvest as jobs
from pubworks.jobs.vocabulary import load_vocabulary
from pubworks.plans import harvest
from pubworks.plans.consolidate import consolidate
from pubworks.queries.consolidation import SOURCES_CONSOLIDATE_SQL, sources_consolidate
from pubworks.queries.harvest import directory_names
from pubworks.sources import responses as api
from pubworks.sources.schemas import (
    HEADINGS,
    PUBMED,
    RESPONSES,
    ROSTER,
    SCHOLAR,
    SCOPUS,
)
from tests import plain
from tests.building import (
    apply_column_function,
    make_df,
    make_table_df,
    write_csv,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql

HEADING = '<h2 class="node__title node-title">'


class NameCollector(HTMLParser):
    """Extract names from a directory page using the standard library's HTML parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self.names, self.inside = [], False
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "h2" and dict(attrs).get("class") == harvest.NAME_CLASS:
            self.names.append("")
            self.inside = True

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "h2"

    def handle_data(self, data):
        if self.inside:
            self.names[-1] += data.strip()


def make_page_response(
    site: str, page_no: int, body: str | None, status: int = 200
) -> dict:
    request = {"endpoint": api.DIRECTORY_PAGE, "request_key": site, "page_no": page_no}
    return request | {"http_status": status, "body": body}


def test_directory_names_match_stdlib_html_parser(spark, tables):
    names_by_page = {
        (row["request_key"], row["page_no"]): NameCollector(row["body"]).names
        for row in plain.read_rows(tables("sf0.01"), RESPONSES.name)
        if row["endpoint"] == api.DIRECTORY_PAGE and row["http_status"] == 200
    }
    expected = []
    for site in sorted({site for site, _ in names_by_page}):
        pages = takewhile(
            bool, (names_by_page.get((site, page_no)) for page_no in count())
        )
        entries = [
            (page_no, name) for page_no, names in enumerate(pages) for name in names
        ]
        expected += [(site, position, *entry) for position, entry in enumerate(entries)]
    actual_df = directory_names(spark, tables("sf0.01")).drop("formatted_name")
    assert expected and sorted(actual_df.collect()) == expected


def test_directory_pagination_stops_at_first_missing_or_empty_page(
    spark, many_partitions
):
    messy_html = (
        f"<!-- {HEADING}Hidden</h2> --><script>'{HEADING}Script</h2>'</script>"
        "<h2 data-class='node__title node-title'>Other</h2>"
        "<H2 id=a title='x > y' CLASS = 'node__title node-title'><b> Ann B. </b>L&#233;e, MD</H2>"
        f"{HEADING}</h2>{HEADING}Bo Yu"
    )
    valid_html = f"{HEADING}Cy</h2>"
    responses_df = make_table_df(
        spark,
        RESPONSES,
        *(
            make_page_response("a", 0, valid_html),
            make_page_response("a", 0, messy_html),
            make_page_response("a", 0, valid_html, 503),
        ),
        *(
            make_page_response("a", 1, valid_html),
            make_page_response("a", 2, "<h2>Nobody</h2>"),
            make_page_response("a", 3, valid_html),
        ),
        *(
            make_page_response("b", 0, valid_html),
            make_page_response("b", 2, valid_html),
            make_page_response("c", 1, valid_html),
        ),
        *(
            make_page_response("d", 0, valid_html),
            make_page_response("d", 0, None),
            make_page_response("d", 1, valid_html),
            make_page_response("d", None, valid_html),
        ),
    )
    assert sorted(harvest.extract_directory_names(responses_df).collect()) == [
        ("a", 0, 0, "Ann B.Lée, MD", "B.Lée A"),
        ("a", 1, 0, "", None),
        ("a", 2, 0, "Bo Yu", "Yu B"),
        ("a", 3, 1, "Cy", "Cy "),
        ("b", 0, 0, "Cy", "Cy "),
    ]


def test_name_extraction_tolerates_unterminated_tags(spark):
    long_attributes = "word = " * 50_000
    body = f"{HEADING}Cy<b {long_attributes}</h2><h2 {long_attributes}"
    responses_df = make_table_df(spark, RESPONSES, make_page_response("a", 0, body))
    assert (
        harvest.extract_directory_names(responses_df).first().full_name.startswith("Cy")
    )


def test_is_readable_requires_single_valid_json_object(spark):
    valid_bodies = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"a": 1e999}',
    ]
    invalid_bodies = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        '{"a":',
        "{} x",
        "{}{}",
        "{}}",
        "{'a':1}",
    ]
    invalid_bodies += ['{"a":1,}', '{},"b":1', "{},{}", '{"a":"\n"}', '{"a":NaN}']
    actual = apply_column_function(
        spark, api.is_readable, valid_bodies + invalid_bodies
    )
    assert actual == [True] * len(valid_bodies) + [False] * len(invalid_bodies)


@pytest.mark.parametrize(
    "flatten",
    [
        api.search_hits,
        api.author_papers,
        api.orcid_works,
        api.scopus_entries,
        api.scopus_abstracts,
    ],
)
def test_flattening_tolerates_unexpected_json_types(spark, flatten):
    root_keys = ("data", "group", "search-results", "abstracts-retrieval-response")
    mixed_array = '[1, [], {"year": "x", "work-summary": [2]}]'
    invalid_values = ("1", '"x"', mixed_array, '{"entry": [3], "item": 4}')
    bodies = [f'{{"{key}": {value}}}' for key in root_keys for value in invalid_values]
    assert flatten(make_df(spark, "body string", zip(bodies))).collect()


def test_malformed_value_does_not_affect_other_fields(spark):
    body = '{"data": [{"year": {}, "title": "A"}, {"title": "x", "title": "B", "year": 2020}]}'
    papers_df = api.author_papers(make_df(spark, "body string", [(body,)]))
    assert papers_df.collect() == [(0, "A", None, "N/A"), (1, "B", 2020, "N/A")]


def test_orcid_work_with_null_parent_field_is_dropped_unless_keep_partial(spark):
    works = '[{"journal-title": {"value": null}}, {"journal-title": null}]'
    bodies_df = make_df(
        spark, "body string", [(f'{{"group": [{{"work-summary": {works}}}]}}',)]
    )
    placeholders = ("No title found", "No journal title found", "No year found")
    assert api.orcid_works(bodies_df).collect() == [(0, 0, *placeholders)]
    assert api.orcid_works(bodies_df, keep_partial=True).count() == 2


def test_load_vocabulary_reads_files_and_logs_term_without_code(
    spark, tmp_path, caplog
):
    headings_path = tmp_path / "headings.txt"
    headings_path.write_text("Ear\nc1\n\n NA \nc2\nEar\nc3\nOdd\n")
    categories_path = write_csv(
        tmp_path / "c.csv", [["MeSH", "Category"], ["NA", "x"], ["NA", "y"]]
    )
    terms_df = load_vocabulary(
        spark, str(headings_path), categories_path, str(tmp_path)
    )
    assert sorted(terms_df.collect()) == [
        ("Ear", 0, "c3", 2, None),
        ("NA", 1, "c2", 1, "y"),
    ]
    assert "'Odd', has no code" in caplog.text


def test_consolidation_matches_full_join_with_missing_names_and_years(spark, tmp_path):
    rng = random.Random(3)

    def make_record(index: int, years: list) -> dict:
        name = rng.choice([None, None, "ann lee", "Ann Lee", "Bo", "Cy", "?"])
        title = (
            f"T{rng.randrange(150)}{rng.choice(['', '', '.'])}" if index % 40 else None
        )
        row_markers = dict.fromkeys(
            ["keywords", "scopus_id", "scholar_id", "journal"], f"row {index}"
        )
        title_and_year = {"title": title, "pub_year": rng.choice([None, None, *years])}
        return row_markers | title_and_year | {"full_name": name, "author_name": name}

    for table, years in (
        (PUBMED, ["2001", "x"]),
        (SCOPUS, ["2002", "x"]),
        (SCHOLAR, [2003, 0]),
    ):
        write_table(
            tmp_path, table, *(make_record(index, years) for index in range(600))
        )
    expected = run_sql(SOURCES_CONSOLIDATE_SQL, str(tmp_path))
    assert_same_rows(sources_consolidate(spark, str(tmp_path)), expected)


def test_repeated_title_across_sources_does_not_cause_join_fanout(spark):
    issue = {"title": "Notes", "orcid": "0-1"}
    source_dfs = [
        make_table_df(
            spark,
            table,
            *(issue | {name_col: f"A{n}", "pub_year": year} for n in range(5000)),
        )
        for table, name_col, year in (
            (PUBMED, "full_name", "2020"),
            (SCOPUS, "author_name", "2020"),
            (SCHOLAR, "author_name", 2020),
        )
    ]
    assert consolidate(*source_dfs).count() == 5000


def test_completed_harvest_is_skipped_and_stage_outputs_are_reusable(
    spark, tmp_path, odd_tables, monkeypatch
):
    input_paths = [
        table.path(odd_tables) for table in (ROSTER, RESPONSES, HEADINGS, PUBMED)
    ]
    expected = jobs.harvest_dataset(spark, *input_paths, str(tmp_path), 2025).toArrow()

    stage_paths = [
        str(tmp_path / f"{name}.parquet") for name in ("combined", "scopus", "scholar")
    ]
    assert_same_rows(
        jobs.consolidate_sources(spark, *stage_paths, str(tmp_path / "again")), expected
    )

    monkeypatch.delattr(jobs, "harvest")
    assert_same_rows(
        jobs.harvest_dataset(spark, *input_paths, str(tmp_path), 2025), expected
    )


def test_large_paper_list_is_deduplicated_within_time_limit(spark):
    papers = [{"title": f"Paper {n % 99_000}"} for n in range(100_000)]
    body_df = make_df(spark, "body string", [(json.dumps({"data": [{}, *papers]}),)])
    start = time.monotonic()
    deduplicated_df = api.author_papers(body_df, distinct_titles=True)
    assert deduplicated_df.selectExpr(
        "count(*)", "min(paper_no)", "max(paper_no)"
    ).collect() == [(99_000, 1, 99_000)]
    assert time.monotonic() - start < 30
