"""Test individual pipeline steps through the CLI. All records and responses are synthetic."""

import json

import pytest

from pubworks.cli import main
from pubworks.operators.columns import MissingColumnsError
from pubworks.sources.schemas import (
    CATEGORIES,
    MASTER,
    PUBMED,
    REPLIES,
    RESPONSES,
    SCHOLAR,
    SCOPUS,
)
from tests.building import make_df, read_csv, values, write_csv, write_table

MASTER_HEADERS = (
    "Name,Title,Journal,Year,Type,DOI,Abstract,Keywords,Article Affiliation,ORCID,Scopus ID,"
    "Authors at my Institution,Publication Date,News mentions,X mentions,"
    "Number of Mendeley readers,Number of Dimensions citations,Altmetric Attention Score,"
    "CleanTitle,CLEAN_DATA_FLAG,HIDE_ROW"
).split(",")
DATASET_HEADERS = (
    "Name,Title,Year,Journal,Type,Keywords,Abstract,DOI,Article Affiliation,ORCID,Scopus ID,"
    "Google Scholar ID,standardized_name"
).split(",")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads one of its output CSV files."""

    def run_command(command: str, output_name: str, **options: str) -> list[dict]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*command.split(), *flags, f"--output={tmp_path / 'out'}"], spark)
        return read_csv(tmp_path / "out" / f"{output_name}.csv")

    return run_command


@pytest.mark.parametrize(
    "command", ["merge", "fill-keywords", "clean-titles", "export-master"]
)
def test_command_writes_master_with_vendor_headers(run, tmp_path, command):
    rows = [["Note", "Title", "Name"], ["x", "T", "Ann"], ["y", "S", "Bo"]]
    inputs = {"master": write_csv(tmp_path / "master.csv", rows)}
    if command in ("fill-keywords", "clean-titles"):
        inputs["replies"] = write_table(tmp_path, REPLIES)
    records = run(f"{command} --vendor-headers", "master", **inputs)
    assert list(records[0]) == [*MASTER_HEADERS, "Note"]
    assert [(record["Name"], record["Note"]) for record in records] == [
        ("Ann", "x"),
        ("Bo", "y"),
    ]


def test_keyword_and_category_outputs_are_ordered_with_vendor_headers(run, tmp_path):
    later_row = {"row_id": 9, "title": "B", "keywords": "Lung"}
    master = write_table(
        tmp_path, MASTER, later_row, {"title": "A", "keywords": "Rib, Lung"}
    )
    assert run("reshape-keywords --vendor-headers", "keywords", master=master) == [
        {"Article Index": "0", "Title": "A", "Keyword": "Rib"},
        {"Article Index": "0", "Title": "A", "Keyword": "Lung"},
        {"Article Index": "1", "Title": "B", "Keyword": "Lung"},
    ]
    terms = [
        {"term": "Rib", "category": "Bones"},
        {"term": "Lung", "category": "Organs"},
    ]
    inputs = {
        "keywords": master,
        "categories": write_table(tmp_path, CATEGORIES, *terms),
    }
    assert run("report-categories --vendor-headers", "categories", **inputs) == [
        {"Category": "Organs", "Count": "2"},
        {"Category": "Bones", "Count": "1"},
    ]


def test_consolidate_by_author_keeps_ids_with_correct_author(run, tmp_path):
    work = {"title": "T", "pub_year": "2020"}
    inputs = {
        "pubmed": write_table(tmp_path, PUBMED, work | {"full_name": "Ann Lee"}),
        "scopus": write_table(
            tmp_path, SCOPUS, work | {"author_name": "Bo Yu", "orcid": "b"}
        ),
        "scholar": write_table(tmp_path, SCHOLAR),
    }
    (by_title,) = run("consolidate --vendor-headers", "dataset", **inputs)
    assert list(by_title) == DATASET_HEADERS
    assert (by_title["Name"], by_title["ORCID"]) == ("Ann Lee", "b")
    (by_author,) = run("consolidate --keys title author_name", "dataset", **inputs)
    assert (by_author["author_name"], by_author["orcid"]) == ("Bo Yu", "b")


def test_hide_list_matches_by_doi_with_title_fallback(spark, run, tmp_path):
    rows = [
        ["Title", "DOI"],
        ["A", "doi:10.1/X"],
        ["B", ""],
        [" c", "10.1/c"],
        ["C", ""],
        ["", ""],
    ]
    entries = [
        ["DOI", "Title"],
        ["https://doi.org/10.1/x", "B"],
        ["", "C"],
        ["", "c"],
        ["", " "],
    ]
    master = write_csv(tmp_path / "m.csv", rows)
    hide_list = write_csv(tmp_path / "l.csv", entries)
    visible = run("hide-listed", "visible", master=master, hide_list=hide_list)
    assert sorted(record["title"] for record in visible) == ["", "B"]
    flagged_df = spark.read.parquet(str(tmp_path / "out" / "master.parquet"))
    assert values(flagged_df, "hide_row") == [1, None, 1, 1, None]
    invalid_list = write_csv(tmp_path / "names.csv", [["Name"], ["Ann"]])
    with pytest.raises(MissingColumnsError):
        run("hide-listed", "visible", master=master, hide_list=invalid_list)


def test_extract_keywords_uses_custom_vectors_and_stop_words(spark, run, tmp_path):
    embeddings = {
        "of": [1.0, 0.0],
        "heart": [1.0, 0.1],
        "valve": [1.0, 0.2],
        "tax": [0.0, 0.1],
    }
    vectors = str(tmp_path / "vectors")
    make_df(
        spark, "word string, vector array<double>", embeddings.items()
    ).write.parquet(vectors)
    titles = ["Valve of the heart, tax unknown", "Unknown"]
    master = write_table(
        tmp_path, MASTER, *({"title": t} for t in titles), {"keywords": "own"}
    )
    records = run(
        "extract-keywords --stop-words The", "master", master=master, vectors=vectors
    )
    assert sorted(
        (record["pubworks_outcome"], record["keywords"]) for record in records
    ) == [
        ("filled", "heart, of, of heart, valve, valve of"),
        ("kept", "own"),
        ("none", ""),
    ]


def test_name_list_is_read_from_first_column(spark, run, tmp_path):
    def make_response(endpoint: str, key: str, *data: dict) -> dict:
        body = json.dumps({"data": data})
        return {
            "endpoint": endpoint,
            "request_key": key,
            "http_status": 200,
            "body": body,
        }

    names = ["NA, MD", "", "Unknown", "NA"]
    page = "".join(f'<h2 class="node__title node-title">{name}</h2>' for name in names)
    responses = write_table(
        tmp_path,
        RESPONSES,
        make_response("directory_page", "site") | {"page_no": 0, "body": page},
        make_response("author_search", "NA", {"authorId": "7"}),
        make_response(
            "author_papers",
            "7",
            {"title": "S", "year": 2019},
            {"title": "T", "year": 2020},
        ),
    )
    names_csv = write_csv(
        tmp_path / "list.csv", [["row_id", "x"], *([name, "Bo"] for name in names)]
    )
    paper = {"Author ID": "7", "Title": "T", "Year": "2020", "Venue": "N/A"}
    actual = run(
        "harvest-names",
        "papers",
        names=names_csv,
        responses=responses,
        as_of_year="2025",
    )
    assert actual == [{"Name": "NA, MD"} | paper, {"Name": "NA"} | paper]
    assert list(actual[0]) == ["Name", *paper]

    query = {"name": "name_list_publications", "data_dir": str(tmp_path)}
    query_rows = run("query", query["name"], **query, as_of_year="2025")
    assert sorted((r["line_index"], r["paper_no"]) for r in query_rows) == [
        ("0", "1"),
        ("3", "1"),
    ]
    assert run("query", query["name"], **query, as_of_year="2026") == []


def test_refresh_accepts_merge_options(run, tmp_path):
    inputs = {
        "master": write_table(tmp_path, MASTER, {"title": "T", "abstract": "known"}),
        "scrape": write_table(tmp_path, SCOPUS),
        "replies": write_table(tmp_path, REPLIES),
        "run_date": "2025-09-01",
    }
    for command, abstract in [("refresh", ""), ("refresh --keep-existing", "known")]:
        assert (
            run(command, "run_date=2025-09-01/master", **inputs)[0]["abstract"]
            == abstract
        )
