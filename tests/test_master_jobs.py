"""Tests for merging, refreshing, correcting and versioning the master table with synthetic data."""

import datetime

import pytest

from pubworks.cli import COMMANDS, build_parser, main
from pubworks.jobs import ingest, refresh, snapshots
from pubworks.jobs import master as jobs
from pubworks.operators.calls import Service
from pubworks.operators.columns import MissingColumnsError
from pubworks.plans.merge import MergeRules, merge_master
from pubworks.sources.schemas import (
    ATTENTION,
    BLANKED,
    EXPORT,
    MASTER,
    N_KEYWORDS,
    NEWLY_HIDDEN,
    ORIGIN,
    OUTCOME,
    REPLIES,
    SCOPUS,
)
from pubworks.sources.stores import Snapshots
from pubworks.streaming.exports import AttentionUpsert
from tests.building import NOON, read_csv, make_table_df, values, write_csv, write_table
from tests.comparison import assert_same_rows

RUN_DATE = datetime.date(2025, 9, 1)


@pytest.fixture
def vendor_files(tmp_path):
    export_rows = [
        ["Name", "Title", "Subtitle", "DOI", "Journal", "Dept. code"],
        ["Ann", "Café", "a review", "10.1/a", "", "D1"],
        ["Bo", "Café", "a review", "10.1/a", "", "D2"],
        ["Ann", "Sleep", "", "", "K", "D1"],
    ]
    scrape_rows = [
        ["Title", "Article Affiliation", "ORCID", "Scopus ID", "Abstract"],
        ["Café: a review", "N/A", "0-1", "011", "On α"],
    ]
    metrics_rows = [
        list(ATTENTION.headers),
        [
            "Café: a review",
            "Lee, Ann",
            "2021",
            "10.1/a",
            "J’s",
            "5",
            "0",
            "1",
            "2",
            "3.5",
        ],
    ]
    return {
        "export": write_csv(tmp_path / "export.csv", export_rows, "cp1252"),
        "scrape": write_csv(tmp_path / "scrape.csv", scrape_rows),
        "metrics": write_csv(tmp_path / "metrics.csv", metrics_rows, "cp1252"),
    }


@pytest.mark.parametrize(
    "lines", [[], [list(MASTER.headers)]], ids=["no bytes", "header only"]
)
def test_initial_load_output_is_valid_input_for_next_merge(
    spark, tmp_path, vendor_files, lines
):
    empty_path = write_csv(tmp_path / "empty.csv", lines)
    first = jobs.merge_master(
        spark, str(tmp_path / "first"), empty_path, **vendor_files
    )
    columns = (
        "author_name",
        "title",
        "journal",
        "scopus_id",
        "news_mentions",
        "`Dept. code`",
    )
    assert (first.keys, first.n_rows) == (["doi", "title"], 2)
    assert values(first.rows, *columns, by="article_index") == [
        ("Ann", "Café: a review", "J’s", "011", 5, "D1"),
        ("Ann", "Sleep", "K", "011", None, "D1"),
    ]

    previous_path = str(tmp_path / "first" / "master.parquet")
    second = jobs.merge_master(
        spark, str(tmp_path / "second"), previous_path, vendor_files["export"]
    )
    assert values(
        second.rows, ORIGIN, "author_name", "news_mentions", by="article_index"
    ) == [
        ("master", "Ann", 5),
        ("master", "Ann", None),
        ("export", "Bo", None),
    ]


def test_repeated_merges_preserve_user_columns_named_like_audit_columns(
    spark, tmp_path, vendor_files
):
    lines = [
        ["Name", "Title", "Outcome", "Origin", "changed"],
        ["Cy", "T", "cured", "Peru", "no"],
    ]
    master_path = write_csv(tmp_path / "master.csv", lines)
    for run in ("first", "second"):
        merged = jobs.merge_master(
            spark, str(tmp_path / run), master_path, vendor_files["export"]
        )
        master_path = str(tmp_path / run / "master.parquet")
    actual = values(
        merged.rows.filter("title = 'T'"), "Outcome", "Origin", "changed", ORIGIN
    )
    assert actual == [("cured", "Peru", "no", "master")]


def test_upsert_prefers_edited_master_over_stored_version(spark, tmp_path):
    metrics_path = write_table(tmp_path, ATTENTION)
    store_path = str(tmp_path / "store")
    for title in ("first", "edited by hand"):
        master_path = write_table(tmp_path, MASTER, {"title": title})
        assert values(
            jobs.upsert_metrics(spark, master_path, metrics_path, store_path), "title"
        ) == [title]


def test_ingested_export_can_be_merged_from_csv(spark, tmp_path, vendor_files):
    ingest.ingest_export(spark, vendor_files["export"], str(tmp_path / "in"))
    merged = jobs.merge_master(
        spark, str(tmp_path), export=str(tmp_path / "in" / "export.csv")
    )
    assert values(merged.rows, "title") == ["Café: a review", "Café: a review", "Sleep"]


def test_ingest_attention_requires_schema_columns_and_drops_extras(spark, tmp_path):
    lines = [
        [*ATTENTION.headers, "Badge"],
        ["T", *[""] * 4, "1", "2", "-1", "4", "0.5", "gold"],
    ]
    attention_df = ingest.ingest_attention(
        spark, write_csv(tmp_path / "a.csv", lines), str(tmp_path)
    )
    assert attention_df.collect() == [
        (0, None, "T", None, None, None, None, 1, 2, -1, 4, 0.5)
    ]
    missing_title_path = write_csv(tmp_path / "b.csv", [line[1:] for line in lines])
    with pytest.raises(MissingColumnsError, match="title"):
        ingest.ingest_attention(spark, missing_title_path, str(tmp_path))


def test_merge_rules_can_refresh_metrics_and_preserve_coauthor_rows(spark):
    shared_fields = {"title": "T", "citations": 5, "abstract": "old"}
    master_df = make_table_df(
        spark,
        MASTER,
        shared_fields | {"author_name": "Ann"},
        shared_fields | {"author_name": "Bo"},
    )
    scrape_df = make_table_df(
        spark, SCOPUS, {"title": "T", "author_name": "Bo", "orcid": "b"}
    )
    metrics_df = make_table_df(spark, ATTENTION, {"title": "T", "citations": 9})

    def run_merge(rules: MergeRules) -> list:
        merged_df = merge_master(master_df, None, scrape_df, metrics_df, rules).rows
        return values(merged_df, "author_name", "orcid", "abstract", "citations")

    author_title_keys = ["author_name", "title"]
    assert run_merge(MergeRules()) == [("Ann", "b", None, 5)]
    assert run_merge(
        MergeRules(author_title_keys, True, ["title"], author_title_keys)
    ) == [
        ("Ann", None, "old", 9),
        ("Bo", "b", "old", 9),
    ]


def test_merge_raises_on_missing_author_column_or_join_keys(spark):
    master_df = make_table_df(spark, MASTER, {})
    with pytest.raises(MissingColumnsError, match="The export lacks .*: author_name"):
        merge_master(master_df, make_table_df(spark, EXPORT, {}).drop("author_name"))
    with pytest.raises(MissingColumnsError, match="share none"):
        merge_master(
            master_df,
            metrics=make_table_df(spark, ATTENTION, {}).select("journal_title"),
        )


def test_resumed_refresh_matches_uninterrupted_run(
    spark, tmp_path, odd_tables, monkeypatch
):
    input_paths = [
        table.path(odd_tables) for table in (MASTER, EXPORT, SCOPUS, ATTENTION, REPLIES)
    ]
    uninterrupted = refresh.refresh_master(
        spark, str(tmp_path / "unbroken"), RUN_DATE, *input_paths
    )
    run_dir = tmp_path / "stopped" / f"run_date={RUN_DATE}"

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "keyword_table", interrupt)
        refresh.refresh_master(spark, str(run_dir.parent), RUN_DATE, *input_paths)
    assert not list(run_dir.glob("master.*"))

    monkeypatch.setattr(refresh, "merge_inputs", interrupt)
    resumed = refresh.refresh_master(spark, str(run_dir.parent), RUN_DATE, *input_paths)
    assert_same_rows(resumed.master, uninterrupted.master.toArrow())
    assert_same_rows(resumed.keywords, uninterrupted.keywords.toArrow())

    master_rows = read_csv(run_dir / "master.csv")
    keyword_rows = read_csv(run_dir / "keywords.csv")
    assert [int(row["article_index"]) for row in master_rows] == list(
        range(len(master_rows))
    )
    assert sum(int(row[N_KEYWORDS]) for row in master_rows) == len(keyword_rows)
    assert all(
        row["title"] == master_rows[int(row["article_index"])]["title"]
        for row in keyword_rows
    )


def test_refresh_accepts_dashboard_csv_from_previous_run(spark, tmp_path, vendor_files):
    output_dir = str(tmp_path / "out")
    service = Service(
        lambda task, text: "Soil, 2,4-D" if task == "keywords" else text.upper()
    )
    refresh.refresh_master(
        spark,
        output_dir,
        RUN_DATE,
        **vendor_files,
        service=service,
        vendor_headers=True,
    )
    run_dir = tmp_path / "out" / f"run_date={RUN_DATE}"
    expected_row = {"Article Index": "1", "Title": "Sleep", "Keyword": "2,4-D"}
    assert expected_row in read_csv(run_dir / "keywords.csv")

    previous_path = str(run_dir / "master.csv")
    next_day = RUN_DATE.replace(day=2)
    refreshed = refresh.refresh_master(
        spark, output_dir, next_day, previous_path, service=service
    )
    assert values(refreshed.master, "clean_title", N_KEYWORDS, "attention_score") == [
        ("CAFÉ: A REVIEW", 2, 3.5),
        ("SLEEP", 2, None),
    ]


def test_upsert_metrics_is_idempotent(spark, tmp_path, odd_tables):
    args = (MASTER.path(odd_tables), ATTENTION.path(odd_tables), str(tmp_path))
    first_df, second_df = (jobs.upsert_metrics(spark, *args) for _ in range(2))
    assert "updated" in values(first_df, OUTCOME)
    assert "updated" not in values(second_df, OUTCOME)
    assert_same_rows(second_df.drop(OUTCOME), first_df.drop(OUTCOME).toArrow())


@pytest.mark.parametrize(
    ("job", "note"),
    [(jobs.blank_early_dates, BLANKED), (jobs.hide_serials, NEWLY_HIDDEN)],
)
def test_correction_jobs_are_idempotent(spark, tmp_path, odd_tables, job, note):
    first_df = job(spark, MASTER.path(odd_tables), str(tmp_path / "once"))
    second_df = job(
        spark, str(tmp_path / "once" / "master.parquet"), str(tmp_path / "twice")
    )
    assert any(values(first_df, note)) and not any(values(second_df, note))


def test_dashboard_export_excludes_hidden_rows(spark, tmp_path):
    issues = [{"author_name": "Ann", "title": f"Notes: {n}"} for n in range(2)]
    master_path = write_table(
        tmp_path, MASTER, *issues, {"title": "NOTES"}, {"title": "Sleep"}
    )
    jobs.hide_serials(spark, master_path, str(tmp_path), min_issues=2)
    assert [row["title"] for row in read_csv(tmp_path / "visible.csv")] == ["Sleep"]


def test_validation_quarantines_unlinkable_rows(spark, tmp_path):
    prefixed_doi_row = {"author_name": "Ann", "title": "T", "doi": "doi:10.1/a"}
    export_path = write_table(
        tmp_path, EXPORT, prefixed_doi_row, {"title": " ", "author_name": "NA"}
    )
    ingest.validate_export(spark, export_path, str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path / "accepted.parquet")), "row_id") == [
        1
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined.parquet"))
    assert values(quarantined_df, "row_id", "reasons") == [(2, "no_author, no_title")]

    missing_author_path = write_csv(tmp_path / "headless.csv", [["Title"], ["T"]])
    with pytest.raises(MissingColumnsError):
        ingest.validate_export(spark, missing_author_path, str(tmp_path / "never"))
    assert not (tmp_path / "never").exists()


def test_history_handles_out_of_order_and_duplicate_loads(spark, tmp_path):
    for day, citations in [(3, 7), (1, 4), (3, 7), (2, 7)]:
        row = {
            "doi": "10.1/a",
            "exported_at": NOON.replace(day=day),
            "citations": citations,
        }
        export_path = write_table(tmp_path, ATTENTION, row)
        history_df = ingest.load_attention_history(
            spark, export_path, str(tmp_path / "store")
        )
    intervals_df = history_df.selectExpr(
        "day(valid_from)", "day(valid_to)", "citations", "citations_gained"
    )
    assert sorted(intervals_df.collect()) == [(1, 2, 4, None), (2, None, 7, 3)]


def test_rerunning_a_month_replaces_only_its_snapshot(spark, tmp_path):
    def make_export_row(month: int, title: str) -> dict:
        return {
            "exported_at": NOON.replace(month=month),
            "author_name": "Ann",
            "title": title,
        }

    store_path = str(tmp_path / "store")
    january, february, march = (datetime.date(2025, month, 1) for month in (1, 2, 3))
    master_path = write_table(tmp_path, MASTER, {"author_name": "Ann", "title": "old"})
    export_path = write_table(
        tmp_path,
        EXPORT,
        make_export_row(1, "a"),
        make_export_row(2, "b"),
        make_export_row(3, "c"),
    )
    snapshots.take_monthly_snapshots(spark, master_path, export_path, store_path)

    corrected_path = write_table(
        tmp_path, EXPORT, make_export_row(2, "B"), make_export_row(2, "a")
    )
    snapshots.take_snapshot(
        spark, corrected_path, store_path, february, start_from=january
    )
    restored_df = snapshots.restore_snapshot(
        spark, store_path, february.replace(day=20), str(tmp_path)
    )
    assert values(restored_df, "title", by="article_index") == ["old", "a", "B"]
    march_df = Snapshots(spark, store_path).read(march)
    assert values(march_df, "title", by="title") == ["a", "b", "c", "old"]


def test_cli_runs_merge(spark, tmp_path, vendor_files, caplog):
    options = [
        "--export",
        vendor_files["export"],
        "--article-keys",
        "title",
        "--keep-existing",
    ]
    main(["merge", "--output", str(tmp_path / "out"), *options], spark)
    assert (
        "Merged on the keys title" in caplog.text and "Wrote 2 articles" in caplog.text
    )


def test_cli_runs_queries_and_streams(spark, tmp_path, odd_tables):
    output_args = ["--output", str(tmp_path)]
    main(
        ["query", "--name", "cost_estimate", "--data-dir", odd_tables, *output_args],
        spark,
    )
    main(["estimate-cost", "--export", EXPORT.path(odd_tables), *output_args], spark)
    assert (
        read_csv(tmp_path / "cost_estimate.csv")
        == read_csv(tmp_path / "cost.csv")
        != []
    )

    source_path = ATTENTION.path(odd_tables)
    store_path = str(tmp_path / "store")
    main(["stream-attention", "--source", source_path, "--store", store_path], spark)
    assert not AttentionUpsert(spark, source_path, store_path).result().isEmpty()


def test_every_cli_command_prints_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: pubworks {name}" in capsys.readouterr().out
