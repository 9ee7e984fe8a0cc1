"""Test vendor file readers, output writers and store recovery after interrupted writes."""

import datetime
import os
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from pubworks.operators.columns import MissingColumnsError
from pubworks.sources.readers import read_table
from pubworks.sources.schemas import EXPORT, HEADINGS, MASTER, ROSTER
from pubworks.sources.stores import Snapshots, VersionedTable
from pubworks.sources.writers import Output, StagedOutput
from pubworks.streaming.upserts import UpsertTable
from tests.building import (
    make_df,
    read_csv,
    make_table_df,
    session_settings,
    values,
    write_csv,
)


def make_failing_df(spark):
    return spark.range(3).filter(raise_error("stopped").isNull())


def test_reads_cp1252_export_with_vendor_headers(spark, tmp_path):
    rows = [
        ["Year", "Title", "Name", "Dept. code"],
        ["2020.0", '“Café” – 5 €, "š"\r\nnext \\', " Ann ", "007"],
        ["soon", "N/A", "NA", ""],
    ]
    df = read_table(spark, write_csv(tmp_path / "export.csv", rows, "cp1252"), EXPORT)
    assert values(
        df, "row_id", "pub_year", "title", "author_name", "`Dept. code`", "doi"
    ) == [
        (0, 2020, '“Café” – 5 €, "š"\nnext \\', " Ann ", "007", None),
        (1, None, None, None, None, None),
    ]


def test_row_ids_follow_natural_filename_order(spark, tmp_path):
    titles_by_part = {
        part: [f"{part}-{n}" for n in range(part * 3)] for part in (2, 9, 10)
    }
    for part, titles in titles_by_part.items():
        write_csv(tmp_path / f"part-{part}.csv", [["title"], *zip(titles)], "utf-8-sig")
    expected = list(
        enumerate(title for titles in titles_by_part.values() for title in titles)
    )
    assert (
        values(read_table(spark, str(tmp_path), MASTER), "row_id", "title") == expected
    )


def test_files_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    write_csv(tmp_path / "1.csv", [["Name", "Title"], ["Ann", "a"]])
    write_csv(
        tmp_path / "2 (100%).csv", [["Title", "Badge", "Name"], ["b", "gold", "Bo"]]
    )
    write_csv(tmp_path / "3.csv", [["Name", "Title"], ["Cy", "c"]])
    write_csv(tmp_path / "4.csv", [["title", "author_name"], ["d", "Di"]])
    df = read_table(spark, str(tmp_path), EXPORT)
    assert values(df, "row_id", "author_name", "title", "Badge") == [
        (0, "Ann", "a", None),
        (1, "Bo", "b", "gold"),
        (2, "Cy", "c", None),
        (3, "Di", "d", None),
    ]
    write_csv(tmp_path / "5.csv", [["Name"], ["Ed"]])
    with pytest.raises(MissingColumnsError, match="title"):
        read_table(spark, str(tmp_path), EXPORT)


def test_text_file_line_order_is_preserved_across_splits(spark, tmp_path):
    lines = [f"term {n}" if n % 7 else "" for n in range(1, 200)]
    (tmp_path / "headings.txt").write_text("\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = read_table(spark, str(tmp_path / "headings.txt"), HEADINGS)
    assert values(df, "line_text", by="line_no") == lines


def test_float_ids_are_read_as_digit_strings(spark, tmp_path):
    path = str(tmp_path / "roster")
    make_df(spark, "scopus_id double", [(57190000001.0,), (None,)]).coalesce(
        1
    ).write.parquet(path)
    assert values(read_table(spark, path, ROSTER), "scopus_id") == ["57190000001", None]


def test_read_fails_on_missing_required_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="export.csv lacks .*: title"):
        read_table(
            spark, write_csv(tmp_path / "export.csv", [["Name"], ["Ann"]]), EXPORT
        )


def test_csv_output_is_standard_and_round_trips(spark, tmp_path):
    titles = [
        'a "b", c',
        "back\\slash\\",
        '\\"',
        " pad\t",
        "two\nlines",
        "#1",
        "é😀",
        "x" * 90_000,
    ]
    df = make_table_df(
        spark, MASTER, *({"title": title, "scopus_id": "007"} for title in titles)
    )
    path = Output(spark, str(tmp_path)).csv("master", df)
    assert [record["title"] for record in read_csv(tmp_path / "master.csv")] == titles
    assert read_table(spark, path, MASTER).orderBy("row_id").collect() == df.collect()


def test_special_characters_round_trip_through_csv(spark, tmp_path):
    special_chars = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        " ",
        "\0",
        "#",
        "\ufeff",
        "\uffff",
        "\x1a",
        "\u2028",
    ]
    titles = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(special_chars, repeat=size)
    ]
    df = make_table_df(
        spark, MASTER, *({"title": title, "hide_row": 1} for title in titles)
    )
    result_df = read_table(
        spark, Output(spark, str(tmp_path)).csv("master", df), MASTER
    )
    assert values(result_df, "title", "hide_row") == [
        (re.sub("\r\n?", "\n", t), 1) for t in titles
    ]


def test_rerun_overwrites_only_its_own_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for n_rows in (9, 1):
        Output(spark, str(tmp_path)).publish("numbers", spark.range(n_rows))
    assert read_csv(tmp_path / "numbers.csv") == [{"id": "0"}]
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "source", ["master.parquet", "master.parquet/part-*", "*.parquet"]
)
def test_output_cannot_overwrite_input(spark, tmp_path, source):
    stored_df = Output(spark, str(tmp_path)).table("master", spark.range(2))
    with pytest.raises(ValueError, match="overlaps the input"):
        Output(spark, str(tmp_path), [str(tmp_path / source)]).table(
            "master", stored_df
        )
    assert stored_df.count() == 2


def test_output_cannot_overwrite_user_file(spark, tmp_path):
    (tmp_path / "master.csv").write_text("kept by hand")
    with pytest.raises(FileExistsError):
        Output(spark, str(tmp_path)).csv("master", spark.range(1))
    assert (tmp_path / "master.csv").read_text() == "kept by hand"


def test_stages_are_reused_until_input_changes(spark, tmp_path):
    input_path = tmp_path / "inputs" / "input.txt"
    input_path.parent.mkdir()
    input_path.write_text("one")

    def run_stage(n_rows: int) -> int:
        output = StagedOutput(spark, str(tmp_path / "out"), [str(input_path.parent)])
        return output.stage("numbers", lambda: spark.range(n_rows)).count()

    assert (run_stage(1), run_stage(2)) == (1, 1)
    input_path.write_text("changed")
    assert run_stage(3) == 3
    input_path.write_text("CHANGED")
    os.utime(input_path, (1e9, 1e9))
    assert run_stage(4) == 4


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1))
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(make_failing_df(spark))
    assert table.read().count() == 1
    table.commit(spark.range(2))
    assert [table.read(version).count() for version in table.versions()] == [1, 2]


def test_partially_written_snapshot_is_not_readable(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    day = datetime.date(2025, 1, 1)
    first_part = snapshots.add_part(spark.range(1))
    with pytest.raises(FileNotFoundError):
        snapshots.read(day)
    snapshots.commit(day, [first_part])
    second_part = snapshots.add_part(spark.range(5))
    (tmp_path / f"snapshot_date={day}" / f"manifest={second_part}").write_text(
        f"[{first_part}, "
    )
    assert snapshots.read(day).count() == 1


def test_upserts_are_idempotent_across_replays_and_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], n_buckets=2, compact_at=2)
    batches = [
        [("a", 0), ("a", 1), (None, 0)],
        [("b", 2), ("b", 3)],
        [("a", 4)],
        [],
        [(None, 5)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            table.upsert(make_df(spark, "key string, n int", rows), batch_id)
    assert values(table.read(), "key", "n", by="n") == [
        ("b", 2),
        ("b", 3),
        ("a", 4),
        (None, 5),
    ]
    assert table.read(make_df(spark, "key string", [(None,)])).collect() == [(None, 5)]


def test_small_batch_reads_and_compacts_only_affected_bucket(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], compact_at=3)
    table.upsert(spark.range(500).withColumn("n", lit(0)), 0)
    for batch_id in (1, 2):
        upserted_df = table.upsert(
            spark.range(7, 8).withColumn("n", lit(batch_id)), batch_id
        )
        (bucket,) = {path.split("/")[-2] for path in upserted_df.inputFiles()}
        result_df = table.read(upserted_df.select("id"))
        assert result_df.collect() == [(7, batch_id)]
        assert {path.split("/")[-2] for path in result_df.inputFiles()} == {bucket}
    assert [
        bucket_dir.name for bucket_dir in tmp_path.glob("compacted/*/bucket=*")
    ] == [bucket]

    (tmp_path / "manifests" / "3-stopped").write_text('{"batch": 3, ')
    reopened = UpsertTable(spark, str(tmp_path), ["id"], n_buckets=3)
    assert (
        reopened.read(spark.range(7, 9)).count() == 2 and reopened.read().count() == 500
    )
