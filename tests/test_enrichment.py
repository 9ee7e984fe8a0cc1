"""Tests for enrichment service calls and applying their replies, using fake services and data."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pubworks.jobs import enrichment as jobs
from pubworks.operators import calls
from pubworks.operators.calls import Service, run_requests
from pubworks.operators.columns import MissingColumnsError
from pubworks.plans.prompts import INSTRUCTIONS, make_chat_adapter
from pubworks.sources.files import Location
from pubworks.sources.schemas import MASTER, OUTCOME, REPLIES
from tests.building import make_df, read_csv, values, write_csv, write_table


def make_logging_service(
    log_path: Path, failing_words: tuple[str, ...] = (), **options
) -> Service:
    """Build a fake service that logs each request's last word and returns it in uppercase."""
    log_path.touch()

    def call(task: str, text: str) -> str:
        word = text.split()[-1]
        with log_path.open("a") as file:
            file.write(f"{word}\n")
        if word in failing_words:
            raise TimeoutError(word)
        return word.upper()

    return Service(call, **options)


def read_logged_calls(log_path: Path) -> list[str]:
    return sorted(log_path.read_text().split())


def make_requests_df(spark, texts):
    schema = "request_id string, task string, request_text string"
    return make_df(spark, schema, [(text, "title", text) for text in texts])


def test_restart_skips_successful_requests(spark, tmp_path):
    requests_df = make_requests_df(spark, "aab")
    store_path = str(tmp_path / "results")
    first_df = run_requests(
        requests_df,
        make_logging_service(tmp_path / "1", ("b",), max_attempts=2),
        store_path,
    )
    assert values(
        first_df, "outcome", "n_attempts", "reply", "error", by="request_id"
    ) == [
        ("ok", 1, "A", None),
        ("failed", 2, None, "TimeoutError('b')"),
    ]
    second_df = run_requests(
        requests_df, make_logging_service(tmp_path / "2"), store_path
    )
    assert values(second_df, "reply", by="request_id") == ["A", "B"]
    assert (read_logged_calls(tmp_path / "1"), read_logged_calls(tmp_path / "2")) == (
        ["a", "b", "b"],
        ["b"],
    )


def test_mid_task_crash_repeats_at_most_fifty_calls_per_task(spark, tmp_path):
    n_tasks = spark.sparkContext.defaultParallelism
    texts = [f"t{n:05}" for n in range(170 * n_tasks)]
    requests_df = make_requests_df(spark, texts)
    store_path = str(tmp_path / "results")
    service = make_logging_service(tmp_path / "log")

    def call_or_crash(task: str, text: str) -> str:
        if text == texts[145 * n_tasks]:
            raise SystemExit("stopped")
        return service.call(task, text)

    with pytest.raises(PySparkException, match="stopped"):
        run_requests(requests_df, Service(call_or_crash), store_path)
    assert len(read_logged_calls(tmp_path / "log")) > 100 * n_tasks
    assert (
        values(
            run_requests(requests_df, service, store_path),
            "request_id",
            by="request_id",
        )
        == texts
    )
    assert len(read_logged_calls(tmp_path / "log")) <= len(texts) + 50 * n_tasks


def test_non_string_reply_counts_as_failure(spark):
    results_df = calls.call_service(
        make_requests_df(spark, "a"), Service(lambda task, text: None)
    )
    assert values(results_df, "outcome", "n_attempts", by="request_id") == [
        ("failed", 3)
    ]


def test_chat_adapter_passes_task_instruction(spark):
    service = Service(
        make_chat_adapter(lambda instruction, text: f"{instruction}|{text}")
    )
    results_df = calls.call_service(make_requests_df(spark, "a"), service)
    assert results_df.first().reply == INSTRUCTIONS["title"] + "|a"


def test_fill_keywords_calls_service_only_for_unresolved_requests(spark, tmp_path):
    master_path = write_table(
        tmp_path,
        MASTER,
        {"abstract": "done", "keywords": "kept"},
        {"abstract": "logged", "keywords": "!ERROR"},
        {"abstract": "open", "author_name": "Ann"},
        {"abstract": "open", "author_name": "Bo", "title": ""},
        {"abstract": "down"},
    )
    reply = {
        "task": "keywords",
        "abstract": "logged",
        "http_status": 200,
        "reply": " NA ",
    }
    replies_path = write_table(tmp_path, REPLIES, reply)
    service = make_logging_service(tmp_path / "log", ("down",), max_attempts=1)

    for _ in range(2):
        filled_df = jobs.fill_keywords(
            spark, master_path, str(tmp_path / "out"), replies_path, service
        )
    assert values(filled_df, "keywords") == ["kept", None, "OPEN", "OPEN", "!ERROR"]
    assert values(filled_df, OUTCOME) == ["kept", "none", "filled", "filled", "failed"]
    assert read_logged_calls(tmp_path / "log") == ["down", "down", "open"]


def test_jobs_add_missing_columns_only_when_optional(spark, tmp_path):
    master_path = write_csv(tmp_path / "bare.csv", [["Title"], ["a"], ["b"]])
    reply = {"task": "title", "title": "a", "http_status": 200, "reply": " A\n"}
    replies_path = write_table(tmp_path, REPLIES, reply)
    output_dir = str(tmp_path / "out")

    cleaned_df = jobs.clean_titles(spark, master_path, output_dir, replies_path)
    assert values(cleaned_df, "title", "clean_title", "clean_flag") == [
        ("a", "A", 1),
        ("b", None, 0),
    ]
    assert (
        values(
            jobs.fill_keywords(spark, master_path, output_dir, replies_path), "keywords"
        )
        == ["!ERROR"] * 2
    )
    jobs.reshape_keywords(spark, master_path, output_dir)
    assert read_csv(tmp_path / "out" / "keywords.csv") == []
    with pytest.raises(MissingColumnsError, match="keywords"):
        jobs.extract_keywords(spark, master_path, output_dir)


def test_large_run_uses_few_waves_and_repeats_only_uncommitted_calls(spark, tmp_path):
    texts = [f"t{n:05}" for n in range(800)]
    requests_df = make_requests_df(spark, texts)
    store_path = tmp_path / "stored results"
    service = make_logging_service(tmp_path / "log", concurrency=1)

    def call_or_crash(task: str, text: str) -> str:
        if text == texts[780]:
            raise SystemExit("stopped")
        return service.call(task, text)

    with pytest.raises(PySparkException, match="stopped"):
        run_requests(
            requests_df, Service(call_or_crash, concurrency=1), str(store_path)
        )
    assert len(list(store_path.glob("wave=*"))) <= 5
    results_df = run_requests(requests_df, service, str(store_path))
    assert values(results_df, "reply", by="request_id") == [
        text.upper() for text in texts
    ]
    assert read_logged_calls(tmp_path / "log") == sorted(texts + texts[750:780])


def test_retried_task_reads_replies_from_journal(spark, tmp_path):
    requests_df = (
        make_requests_df(spark, "abc")
        .selectExpr("*", "ascii(request_id) AS place")
        .coalesce(1)
    )
    service = make_logging_service(tmp_path / "log", commit_every=2)
    journal = calls.Journal.open(Location(spark, str(tmp_path / "journal")))
    for _ in range(2):
        results = calls.call_service(requests_df, service, journal).collect()
        assert [row.reply for row in results] == ["A", "B", "C"]
    assert read_logged_calls(tmp_path / "log") == ["a", "b", "c"]


def test_wave_size_is_capped_without_journal(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(calls.Journal, "open", lambda location: None)
    service = make_logging_service(tmp_path / "log", concurrency=1, commit_every=1)
    assert (
        run_requests(
            make_requests_df(spark, "abcd"), service, str(tmp_path / "out")
        ).count()
        == 4
    )
    assert len(list(tmp_path.glob("out/wave=*"))) == 4
