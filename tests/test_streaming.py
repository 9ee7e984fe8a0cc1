"""Test that streaming results do not depend on arrival order, batch size, failures or restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pubworks.queries import streams
from pubworks.sources.schemas import EXPORT, MASTER, ORIGIN, RESPONSES
from pubworks.streaming.crawl import (
    AbstractPairing,
    FetchSessions,
    HarvestHealth,
    PapersLanding,
)
from pubworks.streaming.exports import AttentionUpsert, KeywordCounts, MasterAppend
from pubworks.streaming.replies import ReplyResults
from tests.building import NOON, session_settings, values, write_table
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = {
    MasterAppend: streams.STREAM_MASTER_APPEND_SQL,
    AttentionUpsert: streams.STREAM_ATTENTION_UPSERT_SQL,
    KeywordCounts: streams.STREAM_KEYWORD_COUNTS_SQL,
    ReplyResults: streams.STREAM_REPLY_RESULTS_SQL,
    HarvestHealth: streams.STREAM_HARVEST_HEALTH_SQL,
    FetchSessions: streams.STREAM_FETCH_SESSIONS_SQL,
    PapersLanding: streams.STREAM_PAPERS_LANDING_SQL,
    AbstractPairing: streams.STREAM_ABSTRACT_PAIRING_SQL,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_handles_out_of_order_rows_late_files_and_restart(
    spark, tmp_path, odd_tables, job
):
    class FailingJob(job):
        """Job that fails after writing its second micro-batch, before Spark commits that batch."""

        def absorb(self, changed_df, batch_id):
            super().absorb(changed_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

    input_table = pq.read_table(job.source_table.path(odd_tables))
    shuffled_indices = random.Random(5).sample(
        range(input_table.num_rows), input_table.num_rows
    )
    source_dir = tmp_path / "arriving"
    source_dir.mkdir()
    options = {
        "source": str(source_dir),
        "store": str(tmp_path / "store"),
        "files_per_batch": 1,
    }
    if job is MasterAppend:
        options["master"] = MASTER.path(odd_tables)

    for part in (0, 1):
        pq.write_table(
            input_table.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
        )
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingJob(spark, **options).catch_up()
    pq.write_table(input_table.take(shuffled_indices[2::3]), source_dir / "2.parquet")
    one_year_ago = time.time() - 365 * 86_400
    os.utime(source_dir / "2.parquet", (one_year_ago, one_year_ago))

    expected = run_sql(STATEMENTS[job], odd_tables)
    assert_same_rows(
        job(spark, **options).catch_up().select(expected.column_names), expected
    )


def test_stored_master_contains_initial_and_appended_rows(spark, tmp_path):
    existing_row, new_row = (
        {"author_name": "Ann", "title": title} for title in ("known", "new")
    )
    export = write_table(tmp_path, EXPORT, existing_row, new_row)
    master = write_table(tmp_path, MASTER, existing_row)
    job = MasterAppend(spark, export, str(tmp_path / "store"), master)
    job.catch_up()
    assert values(job.master(), ORIGIN, "title") == [
        ("master", "known"),
        ("export", "new"),
    ]


def test_malformed_paper_responses_are_quarantined_once(spark, tmp_path):
    base_response = {
        "endpoint": "author_papers",
        "request_key": "a",
        "http_status": 200,
        "fetched_at": NOON,
    }
    malformed = base_response | {"response_id": 7, "body": '{"data": ['}
    valid = base_response | {"body": '{"data": [{"title": "T"}]}'}
    responses_path = write_table(tmp_path, RESPONSES, valid, malformed, malformed)
    job = PapersLanding(spark, responses_path, str(tmp_path / "store"))
    assert values(job.catch_up(), "title", by="title") == ["T"]
    assert values(job.quarantined(), "response_id", "body", by="body") == [
        (7, '{"data": [')
    ]
