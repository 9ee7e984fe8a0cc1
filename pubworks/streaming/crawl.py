"""Streaming jobs over the response log of a running crawl, which may contain duplicates."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    max_by,
    octet_length,
    struct,
    unix_micros,
    unix_seconds,
    when,
)

from pubworks.operators.columns import union_all
from pubworks.operators.ordering import first_after, scan_groups
from pubworks.sources import responses as api
from pubworks.sources.schemas import RESPONSES
from pubworks.streaming.base import StreamJob, deduplicate_stream
from pubworks.streaming.upserts import UpsertTable


class HarvestHealth(StreamJob):
    """Counts response outcomes per endpoint in one-hour windows that slide every 30 minutes."""

    source_table = RESPONSES
    keys = ("window_start", "endpoint")

    def changes(self, stream: DataFrame) -> DataFrame:
        body_size = coalesce(octet_length("body"), lit(0)).alias("size")
        responses = stream.select(
            "response_id", "endpoint", "fetched_at", "http_status", body_size
        )
        status = col("http_status")
        window = F.window("fetched_at", "1 hour", "30 minutes")
        counts = (
            deduplicate_stream(responses, "response_id")
            .groupBy(window, "endpoint")
            .agg(
                count("*").alias("n_responses"),
                count_if(status == api.HTTP_OK).alias("n_ok"),
                count_if(status == api.HTTP_TOO_MANY_REQUESTS).alias("n_throttled"),
                count_if(status.isNull()).alias("n_timeouts"),
                count_if(~status.isin(api.HTTP_OK, api.HTTP_TOO_MANY_REQUESTS)).alias(
                    "n_failed"
                ),
                F.sum("size").alias("body_bytes"),
            )
        )
        return counts.select(col("window.start").alias("window_start"), "*").drop(
            "window"
        )


class FetchSessions(StreamJob):
    """Sessionizes each request's attempts, splitting on inactivity longer than `gap`.

    Attempts are pre-aggregated into time slots of length `gap`, so a session boundary cannot fall
    within a slot. A request has at most one row per slot regardless of its retry count, and each
    batch recomputes sessions only for the affected requests.
    """

    source_table = RESPONSES
    keys = ("endpoint", "request_key", "page_no")
    gap = timedelta(seconds=60)

    def changes(self, stream: DataFrame) -> DataFrame:
        slot = floor(unix_seconds("fetched_at") / self.gap.total_seconds()).alias(
            "slot"
        )
        attempt = struct("fetched_at", "response_id", "http_status")
        return (
            deduplicate_stream(stream.drop("body"), "response_id")
            .groupBy(*self.keys, slot)
            .agg(
                F.min(attempt).alias("first"),
                F.max(attempt).alias("last"),
                count("*").alias("n_attempts"),
                count_if(col("http_status") == api.HTTP_TOO_MANY_REQUESTS).alias(
                    "n_throttled"
                ),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = self._slots.upsert(batch_df, batch_id).select(*self.keys)
        super().absorb(self._sessions(self._slots.read(affected_keys)), batch_id)

    @cached_property
    def _slots(self) -> UpsertTable:
        return self._stored("slots", [*self.keys, "slot"], bucket_by=self.keys)

    def _sessions(self, slots: DataFrame) -> DataFrame:
        request_window = Window.partitionBy(*self.keys).orderBy("slot")
        previous_end = lag(unix_micros("last.fetched_at")).over(request_window)
        gap_micros = unix_micros("first.fetched_at") - previous_end
        flagged = slots.withColumn(
            "is_start", gap_micros > self.gap // timedelta(microseconds=1)
        )
        sessionized = flagged.withColumn(
            "session", count_if("is_start").over(request_window)
        )
        sessions = sessionized.groupBy(*self.keys, "session").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n_attempts").alias("n_attempts"),
            F.sum("n_throttled").alias("n_throttled"),
        )
        return sessions.selectExpr(
            "first.response_id AS first_response_id",
            *self.keys,
            "first.fetched_at AS started_at",
            "last.fetched_at AS ended_at",
            "n_attempts",
            "n_throttled",
            "last.http_status AS last_status",
        )


class PapersLanding(StreamJob):
    """Tracks when each author's papers were first and last seen; quarantines malformed bodies."""

    source_table = RESPONSES
    keys = ("scholar_id", "title", "unreadable_id")

    def changes(self, stream: DataFrame) -> DataFrame:
        responses = api.filter_successful_responses(stream, api.AUTHOR_PAPERS).select(
            "response_id", col("request_key").alias("scholar_id"), "fetched_at", "body"
        )
        papers = api.author_papers(
            deduplicate_stream(responses, "response_id"), distinct_titles=True
        )
        # Each malformed response gets its own grouping key, so one checkpoint covers both tables.
        malformed = responses.filter(~api.is_readable(col("body")))
        combined = union_all(
            [papers, malformed.withColumn("unreadable_id", col("response_id"))]
        )
        return combined.groupBy(*self.keys).agg(
            max_by(struct("pub_year", "venue", "body"), "response_id").alias("newest"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("n_responses"),
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter("unreadable_id IS NULL")
            .select(
                *("scholar_id", "title", "newest.pub_year", "newest.venue"),
                *("first_seen_at", "last_seen_at", "n_responses"),
            )
        )

    def quarantined(self) -> DataFrame:
        """Return the successful responses whose body could not be parsed."""
        malformed = self.table.read().filter("unreadable_id IS NOT NULL")
        return malformed.selectExpr(
            "unreadable_id AS response_id", "scholar_id", "newest.body"
        )


class AbstractPairing(StreamJob):
    """Matches each search result to its next abstract lookup within the `patience` tolerance.

    Searches and lookups are stored as one event history per record. Each batch scans the affected
    histories for every search's next lookup (a forward as-of join), which avoids a many-to-many
    join on hot keys.
    """

    source_table = RESPONSES
    keys = ("search_response_id", "record_id")
    patience = timedelta(minutes=60)

    def changes(self, stream: DataFrame) -> DataFrame:
        event_columns = ("record_id", "fetched_at", "response_id")
        searches = api.scopus_entries(
            api.filter_successful_responses(stream, api.SCOPUS_SEARCH)
        )
        lookups = api.scopus_abstracts(
            api.filter_successful_responses(stream, api.SCOPUS_ABSTRACT)
        )
        lookups = lookups.withColumnRenamed("request_key", "record_id")
        return union_all(
            [
                searches.select(*event_columns, lit(False).alias("is_lookup")).dropna(),
                lookups.select(
                    *event_columns, lit(True).alias("is_lookup"), "abstract"
                ),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = self._events.upsert(batch_df.distinct(), batch_id).select(
            "record_id"
        )
        super().absorb(self._pairs(self._events.read(affected_keys)), batch_id)

    @cached_property
    def _events(self) -> UpsertTable:
        return self._stored(
            "events", ["record_id", "response_id"], bucket_by=["record_id"]
        )

    def _pairs(self, events: DataFrame) -> DataFrame:
        lookup = when(col("is_lookup"), struct("fetched_at", "response_id", "abstract"))
        order_by = ["fetched_at", "is_lookup", "response_id"]
        with_next = scan_groups(
            events, ["record_id"], order_by, following=first_after(lookup)
        )
        delay = unix_micros("following.fetched_at") - unix_micros("fetched_at")
        matched = when(
            delay <= self.patience // timedelta(microseconds=1), col("following")
        )
        return with_next.filter("NOT is_lookup").select(
            col("response_id").alias("search_response_id"),
            "record_id",
            matched["response_id"].alias("abstract_response_id"),
            matched["abstract"].alias("abstract"),
        )
