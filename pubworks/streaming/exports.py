"""Streaming jobs that maintain tables from the profile and attention exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    trunc,
    unhex,
    when,
)

from pubworks.functions.dates import utc_date
from pubworks.functions.text import hash_texts
from pubworks.operators.columns import markers_to_null, union_with_label, union_all
from pubworks.plans.attention import with_doi_key
from pubworks.plans.keywords import explode_keywords
from pubworks.plans.merge import (
    PUBLICATION_KEY,
    append_subtitles,
    find_new_publications,
)
from pubworks.sources.readers import read_clean
from pubworks.sources.schemas import ATTENTION, EXPORT, MASTER, METRICS, ORIGIN
from pubworks.sources.stores import VersionedTable
from pubworks.streaming.base import StreamJob, deduplicate_stream
from pubworks.streaming.upserts import N_BUCKETS
from pubworks.workspace import materialize


class MasterAppend(StreamJob):
    """Appends the first export row for each new author and title to a copy of the master table."""

    source_table = EXPORT
    keys = PUBLICATION_KEY

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str,
        master: str,
        files_per_batch: int | None = None,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, source, store, files_per_batch, n_buckets)
        self._master_path = master
        self._copy = VersionedTable(spark, f"{store}/master")
        self._known = self._stored("known", self.keys)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        cleaned_df = append_subtitles(markers_to_null(stream_df)).dropna(
            subset=self.keys
        )
        first_row = min_by(struct(*cleaned_df.columns), "row_id").alias("first")
        return cleaned_df.groupBy(*self.keys).agg(first_row).select("first.*")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._known.is_new():
            self._known.upsert(self._original().select(*self.keys).distinct(), 0)
        batch_df = materialize(batch_df)
        existing_keys_df = self._known.read(batch_df.select(*self.keys))
        super().absorb(find_new_publications(batch_df, existing_keys_df), batch_id)

    def master(self) -> DataFrame:
        """Return the master copy plus the appended rows, which have the origin `export`."""
        return union_with_label(
            {"master": self._original(), "export": self.result()}, ORIGIN
        )

    def _original(self) -> DataFrame:
        if self._copy.versions():
            return self._copy.read()
        return self._copy.commit(
            read_clean(self.spark, self._master_path, MASTER, self.keys)
        )


class AttentionUpsert(StreamJob):
    """Upserts each article's latest metrics; an older export never overwrites a newer one."""

    source_table = ATTENTION
    keys = ("doi_key",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        recency = struct("exported_at", bitwise_not("row_id"))
        articles_df = (
            with_doi_key(stream_df)
            .groupBy("doi_key")
            .agg(
                max_by(
                    struct("row_id", "exported_at", "title", *METRICS), recency
                ).alias("newest"),
                F.min("exported_at").alias("first_seen_at"),
            )
        )
        flat_df = articles_df.select("doi_key", "first_seen_at", "newest.*")
        return flat_df.select(
            "doi_key", "row_id", "exported_at", "first_seen_at", "title", *METRICS
        )


class KeywordCounts(StreamJob):
    """Counts export rows and distinct titles per keyword and UTC week."""

    source_table = EXPORT
    keys = ("week_start", "keyword")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        week = trunc(utc_date(col("exported_at")), "week").alias("week_start")
        title_hash = when(
            col("title").isNotNull(), unhex(hash_texts(col("title")))
        ).alias("title")
        keywords_df = explode_keywords(
            stream_df.select(week, title_hash, "keywords"), "week_start", "title"
        )
        distinct_titles_df = deduplicate_stream(
            keywords_df.dropna(), *self.keys, "title"
        )
        # The stream supports only one aggregation, so compute both counts from a union.
        return (
            union_all([keywords_df.drop("title"), distinct_titles_df])
            .groupBy(*self.keys)
            .agg(
                count_if(col("title").isNull()).alias("n_rows"),
                count("title").alias("n_titles"),
            )
        )
