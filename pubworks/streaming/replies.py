"""Streaming job that maintains the enrichment results table from the reply log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from pubworks.functions.text import hash_texts, or_empty, trim
from pubworks.plans.enrichment import is_success
from pubworks.sources.schemas import REPLIES
from pubworks.streaming.base import StreamJob, deduplicate_stream


class ReplyResults(StreamJob):
    """Tracks each request's attempt count and first answer; failures never overwrite a success."""

    source_table = REPLIES
    keys = ("request",)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        answer = struct(
            trim(col("reply")).alias("answer"), expr("replied_at AS answered_at")
        )
        attempts_df = stream_df.select(
            "reply_id",
            hash_texts(col("task"), col("title"), col("abstract")).alias("request"),
            "task",
            or_empty(col("title")).alias("title"),
            when(is_success(), answer).alias("success"),
        )
        success_id = when(col("success").isNotNull(), col("reply_id"))
        return (
            deduplicate_stream(attempts_df, "reply_id")
            .groupBy("request", "task", "title")
            .agg(
                F.min("reply_id").alias("first_reply_id"),
                count("*").alias("n_attempts"),
                min_by("success", success_id).alias("first"),
            )
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .select("first_reply_id", "task", "title", "n_attempts", "first.*")
        )
