"""Shared streaming job infrastructure: the file source, checkpointing and the sink table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from pubworks.sources.files import Location
from pubworks.sources.schemas import TableSchema
from pubworks.streaming.upserts import N_BUCKETS, UpsertTable

# Effectively disable maxFileAge: by default, Spark skips files over a week older than the newest.
_ANY_FILE_AGE = "1000000d"


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Emit one row per key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine, so a hot key would overload a single task.
    A first pass, salted by input partition, leaves only a few duplicates for the final pass.
    """
    salted = stream.withColumn("_salt", spark_partition_id())
    return (
        salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(list(keys)).drop("_salt")
    )


class StreamJob(ABC):
    """Incrementally updates a table in `store` from the Parquet files that arrive in `source`.

    A new instance with the same `store` resumes from the checkpoint. Files are processed
    regardless of age. Choose `n_buckets` up front so that each bucket stays within a few GB.
    """

    source_table: TableSchema
    keys: Sequence[str]

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str,
        files_per_batch: int | None = None,
        n_buckets: int = N_BUCKETS,
    ):
        self.spark = spark
        self.source = source
        self.store = store
        self.files_per_batch = files_per_batch
        self.n_buckets = n_buckets
        self.table = self._stored("table", self.keys)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the source stream into the updates passed to `absorb`."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replaying the same batch is idempotent."""
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return the table as of the last completed batch."""
        return self.table.read()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`; if unset, stop after the available files."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(self._arriving())
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .foreachBatch(self.absorb)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the `result`."""
        self.start().awaitTermination()
        return self.result()

    def _stored(
        self, name: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.store}/{name}", keys, self.n_buckets, bucket_by
        )

    def _arriving(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.source_table.ddl)
        reader = reader.option("maxFileAge", _ANY_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not Location(self.spark, self.source).is_file():
            return reader.parquet(self.source)
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        parent_dir, separator, file_name = self.source.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
