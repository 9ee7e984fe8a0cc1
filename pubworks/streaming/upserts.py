"""A keyed Parquet table where each micro-batch reads and rewrites only the affected buckets."""

import contextlib
import json
import math
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from pubworks.operators.joins import semi_join
from pubworks.operators.partitioning import task_count
from pubworks.sources.files import Location, natural_order

N_BUCKETS = 16


class UpsertTable:
    """A merge-on-read table: each batch writes only changed keys, superseding their earlier rows.

    Rows are hash-partitioned into `n_buckets` buckets on `bucket_by`, which defaults to the keys.
    The bucket count is fixed at table creation. A bucket is compacted into a single directory once
    it has `compact_at` directories. Each batch attempt writes new directories and commits by
    writing a manifest that lists every bucket's active ones. Interrupted or replayed batches
    therefore never create duplicates. No files are ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        n_buckets: int = N_BUCKETS,
        bucket_by: Sequence[str] = (),
        compact_at: int = 16,
    ):
        self.spark = spark
        self.folder = str(Location(spark, path))
        self.keys = keys
        self._bucket_by = bucket_by or keys
        self._compact_at = compact_at
        self._manifest = self._last_manifest() or {
            "batch": -1,
            "buckets": [[]] * n_buckets,
        }

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self._manifest["batch"] < 0

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one batch and return its rows as read back from storage."""
        attempt_id = f"{batch_id}-{uuid.uuid4().hex}"
        # Replayed batches must also be fully computed, or the streaming state will not advance.
        batch_df = df.withColumn("_batch", lit(batch_id).cast("long"))
        new_dirs = self._write(batch_df, f"changes/{attempt_id}")
        if batch_id > self._manifest["batch"]:
            buckets = [list(dirs) for dirs in self._manifest["buckets"]]
            for bucket_id, bucket_dir in new_dirs.items():
                buckets[bucket_id].append(bucket_dir)
            if to_compact := [
                dirs for dirs in buckets if len(dirs) >= self._compact_at
            ]:
                latest_df = self._newest(
                    self._scan(sum(to_compact, []), batch_df.schema)
                )
                for bucket_id, bucket_dir in self._write(
                    latest_df, f"compacted/{attempt_id}"
                ).items():
                    buckets[bucket_id] = [bucket_dir]
            manifest = {
                "batch": batch_id,
                "schema": batch_df.schema.jsonValue(),
                "buckets": buckets,
            }
            self._at(f"manifests/{attempt_id}").write_text(json.dumps(manifest))
            self._manifest = manifest
        return self._scan(new_dirs.values(), df.schema)

    def read(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those that match a row in `lookup_df`.

        `lookup_df` must contain the `bucket_by` columns. Only the buckets it hashes to are scanned.
        """
        if lookup_df is None:
            self._manifest = self._last_manifest() or self._manifest
        if self.is_new():
            raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
        buckets = self._manifest["buckets"]
        if lookup_df is not None:
            bucket_ids = lookup_df.agg(collect_set(self._bucket())).first()[0]
            buckets = [buckets[bucket_id] for bucket_id in bucket_ids]
        df = self._scan(sum(buckets, []), StructType.fromJson(self._manifest["schema"]))
        if lookup_df is not None:
            df = semi_join(df, lookup_df, lookup_df.columns, nulls_match=True)
        if any(len(dirs) > 1 for dirs in buckets):
            df = self._newest(df)
        return df.drop("_batch")

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._bucket_by), lit(len(self._manifest["buckets"])))

    def _write(self, df: DataFrame, subdir: str) -> dict[int, str]:
        """Write a few files per bucket and return the directory of each non-empty bucket."""
        n_tasks = task_count(self.spark)
        files_per_bucket = math.ceil(n_tasks / len(self._manifest["buckets"]))
        salt = pmod(F.hash(*self.keys), lit(files_per_bucket))
        bucketed_df = df.withColumn("bucket", self._bucket()).repartition(
            n_tasks, "bucket", salt
        )
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.folder}/{subdir}")
        bucket_ids = (
            path.rpartition("=")[2] for path in self._at(f"{subdir}/bucket=*").matches()
        )
        return {
            int(bucket_id): f"{subdir}/bucket={bucket_id}" for bucket_id in bucket_ids
        }

    def _scan(self, subdirs: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder}/{subdir}" for subdir in subdirs]
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")

    def _last_manifest(self) -> dict | None:
        for path in sorted(
            self._at("manifests/*").matches(), key=natural_order, reverse=True
        ):
            # Skip manifests truncated by an interrupted write, which are not valid JSON.
            with contextlib.suppress(json.JSONDecodeError):
                return json.loads(Location(self.spark, path).read_text())
        return None

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.folder}/{relative_path}")
