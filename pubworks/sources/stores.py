"""Versioned Parquet tables that remain readable when a write is interrupted.

Each write goes to its own numbered directory and is committed only once Spark writes `_SUCCESS`
there. This module never deletes old directories; retention is left to the operator.
"""

import contextlib
import datetime
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from pubworks.sources.files import Location, natural_order


class NumberedParts:
    """Numbered partition directories (`LABEL=0`, `LABEL=1`, ...) under one base path."""

    def __init__(self, spark: SparkSession, base_path: str, label: str):
        self.spark = spark
        self.folder = base_path.rstrip("/")
        self.label = label

    def numbers(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return self._numbers_matching("*/_SUCCESS")

    def put(self, part_number: int, df: DataFrame) -> DataFrame:
        """Write one part, overwriting any previous attempt, and read it back."""
        df.write.parquet(self.path(part_number), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(part_number))

    def unused_number(self) -> int:
        """Return the next part number not used by any committed or incomplete write."""
        return max(self._numbers_matching("*"), default=-1) + 1

    def add(self, df: DataFrame) -> DataFrame:
        """Append `df` as a new part and read it back."""
        return self.put(self.unused_number(), df)

    def read(self, part_numbers: list[int], columns_differ: bool = False) -> DataFrame:
        """Read the given parts, with the part number in the partition column named by `label`."""
        if not part_numbers:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder}")
        reader = self.spark.read.options(
            basePath=self.folder, mergeSchema=columns_differ
        )
        return reader.parquet(*map(self.path, part_numbers))

    def path(self, part_number: int) -> str:
        """Return the directory path of one part."""
        return f"{self.folder}/{self.label}={part_number}"

    def _numbers_matching(self, pattern: str) -> list[int]:
        paths = Location(self.spark, f"{self.folder}/{self.label}={pattern}").matches()
        return sorted(int(_partition_value(path, self.label)) for path in paths)


class VersionedTable:
    """A table that is fully replaced on each commit while earlier versions remain readable."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._parts = NumberedParts(spark, base_path, "table_version")

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return self._parts.numbers()

    def newest_path(self) -> str | None:
        """Return the path of the latest version, if any, for use as a job input."""
        versions = self.versions()
        return self._parts.path(versions[-1]) if versions else None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        matching_versions = [
            number for number in self.versions() if version in (None, number)
        ]
        return self._parts.read(matching_versions[-1:]).drop(self._parts.label)

    def commit(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write `df` as a new version, with an optional alphanumeric label, and read it back."""
        committed_df = self._parts.add(df)
        if label:
            Location(
                self._parts.spark, f"{self.newest_path()}/_LABEL_{label}"
            ).write_text("")
        return committed_df

    def newest_label(self) -> str | None:
        """Return the label of the latest labeled version, if any."""
        marker_paths = Location(
            self._parts.spark, f"{self._parts.folder}/*/_LABEL_*"
        ).matches()
        return (
            max(marker_paths, key=natural_order).rpartition("_")[2]
            if marker_paths
            else None
        )


class Snapshots:
    """Dated snapshots of an append-only table.

    Each snapshot is a manifest listing the parts of its base state plus one new part with the
    appended rows. Writes are therefore incremental, and rerunning a date does not affect other
    dates. The manifest is written last and makes the snapshot visible.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = base_path.rstrip("/")
        self._parts = NumberedParts(spark, f"{self.folder}/parts", "snapshot_part")

    def add_part(self, df: DataFrame) -> int:
        """Write `df` as a new part that manifests can reference, and return its number."""
        part_number = self._parts.unused_number()
        self._parts.put(part_number, df)
        return part_number

    def read_parts(self, parts: list[int]) -> DataFrame:
        """Read the given parts, merging their schemas."""
        return self._parts.read(parts, columns_differ=True).drop(self._parts.label)

    def commit(self, snapshot_date: datetime.date, parts: list[int]) -> None:
        """Commit `parts` as the snapshot for `snapshot_date`. The last part must be new."""
        path = f"{self.folder}/snapshot_date={snapshot_date.isoformat()}/manifest={parts[-1]}"
        Location(self.spark, path).write_text(json.dumps(parts))

    def manifests(self) -> dict[datetime.date, list[int]]:
        """Return the part numbers of the latest snapshot for each date, oldest date first."""
        paths = Location(
            self.spark, f"{self.folder}/snapshot_date=*/manifest=*"
        ).matches()
        parts_by_date = {}
        for path in sorted(paths, key=natural_order):
            snapshot_date = datetime.date.fromisoformat(
                _partition_value(path, "snapshot_date")
            )
            # Skip manifests truncated by an interrupted write, which are not valid JSON.
            with contextlib.suppress(json.JSONDecodeError):
                parts_by_date[snapshot_date] = json.loads(
                    Location(self.spark, path).read_text()
                )
        return parts_by_date

    def parts_as_of(self, as_of: datetime.date) -> list[int]:
        """Return the part numbers of the latest snapshot on or before `as_of`."""
        candidates = [
            parts for date, parts in self.manifests().items() if date <= as_of
        ]
        if not candidates:
            raise FileNotFoundError(f"{self.folder} has no snapshot as of {as_of}")
        return candidates[-1]

    def read(self, as_of: datetime.date) -> DataFrame:
        """Read the table as of the given date."""
        return self.read_parts(self.parts_as_of(as_of))

    def read_all(self) -> DataFrame:
        """Read all snapshots in a single scan, tagging each row with its `snapshot_date`."""
        df = self._parts.read(self._parts.numbers(), columns_differ=True)
        part = col(self._parts.label)
        dates = [
            when(part.isin(parts), lit(date))
            for date, parts in self.manifests().items()
        ]
        exploded = df.withColumn(
            "snapshot_date", explode(array(*dates).cast("array<date>"))
        )
        return exploded.dropna(subset="snapshot_date").drop(self._parts.label)


def _partition_value(path: str, label: str) -> str:
    return path.rpartition(f"/{label}=")[2].partition("/")[0]
