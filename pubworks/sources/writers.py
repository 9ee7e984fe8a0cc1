"""Write job outputs: Parquet for downstream jobs, CSV for users and dashboards."""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubworks.operators.columns import quoted
from pubworks.operators.dedupe import Columns
from pubworks.sources.files import Location
from pubworks.sources.readers import CSV_DIALECT, UTF8_MARKER
from pubworks.sources.schemas import AUDIT_COLUMNS, CsvLayout

CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Output:
    """A job's output directory, containing `NAME.parquet` and `NAME.csv` part-file directories.

    A rerun overwrites only those named outputs. A write fails if its target overlaps one of the
    job's `inputs`, or already exists and is not a directory of part files.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, inputs: Iterable[str | None] = ()
    ):
        self.spark = spark
        self.folder = output_dir.rstrip("/")
        self.inputs = [Location(spark, path) for path in inputs if path]

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `NAME.parquet` and read it back."""
        path = self._target(f"{name}.parquet")
        rows.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(path)

    def csv(self, name: str, rows: DataFrame, layout: CsvLayout | None = None) -> str:
        """Write `NAME.csv` as UTF-8 with a header and return its path. Sort order is preserved.

        If `layout` is given, apply the headers and ordering that the dashboard expects.
        """
        path = self._target(f"{name}.csv")
        if layout:
            rows = _apply_layout(rows, layout)
        rows.write.options(**CSV_WRITE_OPTIONS).csv(path, mode="overwrite")
        Location(self.spark, f"{path}/{UTF8_MARKER}").write_text("")
        return path

    def publish(self, name: str, rows: DataFrame, order_by: Columns = ()) -> DataFrame:
        """Materialize `rows` once, write them as Parquet and CSV, and return the Parquet table."""
        written_df = self.table(name, rows)
        self.csv(name, written_df.orderBy(*order_by) if order_by else written_df)
        return written_df

    def _target(self, name: str) -> str:
        path = f"{self.folder}/{name}"
        target = Location(self.spark, path)
        for source in self.inputs:
            if target.overlaps(source):
                raise ValueError(f"The output {path} overlaps the input {source}")
        n_output_files = Location(self.spark, f"{path}/{{part-*,_*,.*}}").count()
        if (
            target.is_file()
            or Location(self.spark, f"{path}/*").count() > n_output_files
        ):
            raise FileExistsError(f"{path} is not the result of an earlier run")
        return path


class StagedOutput(Output):
    """The output of a multi-stage run that can resume after an interruption.

    A completed stage is reused only by a run with the same inputs and `parameters`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        inputs: Iterable[str | None],
        parameters: str = "",
    ):
        super().__init__(spark, output_dir, inputs)
        run_fingerprint = "\n".join(
            [parameters, *(source.fingerprint() for source in self.inputs)]
        )
        self._marker = f"_DONE_{hashlib.sha256(run_fingerprint.encode()).hexdigest()}"
        self._resuming = True

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the table `name`, building it unless this and all earlier stages are complete."""
        path = f"{self.folder}/{name}.parquet"
        marker = Location(self.spark, f"{path}/{self._marker}")
        self._resuming = self._resuming and marker.exists()
        if self._resuming:
            return self.spark.read.parquet(path)
        written_df = self.table(name, build())
        marker.write_text("")
        return written_df


def _apply_layout(rows: DataFrame, layout: CsvLayout) -> DataFrame:
    order_by = [name for name in layout.order if name in rows.columns]
    known_columns = {*layout.headers.values(), *layout.order, *AUDIT_COLUMNS}
    extra_columns = [quoted(name) for name in rows.columns if name not in known_columns]
    mapped_columns = [
        col(name).alias(header) for header, name in layout.headers.items()
    ]
    return (rows.orderBy(*order_by) if order_by else rows).select(
        *mapped_columns, *extra_columns
    )
