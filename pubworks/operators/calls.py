"""Apply a user's function to a table of requests, with retries and stored results."""

import itertools
import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, length, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pubworks.operators.columns import empty_dataframe
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import absent_from
from pubworks.operators.ordering import with_position
from pubworks.sources.files import Location
from pubworks.sources.stores import NumberedParts
from pubworks.workspace import new_temp_path

RESULT_SCHEMA = (
    "request_id string, outcome string, n_attempts int, reply string, error string"
)

_REQUEST_COLUMNS = ("request_id", "task", "request_text")


@dataclass(frozen=True)
class Service:
    """An external text service with its retry, concurrency and commit settings.

    `call(task, text)` runs on the executors and returns the reply or raises. `concurrency` tasks
    call it in parallel (default: one per core). Each commits results every `commit_every` requests,
    so an interrupted run or a lost executor resends at most that many per task.
    """

    call: Callable[[str, str], str]
    max_attempts: int = 3
    backoff_seconds: float = 0.0
    concurrency: int | None = None
    commit_every: int = 50

    def __post_init__(self):
        if self.max_attempts < 1 or self.commit_every < 1:
            raise ValueError("max_attempts and commit_every must be at least 1")


@dataclass(frozen=True)
class Journal:
    """A directory where running tasks checkpoint their results, one small file per commit."""

    system: pafs.FileSystem
    folder: str

    @classmethod
    def open(cls, location: Location) -> "Journal | None":
        """Open or create the journal at `location`. Return None if PyArrow cannot write there."""
        scheme, _, path = str(location).partition(":")
        try:
            fs, folder = pafs.FileSystem.from_uri(
                path if scheme == "file" else str(location)
            )
            fs.create_dir(folder)
        except (OSError, pa.ArrowException):
            return None
        return cls(fs, folder)

    def get(self, part_id: int) -> pa.Table | None:
        """Return the results stored under `part_id`, or None if there are none."""
        if not self.system.get_file_info(self._path(part_id)).is_file:
            return None
        with self.system.open_input_file(self._path(part_id)) as file:
            return pq.read_table(file)

    def put(self, part_id: int, results: pa.Table) -> None:
        """Write results via a temporary file, so readers never see a partial write."""
        temp_path = f"{self.folder}/_{uuid.uuid4().hex}"
        pq.write_table(results, temp_path, filesystem=self.system)
        self.system.move(temp_path, self._path(part_id))

    def _path(self, part_id: int) -> str:
        return f"{self.folder}/part-{part_id}.parquet"


def call_service(
    requests: DataFrame, service: Service, journal: Journal | None = None
) -> DataFrame:
    """Return one result per (`request_id`, `task`, `request_text`), isolating errors per request.

    With a `journal`, requests need a unique `place` and a deterministic order within partitions.
    Tasks then checkpoint results incrementally, and a retried task reads them back.
    """
    commit_every = service.commit_every
    schema = to_arrow_schema(StructType.fromDDL(RESULT_SCHEMA))
    call = service.call
    max_attempts = service.max_attempts
    backoff = service.backoff_seconds

    def call_with_retries(request_id: str, task: str, text: str) -> tuple:
        error = None
        for attempt in range(max_attempts):
            if attempt and backoff:
                time.sleep(backoff * attempt)
            try:
                reply = call(task, text)
            except Exception as exc:
                error = repr(exc)
                continue
            if isinstance(reply, str):
                return request_id, "ok", attempt + 1, reply, None
            error = f"The service returned {type(reply).__name__}, not text"
        return request_id, "failed", max_attempts, None, error

    def process_chunk(chunk: tuple[dict, ...]) -> pa.Table:
        results = [
            call_with_retries(*(request[name] for name in _REQUEST_COLUMNS))
            for request in chunk
        ]
        return pa.table(list(map(list, zip(*results))), schema=schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (request for batch in batches for request in batch.to_pylist())
        for chunk in itertools.batched(rows, commit_every):
            if journal is None:
                results = process_chunk(chunk)
            elif (results := journal.get(chunk[0]["place"])) is None:
                results = process_chunk(chunk)
                journal.put(chunk[0]["place"], results)
            yield from results.to_batches()

    input_cols = [*_REQUEST_COLUMNS, "place"] if journal else _REQUEST_COLUMNS
    return requests.select(*input_cols).mapInArrow(process_partition, RESULT_SCHEMA)


def run_requests(requests: DataFrame, service: Service, folder: str) -> DataFrame:
    """Send the requests that have no stored success in `folder`, and return all stored results.

    Requests go out in waves, and each wave is stored before the next starts. Within a wave, tasks
    add to a `Journal` after every `service.commit_every` requests, so each wave can be as large as
    all before it. Where no journal can be kept, a wave has just that many requests per task.
    The owed requests are laid out by wave once, so that a wave reads only its own.
    """
    spark = requests.sparkSession
    waves = NumberedParts(spark, folder, "wave")
    journals = NumberedParts(spark, f"{waves.folder}/_journal", "wave")
    _recover_interrupted_batch(waves, journals)
    deduped = requests.select(*_REQUEST_COLUMNS).distinct()
    pending = absent_from(
        deduped, _read_latest_results(waves).where("outcome = 'ok'"), ["request_id"]
    )
    queue = with_position(pending, ["request_id"], "place")

    n_tasks = service.concurrency or spark.sparkContext.defaultParallelism
    first_wave_size = n_tasks * service.commit_every
    queue_path = new_temp_path(spark, "requests")
    wave_index = floor(col("place") / first_wave_size)
    n_waves = math.ceil(queue.count() / first_wave_size)
    has_journal = (
        n_waves > 1 and Journal.open(Location(spark, journals.folder)) is not None
    )
    if has_journal:
        wave_index = when(wave_index > 0, length(F.bin(wave_index))).otherwise(0)
        n_waves = (n_waves - 1).bit_length() + 1
    queue.withColumn("wave", wave_index).write.partitionBy("wave").parquet(queue_path)

    first_wave_id = max(waves.unused_number(), journals.unused_number())
    for wave_id in range(first_wave_id, first_wave_id + n_waves):
        wave = spark.read.schema(queue.schema).parquet(
            f"{queue_path}/wave={wave_id - first_wave_id}"
        )
        partitioned = wave.repartitionById(
            n_tasks, (col("place") % n_tasks).cast("int")
        )
        journal = (
            Journal.open(Location(spark, journals.path(wave_id)))
            if has_journal
            else None
        )
        if has_journal and journal is None:
            raise OSError(f"Cannot create {journals.path(wave_id)}")
        waves.put(
            wave_id,
            call_service(partitioned.sortWithinPartitions("place"), service, journal),
        )
    return _read_latest_results(waves)


def _recover_interrupted_batch(waves: NumberedParts, journals: NumberedParts) -> None:
    """If the previous run was interrupted mid-wave, commit its journaled results as that wave."""
    last_wave_id = journals.unused_number() - 1
    journal_path = journals.path(last_wave_id)
    if (
        last_wave_id not in waves.numbers()
        and Location(waves.spark, f"{journal_path}/part-*").count()
    ):
        waves.put(
            last_wave_id, waves.spark.read.schema(RESULT_SCHEMA).parquet(journal_path)
        )


def _read_latest_results(waves: NumberedParts) -> DataFrame:
    """Return the latest result for each request, which is the successful one if any exists."""
    wave_ids = waves.numbers()
    if not wave_ids:
        return empty_dataframe(waves.spark, RESULT_SCHEMA)
    return first_per_key(waves.read(wave_ids), ["request_id"], [desc("wave")]).drop(
        "wave"
    )
