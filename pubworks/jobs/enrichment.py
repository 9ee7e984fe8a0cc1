"""Fill keywords and clean titles using the reply log and an optional live service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pubworks.functions.text import STOP_WORDS
from pubworks.jobs.master import write_master
from pubworks.learning.embeddings import fill_keywords_from_embeddings
from pubworks.operators.calls import Service, run_requests
from pubworks.operators.columns import empty_dataframe, require_columns
from pubworks.operators.joins import lookup
from pubworks.plans import enrichment
from pubworks.plans.costs import estimate_cost
from pubworks.plans.enrichment import ANNOTATOR, KEYWORDS, TASKS, TITLE
from pubworks.plans.keyphrases import fill_keywords_from_text
from pubworks.plans.keywords import keyword_table
from pubworks.plans.merge import append_subtitles
from pubworks.sources.readers import read_clean, read_table
from pubworks.sources.schemas import INGESTED_EXPORT, KEYWORDS_LAYOUT, MASTER, REPLIES
from pubworks.sources.writers import Output
from pubworks.workspace import materialize

_SERVICE_RESULTS = "service_results"


class Answers:
    """Look up answers in the reply log, falling back to the service for unanswered requests.

    Service results are cached under `output`, so later runs do not request them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        replies: str | None,
        service: Service | None,
    ):
        if not replies and not service:
            raise ValueError("Answers need a reply log, a service or both")
        self._log = (
            read_table(spark, replies, REPLIES)
            if replies
            else empty_dataframe(spark, REPLIES.ddl)
        )
        self._service = service
        self._store = f"{output}/{_SERVICE_RESULTS}"

    def to(self, task: str, df: DataFrame) -> DataFrame:
        """Return the (`subject_id`, `answer`) lookup table for applying `task` to `df`."""
        logged = enrichment.get_first_successful_replies(self._log, task)
        if self._service is None:
            return logged
        unanswered = materialize(
            enrichment.get_unanswered_requests(df, self._log, [task])
        )
        results = run_requests(unanswered, self._service, self._store).filter(
            "outcome = 'ok'"
        )
        answered = lookup(unanswered, results, ["request_id"], "inner")
        return logged.unionByName(
            answered.select("subject_id", col("reply").alias("answer"))
        )


def fill_keywords(
    spark: SparkSession,
    master: str,
    output: str,
    replies: str | None = None,
    service: Service | None = None,
    vendor_headers: bool = False,
) -> DataFrame:
    """Fill missing keywords from the language model's answers. Writes `master`."""
    df = read_clean(spark, master, MASTER)
    answers = Answers(spark, output, replies, service).to(KEYWORDS, df)
    filled = enrichment.fill_keywords_from_model(df, answers)
    return write_master(
        Output(spark, output, [master, replies]), filled, vendor_headers
    )


def clean_titles(
    spark: SparkSession,
    master: str,
    output: str,
    replies: str | None = None,
    service: Service | None = None,
    vendor_headers: bool = False,
) -> DataFrame:
    """Add the language model's cleaned title alongside each unprocessed title. Writes `master`."""
    df = read_clean(spark, master, MASTER)
    answers = Answers(spark, output, replies, service).to(TITLE, df)
    cleaned = enrichment.clean_titles(df, answers)
    return write_master(
        Output(spark, output, [master, replies]), cleaned, vendor_headers
    )


def annotate_export(
    spark: SparkSession,
    export: str,
    output: str,
    replies: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Fill an ingested export's blank keywords with annotator subject headings. Writes `export`."""
    df = append_subtitles(read_clean(spark, export, INGESTED_EXPORT))
    answers = Answers(spark, output, replies, service).to(ANNOTATOR, df)
    filled = enrichment.fill_keywords_from_annotator(df, answers)
    return Output(spark, output, [export, replies]).table("export", filled)


def extract_keywords(
    spark: SparkSession,
    master: str,
    output: str,
    by_meaning: bool = False,
    vectors: str | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Fill blank keywords from each row's own title and abstract. Writes `master`.

    Selects the most distinctive phrases by default. `by_meaning` instead ranks phrases by their
    similarity to the text, using word embeddings trained on the master. To rank with pretrained
    embeddings, set `vectors` to a Parquet table with `word` (lowercase) and `vector` columns.
    """
    df = read_clean(spark, master, MASTER, ["keywords"])
    vectors_df = spark.read.parquet(vectors) if vectors else None
    if vectors_df is not None:
        require_columns(
            vectors_df, ["word", "vector"], f"The table of vectors at {vectors}"
        )
    if by_meaning or vectors:
        filled = fill_keywords_from_embeddings(df, vectors_df, stop_words=stop_words)
    else:
        filled = fill_keywords_from_text(df, stop_words=stop_words)
    return Output(spark, output, [master, vectors]).publish("master", filled)


def reshape_keywords(
    spark: SparkSession,
    master: str,
    output: str,
    also_split_at: str = "",
    vendor_headers: bool = False,
) -> DataFrame:
    """Explode the master into one row per keyword for the dashboard. Writes `keywords`."""
    keywords = keyword_table(read_clean(spark, master, MASTER), also_split_at)
    layout = KEYWORDS_LAYOUT if vendor_headers else None
    Output(spark, output, [master]).csv("keywords", keywords, layout)
    return keywords


def estimate_tagging_cost(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Estimate the cost of tagging an ingested export with the language model. Writes `cost`."""
    estimate = estimate_cost(
        append_subtitles(read_clean(spark, export, INGESTED_EXPORT))
    )
    return Output(spark, output, [export]).publish("cost", estimate)


def write_requests(spark: SparkSession, master: str, output: str) -> DataFrame:
    """Build deduplicated requests for pending rows. Writes `requests`."""
    requests = enrichment.build_distinct_requests(read_clean(spark, master, MASTER))
    return Output(spark, output, [master]).table("requests", requests)


def write_open_requests(
    spark: SparkSession, master: str, replies: str, output: str
) -> DataFrame:
    """List the requests that have no answer in the reply log. Writes `open_requests`."""
    reply_log = read_table(spark, replies, REPLIES)
    unanswered = enrichment.get_unanswered_requests(
        read_clean(spark, master, MASTER), reply_log
    )
    return Output(spark, output, [master, replies]).table("open_requests", unanswered)


def send_requests(
    spark: SparkSession,
    master: str,
    output: str,
    service: Service,
    tasks: Sequence[str] = TASKS,
) -> DataFrame:
    """Send pending requests that have no cached successful result. Appends to `service_results`."""
    requests = materialize(
        enrichment.build_distinct_requests(read_table(spark, master, MASTER), tasks)
    )
    results = run_requests(requests, service, f"{output}/{_SERVICE_RESULTS}")
    return lookup(requests, results, ["request_id"])
