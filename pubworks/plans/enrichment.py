"""Build requests for external text enrichment services and apply their answers.

There are three tasks: `keywords` and `title` go to a language model, `annotator` to a subject
heading service. Each combination of task, title and abstract is keyed by `subject_id`, so
co-authors' rows share one request. Answers are DataFrames of (`subject_id`, `answer`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    size,
    struct,
    when,
)

from pubworks.functions.keywords import (
    ERROR_MARKER,
    NO_KEYWORDS,
    annotator_terms,
    keyword_set,
)
from pubworks.functions.text import hash_texts, is_blank, or_empty, split_and_trim, trim
from pubworks.operators.columns import ensure_columns
from pubworks.operators.joins import absent_from, lookup
from pubworks.sources.responses import HTTP_OK
from pubworks.sources.schemas import OUTCOME

KEYWORDS = "keywords"
ANNOTATOR = "annotator"
TITLE = "title"
TASKS = (KEYWORDS, ANNOTATOR, TITLE)


def is_pending(task: str) -> Column:
    """Return whether a row still needs `task`. Only the model retries failed keywords."""
    if task == TITLE:
        return coalesce("clean_flag", lit(0)) == 0
    keywords = col("keywords")
    if task == KEYWORDS:
        return is_blank(keywords) | (trim(keywords) == ERROR_MARKER)
    if task == ANNOTATOR:
        return is_blank(keywords)
    raise ValueError(f"Unknown task {task!r}; choose from {', '.join(TASKS)}")


def subject_key(task: Column) -> Column:
    """Hash `task`, title and abstract into `subject_id`; the `title` task omits the abstract."""
    abstract = when(task.isin(KEYWORDS, ANNOTATOR), col("abstract"))
    return hash_texts(task, col("title"), abstract).alias("subject_id")


def is_success() -> Column:
    """Return whether a reply log row has an OK status and a non-null reply."""
    return (col("http_status") == HTTP_OK) & col("reply").isNotNull()


def get_first_successful_replies(replies: DataFrame, task: str) -> DataFrame:
    """Return the first successful reply per `subject_id` for `task`."""
    successful = replies.filter((col("task") == task) & is_success())
    first_reply = min_by("reply", "reply_id").alias("answer")
    return successful.groupBy(subject_key(lit(task))).agg(first_reply)


def fill_keywords_from_model(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Fill pending rows with the model's keywords or the error marker; add `OUTCOME`."""
    answer = trim(col("answer"))
    keywords = nullif(coalesce(answer, lit(ERROR_MARKER)), lit(NO_KEYWORDS))
    outcome = when(answer.isNull(), "failed").when(answer == NO_KEYWORDS, "none")
    rows = ensure_columns(rows, {"keywords": "string"}).withColumn(OUTCOME, lit("kept"))
    updates = {"keywords": keywords, OUTCOME: outcome.otherwise("filled")}
    return _apply_answers(rows, answers, KEYWORDS, **updates)


def fill_keywords_from_annotator(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Fill blank keywords with the annotator's terms or the error marker; add `OUTCOME`."""
    answer = col("answer")
    keywords = coalesce(array_join(annotator_terms(answer), ", "), lit(ERROR_MARKER))
    outcome = when(answer.isNull(), "failed").otherwise("filled")
    rows = ensure_columns(rows, {"keywords": "string"}).withColumn(OUTCOME, lit("kept"))
    return _apply_answers(
        rows, answers, ANNOTATOR, **{"keywords": keywords, OUTCOME: outcome}
    )


def clean_titles(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Store each answer as `clean_title` with `clean_flag` 1; 0 marks a title for retry."""
    answer = col("answer")
    return _apply_answers(
        ensure_columns(rows, {"clean_title": "string", "clean_flag": "int"}),
        answers,
        TITLE,
        clean_title=coalesce(trim(answer), "clean_title"),
        clean_flag=answer.isNotNull().cast("int"),
    )


def _apply_answers(
    rows: DataFrame, answers: DataFrame, task: str, **updates: Column
) -> DataFrame:
    """Join pending rows to their `answer` and apply `updates`. Completed rows skip the shuffle."""
    rows = ensure_columns(rows, {"abstract": "string"})
    pending = is_pending(task)
    pending_rows = rows.filter(pending).select("*", subject_key(lit(task)))
    updated = lookup(pending_rows, answers, ["subject_id"]).withColumns(updates)
    return rows.filter(~pending).unionByName(updated.drop("subject_id", "answer"))


def summarize_progress(master: DataFrame) -> DataFrame:
    """Return each task's total and pending row counts and first pending position (0-based)."""
    first_pending_ids = master.agg(
        struct(
            *(
                F.min(when(is_pending(task), col("row_id"))).alias(task)
                for task in TASKS
            )
        )
    ).scalar()

    def summarize_task(task: str) -> Column:
        is_earlier = coalesce(col("row_id") < col(f"first_ids.{task}"), lit(True))
        return struct(
            lit(task).alias("task"),
            count("*").alias("n_rows"),
            count_if(is_pending(task)).alias("n_pending"),
            count_if(is_earlier).alias("first_pending"),
        )

    summaries = array(*map(summarize_task, TASKS)).alias("summaries")
    return (
        master.withColumn("first_ids", first_pending_ids)
        .agg(summaries)
        .select(inline("summaries"))
    )


def build_distinct_requests(
    master: DataFrame, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Return one request per task and request text, with its number of pending rows."""
    requests = _get_pending_tasks(master, tasks).withColumn(
        "request_text", _request_text()
    )
    return (
        requests.groupBy("task", "request_text")
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_rows"))
        .select("task", "first_row_id", _request_id(), "request_text", "n_rows")
    )


def get_unanswered_requests(
    master: DataFrame, replies: DataFrame, tasks: Sequence[str] = TASKS
) -> DataFrame:
    """Return pending requests that have no successful reply, with their text and failure count."""
    subject_id = subject_key(col("task"))
    requests = (
        _get_pending_tasks(master, tasks)
        .groupBy("task", subject_id, _request_text())
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_rows"))
    )
    attempts = replies.filter(col("task").isin(*tasks)).select(
        subject_id, "reply_id", "replied_at", is_success().alias("succeeded")
    )
    attempt_stats = (
        attempts.distinct()
        .groupBy("subject_id")
        .agg(
            bool_or("succeeded").alias("answered"),
            count("*").alias("n_failures"),
            F.max("replied_at").alias("last_tried_at"),
        )
    )
    unanswered = lookup(requests, attempt_stats, ["subject_id"]).filter(
        "answered IS NOT TRUE"
    )
    return (
        unanswered.drop("answered").fillna({"n_failures": 0}).select("*", _request_id())
    )


def _get_pending_tasks(master: DataFrame, tasks: Sequence[str]) -> DataFrame:
    pending_tasks = array(*(when(is_pending(task), task) for task in tasks))
    exploded = master.select(
        "row_id", "title", "abstract", explode(pending_tasks).alias("task")
    )
    return exploded.dropna(subset="task")


def _request_text() -> Column:
    title = or_empty(col("title"))
    abstract = or_empty(col("abstract"))
    task = col("task")
    return (
        when(
            task == KEYWORDS,
            concat(lit("Title: "), title, lit("\nAbstract: "), abstract),
        )
        .when(task == ANNOTATOR, concat_ws("\n", title, abstract))
        .otherwise(title)
        .alias("request_text")
    )


def _request_id() -> Column:
    return hash_texts(col("task"), col("request_text")).alias("request_id")


def find_unknown_model_keywords(replies: DataFrame, terms: DataFrame) -> DataFrame:
    """Return out-of-vocabulary model keywords, flagging fragments of comma-split headings."""
    successful = replies.filter((col("task") == KEYWORDS) & is_success())
    occurrences = (
        successful.select("reply_id", "reply")
        .distinct()
        .select("reply_id", explode(keyword_set(col("reply"))).alias("keyword"))
    )
    counts = occurrences.groupBy("keyword").agg(
        count("*").alias("n_replies"), F.min("reply_id").alias("first_reply_id")
    )
    vocabulary = terms.select(lower("term").alias("keyword"))
    fragments = vocabulary.select(
        explode(split_and_trim(col("keyword"), ",")).alias("keyword"),
        lit(True).alias("is_fragment"),
    ).distinct()
    unknown = absent_from(counts, vocabulary, ["keyword"])
    return lookup(unknown, fragments, ["keyword"]).fillna({"is_fragment": False})


def tagger_agreement(replies: DataFrame) -> DataFrame:
    """Compute keyword Jaccard similarity between each title's first model and annotator replies."""

    def first_reply(task: str) -> Column:
        return min_by("reply", when(col("task") == task, col("reply_id"))).alias(task)

    successful = replies.filter(col("task").isin(KEYWORDS, ANNOTATOR) & is_success())
    paired = (
        successful.groupBy("title")
        .agg(first_reply(KEYWORDS), first_reply(ANNOTATOR))
        .dropna()
    )
    keyword_sets = paired.select(
        "title",
        keyword_set(col(KEYWORDS)).alias("model"),
        keyword_set(array_join(annotator_terms(col(ANNOTATOR)), ",")).alias(
            "annotator"
        ),
    )
    counts = keyword_sets.select(
        "title",
        size("model").cast("bigint").alias("n_model"),
        size("annotator").cast("bigint").alias("n_annotator"),
        size(array_intersect("model", "annotator")).cast("bigint").alias("n_shared"),
    )
    jaccard = expr("try_divide(n_shared, n_model + n_annotator - n_shared)")
    return counts.withColumn("jaccard", jaccard)
