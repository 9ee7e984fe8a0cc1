"""Flatten stored bibliographic API responses into rows.

Each flattening function takes a DataFrame with a `body` column and preserves its other columns.
A body that is not a single valid JSON object yields no rows, and mistyped values become null.

Text is never extracted via the variant type, which decodes it with the JVM's default charset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from pubworks.functions.identifiers import record_id
from pubworks.operators.columns import quoted
from pubworks.operators.dedupe import first_per_key

DIRECTORY_PAGE = "directory_page"
AUTHOR_SEARCH = "author_search"
AUTHOR_PAPERS = "author_papers"
ORCID_WORKS = "orcid_works"
SCOPUS_SEARCH = "scopus_search"
SCOPUS_ABSTRACT = "scopus_abstract"

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Placeholder in harvested tables for a value missing from the API response.
NOT_AVAILABLE = "N/A"

# Maps each ORCID work column to its JSON path in the summary and its missing-value placeholder.
_WORK_FIELDS = {
    "title": (("title", "title", "value"), "No title found"),
    "journal_title": (("journal-title", "value"), "No journal title found"),
    "pub_year": (("publication-date", "year", "value"), "No year found"),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SEARCH_ENTRY = """`dc:title` string, `dc:identifier` string,
    affiliation array<struct<affilname string>>, `prism:publicationName` string,
    `prism:doi` string, `prism:coverDate` string, subtypeDescription string"""

_ABSTRACT_RECORD = """`abstracts-retrieval-response` struct<item struct<bibrecord struct<
    head struct<abstracts string, `citation-info` struct<`author-keywords` string>>>>>"""


def filter_successful_responses(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the HTTP 200 responses from the given endpoints."""
    return responses.filter(
        col("endpoint").isin(*endpoints) & (col("http_status") == HTTP_OK)
    )


def get_latest_bodies(
    responses: DataFrame, *endpoints: str, keys: Sequence[str] = ("request_key",)
) -> DataFrame:
    """Return `keys` and `body` from the latest successful response to each request."""
    latest = first_per_key(
        filter_successful_responses(responses, *endpoints), keys, [desc("response_id")]
    )
    return latest.select(*keys, "body")


def is_readable(body: Column) -> Column:
    """Return whether `body` is a single valid JSON object. The result is never null."""
    # Spark's JSON parsers stop after the first value. Wrapping the body in an array, followed by
    # a sentinel, also detects trailing text.
    wrapped = concat(lit("["), body, lit(',{"_end_of_body":true}]'))
    parsed = from_json(wrapped, "array<struct<_end_of_body boolean>>", _STRICT_JSON)
    return parsed.eqNullSafe(F.expr("array(struct(boolean(NULL)), struct(true))"))


def search_hits(bodies: DataFrame) -> DataFrame:
    """Return one row per author search hit: `hit_no`, `scholar_id`, `hit_name`, `n_hits`."""
    return _flatten(
        _parse_items(bodies, ["data"], "authorId string, name string"),
        "hit_no",
        scholar_id=col("item.authorId"),
        hit_name=col("item.name"),
        n_hits=size("items"),
    )


def author_papers(bodies: DataFrame, distinct_titles: bool = False) -> DataFrame:
    """Return one row per paper: `paper_no`, `title`, `pub_year`, `venue`.

    If `distinct_titles` is set, keep only the first paper per non-null title within each body.
    """
    parsed = _parse_items(bodies, ["data"], "title string, year int, venue string")
    if distinct_titles:
        parsed = _nullify_duplicate_titles(parsed)
    papers = _flatten(
        parsed,
        "paper_no",
        title=col("item.title"),
        pub_year=col("item.year"),
        venue=_or_not_available("item.venue"),
    )
    return papers.dropna(subset="title") if distinct_titles else papers


def _nullify_duplicate_titles(df: DataFrame) -> DataFrame:
    """Set items that repeat an earlier title to null. Sorting makes duplicates adjacent."""
    indexed_titles = transform(
        "items", lambda item, idx: struct(item.title, idx.alias("no"))
    )

    def nullify_if_duplicate(entry: Column, pos: Column) -> Column:
        item = get("items", entry.no)
        previous = get("items", get("by_title", pos - 1).no)
        is_duplicate = item.title.eqNullSafe(previous.title)
        return struct(entry.no, when(~is_duplicate, item).alias("item"))

    with_sorted_titles = _with_column_evaluated_once(
        df, "by_title", sort_array(indexed_titles)
    )
    items = sort_array(transform("by_title", nullify_if_duplicate))["item"]
    return _with_column_evaluated_once(with_sorted_titles, "items", items).drop(
        "by_title"
    )


def orcid_works(bodies: DataFrame, keep_partial: bool = False) -> DataFrame:
    """Return a row per work summary: `group_no`, `summary_no`, `title`, `journal_title`, `pub_year`.

    Missing values are filled with placeholders. A work with an explicit JSON null in a parent of
    an extracted field is treated as malformed and dropped, unless `keep_partial` is set.
    """
    parsed_groups = _parse_items(bodies, ["group"], "`work-summary` array<string>")
    groups = _flatten(parsed_groups, "group_no", summaries=col("item.`work-summary`"))
    works = groups.select("*", posexplode("summaries").alias("summary_no", "summary"))
    paths = [path for path, _ in _WORK_FIELDS.values()]
    if not keep_partial:
        # Only the variant type distinguishes a JSON null from a missing key.
        works = _with_column_evaluated_once(works, "tree", try_parse_json("summary"))
        for parent in sorted(
            {path[:depth] for path in paths for depth in range(len(path))}
        ):
            json_path = "$" + "".join(f"['{key}']" for key in parent)
            works = works.filter(
                ~is_variant_null(try_variant_get("tree", json_path, "variant"))
            )

    schema = ", ".join(_nested_field_ddl(path, "string") for path in paths)
    columns = {
        name: coalesce(_get_nested_field("work", path), lit(placeholder))
        for name, (path, placeholder) in _WORK_FIELDS.items()
    }
    parsed = _with_column_evaluated_once(works, "work", from_json("summary", schema))
    return parsed.withColumns(columns).drop("summaries", "summary", "tree", "work")


def scopus_entries(bodies: DataFrame) -> DataFrame:
    """Return one row per search entry: `entry_no`, its bibliographic columns and `record_id`."""
    return _flatten(
        _parse_items(bodies, ["search-results", "entry"], _SEARCH_ENTRY),
        "entry_no",
        title=_or_not_available("item.`dc:title`"),
        affiliation=_or_not_available(get("item.affiliation", 0)["affilname"]),
        journal=_or_not_available("item.`prism:publicationName`"),
        pub_year=_or_not_available(substring("item.`prism:coverDate`", 1, 4)),
        pub_type=_or_not_available("item.subtypeDescription"),
        doi=_or_not_available("item.`prism:doi`"),
        record_id=record_id(col("item.`dc:identifier`")),
    )


def scopus_abstracts(bodies: DataFrame) -> DataFrame:
    """Return one row per valid lookup body: the raw `abstract` and `keywords` joined by `; `."""
    head_path = "document.`abstracts-retrieval-response`.item.bibrecord.head"

    def parse_keywords(dtype: str) -> Column:
        parent = f"{head_path}.`citation-info`.`author-keywords`"
        return from_json(parent, f"`author-keyword` {dtype}")["author-keyword"]["$"]

    joined_keywords = array_join(parse_keywords("array<struct<`$` string>>"), "; ", "")
    columns = {
        "abstract": col(f"{head_path}.abstracts"),
        "keywords": coalesce(
            joined_keywords, parse_keywords("struct<`$` string>"), lit("")
        ),
    }
    valid_df = bodies.filter(is_readable(col("body")))
    documents = _with_column_evaluated_once(
        valid_df, "document", from_json("body", _ABSTRACT_RECORD)
    )
    return documents.withColumns(columns).drop("body", "document")


def _parse_items(bodies: DataFrame, path: Sequence[str], item_ddl: str) -> DataFrame:
    """Drop malformed rows and replace `body` with `items`, the parsed JSON array at `path`.

    Items are parsed individually so that a type mismatch in one does not affect the others.
    """
    valid_df = bodies.filter(is_readable(col("body")))
    raw_items = valid_df.withColumn(
        "body", from_json("body", _nested_field_ddl(path, "array<string>"))
    )
    items = transform(
        _get_nested_field("body", path), lambda text: from_json(text, item_ddl)
    )
    return _with_column_evaluated_once(raw_items, "items", items).drop("body")


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a generator so that predicate pushdown cannot re-evaluate it."""
    return df.withColumn(name, explode_outer(array(expr)))


def _flatten(df: DataFrame, position_column: str, **columns: Column) -> DataFrame:
    exploded = df.select("*", posexplode("items").alias(position_column, "item"))
    return exploded.withColumns(columns).drop("items", "item")


def _nested_field_ddl(path: Sequence[str], dtype: str) -> str:
    """Build the DDL for a nested field of type `dtype` at `path`."""
    key, *subpath = path
    return f"{quoted(key)} " + (
        f"struct<{_nested_field_ddl(subpath, dtype)}>" if subpath else dtype
    )


def _get_nested_field(column: str, path: Sequence[str]) -> Column:
    return col(".".join(map(quoted, [column, *path])))


def _or_not_available(value: Column | str) -> Column:
    return coalesce(value, lit(NOT_AVAILABLE))
