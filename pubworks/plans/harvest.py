"""Build one publication table per source from the roster and the crawl's response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    when,
)

from pubworks.functions.identifiers import without_float_suffix
from pubworks.functions.markup import element_text, extract_elements
from pubworks.functions.names import (
    capitalize_words,
    citation_name,
    full_name,
    strip_degrees,
)
from pubworks.functions.titles import fix_punctuation, strip_leading_symbols
from pubworks.operators.columns import union_with_label
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import fan_out, lookup, semi_join
from pubworks.operators.ordering import scan_groups, sum_before
from pubworks.sources import responses as api

# The HTML element that holds a person's name on a directory page.
NAME_TAG = "h2"
NAME_CLASS = "node__title node-title"

# Lookback window for recent publications, in years before the as-of year.
RECENT_YEARS = 5


def prepare_roster(roster: DataFrame) -> DataFrame:
    """Return each roster row with its name variants and the lookup keys for each service."""
    name = full_name(col("given_names"), col("last_name"))
    return roster.select(
        "row_id",
        "listed_name",
        name.alias("full_name"),
        capitalize_words(name).alias("display_name"),
        strip_degrees(col("listed_name")).alias("search_name"),
        "orcid",
        without_float_suffix(col("scopus_id")).alias("scopus_id"),
    )


def extract_directory_names(
    responses: DataFrame, tag: str = NAME_TAG, css_class: str = NAME_CLASS
) -> DataFrame:
    """Extract names from each site's pages, from page 0 up to the first missing or empty page."""
    bodies = api.get_latest_bodies(
        responses, api.DIRECTORY_PAGE, keys=["request_key", "page_no"]
    )
    pages = bodies.filter("page_no >= 0").select(
        col("request_key").alias("site"),
        "page_no",
        extract_elements(col("body"), tag, css_class).alias("names"),
    )
    n_names = greatest(size("names"), lit(0))
    with_offsets = scan_groups(
        pages,
        ["site"],
        ["page_no"],
        filled_pages_before=sum_before((n_names > 0).cast("int")),
        names_before=sum_before(n_names),
    )
    contiguous_pages = with_offsets.filter("filled_pages_before = page_no")
    names = contiguous_pages.select(
        "*", posexplode("names").alias("on_page", "element")
    ).select(
        "site",
        (col("names_before") + col("on_page")).cast("int").alias("name_no"),
        "page_no",
        element_text(col("element")).alias("full_name"),
    )
    return names.withColumn("formatted_name", citation_name(col("full_name")))


def get_top_search_hits(responses: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` hits of each author search, by position in the response."""
    hits = api.search_hits(api.get_latest_bodies(responses, api.AUTHOR_SEARCH))
    top_hits = hits.filter(col("hit_no") < limit)
    return top_hits.select("request_key", "hit_no", "scholar_id", "hit_name", "n_hits")


def scholar_publications(
    roster: DataFrame, responses: DataFrame, as_of_year: int
) -> DataFrame:
    """Return the recent papers of the top author search hit for each roster name."""
    resolved = get_top_search_hits(responses, limit=1).filter("scholar_id <> ''")
    scholar_ids = resolved.select(col("request_key").alias("search_name"), "scholar_id")
    papers = api.author_papers(api.get_latest_bodies(responses, api.AUTHOR_PAPERS))
    recent_papers = papers.filter(col("pub_year") >= as_of_year - RECENT_YEARS)

    authors = lookup(prepare_roster(roster), scholar_ids, ["search_name"], "inner")
    papers_by_author = recent_papers.withColumnRenamed("request_key", "scholar_id")
    people = authors.select("row_id", "listed_name", "scholar_id")
    return fan_out(papers_by_author, people, "scholar_id").select(
        "row_id",
        "paper_no",
        col("listed_name").alias("author_name"),
        *("scholar_id", "title", "pub_year", "venue"),
    )


def get_orcid_publications(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each roster row's ORCID works, attributed to the first roster name with that ID."""
    people = prepare_roster(roster).dropna(subset="orcid")
    authors = people.groupBy("orcid").agg(min_by("full_name", "row_id").alias("author"))
    works = api.orcid_works(api.get_latest_bodies(responses, api.ORCID_WORKS))
    with_author = lookup(
        works.withColumnRenamed("request_key", "orcid"), authors, ["orcid"], "inner"
    )
    return fan_out(with_author, people.select("row_id", "orcid"), "orcid").select(
        "row_id",
        "group_no",
        "summary_no",
        "title",
        "author",
        "journal_title",
        "pub_year",
    )


def scopus_publications(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each roster row's Scopus entries, one per title, with abstracts and keywords."""
    entries = api.scopus_entries(api.get_latest_bodies(responses, api.SCOPUS_SEARCH))
    entries = first_per_key(entries, ["request_key", "title"], ["entry_no"])
    details = api.scopus_abstracts(
        api.get_latest_bodies(responses, api.SCOPUS_ABSTRACT)
    )

    # Salt the join key to avoid skew: all null record IDs would otherwise land in one partition.
    null_key_salt = concat_ws(" ", "request_key", "entry_no")
    entries = entries.withColumn("route", F.hash(coalesce("record_id", null_key_salt)))
    details = details.withColumn("route", F.hash("request_key"))
    with_details = lookup(
        entries.withColumnRenamed("request_key", "scopus_id"),
        details.withColumnRenamed("request_key", "record_id"),
        ["record_id", "route"],
    ).drop("route")
    people = prepare_roster(roster).select(
        "row_id", "display_name", "orcid", "scopus_id"
    )
    publications = fan_out(with_details, people, "scopus_id")
    missing_id_marker = when(col("record_id").isNull(), api.NOT_AVAILABLE)
    return publications.select(
        "row_id",
        "entry_no",
        col("display_name").alias("author_name"),
        "orcid",
        "scopus_id",
        fix_punctuation(col("title")).alias("title"),
        *("affiliation", "journal", "pub_year", "pub_type", "doi"),
        missing_id_marker.otherwise(col("keywords")).alias("keywords"),
        missing_id_marker.otherwise(strip_leading_symbols(col("abstract"))).alias(
            "abstract"
        ),
    )


def get_required_requests(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each (`endpoint`, `request_key`) required by the roster or its search results."""
    people = prepare_roster(roster)

    def select_keys(df: DataFrame, col_name: str) -> DataFrame:
        return df.select(col(col_name).alias("request_key")).filter("request_key <> ''")

    def get_bodies(endpoint: str) -> DataFrame:
        return semi_join(
            api.get_latest_bodies(responses, endpoint),
            required[endpoint],
            ["request_key"],
        )

    required = {
        api.ORCID_WORKS: select_keys(people, "orcid"),
        api.SCOPUS_SEARCH: select_keys(people, "scopus_id"),
        api.AUTHOR_SEARCH: select_keys(people, "search_name"),
    }
    first_hits = api.search_hits(get_bodies(api.AUTHOR_SEARCH)).filter("hit_no = 0")
    required[api.AUTHOR_PAPERS] = select_keys(first_hits, "scholar_id")
    required[api.SCOPUS_ABSTRACT] = select_keys(
        api.scopus_entries(get_bodies(api.SCOPUS_SEARCH)), "record_id"
    )
    return union_with_label(required, "endpoint").distinct()


def get_pending_requests(roster: DataFrame, responses: DataFrame) -> DataFrame:
    """Return required requests that have no readable body, with `reason` and `n_responses`."""
    key_cols = ["endpoint", "request_key"]
    is_readable = when(col("http_status") == api.HTTP_OK, api.is_readable(col("body")))
    attempts = responses.select(*key_cols, "response_id", is_readable.alias("readable"))
    success_id = when(col("readable").isNotNull(), col("response_id"))
    attempt_stats = (
        attempts.distinct()
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_responses"),
            max_by("readable", success_id).alias("readable"),
        )
    )
    reason = (
        when(col("n_responses").isNull(), "never")
        .when(col("readable").isNull(), "failed")
        .otherwise("unreadable")
    )
    pending = lookup(
        get_required_requests(roster, responses), attempt_stats, key_cols
    ).filter("readable IS NOT TRUE")
    return pending.select(*key_cols, reason.alias("reason"), "n_responses").fillna(
        {"n_responses": 0}
    )
