"""Merge the harvests of several sources into one dataset of publications with author ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from pubworks.functions.dates import parse_year
from pubworks.functions.identifiers import blank_doi_placeholder
from pubworks.functions.keywords import concat_lists, semicolon_list
from pubworks.functions.names import clean_name, short_name, spelling_key
from pubworks.functions.text import or_empty, trim
from pubworks.functions.titles import repair_title
from pubworks.operators.columns import union_with_label, union_all
from pubworks.operators.dedupe import Columns, first_per_key
from pubworks.operators.joins import lookup, semi_join
from pubworks.workspace import materialize

# Maps source-specific column names to the common schema.
COMMON_NAMES = {
    "full_name": "author_name",
    "author": "author_name",
    "journal_title": "journal",
    "venue": "journal",
}

# The sources of the dataset, in order of priority, with the columns that each contributes.
SOURCE_COLUMNS = {
    "pubmed": ("journal", "keywords", "doi"),
    "scopus": (
        *("journal", "keywords", "doi"),
        *("pub_type", "abstract", "affiliation", "orcid", "scopus_id"),
    ),
    "scholar": ("journal", "keywords", "scholar_id"),
}

DATASET_COLUMNS = (
    *(
        "author_name",
        "title",
        "pub_year",
        "journal",
        "pub_type",
        "keywords",
        "abstract",
        "doi",
    ),
    *("affiliation", "orcid", "scopus_id", "scholar_id", "standardized_name"),
)

_JOINABLE = ("title", "author_name", "journal", "pub_year")
_POSITIONS = ("row_id", "group_no", "summary_no", "entry_no", "paper_no")


def harvest_order(harvest: DataFrame) -> Column:
    """Build a unique sort key: `row_id`, then a fresh harvest's positions within a roster row."""
    parts = [coalesce(name, lit(0)) for name in _POSITIONS if name in harvest.columns]
    if "origin" in harvest.columns:
        parts.insert(0, col("origin") != "pubmed")
    return array(*(part.cast("bigint") for part in parts))


def union_harvests(harvests: Mapping[str, DataFrame], *names: str) -> DataFrame:
    """Union the harvests under common column names, selecting `origin`, `row_id` and `names`."""
    renamed = {
        origin: rows.withColumnsRenamed(COMMON_NAMES)
        for origin, rows in harvests.items()
    }
    projected = {
        origin: rows.select("row_id", *(name for name in names if name in rows.columns))
        for origin, rows in renamed.items()
    }
    return union_with_label(projected).select("origin", "row_id", *names)


def combine_pubmed_orcid(pubmed: DataFrame, orcid: DataFrame) -> DataFrame:
    """Union both harvests and deduplicate by exact title, preferring PubMed.

    Keywords are returned as a semicolon-separated list.
    """
    orcid = orcid.withColumnsRenamed(
        {"author": "full_name", "journal_title": "journal"}
    )
    combined = union_with_label({"pubmed": pubmed, "orcid": orcid})
    deduped = first_per_key(combined, ["title"], [harvest_order(combined)])
    return deduped.withColumn(
        "keywords", or_empty(trim(semicolon_list(col("keywords"))))
    )


def canonical_names(rows: DataFrame, order: Columns = ("row_id",)) -> DataFrame:
    """Return the first short name for each `spelling` key as `standardized_name`."""
    keyed = _with_spelling_key(rows.dropna(subset="author_name"))
    deduped = first_per_key(keyed, ["spelling"], order)
    return deduped.select("spelling", col("short_name").alias("standardized_name"))


def standardize_names(rows: DataFrame, order: Columns = ("row_id",)) -> DataFrame:
    """Add `short_name` and a `standardized_name` that case and punctuation variants share."""
    rows = rows.drop("standardized_name")
    return lookup(
        _with_spelling_key(rows), canonical_names(rows, order), ["spelling"]
    ).drop("spelling")


def _with_spelling_key(rows: DataFrame) -> DataFrame:
    with_short_name = rows.withColumn("short_name", short_name(col("author_name")))
    return with_short_name.withColumn("spelling", spelling_key(col("short_name")))


def consolidate(
    pubmed: DataFrame,
    scopus: DataFrame,
    scholar: DataFrame,
    keys: Sequence[str] = ("title",),
) -> DataFrame:
    """Merge the harvests into one row per cleaned title and author, with no null values.

    Rows without a valid year or an author id are dropped. The result is equivalent to a many-to-many
    join of the three harvests on exact title, keeping the first combination with a valid year per
    cleaned title and author. That join is cubic in the rows of a recurring title, so it is never
    run: see `_candidate_combinations`. Adding `author_name`, `journal` or `pub_year` to the join
    `keys` prevents one author's ids from being attributed to another.
    """
    if "title" not in keys or not set(keys) <= set(_JOINABLE):
        raise ValueError(
            f"The keys must include title, and be among {', '.join(_JOINABLE)}"
        )
    sources = {
        name: rows.withColumn("id", harvest_order(rows)).withColumnsRenamed(
            COMMON_NAMES
        )
        for name, rows in zip(SOURCE_COLUMNS, (pubmed, scopus, scholar))
    }
    order = [asc_nulls_last(name) for name in ("raw_title", *sources)]
    rows = first_per_key(
        _candidate_combinations(sources, keys), ["title", "author_name"], order
    )
    # The required author ids come only from Scopus, so filter before joining the large text columns.
    scopus_with_ids = sources["scopus"].filter("orcid <> '' OR scopus_id <> ''")
    rows = rows.filter("scopus IS NOT NULL")
    rows = semi_join(
        rows, scopus_with_ids.select(col("id").alias("scopus")), ["scopus"]
    )
    for name in ("pubmed", "scholar"):
        rows = _join_source_columns(rows, name, sources[name])
    standardized = standardize_names(materialize(rows), order)

    # Join the abstracts last, so that they are shuffled only once, keyed by their own row id.
    merged = _join_source_columns(standardized, "scopus", scopus_with_ids).withColumns(
        _merged_columns()
    )
    return merged.select(*DATASET_COLUMNS)


def _join_source_columns(rows: DataFrame, name: str, source: DataFrame) -> DataFrame:
    """Add a `from_NAME` struct with the `SOURCE_COLUMNS` of each combination's row in `source`."""
    source_struct = struct(*SOURCE_COLUMNS[name]).alias(f"from_{name}")
    lookup_table = source.select(
        col("id").alias(name), F.hash("id").alias("route"), source_struct
    )
    # Salt the join key: rows missing from this source have a null id and would all go to one task.
    salted = rows.withColumn("route", F.hash(coalesce(name, "scopus")))
    return lookup(salted, lookup_table, [name, "route"]).drop("route")


def _candidate_combinations(
    sources: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return the combinations of one row per source that could rank first for their author.

    One row of a combination supplies the author. For the others, it only matters whether they have
    an author name and whether their year is valid, invalid or missing, so the title's first row in
    each such category represents all of them. That leaves a few combinations per input row, of
    which only those with a valid year are kept. Each has its cleaned title and author, and one
    column per source holding the id of its row in that source.
    """
    names = list(sources)
    rows = union_all(
        _select_merge_fields(source, priority)
        for priority, source in enumerate(sources.values())
    )
    row_struct = struct("id", "priority", "named", "year")
    representatives = first_per_key(
        rows, [*keys, "priority", "named", col("year") > 0], ["id"]
    )
    by_title = representatives.groupBy(*keys).agg(
        collect_list(row_struct).alias("leads")
    )

    def get_source_candidates(priority: int) -> Column:
        source_rows = F.filter("leads", lambda row: row["priority"] == priority)
        author_has_priority = col("named") & (col("priority") < priority)
        eligible_rows = F.filter(
            source_rows, lambda row: author_has_priority | ~row["named"]
        )
        return (
            when(col("priority") == priority, array(row_struct))
            .when(size(source_rows) > 0, eligible_rows)
            .otherwise(array(lit(None)))
        )

    cleaned_cols = {
        "raw_title": col("title"),
        "title": repair_title(or_empty(col("title"))),
        "author_name": clean_name(or_empty(col("author_name"))),
    }
    combined = lookup(rows, by_title, keys).withColumns(cleaned_cols)
    for priority, name in enumerate(names):
        combined = combined.withColumn(name, explode(get_source_candidates(priority)))
    return combined.select(
        "raw_title",
        "title",
        "author_name",
        coalesce(*(f"{name}.year" for name in names)).alias("pub_year"),
        *(col(f"{name}.id").alias(name) for name in names),
    ).filter("pub_year > 0")


def _select_merge_fields(source: DataFrame, priority: int) -> DataFrame:
    """Select the fields used to build combinations. `year` is null if missing and 0 if invalid."""
    year = col("pub_year").cast("string")
    return source.select(
        *(col(name).cast("string") for name in _JOINABLE),
        "id",
        lit(priority).alias("priority"),
        col("author_name").isNotNull().alias("named"),
        when(year.isNotNull(), zeroifnull(parse_year(year))).alias("year"),
    )


def _merged_columns() -> dict[str, Column]:
    """Coalesce each column in source priority order, and concatenate keywords from all sources."""
    values_by_column: dict[str, list[Column]] = {}
    for source, names in SOURCE_COLUMNS.items():
        for name in names:
            values_by_column.setdefault(name, []).append(col(f"from_{source}.{name}"))
    merged = {
        name: coalesce(*values, lit("")) for name, values in values_by_column.items()
    }
    pubmed_keywords, scopus_keywords, scholar_keywords = values_by_column["keywords"]
    keywords = concat_lists(
        pubmed_keywords, scopus_keywords, semicolon_list(scholar_keywords)
    )
    return merged | {"keywords": keywords, "doi": blank_doi_placeholder(merged["doi"])}
