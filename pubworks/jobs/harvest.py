"""Build publication tables from a stored crawl, and consolidate them into one dataset."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs.vocabulary import read_term_codes
from pubworks.operators.columns import ensure_columns, markers_to_null
from pubworks.plans import consolidate, harvest
from pubworks.plans.vocabulary import get_heading_terms, tag_titles
from pubworks.sources.readers import read_clean, read_table
from pubworks.sources.schemas import (
    DATASET_LAYOUT,
    MASTER,
    NAME_LIST,
    NAMES_LAYOUT,
    ORCID,
    PAPERS_LAYOUT,
    PUBMED,
    RESPONSES,
    ROSTER,
    SCHOLAR,
    SCOPUS,
)
from pubworks.sources.writers import Output, StagedOutput
from pubworks.workspace import materialize

log = logging.getLogger(__name__)

_NAME_PARTS = ("given_names", "last_name")


def harvest_directory(
    spark: SparkSession,
    responses: str,
    output: str,
    tag: str = harvest.NAME_TAG,
    css_class: str = harvest.NAME_CLASS,
) -> DataFrame:
    """Extract person names from stored directory pages. Writes `names` and a `name_list` CSV."""
    names = harvest.extract_directory_names(
        read_table(spark, responses, RESPONSES), tag, css_class
    )
    writer = Output(spark, output, [responses])
    published = writer.publish("names", names, ["site", "name_no"])
    writer.csv("name_list", published, NAMES_LAYOUT)
    return published


def harvest_scopus(
    spark: SparkSession, roster: str, responses: str, output: str
) -> DataFrame:
    """Extract each person's publications from stored searches and abstracts. Writes `scopus`."""
    roster_df = read_clean(spark, roster, ROSTER, [*_NAME_PARTS, "scopus_id"])
    df = harvest.scopus_publications(roster_df, read_table(spark, responses, RESPONSES))
    return Output(spark, output, [roster, responses]).publish("scopus", df)


def harvest_orcid(
    spark: SparkSession, roster: str, responses: str, headings: str, output: str
) -> DataFrame:
    """Extract each person's ORCID works and tag them with vocabulary terms. Writes `orcid`."""
    roster_df = read_clean(spark, roster, ROSTER, [*_NAME_PARTS, "orcid"])
    df = _build_tagged_publications(
        roster_df, read_table(spark, responses, RESPONSES), headings
    )
    return Output(spark, output, [roster, responses, headings]).publish("orcid", df)


def harvest_scholar(
    spark: SparkSession, roster: str, responses: str, output: str, as_of_year: int
) -> DataFrame:
    """Extract each person's recent papers from stored author searches. Writes `scholar`."""
    roster_df = read_table(spark, roster, ROSTER, ["listed_name"])
    df = harvest.scholar_publications(
        roster_df, read_table(spark, responses, RESPONSES), as_of_year
    )
    return Output(spark, output, [roster, responses]).publish("scholar", df)


def harvest_name_list(
    spark: SparkSession, names: str, responses: str, output: str, as_of_year: int
) -> DataFrame:
    """Extract recent papers for the names in a file's first column. Writes `papers`."""
    roster_df = ensure_columns(read_table(spark, names, NAME_LIST), ROSTER.types)
    df = harvest.scholar_publications(
        roster_df, read_table(spark, responses, RESPONSES), as_of_year
    )
    writer = Output(spark, output, [names, responses])
    papers = writer.table("papers", df.withColumnRenamed("row_id", "line_index"))
    writer.csv("papers", papers, PAPERS_LAYOUT)
    return papers


def list_refetches(
    spark: SparkSession, roster: str, responses: str, output: str
) -> DataFrame:
    """List the pending requests of an interrupted crawl. Writes `refetch`."""
    roster_df = read_clean(spark, roster, ROSTER)
    pending = harvest.get_pending_requests(
        roster_df, read_table(spark, responses, RESPONSES)
    )
    return Output(spark, output, [roster, responses]).publish("refetch", pending)


def combine_harvests(
    spark: SparkSession, pubmed: str, orcid: str, output: str
) -> DataFrame:
    """Union the PubMed and ORCID harvests and deduplicate by title. Writes `combined`."""
    df = consolidate.combine_pubmed_orcid(
        read_clean(spark, pubmed, PUBMED), read_clean(spark, orcid, ORCID)
    )
    combined = Output(spark, output, [pubmed, orcid]).publish("combined", df)
    log.info("Wrote %d combined rows to %s", combined.count(), output)
    return combined


def consolidate_sources(
    spark: SparkSession,
    pubmed: str,
    scopus: str,
    scholar: str,
    output: str,
    keys: Sequence[str] = ("title",),
    vendor_headers: bool = False,
) -> DataFrame:
    """Consolidate three harvests, matched on `keys`, into one cleaned dataset. Writes `dataset`."""
    df = consolidate.consolidate(
        read_clean(spark, pubmed, PUBMED),
        read_clean(spark, scopus, SCOPUS, ["author_name", "pub_year"]),
        read_clean(spark, scholar, SCHOLAR),
        keys,
    )
    writer = Output(spark, output, [pubmed, scopus, scholar])
    dataset = writer.table("dataset", df)
    writer.csv("dataset", dataset, DATASET_LAYOUT if vendor_headers else None)
    return dataset


def standardize_names(spark: SparkSession, master: str, output: str) -> DataFrame:
    """Assign each row the canonical spelling of its author's name. Writes `master`."""
    df = consolidate.standardize_names(
        read_table(spark, master, MASTER, ["author_name"])
    )
    return Output(spark, output, [master]).publish("master", df)


def harvest_dataset(
    spark: SparkSession,
    roster: str,
    responses: str,
    headings: str,
    pubmed: str,
    output: str,
    as_of_year: int,
) -> DataFrame:
    """Run the full harvest. Writes `orcid`, `scopus`, `scholar`, `combined` and `dataset`.

    A rerun with the same inputs resumes after the last completed stage.
    """
    raw_roster = read_table(
        spark, roster, ROSTER, [*_NAME_PARTS, "listed_name", "orcid", "scopus_id"]
    )
    roster_df = markers_to_null(raw_roster)
    crawl = read_table(spark, responses, RESPONSES)
    pubmed_df = read_clean(spark, pubmed, PUBMED)
    run = StagedOutput(
        spark, output, [roster, responses, headings, pubmed], f"as of {as_of_year}"
    )

    orcid = run.stage(
        "orcid", lambda: _build_tagged_publications(roster_df, crawl, headings)
    )
    scopus = run.stage("scopus", lambda: harvest.scopus_publications(roster_df, crawl))
    scholar = run.stage(
        "scholar", lambda: harvest.scholar_publications(raw_roster, crawl, as_of_year)
    )
    combined = run.stage(
        "combined",
        lambda: consolidate.combine_pubmed_orcid(pubmed_df, markers_to_null(orcid)),
    )
    sources = (combined, scopus, ensure_columns(scholar, SCHOLAR.types))
    dataset = run.stage(
        "dataset", lambda: consolidate.consolidate(*map(markers_to_null, sources))
    )
    run.csv("dataset", dataset)
    return dataset


def _build_tagged_publications(
    roster_df: DataFrame, crawl: DataFrame, headings: str
) -> DataFrame:
    terms = get_heading_terms(read_term_codes(roster_df.sparkSession, headings))
    return tag_titles(
        materialize(harvest.get_orcid_publications(roster_df, crawl)), terms
    )
