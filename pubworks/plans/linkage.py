"""Record linkage and entity resolution across inconsistent names, titles and ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    min_by,
    size,
    split,
    struct,
    substr,
    when,
)

from pubworks.functions.identifiers import doi_key, without_float_suffix
from pubworks.functions.names import person_key
from pubworks.functions.text import fold, word_set
from pubworks.operators.columns import union_all
from pubworks.operators.components import with_component
from pubworks.operators.edit_distance import nearest_within
from pubworks.operators.joins import lookup
from pubworks.operators.set_similarity import similar_sets
from pubworks.plans.consolidate import union_harvests
from pubworks.workspace import materialize

# Titles with fewer words, such as "Editorial", are too common to identify an article.
MIN_TITLE_WORDS = 4


def find_id_conflicts(master: DataFrame) -> DataFrame:
    """Return author id and name pairs where the id has multiple names or the name multiple ids."""
    ids = master.select(
        "author_name", "orcid", without_float_suffix(col("scopus_id")).alias("scopus")
    ).unpivot("author_name", ["orcid", "scopus"], "id_kind", "id_value")
    id_keys = ["id_kind", "id_value"]
    name_keys = ["id_kind", "author_name"]
    pair_counts = (
        ids.dropna().groupBy(*id_keys, "author_name").agg(count("*").alias("n_rows"))
    )
    by_id = pair_counts.groupBy(*id_keys).agg(
        count("*").alias("names_for_id"),
        min_by("author_name", struct(-col("n_rows"), "author_name")).alias("main_name"),
    )
    by_name = pair_counts.groupBy(*name_keys).agg(count("*").alias("ids_for_name"))
    return (
        lookup(lookup(pair_counts, by_id, id_keys), by_name, name_keys)
        .filter("names_for_id > 1 OR ids_for_name > 1")
        .withColumn("is_main", col("author_name") == col("main_name"))
        .drop("main_name")
    )


def match_roster(df: DataFrame, roster: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match each distinct `author_name` to the closest roster row by first and last name."""
    names = df.select("author_name").dropna().distinct()
    names = names.withColumn("text", person_key(col("author_name")))
    candidates = roster.select(
        col("row_id").alias("candidate_id"),
        person_key(col("listed_name")).alias("text"),
    )
    return lookup(names, nearest_within(names, candidates, max_edits), ["text"]).select(
        "author_name", col("candidate_id").alias("roster_row_id"), "n_edits"
    )


def find_similar_titles(
    harvest: DataFrame, master: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Pair non-identical titles with similar word sets, identifying each by its lowest `row_id`."""

    def dedupe_titles(df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset="title").groupBy("title").agg(F.min("row_id").alias("id"))
        )

    def tokenize_titles(df: DataFrame) -> DataFrame:
        return dedupe_titles(df).select("id", word_set(col("title")).alias("tokens"))

    exact_matches = dedupe_titles(harvest).join(
        dedupe_titles(master).withColumnRenamed("id", "other_id"), "title"
    )
    similar_pairs = similar_sets(
        tokenize_titles(harvest), tokenize_titles(master), threshold
    )
    fuzzy_matches = similar_pairs.join(exact_matches, ["id", "other_id"], "left_anti")
    return fuzzy_matches.toDF("harvest_row_id", "master_row_id", "similarity")


def cluster_author_ids(*tables: DataFrame) -> DataFrame:
    """Cluster author ids into connected components, linking ids that appear in the same row."""
    orcid = concat(lit("orcid:"), "orcid").alias("orcid")
    scopus = concat(lit("scopus:"), without_float_suffix(col("scopus_id"))).alias(
        "scopus"
    )
    edges = union_all(df.select(orcid, scopus) for df in tables)
    identifiers = edges.select(explode(array("orcid", "scopus")).alias("identifier"))
    clustered = with_component(
        identifiers.dropna().distinct(), "identifier", edges, "cluster_id"
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_identifiers"),
        count_if(col("identifier").startswith("orcid:")).alias("n_orcids"),
    )
    return lookup(clustered, cluster_sizes, ["cluster_id"])


def article_clusters(harvests: Mapping[str, DataFrame]) -> DataFrame:
    """Cluster harvested records into articles by transitive matches on DOI or normalized title."""
    keyed = materialize(
        union_harvests(harvests, "doi", "title").withColumns(_article_match_keys())
    )
    records = keyed.select("origin", "row_id", coalesce("doi", "title").alias("label"))
    edges = keyed.select("doi", "title")
    clustered = with_component(records.dropna(), "label", edges, "cluster_id").drop(
        "label"
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("n_records"), size(collect_set("origin")).alias("n_sources")
    )
    return lookup(clustered, cluster_sizes, ["cluster_id"])


def find_profile_gaps(
    roster: DataFrame,
    harvests: Mapping[str, DataFrame],
    known_tables: Sequence[DataFrame],
) -> DataFrame:
    """Return each roster member's harvested publications not credited to them in `known_tables`.

    Publications match on DOI or normalized title, and people on first and last name.
    `known_elsewhere` flags publications that are in `known_tables`, but only under other authors.
    """
    person = person_key(col("author_name")).alias("person")
    members = roster.groupBy(person_key(col("listed_name")).alias("person")).agg(
        F.min("row_id").alias("roster_row_id")
    )
    match_key = explode(array("doi", "title")).alias("label")
    credited = union_all(
        df.withColumns(_article_match_keys()).select(person, match_key)
        for df in known_tables
    )
    credited = materialize(credited.distinct())

    harvested = union_harvests(harvests, "author_name", "doi", "title").withColumns(
        _article_match_keys()
    )
    keyed = harvested.dropna(subset="title").select(
        "origin", person, "doi", "title", match_key
    )
    records = lookup(keyed.dropna(subset="label"), members, ["person"], "inner")
    records = lookup(
        records, credited.withColumn("is_own", lit(True)), ["person", "label"]
    )
    records = lookup(
        records, credited.selectExpr("label", "true is_known").distinct(), ["label"]
    )
    normalized_title = substr("title", lit(len("title:") + 1)).alias("folded_title")
    publications = records.groupBy("roster_row_id", normalized_title).agg(
        substr(F.min("doi"), lit(len("doi:") + 1)).alias("doi_key"),
        count_if(col("label") == col("title")).alias("n_records"),
        size(collect_set("origin")).alias("n_sources"),
        (count("is_known") > 0).alias("known_elsewhere"),
        count("is_own").alias("n_own"),
    )
    return publications.filter("n_own = 0").drop("n_own")


def _article_match_keys() -> dict[str, Column]:
    """Build the article match keys: the DOI, and the normalized title if it is long enough."""
    normalized_title = fold(col("title"))
    has_enough_words = size(split(normalized_title, " ")) >= MIN_TITLE_WORDS
    return {
        "doi": concat(lit("doi:"), doi_key(col("doi"))),
        "title": when(has_enough_words, concat(lit("title:"), normalized_title)),
    }
