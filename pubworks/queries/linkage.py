"""Queries that link names, IDs and records across sources."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.plans import linkage
from pubworks.plans.merge import append_subtitles
from pubworks.queries import sql_parts as sql
from pubworks.queries.consolidation import HARVESTED
from pubworks.queries.inputs import HARVESTS, load, load_clean, load_harvests
from pubworks.sources.schemas import EXPORT, MASTER, ROSTER, SCHOLAR, SCOPUS


def components_sql(memberships: str) -> str:
    """Build a connected components subquery: `root` is the minimum `node` reachable via `link`s."""
    return f"""(
        WITH RECURSIVE
        edges AS (
            SELECT DISTINCT a.node, b.node AS neighbour
            FROM {memberships} a JOIN {memberships} b USING (link)),
        reach (node, root) USING KEY (node) AS (
            SELECT DISTINCT node, node FROM {memberships} WHERE node IS NOT NULL
            UNION ALL
            SELECT neighbour, min(reach.root) FROM reach JOIN edges USING (node)
            JOIN recurring.reach known ON known.node = neighbour
            WHERE reach.root < known.root GROUP BY neighbour)
        FROM reach)"""


def author_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author IDs shared by multiple names, and names with multiple IDs."""
    return linkage.find_id_conflicts(load_clean(spark, data_dir, MASTER))


AUTHOR_ID_CONFLICTS_SQL = f"""
WITH uses AS (
    SELECT id_kind, id_value, author_name, count(*) AS n_rows
    FROM (
        SELECT author_name, unnest(['orcid', 'scopus']) AS id_kind,
            unnest([orcid, replace(scopus_id, '.0', '')]) AS id_value
        FROM {sql.CLEAN_MASTER})
    WHERE author_name IS NOT NULL AND id_value IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY id_kind, id_value) AS names_for_id,
    count(*) OVER (PARTITION BY id_kind, author_name) AS ids_for_name,
    row_number() OVER (PARTITION BY id_kind, id_value ORDER BY n_rows DESC, author_name) = 1
        AS is_main
FROM uses QUALIFY names_for_id > 1 OR ids_for_name > 1
"""


def names_match_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each author name in the export to a roster row within edit distance 2, if any."""
    return linkage.match_roster(
        load(spark, data_dir, EXPORT), load(spark, data_dir, ROSTER)
    )


def titles_fuzzy_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair non-identical harvested and master titles with word-level Jaccard similarity >= 0.8."""
    pairs = linkage.find_similar_titles(
        load(spark, data_dir, SCHOLAR), load(spark, data_dir, MASTER)
    )
    return pairs.withColumnRenamed("harvest_row_id", "scholar_row_id")


def _title_words_sql(table: str) -> str:
    return f"""(
        SELECT *, len(words) AS size, unnest(words) AS word FROM (
            SELECT row_id, title, list_distinct({sql.normalized_words("title")}) AS words
            FROM {sql.first(table, "title")}))"""


TITLES_FUZZY_LINK_SQL = f"""
SELECT s.row_id AS scholar_row_id, m.row_id AS master_row_id,
    count(*) / (s.size + m.size - count(*)) AS similarity
FROM {_title_words_sql("scholar_export")} s JOIN {_title_words_sql("pub_master")} m USING (word)
WHERE s.title <> m.title
GROUP BY s.row_id, m.row_id, s.size, m.size HAVING similarity >= 0.8
"""


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster author IDs into identities using the links in roster and scrape rows."""
    roster = load_clean(spark, data_dir, ROSTER)
    scrape = load_clean(spark, data_dir, SCOPUS)
    return linkage.cluster_author_ids(roster, scrape)


AUTHOR_IDENTITY_CLUSTERS_SQL = f"""
WITH memberships AS (
    SELECT link, unnest(['orcid:' || orcid, 'scopus:' || replace(scopus_id, '.0', '')]) AS node
    FROM (
        SELECT 'roster' || row_id AS link, orcid, scopus_id FROM {sql.markers_to_null(ROSTER)}
        UNION ALL SELECT 'scrape' || row_id, orcid, scopus_id FROM {sql.markers_to_null(SCOPUS)}))
SELECT node AS identifier, root AS cluster_id, count(*) OVER cluster AS n_identifiers,
    count(*) FILTER (node LIKE 'orcid:%') OVER cluster AS n_orcids
FROM {components_sql("memberships")} WINDOW cluster AS (PARTITION BY root)
"""


def article_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records of all harvest files into articles by DOI and normalized title."""
    return linkage.article_clusters(load_harvests(spark, data_dir))


ARTICLE_CLUSTERS_SQL = f"""
WITH memberships AS (
    SELECT origin, row_id, origin || row_id AS link, unnest([
        'doi:' || {sql.doi_key()},
        if(len(words) >= 4, 'title:' || array_to_string(words, ' '), NULL)]) AS node
    FROM (SELECT *, {sql.normalized_words("title")} AS words FROM {HARVESTED}))
SELECT *, count(*) OVER cluster AS n_records,
    (count(DISTINCT origin) OVER cluster)::INTEGER AS n_sources
FROM (
    SELECT DISTINCT origin, row_id, root AS cluster_id
    FROM memberships JOIN {components_sql("memberships")} USING (node))
WINDOW cluster AS (PARTITION BY cluster_id)
"""


def profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster members' harvested publications not credited to them in the export or master."""
    harvests = {
        origin: load_clean(spark, data_dir, table) for origin, table in HARVESTS.items()
    }
    roster, master, export = (
        load_clean(spark, data_dir, t) for t in (ROSTER, MASTER, EXPORT)
    )
    return linkage.find_profile_gaps(
        roster, harvests, [master, append_subtitles(export)]
    )


_MATCH_FORMS = f"""
    if(author_name IN ({sql.MARKERS}), NULL, {sql.person_key("author_name")}) AS person,
    {sql.doi_key()} AS doi_key, {sql.normalized_words("title")} AS words"""

PROFILE_GAPS_SQL = f"""
WITH known AS (
    SELECT {_MATCH_FORMS} FROM {sql.CLEAN_MASTER}
    UNION SELECT {_MATCH_FORMS} FROM {sql.INGESTED_EXPORT}),
records AS (
    FROM (SELECT origin, row_id, {_MATCH_FORMS} FROM {HARVESTED})
    JOIN (
        SELECT {sql.person_key("listed_name")} AS person, min(row_id) AS roster_row_id
        FROM {sql.markers_to_null(ROSTER)} GROUP BY ALL) USING (person)
    WHERE len(words) >= 4),
matches AS (
    SELECT origin, row_id, bool_or(is_own IS TRUE) AS is_own FROM (
        SELECT origin, row_id, r.person = k.person AS is_own
        FROM records r JOIN known k USING (words)
        UNION SELECT origin, row_id, r.person = k.person
        FROM records r JOIN known k USING (doi_key))
    GROUP BY ALL)
SELECT roster_row_id, array_to_string(words, ' ') AS folded_title, min(doi_key) AS doi_key,
    count(*) AS n_records, count(DISTINCT origin)::INTEGER AS n_sources,
    count(is_own) > 0 AS known_elsewhere
FROM records LEFT JOIN matches USING (origin, row_id)
GROUP BY roster_row_id, words HAVING bool_or(is_own) IS NOT TRUE
"""
