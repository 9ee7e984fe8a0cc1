"""Queries that parse stored crawl responses into tables."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs import harvest as jobs
from pubworks.plans import harvest
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import AS_OF_YEAR, load, load_clean, table_paths
from pubworks.sources import responses as api
from pubworks.sources.schemas import HEADINGS, RESPONSES, ROSTER
from pubworks.workspace import new_temp_path


def _load_latest_bodies(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return api.get_latest_bodies(load(spark, data_dir, RESPONSES), endpoint)


def roster_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive name variants and API request keys for each roster row."""
    return harvest.prepare_roster(load_clean(spark, data_dir, ROSTER))


ROSTER_PREPARE_SQL = f"""
SELECT row_id, listed_name, given_names || ' ' || last_name AS full_name,
    if(full_name IS NULL, NULL, coalesce(array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN {sql.words("full_name")}], ' '), ''))
        AS display_name,
    {sql.trim(sql.before_comma("listed_name"))} AS search_name,
    orcid, replace(scopus_id, '.0', '') AS scopus_id
FROM {sql.markers_to_null(ROSTER)}
"""


def directory_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the names from each site's directory pages, along with their citation forms."""
    return jobs.harvest_directory(
        spark, RESPONSES.path(data_dir), new_temp_path(spark, "directory")
    )


def author_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten hits for each author search."""
    return harvest.get_top_search_hits(load(spark, data_dir, RESPONSES))


AUTHOR_SEARCH_HITS_SQL = f"""
SELECT request_key, hit_no, item ->> 'authorId' AS scholar_id, item ->> 'name' AS hit_name,
    json_array_length(doc, '$.data')::INTEGER AS n_hits
FROM {sql.items(sql.latest_documents("author_search"), "$.data", "hit_no")}
WHERE hit_no < 10
"""


def author_papers_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored paper lists to one row per paper, without filtering by year."""
    return api.author_papers(_load_latest_bodies(spark, data_dir, api.AUTHOR_PAPERS))


AUTHOR_PAPERS_FLATTEN_SQL = f"""
SELECT request_key, paper_no, item ->> 'title' AS title,
    try_cast(item ->> 'year' AS INTEGER) AS pub_year, coalesce(item ->> 'venue', 'N/A') AS venue
FROM {sql.items(sql.latest_documents("author_papers"), "$.data", "paper_no")}
"""


def name_list_publications(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return recent papers for everyone on the stored directory pages, without using a roster."""
    responses_path = RESPONSES.path(data_dir)
    output = new_temp_path(spark, "name-list")
    jobs.harvest_directory(spark, responses_path, output)
    return jobs.harvest_name_list(
        spark, f"{output}/name_list.csv", responses_path, output, as_of_year
    )


def scholar_publications(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Resolve each roster name to an author and return their recent papers."""
    output = new_temp_path(spark, "scholar")
    return jobs.harvest_scholar(
        spark, *table_paths(data_dir, ROSTER, RESPONSES), output, as_of_year
    )


SCHOLAR_PUBLICATIONS_SQL = f"""
SELECT row_id, paper_no, listed_name AS author_name, scholar_id, title, pub_year, venue
FROM faculty_roster
JOIN ({AUTHOR_SEARCH_HITS_SQL}) hit ON hit.request_key = {sql.trim(sql.before_comma("listed_name"))}
JOIN ({AUTHOR_PAPERS_FLATTEN_SQL}) paper ON paper.request_key = scholar_id
WHERE hit_no = 0 AND scholar_id <> '' AND pub_year >= 2020
"""


def orcid_works_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored ORCID responses to one row per work, skipping malformed works."""
    return api.orcid_works(_load_latest_bodies(spark, data_dir, api.ORCID_WORKS))


_WORK_GROUPS = sql.items(sql.latest_documents("orcid_works"), "$.group", "group_no")

ORCID_WORKS_FLATTEN_SQL = f"""
SELECT request_key, group_no, summary_no,
    coalesce(work ->> '$.title.title.value', 'No title found') AS title,
    coalesce(work ->> '$."journal-title".value', 'No journal title found') AS journal_title,
    coalesce(work ->> '$."publication-date".year.value', 'No year found') AS pub_year
FROM {sql.items(_WORK_GROUPS, '$."work-summary"', "summary_no", "item", "work")}
WHERE NOT list_contains(json_type(work, ['$', '$.title', '$.title.title', '$."journal-title"',
    '$."publication-date"', '$."publication-date".year']), 'NULL')
"""


def orcid_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster member's ORCID works, tagged with the vocabulary terms in their titles."""
    inputs = table_paths(data_dir, ROSTER, RESPONSES, HEADINGS)
    return jobs.harvest_orcid(spark, *inputs, new_temp_path(spark, "orcid"))


ORCID_PUBLICATIONS_SQL = f"""
WITH people AS ({ROSTER_PREPARE_SQL}), terms AS {sql.first(sql.LISTINGS, "term", "line_no")}
SELECT people.row_id, group_no, summary_no, title, owner.full_name AS author, journal_title,
    pub_year, (
        SELECT coalesce(string_agg(term, '; ' ORDER BY line_no), '')
        FROM terms WHERE contains(lower(title), lower(term))) AS keywords
FROM people JOIN {sql.first("people", "orcid")} owner USING (orcid)
JOIN ({ORCID_WORKS_FLATTEN_SQL}) ON request_key = orcid
"""


def scopus_search_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored Scopus searches to one row per entry, with its abstract's record ID."""
    return api.scopus_entries(_load_latest_bodies(spark, data_dir, api.SCOPUS_SEARCH))


SCOPUS_SEARCH_FLATTEN_SQL = f"""
SELECT request_key, entry_no,
    coalesce(item ->> '$."dc:title"', 'N/A') AS title,
    coalesce(item ->> '$.affiliation[0].affilname', 'N/A') AS affiliation,
    coalesce(item ->> '$."prism:publicationName"', 'N/A') AS journal,
    coalesce(left(item ->> '$."prism:coverDate"', 4), 'N/A') AS pub_year,
    coalesce(item ->> '$.subtypeDescription', 'N/A') AS pub_type,
    coalesce(item ->> '$."prism:doi"', 'N/A') AS doi,
    {sql.RECORD_ID} AS record_id
FROM {sql.items(sql.latest_documents("scopus_search"), sql.SEARCH_ENTRIES, "entry_no")}
"""


def scopus_abstract_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the abstract and author keywords from each stored Scopus record."""
    return api.scopus_abstracts(
        _load_latest_bodies(spark, data_dir, api.SCOPUS_ABSTRACT)
    )


SCOPUS_ABSTRACT_FLATTEN_SQL = f"""
SELECT request_key, doc ->> '{sql.ABSTRACT_HEAD}.abstracts' AS abstract, coalesce(if(
    json_type(node) = 'ARRAY',
    array_to_string([coalesce(k ->> '$."$"', '') FOR k IN json_extract(node, '$[*]')], '; '),
    node ->> '$."$"'), '') AS keywords
FROM (
    SELECT *, json_extract(
        doc, '{sql.ABSTRACT_HEAD}."citation-info"."author-keywords"."author-keyword"') AS node
    FROM {sql.latest_documents("scopus_abstract")})
"""


def scopus_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster member's publications from stored Scopus searches and abstract lookups."""
    output = new_temp_path(spark, "scopus")
    return jobs.harvest_scopus(spark, *table_paths(data_dir, ROSTER, RESPONSES), output)


SCOPUS_PUBLICATIONS_SQL = rf"""
SELECT row_id, entry_no, display_name AS author_name, orcid, scopus_id,
    regexp_replace(replace(replace(replace(title, '‚Äô', '’'), '‚Äú', '“'), '‚Äù', '”'),
        '<sup>(\p{{Nd}}+)</sup>', '\1', 'g') AS title,
    affiliation, journal, pub_year, pub_type, doi,
    if(record_id IS NULL, 'N/A', keywords) AS keywords,
    if(record_id IS NULL, 'N/A', regexp_replace(abstract, '^[^\pL\pN_]+', '')) AS abstract
FROM ({ROSTER_PREPARE_SQL})
JOIN {sql.first(f"({SCOPUS_SEARCH_FLATTEN_SQL})", "request_key, title", "entry_no")} entry
    ON entry.request_key = scopus_id
LEFT JOIN ({SCOPUS_ABSTRACT_FLATTEN_SQL}) detail ON detail.request_key = record_id
"""


def harvest_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed to complete an interrupted crawl, with the reason for each."""
    output = new_temp_path(spark, "refetch")
    return jobs.list_refetches(spark, *table_paths(data_dir, ROSTER, RESPONSES), output)


HARVEST_REFETCH_LIST_SQL = f"""
WITH people AS ({ROSTER_PREPARE_SQL}),
needed (endpoint, request_key) AS (
    SELECT 'orcid_works', orcid FROM people
    UNION SELECT 'scopus_search', scopus_id FROM people
    UNION SELECT 'author_search', search_name FROM people
    UNION SELECT 'author_papers', scholar_id FROM ({AUTHOR_SEARCH_HITS_SQL})
        WHERE hit_no = 0 AND request_key IN (SELECT nullif(search_name, '') FROM people)
    UNION SELECT 'scopus_abstract', record_id FROM ({SCOPUS_SEARCH_FLATTEN_SQL})
        WHERE request_key IN (SELECT nullif(scopus_id, '') FROM people))
SELECT endpoint, request_key,
    CASE WHEN count(response_id) = 0 THEN 'never'
        WHEN bool_or(http_status = 200) THEN 'unreadable' ELSE 'failed' END AS reason,
    count(DISTINCT response_id) AS n_responses
FROM needed LEFT JOIN {sql.with_document("api_responses")} USING (endpoint, request_key)
WHERE request_key <> ''
GROUP BY ALL HAVING arg_max_null(doc, response_id) FILTER (http_status = 200) IS NULL
"""
