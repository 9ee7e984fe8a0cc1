"""Queries that analyze the co-authorship network."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.plans.network import CoauthorNetwork
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import AS_OF_YEAR, load
from pubworks.queries.linkage import components_sql
from pubworks.sources.schemas import MASTER

_NETWORK = f"""
signed AS (SELECT author_name AS node, {sql.doi_key()} AS link, pub_year FROM {sql.VISIBLE_ROWS}),
memberships AS (
    SELECT *, count(*) OVER (PARTITION BY link) AS size
    FROM (SELECT DISTINCT node, link FROM signed WHERE node IS NOT NULL)),
shared AS (
    SELECT a.node, b.node AS other, link, a.size
    FROM memberships a JOIN memberships b USING (link) WHERE a.node <> b.node),
ties AS (SELECT node, other, count(*) AS weight FROM shared GROUP BY ALL)"""


def coauthor_pairs(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return every co-author pair with its collaboration strength and first and last year."""
    return CoauthorNetwork(load(spark, data_dir, MASTER)).ties(as_of_year)


COAUTHOR_PAIRS_SQL = f"""
WITH {_NETWORK}
SELECT node AS author_a, other AS author_b, count(*) AS n_shared, sum(1 / (size - 1)) AS strength,
    min(year) AS first_year, max(year) AS last_year
FROM shared LEFT JOIN (
    SELECT link, min(pub_year) AS year FROM signed WHERE pub_year BETWEEN 1950 AND 2025 GROUP BY ALL
) USING (link)
WHERE node < other GROUP BY ALL
"""


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component, component size and co-author count."""
    return CoauthorNetwork(load(spark, data_dir, MASTER)).components()


COAUTHOR_COMPONENTS_SQL = f"""
WITH {_NETWORK}
SELECT node AS author_name, root AS component_id,
    count(*) OVER (PARTITION BY root) AS component_size,
    (SELECT count(*) FROM ties WHERE ties.node = placed.node) AS n_coauthors
FROM {components_sql("memberships")} placed
"""


def coauthor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connected author's weighted PageRank over twenty iterations."""
    return CoauthorNetwork(load(spark, data_dir, MASTER)).influence()


COAUTHOR_INFLUENCE_SQL = f"""
WITH RECURSIVE {_NETWORK},
totals AS (
    SELECT node, sum(weight)::BIGINT AS total, count(*) OVER () AS n FROM ties GROUP BY node),
scores (iteration, node, score) AS (
    SELECT 0, node, 1 / n FROM totals
    UNION ALL
    SELECT iteration + 1, other, 0.15 / n + 0.85 * sum(score * weight / total)
    FROM scores JOIN totals USING (node) JOIN ties USING (node)
    WHERE iteration < 20 GROUP BY iteration, other, n)
SELECT node AS author_name, total AS total_weight, score AS influence
FROM scores JOIN totals USING (node) WHERE iteration = 20
"""


def mentor_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each author's nearest prolific author by shortest path in the co-author graph."""
    return CoauthorNetwork(load(spark, data_dir, MASTER)).mentor_distances()


MENTOR_DISTANCE_SQL = f"""
WITH RECURSIVE {_NETWORK},
reached (node, n_steps, mentor) USING KEY (node) AS (
    SELECT node, 0, node FROM memberships GROUP BY node HAVING count(link) >= 20
    UNION ALL
    SELECT other, min(n_steps) + 1, min(mentor) FROM reached JOIN ties USING (node)
    WHERE other NOT IN (SELECT node FROM recurring.reached) GROUP BY other)
SELECT node AS author_name, n_steps, mentor
FROM (SELECT DISTINCT node FROM memberships) LEFT JOIN reached USING (node)
"""


def coauthor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each connected author to a community using ten iterations of label propagation."""
    return CoauthorNetwork(load(spark, data_dir, MASTER)).communities()


COAUTHOR_COMMUNITIES_SQL = f"""
WITH RECURSIVE {_NETWORK},
voters AS (FROM ties UNION ALL SELECT node, node, max(weight) FROM ties GROUP BY node),
labelled (iteration, node, label) AS (
    SELECT DISTINCT 0, node, node FROM ties
    UNION ALL
    SELECT iteration + 1, other, first(label ORDER BY votes DESC, label) FROM (
        SELECT iteration, other, label, sum(weight) AS votes
        FROM labelled JOIN voters USING (node) WHERE iteration < 10 GROUP BY ALL)
    GROUP BY iteration, other)
SELECT node AS author_name, label AS community, count(*) OVER (PARTITION BY label) AS community_size
FROM labelled WHERE iteration = 10
"""
