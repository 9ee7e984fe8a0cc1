"""Test network metrics and pairwise reports, forcing the code paths for large groups."""

import random

import pytest

from pubworks.plans.keywords import compute_cooccurrence
from pubworks.plans.network import CoauthorNetwork
from pubworks.plans.suggestions import suggest_colleagues
from pubworks.queries import keywords, network
from pubworks.queries.inputs import load
from pubworks.sources.schemas import MASTER
from tests.building import make_table_df, values, write_table
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def teams(tmp_path_factory):
    """Write a synthetic master table with overlapping teams of 1-40 authors and a few keywords."""
    rng, rows = random.Random(4), []
    for team_id, size in enumerate(
        [40, 30, 12, 12, *(rng.randint(1, 6) for _ in range(130))]
    ):
        start_id = rng.randrange(200)
        article_keywords = ", ".join(rng.sample("abcdefg", rng.randint(1, 5)))
        article = {
            "doi": f"10.1/{team_id}",
            "title": f"T{team_id}",
            "keywords": article_keywords,
        }
        members = rng.sample(range(start_id, start_id + size + 3), size)
        rows += [
            article | {"author_name": f"n{member * 37 % 251}"} for member in members
        ]
    data_dir = tmp_path_factory.mktemp("teams")
    write_table(data_dir, MASTER, *rows)
    return str(data_dir)


@pytest.mark.parametrize("crowd_above", [1, 4])
def test_communities_match_sql_when_large_team_votes_are_aggregated(
    spark, teams, crowd_above
):
    result_df = CoauthorNetwork(load(spark, teams, MASTER), crowd_above).communities()
    assert_same_rows(result_df, run_sql(network.COAUTHOR_COMMUNITIES_SQL, teams))


@pytest.mark.parametrize("crowd_above", [1, 4, 50])
def test_coauthors_are_deduplicated_across_teams(
    spark, teams, many_partitions, crowd_above
):
    expected = run_sql(network.COAUTHOR_COMPONENTS_SQL, teams)
    assert_same_rows(
        CoauthorNetwork(load(spark, teams, MASTER), crowd_above).components(), expected
    )


def test_suggestions_expand_search_depth_as_needed(spark, teams, many_partitions):
    result_df = suggest_colleagues(load(spark, teams, MASTER), first_depth=3)
    assert_same_rows(result_df, run_sql(keywords.COLLABORATION_SUGGESTIONS_SQL, teams))


def test_cooccurrence_matches_sql_for_long_keyword_lists(spark, teams):
    result_df = compute_cooccurrence(load(spark, teams, MASTER), short_list=3)
    assert_same_rows(result_df, run_sql(keywords.KEYWORD_COOCCURRENCE_SQL, teams))


def test_finds_nearest_mentor_in_coauthor_chain(spark):
    chain = [
        {"author_name": f"n{n + i}", "doi": f"10.1/{n}"}
        for n in range(6)
        for i in (0, 1)
    ]
    solo = [
        {"author_name": f"n{end}", "doi": f"10.2/{end}{n}"}
        for end in (0, 6)
        for n in (1, 2)
    ]
    master_df = make_table_df(spark, MASTER, *chain, *solo, {"author_name": "solo"})
    result_df = CoauthorNetwork(master_df).mentor_distances(min_articles=3)
    assert values(result_df, "n_steps", by="author_name") == [0, 1, 2, 3, 2, 1, 0, None]
    assert values(result_df, "mentor", by="author_name") == ["n0"] * 4 + ["n6"] * 3 + [
        None
    ]


def test_large_team_is_not_exploded_into_pairs(spark):
    size = 100_000
    master_df = spark.range(size).selectExpr(
        "concat('n', id) author_name", "'10.1/all' doi", "0 hide_row", "2020 pub_year"
    )
    graph = CoauthorNetwork(master_df)
    assert graph.components().drop("author_name").distinct().collect() == [
        ("n0", size, size - 1)
    ]
    assert graph.communities(1).drop("author_name").distinct().collect() == [
        ("n0", size)
    ]
    assert graph.influence(1).first().influence == pytest.approx(1 / size)


def test_overlapping_large_teams_are_not_exploded_into_pairs(spark):
    master_df = spark.range(100_000).selectExpr(
        "concat('n', IF(id < 50000, id, id - 25000)) author_name",
        *("concat('10.1/', id div 50000) doi", "0 hide_row", "2020 pub_year"),
    )
    graph = CoauthorNetwork(master_df)
    counts = (
        graph.components().groupBy("component_size", "n_coauthors").count().collect()
    )
    assert sorted(counts) == [(75_000, 49_999, 50_000), (75_000, 74_999, 25_000)]
    community_sizes = graph.communities(2).drop("author_name").distinct().collect()
    assert sorted(community_sizes) == [("n0", 25_000), ("n25000", 50_000)]
