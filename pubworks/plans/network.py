"""The co-authorship graph, in which authors are connected by shared DOIs.

The authors of one DOI form a `team`. The graph is stored as one row per team member, so it grows
linearly with the master, and metrics aggregate by team instead of over all author pairs.

When a metric needs each author's distinct co-authors, only small teams are expanded into pairs.
Authors with an identical set of large teams form a group (`circle`) that is processed as one unit.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from pubworks.functions.identifiers import doi_key
from pubworks.operators.components import with_component
from pubworks.operators.dedupe import first_per_key, top_per_key
from pubworks.operators.joins import fan_out, lookup, tiled_join
from pubworks.plans.curation import MIN_YEAR, filter_visible
from pubworks.sources.stores import NumberedParts
from pubworks.workspace import materialize, new_temp_path

# Checkpoint interval, which keeps query plans short and limits recomputation after a node failure.
_ITERATIONS_PER_TABLE = 5


class CoauthorNetwork:
    """The graph of a master's visible rows. Large teams (crowds) have over `crowd_above` members."""

    def __init__(self, master: DataFrame, crowd_above: int = 50):
        self._is_crowd = col("size") > crowd_above
        team = doi_key(col("doi")).alias("team")
        self._rows = filter_visible(master).select("author_name", team, "pub_year")

    @cached_property
    def authors(self) -> DataFrame:
        """Every distinct `author_name`, with or without a team."""
        return self._rows.select("author_name").dropna().distinct()

    @cached_property
    def memberships(self) -> DataFrame:
        """One row per `author_name` and `team`, with the team's `size`."""
        author_teams = self._rows.select("author_name", "team").dropna().distinct()
        team_sizes = author_teams.groupBy("team").agg(count("*").alias("size"))
        return materialize(lookup(author_teams, team_sizes, ["team"]))

    @cached_property
    def members(self) -> DataFrame:
        """The `memberships` in teams of two or more."""
        return self.memberships.filter("size > 1")

    def ties(self, as_of_year: int) -> DataFrame:
        """Return each co-author pair with its shared article count, edge weight and year range.

        The output requires enumerating every pair, so large teams are split into tiles to join.
        """
        valid_year_rows = self._rows.filter(
            col("pub_year").between(MIN_YEAR, as_of_year)
        )
        team_years = valid_year_rows.groupBy("team").agg(
            F.min("pub_year").alias("year")
        )
        left = lookup(self.members, team_years, ["team"]).withColumnRenamed(
            "author_name", "author_a"
        )
        right = self.members.withColumnRenamed("author_name", "author_b")
        pairs = tiled_join(left, right, "team", "size").filter("author_a < author_b")
        return pairs.groupBy("author_a", "author_b").agg(
            count("*").alias("n_shared"),
            F.sum(1 / (col("size") - 1)).alias("strength"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )

    def coauthor_counts(self) -> DataFrame:
        """Return `n_coauthors` for each author with at least one co-author."""
        group_degrees = self._overlaps.groupBy("circle").agg(
            F.sum("n_others").alias("n")
        )
        large_team_counts = lookup(self._circles, group_degrees, ["circle"]).select(
            "author_name", "n"
        )
        small_team_only = self._close_ties.filter("n_crowds = 0").select(
            "author_name", lit(1)
        )
        by_author = large_team_counts.union(small_team_only).groupBy("author_name")
        return by_author.agg(F.sum("n").alias("n_coauthors"))

    def components(self) -> DataFrame:
        """Return each author's connected component, its size, and the author's co-author count."""
        hubs = self.members.groupBy("team").agg(F.min("author_name").alias("lead"))
        edges = lookup(self.members, hubs, ["team"]).select("author_name", "lead")
        components = with_component(self.authors, "author_name", edges, "component_id")
        with_sizes = _with_group_size(components, "component_id", "component_size")
        return lookup(with_sizes, self.coauthor_counts(), ["author_name"]).fillna(
            {"n_coauthors": 0}
        )

    def influence(self, n_iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute PageRank for authors with co-authors, weighting edges by shared article count.

        Each author contributes equally to their teams' aggregation nodes (`pot`) and receives each
        node's total. An extra node per author, with negative weight, cancels self-contributions.
        Authors and nodes get numeric ids first, so the iterations shuffle no names or DOIs.
        """
        totals = self.members.groupBy("author_name").agg(
            F.sum(col("size") - 1).alias("total_weight"), count("*").alias("n_teams")
        )
        authors = _with_unique_id(totals, "author")
        teams = _with_unique_id(self.members.select("team").distinct(), "pot")
        memberships = lookup(
            lookup(self.members, authors, ["author_name"]), teams, ["team"]
        )
        team_edges = memberships.selectExpr(
            "author", "total_weight", "pot", "1 AS draw"
        )
        correction_edges = authors.selectExpr(
            "author", "total_weight", "-1 - author", "-n_teams"
        )
        edges = materialize(team_edges.union(correction_edges))

        scores = authors.select("author", lit(1.0).alias("score"))
        for iteration in range(1, n_iterations + 1):
            by_node = lookup(edges, scores, ["author"]).groupBy("pot")
            node_totals = by_node.agg(
                F.sum(col("score") / col("total_weight")).alias("amount")
            )
            incoming_score = F.sum(col("draw") * col("amount"))
            scores = (
                lookup(edges, node_totals, ["pot"])
                .groupBy("author")
                .agg((1 - damping + damping * incoming_score).alias("score"))
            )
            if iteration % _ITERATIONS_PER_TABLE == 0:
                scores = materialize(scores)
        influence = (col("score") / authors.agg(count("*")).scalar()).alias("influence")
        return authors.join(scores, "author").select(
            "author_name", "total_weight", influence
        )

    def mentor_distances(self, min_articles: int = 20) -> DataFrame:
        """Return each author's `n_steps` to the nearest `mentor` (at least `min_articles` articles).

        Runs a multi-source breadth-first search from all mentors. Only the frontier is expanded,
        and any neighbours already visited must be in the frontier or the previous level.
        """
        spark = self._rows.sparkSession
        levels = NumberedParts(spark, new_temp_path(spark, "levels"), "n_steps")
        article_counts = self.memberships.groupBy("author_name").count()
        mentors = article_counts.filter(col("count") >= min_articles).select(
            "author_name"
        )
        recent_levels = [
            levels.put(0, mentors.withColumn("mentor", col("author_name")))
        ]
        n_steps = 0
        while not recent_levels[-1].isEmpty():
            first_mentor = F.min("mentor").alias("mentor")
            frontier_members = lookup(
                self.members, recent_levels[-1], ["author_name"], "inner"
            )
            teams = frontier_members.groupBy("team").agg(first_mentor)
            neighbours = lookup(self.members, teams, ["team"], "inner")
            for visited in recent_levels:
                neighbours = lookup(neighbours, visited, ["author_name"], "left_anti")
            n_steps += 1
            frontier = levels.put(
                n_steps, neighbours.groupBy("author_name").agg(first_mentor)
            )
            recent_levels = [recent_levels[-1], frontier]
        distances = lookup(self.authors, levels.read(levels.numbers()), ["author_name"])
        return distances.select("author_name", "n_steps", "mentor")

    def communities(self, n_iterations: int = 10) -> DataFrame:
        """Detect communities using synchronous label propagation.

        A co-author's vote is weighted by shared article count, and an author's vote for their own
        label by their maximum edge weight. Ties go to the smallest label. Votes from large teams
        are aggregated once per author group.
        """
        voters = materialize(self._single_voters())
        has_large_teams = not self._circles.isEmpty()

        labels = self.members.selectExpr(
            "author_name", "author_name AS label"
        ).distinct()
        for iteration in range(1, n_iterations + 1):
            voter_labels = lookup(voters, labels.toDF("voter", "label"), ["voter"])
            by_author_label = voter_labels.groupBy("author_name", "circle", "label")
            votes = by_author_label.agg(F.sum("weight").alias("votes"))
            if has_large_teams:
                votes = self._add_crowd_votes(votes, labels)
            top_labels = first_per_key(votes, ["author_name"], [desc("votes"), "label"])
            labels = top_labels.select("author_name", "label")
            if has_large_teams or iteration % _ITERATIONS_PER_TABLE == 0:
                labels = materialize(labels)
        communities = labels.withColumnRenamed("label", "community")
        return _with_group_size(communities, "community", "community_size")

    @cached_property
    def _circles(self) -> DataFrame:
        """Each large-team member's `author_name` and `circle`, a 128-bit hash of their large teams."""
        hash_parts = (F.hex(bit_xor(xxhash64(lit(seed), "team"))) for seed in (1, 2))
        by_author = self.members.filter(self._is_crowd).groupBy("author_name")
        return materialize(by_author.agg(concat_ws("-", *hash_parts).alias("circle")))

    @cached_property
    def _overlaps(self) -> DataFrame:
        """Pairs of author groups (`circle`, `other_circle`) that share `n_crowds` large teams.

        `n_others` is the number of co-authors that each member of `circle` has in `other_circle`.
        """
        team_groups = lookup(
            self.members.filter(self._is_crowd), self._circles, ["author_name"]
        )
        team_groups = materialize(team_groups.groupBy("team", "circle").count())
        joined = fan_out(
            team_groups.drop("count"),
            team_groups.toDF("team", "other_circle", "n_members"),
            "team",
        )
        n_others = expr("n_members - int(circle = other_circle) AS n_others")
        pairs = joined.groupBy("circle", "other_circle", n_others)
        return materialize(pairs.agg(count("*").alias("n_crowds")))

    @cached_property
    def _close_ties(self) -> DataFrame:
        """Edges (`author_name`, `voter`) between authors who share a small team.

        `weight` counts their shared small teams and `n_crowds` their shared large teams.
        """
        left = lookup(
            self.members.filter(~self._is_crowd), self._circles, ["author_name"]
        )
        right = left.selectExpr(
            "team", "author_name AS voter", "circle AS other_circle"
        )
        pairs = left.join(right, "team").filter("author_name <> voter")
        edges = pairs.groupBy("author_name", "voter", "circle", "other_circle").count()
        with_overlaps = lookup(
            edges, self._overlaps, ["circle", "other_circle"]
        ).fillna({"n_crowds": 0})
        return with_overlaps.selectExpr(
            "author_name", "voter", "count AS weight", "n_crowds"
        )

    def _single_voters(self) -> DataFrame:
        """Return (`author_name`, `circle`, `voter`, `weight`) for votes not in the group totals."""
        edges = materialize(self._close_ties)
        # A group's total already includes one self-vote per member for each large team.
        group_weights = self._overlaps.groupBy("circle").agg(
            expr("max(IF(n_others > 0, n_crowds, 0))"), F.max("n_crowds")
        )
        weights = edges.selectExpr(
            "author_name", "weight + n_crowds AS strength", "0 AS tallied"
        )
        weights = weights.union(
            lookup(self._circles, group_weights, ["circle"]).drop("circle")
        )
        self_weight = (F.max("strength") - F.max("tallied")).alias("weight")
        self_votes = weights.groupBy(
            "author_name", col("author_name").alias("voter")
        ).agg(self_weight)
        return lookup(
            edges.drop("n_crowds").unionByName(self_votes),
            self._circles,
            ["author_name"],
        )

    def _add_crowd_votes(self, votes: DataFrame, labels: DataFrame) -> DataFrame:
        """Add the votes from large teams to each author's individual votes.

        Among labels with no individual votes, only the group's top label other than the author's
        own can win, so the top two labels per group are sufficient.
        """
        members = lookup(self._circles, labels, ["author_name"])
        label_counts = members.groupBy(
            col("circle").alias("other_circle"), "label"
        ).count()
        by_group_label = fan_out(self._overlaps, label_counts, "other_circle").groupBy(
            "circle", "label"
        )
        group_votes = materialize(
            by_group_label.agg(expr("sum(count * n_crowds) AS tally"))
        )

        joined = lookup(votes, group_votes, ["circle", "label"])
        total_votes = joined.selectExpr(
            "author_name", "label", "votes + coalesce(tally, 0) AS votes"
        )
        top_labels = top_per_key(group_votes, ["circle"], [desc("tally"), "label"], 2)
        candidates = lookup(
            members.withColumnRenamed("label", "own"), top_labels, ["circle"]
        )
        return total_votes.union(
            candidates.filter("label <> own").select("author_name", "label", "tally")
        )


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique non-negative id, materialized so that it stays stable across reads."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def _with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    return lookup(
        df, df.groupBy(group_col).agg(count("*").alias(size_col)), [group_col]
    )
