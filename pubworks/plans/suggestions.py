"""Suggest colleagues who work on an author's main subject and have not published with them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
)

from pubworks.operators.columns import union_all
from pubworks.operators.dedupe import first_per_key, top_per_key
from pubworks.operators.joins import absent_from, lookup, semi_join
from pubworks.operators.ordering import scan_groups, sum_before
from pubworks.operators.partitioning import repartition_evenly
from pubworks.plans.curation import distinct_publications
from pubworks.plans.keywords import explode_keywords
from pubworks.workspace import materialize

_DEEPENING = 8
_CIRCLE = ("keyword", "title")


def suggest_colleagues(
    master: DataFrame, limit: int = 3, first_depth: int = 16
) -> DataFrame:
    """Return the top `limit` non-co-authors in the ranking for each author's main keyword.

    Iterative deepening avoids pairing all the authors of a keyword. The search starts with the top
    `first_depth` candidates and goes deeper only for authors with too few suggestions, until they
    have enough or the ranking is exhausted.
    """
    publications = materialize(
        distinct_publications(master).select("author_name", "title", "keywords")
    )
    authorships = publications.select("author_name", "title")
    author_counts = (
        authorships.groupBy("title").agg(count("*").alias("size")).filter("size > 1")
    )
    # Replace titles with numeric ids, since a title is shuffled once per pair checked against it.
    author_counts = materialize(
        author_counts.withColumn("number", monotonically_increasing_id())
    )
    with_title_ids = lookup(authorships, author_counts, ["title"], "inner")
    authorships = materialize(
        with_title_ids.selectExpr("author_name", "number AS title", "size")
    )
    author_stats = authorships.groupBy("author_name").agg(
        count("*").alias("n_joint"), F.max(struct("size", "title")).alias("home")
    )

    counts = (
        explode_keywords(publications, "author_name")
        .groupBy("keyword", "author_name")
        .count()
    )
    counts = lookup(
        counts.withColumn("lack", -col("count")), author_stats, ["author_name"]
    )
    ranking = scan_groups(
        counts, ["keyword"], ["lack", "author_name"], rank=sum_before(lit(1))
    )
    ranking = materialize(ranking)
    main_keywords = first_per_key(ranking, ["author_name"], ["lack", "keyword"])
    pending_authors = materialize(
        main_keywords.select("author_name", "keyword", "n_joint", "home.*")
    )

    results, depth = [], max(first_depth, limit)
    while True:
        candidates = materialize(
            _find_candidates(pending_authors, ranking, authorships, depth)
        )
        results.append(candidates.filter("is_stranger"))
        needs_more = (count_if("is_stranger") < limit) & (count("*") == depth)
        incomplete = (
            candidates.groupBy("author_name")
            .agg(needs_more.alias("is_short"))
            .filter("is_short")
        )
        if incomplete.isEmpty():
            break
        pending_authors = lookup(
            pending_authors, incomplete, ["author_name"], "left_semi"
        )
        depth *= _DEEPENING
    suggestions = top_per_key(
        union_all(results).distinct(), ["author_name"], ["rank"], limit
    )
    return suggestions.select(
        "author_name", "place", "colleague", "keyword", "n_publications"
    )


def _find_candidates(
    authors: DataFrame, ranking: DataFrame, authorships: DataFrame, depth: int
) -> DataFrame:
    """Return each author's top `depth` candidates, flagging non-co-authors in `is_stranger`.

    Co-authors of the author's title with the most authors are excluded. This is done once per
    keyword and title, so a very large author list is not scanned again for each of its members.
    """
    groups = authors.select(*_CIRCLE, "size").distinct()
    candidates = _get_top_non_authors(groups, ranking, authorships, depth)
    pairs = lookup(authors, candidates, _CIRCLE, "inner", nulls_match=True)
    return _flag_non_coauthors(pairs, authorships)


def _get_top_non_authors(
    groups: DataFrame, ranking: DataFrame, authorships: DataFrame, depth: int
) -> DataFrame:
    """For each keyword and title, return the keyword's top `depth` authors not on that title.

    Even on a title with many authors, few usually rank highly for any one keyword, so the rank
    cutoff is raised only for the groups where they do.
    """

    def get_rank_bucket(rank: Column) -> Column:
        return length(F.bin(rank))

    title_authors = authorships.select(col("author_name").alias("colleague"), "title")
    candidates = ranking.selectExpr(
        "keyword",
        "rank",
        "author_name colleague",
        "count n_publications",
        "n_joint n_theirs",
    ).withColumn("tier", get_rank_bucket(col("rank")))
    max_needed = coalesce("size", lit(0)) + depth

    results, rank_cutoff = [], 2 * depth
    while True:
        last_rank = least(max_needed, lit(rank_cutoff)) - 1
        buckets = groups.withColumn(
            "tier", explode(sequence(lit(1), get_rank_bucket(last_rank)))
        )
        in_range = buckets.join(
            candidates.filter(col("rank") < rank_cutoff), ["keyword", "tier"]
        )
        in_range = in_range.filter(col("rank") <= last_rank).drop("size", "tier")
        non_authors = lookup(
            in_range, title_authors, ["colleague", "title"], "left_anti"
        )
        top_candidates = materialize(top_per_key(non_authors, _CIRCLE, ["rank"], depth))

        complete = top_candidates.filter(col("place") == depth)
        incomplete = absent_from(
            groups.filter(max_needed > rank_cutoff), complete, _CIRCLE
        )
        groups = materialize(
            semi_join(
                incomplete, ranking.filter(col("rank") == rank_cutoff), ["keyword"]
            )
        )
        if groups.isEmpty():
            return union_all([*results, top_candidates])
        results.append(absent_from(top_candidates, groups, _CIRCLE))
        rank_cutoff *= _DEEPENING


def _flag_non_coauthors(pairs: DataFrame, authorships: DataFrame) -> DataFrame:
    """Flag pairs with no shared title, joining from the author with fewer co-authored titles."""
    ordered_pairs = pairs.fillna(0, ["n_joint", "n_theirs"]).selectExpr(
        "*",
        "IF(n_joint < n_theirs, author_name, colleague) AS lighter",
        "IF(n_joint < n_theirs, colleague, author_name) AS heavier",
    )
    titles = authorships.select("author_name", "title", lit(1))
    pair_titles = lookup(
        repartition_evenly(ordered_pairs),
        titles.toDF("lighter", "joint", "listed"),
        ["lighter"],
    )
    joined = lookup(
        pair_titles, titles.toDF("heavier", "joint", "shared"), ["heavier", "joint"]
    )
    is_non_coauthor = (count("shared") == 0) & (col("author_name") != col("colleague"))
    pair_columns = ["author_name", "colleague", "keyword", "n_publications", "rank"]
    return joined.groupBy(*pair_columns).agg(is_non_coauthor.alias("is_stranger"))
