"""Exact Jaccard similarity searches over tables of (`id`, `tokens`), without comparing all pairs.

`tokens` is an array of distinct values. Both searches first deduplicate identical sets to avoid
repeated comparisons. Each set is then represented by its size and by those of its tokens that
occur on both sides, encoded as integers in ascending order of frequency.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pubworks.operators.columns import union_all
from pubworks.operators.dedupe import top_per_key
from pubworks.operators.joins import fan_out, lookup
from pubworks.operators.ordering import with_position
from pubworks.operators.partitioning import repartition_evenly, task_count
from pubworks.workspace import materialize

_ROUNDING = 1e-9
_SET = ("set_key", "is_left", "is_right", "size")

# Sets are joined on signatures of this many tokens if the threshold allows them at most
# `_MOST_SPARE` unmatched tokens, which caps these signatures at 84 per set.
_SIGNATURE_TOKENS = 3
_MOST_SPARE = 6

# A subset found in at least this many right sets is frequent (`is_crowded`). It is extended by
# another token instead of making all of those sets candidates.
_CROWD = 16

# Wide sets probe this many of their rarest tokens first. The matches found raise the similarity
# lower bound for the remaining tokens.
_FIRST_TOKENS = 2
_TOKENS_PER_PRODUCT = 2048


def similar_sets(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return (`id`, `other_id`, `similarity`) for every left-right pair at or above `threshold`."""
    sets, left_ids, right_ids = _distinct_sets(left, right, threshold)
    pairs = _verified(_prefix_candidates(sets, threshold), sets, threshold)
    pairs_with_ids = fan_out(
        fan_out(pairs, left_ids, "set_key"), right_ids, "other_key"
    )
    return pairs_with_ids.select("id", "other_id", "similarity")


def nearest_sets(
    left: DataFrame,
    right: DataFrame | None,
    limit: int,
    threshold: float,
    max_narrow_size: int = 8,
    tile_sets: int = 2048,
) -> DataFrame:
    """Return each left set's top `limit` right sets at or above `threshold`, ranked in `place`.

    If `right` is None, the left sets are compared with each other. The top similarities are exact;
    ties are broken arbitrarily but deterministically. Candidates come from shared subsets. A wide
    set (over `max_narrow_size` tokens) could have too many subsets, so it falls back to
    `_tiled_search` when single-token subsets do not determine its neighbours.
    """
    sets, left_ids, right_ids = _distinct_sets(left, right, threshold)
    # In a self-join each set also matches itself, so keep one extra match until the end.
    top_k = limit + (right is None)
    levels = _build_subset_levels(sets, top_k, threshold, max_narrow_size)

    def select_top_matches(*scored_pairs: DataFrame) -> DataFrame:
        order = [desc("similarity"), "other_key"]
        return materialize(
            top_per_key(union_all(scored_pairs), ["set_key"], order, top_k)
        )

    exact_matches = sets.filter("is_left AND is_right")
    candidates = (
        level.select("set_key", explode("accepted").alias("other_key"))
        for level in levels
    )
    top_matches = select_top_matches(
        exact_matches.selectExpr("set_key", "set_key AS other_key", "1D AS similarity"),
        _verified(union_all(candidates), sets, threshold),
    )
    is_rarest = col("size") - F.size("rest") <= _FIRST_TOKENS
    has_wide = (
        not levels[0]
        .filter(col("is_crowded") & (col("size") > max_narrow_size))
        .isEmpty()
    )
    for pass_filter in (is_rarest, ~is_rarest) if has_wide else ():
        bounds = top_matches.filter(col("place") == top_k).selectExpr(
            "set_key", "similarity AS bar"
        )
        pending = _shuffle_join(
            levels[0].filter(col("is_left") & pass_filter), bounds, ["set_key"]
        )
        bounded = pending.fillna({"bar": threshold - _ROUNDING})
        if not (
            probes := materialize(bounded.filter(_can_exceed_lower_bound()))
        ).isEmpty():
            tiled_pairs = _tiled_search(
                probes, levels[0], top_k, max_narrow_size, tile_sets
            )
            new_pairs = tiled_pairs.join(
                top_matches.hint("merge"), ["set_key", "other_key"], "left_anti"
            )
            top_matches = select_top_matches(
                top_matches.drop("place"), _verified(new_pairs, sets, threshold)
            )

    top_right_ids = top_per_key(right_ids, ["other_key"], ["other_id"], top_k)
    pairs = _shuffle_join(top_matches, top_right_ids.drop("place"), ["other_key"])

    order = [desc("similarity"), "other_id"]
    matches = _shuffle_join(
        left_ids, top_per_key(pairs, ["set_key"], order, top_k), ["set_key"], "inner"
    )
    if right is None:
        matches = matches.filter("id <> other_id")
    return top_per_key(
        matches.select("id", "other_id", "similarity"), ["id"], order, limit
    )


def _shuffle_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup` as a sort-merge join, so that neither side is broadcast.

    Spark estimates the size of exploded tokens and collected candidates from the much smaller
    input sets, so it would send tables far above its broadcast threshold through the driver.
    """
    return lookup(rows, table.hint("merge"), keys, how)


def _distinct_sets(
    left: DataFrame, right: DataFrame | None, threshold: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct sets that could match, flagged by side, and each side's ids by set key."""
    records = left.withColumns({"is_left": lit(True), "is_right": lit(right is None)})
    if right is not None:
        records = records.unionByName(
            right.selectExpr("*", "false is_left", "true is_right")
        )
    records = materialize(records.withColumn("tokens", sort_array("tokens")))
    distinct = records.groupBy("tokens").agg(
        bool_or("is_left").alias("is_left"), bool_or("is_right").alias("is_right")
    )
    numbered = with_position(distinct, [xxhash64("tokens"), "tokens"], "set_key")
    keyed = _shuffle_join(
        records, numbered.select("tokens", "set_key"), ["tokens"], "inner"
    )
    has_enough_tokens = F.size("tokens") >= threshold * col("size") - _ROUNDING
    return (
        materialize(_order_tokens_by_frequency(numbered).filter(has_enough_tokens)),
        keyed.filter("is_left").select("set_key", "id"),
        keyed.filter("is_right").selectExpr("set_key AS other_key", "id AS other_id"),
    )


def _order_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Add each set's `size` and encode the `tokens` found on both sides as sorted frequency ranks."""
    exploded = sets.withColumn("size", F.size("tokens")).withColumn(
        "token", explode("tokens")
    )
    is_shared = (bool_or("is_left") & bool_or("is_right")).alias("is_shared")
    counts = (
        exploded.groupBy("token")
        .agg(count("*").alias("count"), is_shared)
        .filter("is_shared")
    )
    # Materialize because Spark cannot estimate the size of an aggregate after an explode.
    token_ranks = materialize(with_position(counts, ["count", "token"], "number"))
    by_set = _shuffle_join(exploded, token_ranks, ["token"], "inner").groupBy(*_SET)
    return by_set.agg(sort_array(collect_list("number")).alias("tokens"))


def _can_reach_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    return overlap >= threshold * (size + other_size - overlap) - _ROUNDING


def _prefix_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by prefix and positional filtering.

    See Xiao et al., "Efficient Similarity Joins", 2008. Two sets are joined on a signature of their
    first three shared tokens, which is selective even when no single token is. If either set is too
    short or too long for that, only the first shared token is used. Their overlap is bounded by the
    signature and the tokens after it. Before any sets are paired, this bound is checked between
    shapes (signature, set size, remaining token count), of which each signature has few.
    """
    shape_cols = ["signature", "size", "n_left"]
    other_shape_cols = ["signature", "other_size", "other_left"]

    def min_overlap(size: str) -> Column:
        return ceil(threshold * col(size) - _ROUNDING)

    def is_medium_size(size: str) -> Column:
        return (min_overlap(size) >= _SIGNATURE_TOKENS) & (
            col(size) - min_overlap(size) <= _MOST_SPARE
        )

    def build_signatures(df: DataFrame, depth: int) -> DataFrame:
        max_skipped = (
            F.size("tokens") - greatest(min_overlap("size"), lit(depth))
        ).cast("int")
        signatures = df.withColumns({"signature": lit(depth), "n_skipped": lit(0)})
        for n_taken in range(depth):
            signatures = signatures.withColumn(
                "n_skipped", explode(sequence("n_skipped", max_skipped))
            )
            token = col("tokens")[col("n_skipped") + n_taken]
            signatures = signatures.withColumn(
                "signature", xxhash64("signature", token)
            )
        n_remaining = (F.size("tokens") - col("n_skipped")).alias("n_left")
        return signatures.select(
            "set_key", "signature", "size", n_remaining, lit(depth).alias("depth")
        )

    def build_prefixes(df: DataFrame) -> DataFrame:
        medium_sets = df.filter(is_medium_size("size"))
        return build_signatures(df, 1).union(
            build_signatures(medium_sets, _SIGNATURE_TOKENS)
        )

    left = build_prefixes(sets.filter("is_left"))
    right = (
        build_prefixes(sets.filter("is_right"))
        .drop("depth")
        .toDF("other_key", *other_shape_cols)
    )
    max_overlap = least("n_left", "other_left")
    shape_pairs = materialize(
        left.select(*shape_cols, "depth")
        .distinct()
        .join(right.select(*other_shape_cols).distinct().hint("merge"), "signature")
        .filter(
            (col("depth") > 1) | ~is_medium_size("size") | ~is_medium_size("other_size")
        )
        .filter(
            _can_reach_threshold(max_overlap, col("size"), col("other_size"), threshold)
        )
    )
    join_key = xxhash64(*other_shape_cols).alias("shape")
    probes = materialize(
        _shuffle_join(left, shape_pairs, shape_cols, "inner").select(
            "set_key", join_key
        )
    )
    index = _shuffle_join(
        right,
        shape_pairs.select(*other_shape_cols).distinct(),
        other_shape_cols,
        "left_semi",
    )
    return fan_out(
        probes, materialize(index.select("other_key", join_key)), "shape"
    ).drop("shape")


def _tiled_search(
    probes: DataFrame,
    postings: DataFrame,
    limit: int,
    max_narrow_size: int,
    tile_sets: int,
) -> DataFrame:
    """Find the top matches for each (set, token) probe among the right sets containing the token.

    Only matches above the probe's lower bound (`bar`) are kept. Pairs of narrow sets are skipped,
    as the subset search covers them. For each token, both sides are split into blocks of about
    `tile_sets` sets, and each pair of blocks (a tile) is compared by matrix multiplication. This
    spreads frequent tokens across tasks and avoids emitting rows for rejected pairs.
    """
    keys = ["subset", "takes_all"]
    probes = probes.withColumn("takes_all", col("size") > max_narrow_size)
    n_blocks = ceil(count("*") / tile_sets)
    probe_stats = probes.groupBy(*keys).agg(
        n_blocks.alias("n_own"), F.min("bar").alias("bar")
    )
    is_candidate = (
        col("takes_all") | (col("size") > max_narrow_size)
    ) & _can_exceed_lower_bound()
    frequent_postings = postings.filter("is_right AND is_crowded")
    candidates = materialize(
        _shuffle_join(frequent_postings, probe_stats, ["subset"]).filter(is_candidate)
    )
    grid = candidates.groupBy(*keys, "n_own").agg(n_blocks.alias("n_other"))

    def group_by_tile(rows: DataFrame, salt_col: str, replica_col: str):
        tiled = _shuffle_join(
            rows.select(*keys, "set_key", "size", "rest", "bar"), grid, keys, "inner"
        )
        tiled = tiled.withColumn(
            salt_col, pmod(xxhash64("set_key"), col(f"n_{salt_col}"))
        )
        tiled = tiled.withColumn(
            replica_col, expr(f"explode(sequence(0, n_{replica_col} - 1))")
        )
        tile_keys = [*keys, "own", "other"]
        partitioned = tiled.drop("n_own", "n_other").repartition(
            task_count(rows.sparkSession), *tile_keys
        )
        return partitioned.toDF(*partitioned.columns).groupBy(*tile_keys)

    def compare_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        overlap = 1 + _overlaps(left["rest"], right["rest"])
        similarity = overlap / (
            left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlap
        )
        left_keys = left["set_key"].to_numpy()
        right_keys = right["set_key"].to_numpy()
        similarity[left_keys[:, None] == right_keys] = 0
        key_order = np.argsort(right_keys)
        top_indices = key_order[
            np.argsort(-similarity[:, key_order], kind="stable")[:, :limit]
        ]
        exceeds_bound = (
            np.take_along_axis(similarity, top_indices, 1)
            > left["bar"].to_numpy()[:, None]
        )
        matched_keys = [
            left_keys[np.nonzero(exceeds_bound)[0]],
            right_keys[top_indices[exceeds_bound]],
        ]
        return pa.table(matched_keys, ["set_key", "other_key"])

    cogrouped = group_by_tile(probes, "own", "other").cogroup(
        group_by_tile(candidates, "other", "own")
    )
    return cogrouped.applyInArrow(compare_blocks, "set_key long, other_key long")


def _can_exceed_lower_bound() -> Column:
    """Check whether similarity can exceed `bar` if this token is the first that a pair shares."""
    return (1 + F.size("rest")) / col("size") > col("bar")


def _overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of shared token counts for every pair of left and right lists."""
    tokens = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))

    def encode_multi_hot(lists: pa.ChunkedArray, vocabulary: np.ndarray) -> np.ndarray:
        columns = pc.index_in(pc.list_flatten(lists), pa.array(vocabulary))
        matrix = np.zeros((len(lists), len(vocabulary)), np.float32)
        matrix[
            pc.list_parent_indices(lists).filter(columns.is_valid()),
            columns.drop_null(),
        ] = 1
        return matrix

    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(tokens), _TOKENS_PER_PRODUCT):
        token_batch = tokens[start : start + _TOKENS_PER_PRODUCT]
        counts += (
            encode_multi_hot(left, token_batch) @ encode_multi_hot(right, token_batch).T
        )
    return counts


def _build_subset_levels(
    sets: DataFrame, limit: int, threshold: float, max_narrow_size: int
) -> list[DataFrame]:
    """Build an inverted index of shared subsets for each subset size, with accepted candidates.

    Of the right sets that contain a subset, the smallest are the most similar to a left set that
    shares only that subset with them. A frequent subset therefore yields its `limit` smallest right
    sets as candidates, and is then extended by one token to find larger overlaps. An infrequent
    subset yields all of its right sets. Together, the candidates are guaranteed to include an
    optimal choice of neighbours. Sets of over `max_narrow_size` tokens stop at the first level.
    """
    levels = []
    frontier = sets.withColumns({"rest": col("tokens"), "subset": lit(0)})
    for depth in itertools.count(1):
        extended = (
            repartition_evenly(frontier)
            .select("*", posexplode("rest"))
            .selectExpr(
                *_SET,
                "slice(rest, pos + 2, size) AS rest",
                "xxhash64(subset, col) AS subset",
            )
        )
        postings = extended.filter(
            depth + F.size("rest") >= threshold * col("size") - _ROUNDING
        )
        levels.append(
            materialize(_evaluate_candidates(postings, depth, limit, threshold))
        )
        narrow_sets = levels[-1].filter(
            col("is_crowded") & (col("size") <= max_narrow_size)
        )
        probes = narrow_sets.filter("is_left")
        if probes.isEmpty():
            break
        frontier = _shuffle_join(
            narrow_sets, probes.select("subset").distinct(), ["subset"], "left_semi"
        )
    return levels


def _evaluate_candidates(
    postings: DataFrame, depth: int, limit: int, threshold: float
) -> DataFrame:
    """Add each (set, subset) row's `accepted` candidates, and flag frequent subsets as `is_crowded`.

    `rest` holds the set's tokens after the subset's last token. A left set stops extending a subset
    once every candidate contains all of its `rest`, because no larger set could score higher.
    """
    min_frequency = max(limit + 1, _CROWD)
    smallest_sets = top_per_key(
        postings.filter("is_right"), ["subset"], ["size", "set_key"], min_frequency
    )
    sorted_sets = sort_array(collect_list(struct("size", "set_key", "rest")))
    is_frequent = count("*") == min_frequency
    candidates = smallest_sets.groupBy("subset").agg(
        is_frequent.alias("is_crowded"),
        when(is_frequent, F.slice(sorted_sets, 1, limit))
        .otherwise(sorted_sets)
        .alias("offers"),
    )

    def suffix_overlap(candidate: Column) -> Column:
        return F.size(array_intersect("rest", candidate["rest"]))

    def is_match(candidate: Column) -> Column:
        is_similar = _can_reach_threshold(
            depth + suffix_overlap(candidate), col("size"), candidate["size"], threshold
        )
        return (candidate["set_key"] != col("set_key")) & is_similar

    could_improve = exists(
        "offers", lambda candidate: suffix_overlap(candidate) < F.size("rest")
    )
    result_cols = {
        "accepted": when(col("is_left"), F.filter("offers", is_match)["set_key"]),
        "is_left": col("is_left") & col("is_crowded") & could_improve,
    }
    return (
        _shuffle_join(postings, candidates, ["subset"], "inner")
        .withColumns(result_cols)
        .drop("offers")
    )


def _verified(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    tokens = sets.select("set_key", "size", "tokens")
    pairs = _shuffle_join(candidates.distinct(), tokens, ["set_key"])
    pairs = _shuffle_join(
        pairs, tokens.toDF("other_key", "other_size", "other_tokens"), ["other_key"]
    )
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    similarity = overlap / (col("size") + col("other_size") - overlap)
    scored = pairs.select("set_key", "other_key", similarity.alias("similarity"))
    return scored.filter(col("similarity") >= threshold)
