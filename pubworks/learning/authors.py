"""Author disambiguation: separate people who share a name and merge spelling variants.

Each row with an author name is a mention. An author ID is valid only for the name it occurs with
most often, which filters out IDs copied from colleagues. Valid IDs that co-occur identify one
person. A mention without a valid ID is assigned to the person of that name whose mentions are most
similar. If there is no such person, mentions of the name are clustered by shared features (called
clues in the column names).
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    levenshtein,
    lit,
    map_from_arrays,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pubworks.functions.identifiers import without_float_suffix
from pubworks.functions.keywords import keyword_set
from pubworks.functions.names import clean_name, person_key
from pubworks.functions.text import empty_as_null, fold
from pubworks.operators.columns import ensure_columns, union_with_label
from pubworks.operators.components import with_component
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.edit_distance import nearest_within
from pubworks.operators.joins import absent_from, fan_out, lookup, semi_join
from pubworks.workspace import materialize

# Weight of each shared feature type as evidence that two mentions are the same person.
CLUE_WEIGHTS = {
    "title": 4.0,
    "initial": 3.0,
    "coauthor": 2.0,
    "affiliation": 1.0,
    "keyword": 0.5,
    "journal": 0.5,
    "name": 0.1,
}

_IDS = ("orcid", "scopus_id")
_FIELDS = (
    "author_name",
    "title",
    "journal",
    "pub_year",
    "affiliation",
    "keywords",
    *_IDS,
)
_TEXTS = ("title", "journal", "affiliation")
_MENTION = ("origin", "row_id")
_NAME_CLUES = ("name", "initial")


def disambiguate(sources: Mapping[str, DataFrame], max_edits: int = 2) -> DataFrame:
    """Assign each mention a `person_id` and a match `basis` of "id", "clues" or "name".

    A name within `max_edits` of a known person's name is treated as a misspelling only if the row
    also shares an ID, title, co-author, affiliation, keyword or journal with that person.
    """
    mentions_df = _extract_mentions(sources)
    owners_df = materialize(_resolve_id_owners(mentions_df))
    mentions_df = _with_validated_ids(mentions_df, owners_df, max_edits)
    mentions_df = materialize(_with_known_name(mentions_df, owners_df, max_edits))

    keyed_df = mentions_df.withColumn("anchor", coalesce(*_IDS))
    identified_df = with_component(
        keyed_df, "anchor", mentions_df.select(*_IDS), "by_id"
    )
    identified_df = materialize(identified_df.drop("anchor", *_IDS))
    features_df = materialize(_extract_features(identified_df))
    names_df = identified_df.select(*_MENTION, "author_name", "name", "by_id")
    assigned_df = materialize(
        lookup(names_df, _assign_by_features(features_df), _MENTION)
    )
    unmatched_df = assigned_df.filter(coalesce("by_id", "by_clues").isNull())
    basis = (
        when(col("by_id").isNotNull(), "id")
        .when(col("is_backed"), "clues")
        .otherwise("name")
    )
    person_id = coalesce("by_id", "by_clues", "by_group").alias("person_id")
    clustered_df = lookup(
        assigned_df, _cluster_unmatched_mentions(unmatched_df, features_df), _MENTION
    )
    return clustered_df.select(
        *_MENTION, "author_name", person_id, basis.alias("basis")
    )


def _extract_mentions(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows with an author name, hashing text fields that are only compared for equality."""
    types = dict.fromkeys(_FIELDS, "string")
    combined_df = union_with_label(
        {
            name: ensure_columns(df, types).select("row_id", *_FIELDS)
            for name, df in sources.items()
        }
    )
    cleaned_df = combined_df.withColumn("plain", clean_name(col("author_name")))
    normalized_df = cleaned_df.withColumns(
        {
            "name": coalesce(person_key(col("plain")), person_key(col("author_name"))),
            "initial": empty_as_null(regexp_extract("plain", r"\A\S+ ([A-Z])\.? ", 1)),
            "orcid": concat(lit("orcid:"), "orcid"),
            "scopus_id": concat(lit("scopus:"), without_float_suffix(col("scopus_id"))),
            **{name: fold(col(name)) for name in _TEXTS},
        }
    )
    hashed_df = normalized_df.withColumns(
        {
            "work": when(col("title") != "", xxhash64("title", "journal", "pub_year")),
            "keywords": transform(
                keyword_set(translate("keywords", ";", ",")), _hash_non_empty
            ),
            **{name: _hash_non_empty(col(name)) for name in _TEXTS},
        }
    )
    return materialize(hashed_df.drop("plain", "pub_year")).dropna(subset="name")


def _hash_non_empty(text: Column) -> Column:
    return when(text != "", xxhash64(text))


def _resolve_id_owners(mentions_df: DataFrame) -> DataFrame:
    name_ids_df = mentions_df.select("name", explode(array(*_IDS)).alias("id")).dropna()
    top_names_df = first_per_key(
        name_ids_df.groupBy("id", "name").count(), ["id"], [desc("count"), "name"]
    )
    return top_names_df.select("id", col("name").alias("owner"))


def _with_validated_ids(
    mentions_df: DataFrame, owners_df: DataFrame, max_edits: int
) -> DataFrame:
    """Keep an ID only if the name is within `max_edits` of its owner's, and correct that name."""
    for id_col in _IDS:
        joined_df = lookup(
            mentions_df, owners_df.withColumnRenamed("id", id_col), [id_col]
        )
        is_owner = levenshtein("name", "owner", max_edits) >= 0
        name = when(is_owner, col("owner")).otherwise(col("name"))
        validated_df = joined_df.withColumns(
            {id_col: when(is_owner, col(id_col)), "name": name}
        )
        mentions_df = validated_df.drop("owner")
    return mentions_df


def _with_known_name(
    mentions_df: DataFrame, owners_df: DataFrame, max_edits: int
) -> DataFrame:
    """Add `known_name`: the nearest ID owner's name within `max_edits`, falling back to `name`."""
    candidates_df = owners_df.selectExpr("owner AS candidate_id", "owner AS text")
    nearest_df = nearest_within(
        mentions_df.selectExpr("name AS text"), candidates_df, max_edits
    )
    joined_df = lookup(
        mentions_df,
        nearest_df.selectExpr("text name", "candidate_id known_name"),
        ["name"],
    )
    return joined_df.withColumn("known_name", coalesce("known_name", "name"))


def _extract_features(mentions_df: DataFrame) -> DataFrame:
    """Return one row per mention and feature. `clue` hashes the known name, `kind` and value."""

    def make_feature(kind: str, value: Column) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("value"))

    mention_cols = [*_MENTION, "name", "known_name", "by_id"]
    scalar_features = [make_feature(kind, col(kind)) for kind in _TEXTS]
    scalar_features += [
        make_feature(kind, _hash_non_empty(col(kind))) for kind in _NAME_CLUES
    ]
    keyword_features = transform(
        coalesce("keywords", array()), lambda word: make_feature("keyword", word)
    )
    exploded_df = mentions_df.select(
        *mention_cols, inline(concat(array(*scalar_features), keyword_features))
    )
    coauthors_df = _with_coauthors(mentions_df).select(
        *mention_cols, lit("coauthor"), xxhash64("coauthor")
    )
    features_df = exploded_df.dropna(subset="value").union(coauthors_df)
    return features_df.select(
        *mention_cols, "kind", xxhash64("known_name", "kind", "value").alias("clue")
    )


def _with_coauthors(mentions_df: DataFrame) -> DataFrame:
    """Return one row per mention of an ambiguous name and `coauthor` of the same work.

    A name is ambiguous if it has a mention without an ID and does not clearly map to one person.
    A name on only one work adds no information beyond the title, so it is excluded from both
    sides of the join.
    """
    works_df = mentions_df.select(
        *_MENTION, "name", "known_name", "by_id", "work"
    ).dropna(subset="work")
    is_unresolved = col("by_id").isNull()
    has_one_person = (F.min("by_id") == F.max("by_id")).eqNullSafe(True)
    is_ambiguous = ~has_one_person | bool_or(col("name") != col("known_name"))
    names_df = mentions_df.groupBy("known_name").agg(
        (bool_or(is_unresolved) & is_ambiguous).alias("asks")
    )

    def filter_recurring(key: str) -> DataFrame:
        recurrence_df = works_df.groupBy(key).agg(
            (F.min("work") != F.max("work")).alias("recurs")
        )
        return semi_join(works_df, recurrence_df.filter("recurs"), [key])

    ambiguous_df = materialize(
        semi_join(
            filter_recurring("known_name"), names_df.filter("asks"), ["known_name"]
        )
    )
    coauthors_df = (
        filter_recurring("name")
        .select("work", col("name").alias("coauthor"))
        .distinct()
    )
    coauthors_df = materialize(semi_join(coauthors_df, ambiguous_df, ["work"]))
    return fan_out(ambiguous_df, coauthors_df, "work").filter(
        "coauthor NOT IN (name, known_name)"
    )


def _assign_by_features(features_df: DataFrame) -> DataFrame:
    """Assign mentions without an ID using two passes of `_best_match_by_features`.

    First-pass matches supported by more than the name add their features to the counts used to
    match the remaining mentions.
    """
    unresolved_df = features_df.filter("by_id IS NULL")
    resolved_df = features_df.dropna(subset="by_id").selectExpr(
        "clue", "by_id AS by_clues", "1L AS count"
    )
    counts_df = _count_person_features(resolved_df, unresolved_df)
    matched_df = materialize(
        _best_match_by_features(unresolved_df, counts_df).filter("is_backed")
    )

    propagated_df = lookup(unresolved_df, matched_df, _MENTION, "inner").selectExpr(
        "clue", "by_clues", "1L AS count"
    )
    remaining_df = materialize(absent_from(unresolved_df, matched_df, _MENTION))
    return matched_df.unionByName(
        _best_match_by_features(
            remaining_df,
            _count_person_features(counts_df.union(propagated_df), remaining_df),
        )
    )


def _count_person_features(
    resolved_df: DataFrame, unresolved_df: DataFrame
) -> DataFrame:
    """Sum `count` per person and feature, for features that occur in unresolved mentions."""
    grouped = semi_join(resolved_df, unresolved_df, ["clue"]).groupBy(
        "clue", "by_clues"
    )
    return materialize(grouped.agg(F.sum("count").alias("count")))


def _best_match_by_features(
    unresolved_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Return the highest-scoring person for each mention by weighted feature voting.

    Each feature's weight is split among people of that name in proportion to their counts of it.
    `is_backed` marks matches supported by a non-name feature, which misspelled names require.
    """
    shares_df = lookup(
        counts_df,
        counts_df.groupBy("clue").agg(F.sum("count").alias("total")),
        ["clue"],
    )
    votes_df = lookup(unresolved_df, materialize(shares_df), ["clue"], "inner")

    weights = map_from_arrays(lit(list(CLUE_WEIGHTS)), lit(list(CLUE_WEIGHTS.values())))
    scores_df = votes_df.groupBy(*_MENTION, "by_clues").agg(
        F.round(F.sum(weights[col("kind")] * col("count") / col("total")), 9).alias(
            "score"
        ),
        bool_or(~col("kind").isin(*_NAME_CLUES)).alias("is_backed"),
        bool_or(col("name") == col("known_name")).alias("is_exact"),
    )
    order = [desc("score"), "by_clues"]
    best_df = first_per_key(scores_df.filter("is_backed OR is_exact"), _MENTION, order)
    return best_df.select(*_MENTION, "by_clues", "is_backed")


def _cluster_unmatched_mentions(
    unmatched_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Cluster each name's unmatched mentions into connected components over shared features.

    The `by_group` label is `name:NAME` for a name's largest cluster and for mentions with no
    non-name features. Other clusters get a suffix.
    """
    node = concat_ws(":", *_MENTION).alias("node")
    join_keys = ["name", "clue"]
    is_cluster_feature = col("by_id").isNull() & ~col("kind").isin(*_NAME_CLUES)
    cluster_features_df = semi_join(
        features_df.filter(is_cluster_feature), unmatched_df, _MENTION
    )
    node_features_df = materialize(cluster_features_df.select(node, *join_keys))
    min_nodes_df = node_features_df.groupBy(*join_keys).agg(
        F.min("node").alias("first")
    )
    edges_df = lookup(node_features_df, min_nodes_df, join_keys).select("node", "first")
    members_df = with_component(
        node_features_df.select("node", "name").distinct(), "node", edges_df, "group"
    )

    sizes_df = members_df.groupBy("name", col("group").alias("main")).count()
    largest_df = first_per_key(sizes_df, ["name"], [desc("count"), "main"])
    clustered_df = lookup(
        unmatched_df.select(*_MENTION, "name", node), members_df.drop("name"), ["node"]
    )
    suffix = when(col("group") != col("main"), col("group"))
    label = concat(lit("name:"), concat_ws("#", "name", suffix)).alias("by_group")
    return lookup(clustered_df, largest_df, ["name"]).select(*_MENTION, label)
