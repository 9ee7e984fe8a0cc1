"""Load the controlled vocabulary and match texts and keywords against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lower,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from pubworks.functions.keywords import keyword_set, parse_keyword_occurrences
from pubworks.functions.text import is_blank, trim
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import lookup
from pubworks.operators.ordering import with_position
from pubworks.operators.substring import substring_join
from pubworks.plans.curation import filter_visible
from pubworks.workspace import materialize


def parse_heading_listings(lines: DataFrame) -> DataFrame:
    """Parse pairs of non-blank lines in a headings file into (`listing_no`, `term`, `code`).

    `code` is null for a trailing term with no line after it.
    """
    texts = lines.select("line_no", trim(col("line_text")).alias("text")).filter(
        "text <> ''"
    )
    numbered = with_position(texts, ["line_no"], "position")
    is_term = col("position") % 2 == 0
    return numbered.groupBy(expr("position div 2").alias("listing_no")).agg(
        F.max(when(is_term, col("text"))).alias("term"),
        F.max(when(~is_term, col("text"))).alias("code"),
    )


def get_heading_terms(listings: DataFrame) -> DataFrame:
    """Return each term with its first position (`term_order`), last `code` and `n_listings`."""
    return listings.groupBy("term").agg(
        F.min("listing_no").alias("term_order"),
        max_by("code", "listing_no").alias("code"),
        count("*").alias("n_listings"),
    )


def get_category_terms(categories: DataFrame) -> DataFrame:
    """Return each non-blank term with its first position (`term_order`) and last `category`."""
    return (
        categories.filter(~is_blank(col("term")))
        .groupBy("term")
        .agg(
            F.min("row_id").alias("term_order"),
            max_by("category", "row_id").alias("category"),
        )
    )


def build_vocabulary_table(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the headings, numbered from 0 in file order, with their codes and categories."""
    term_categories = get_category_terms(categories).drop("term_order")
    terms = with_position(
        lookup(get_heading_terms(listings), term_categories, ["term"]),
        ["term_order"],
        "term_no",
    )
    return terms.select("term", "term_no", "code", "n_listings", "category")


def find_mentioned_terms(
    texts: DataFrame, id_columns: Sequence[str], terms: DataFrame
) -> DataFrame:
    """Return `id_columns` with each `terms` row whose `term` occurs in `text`, ignoring case."""
    terms = materialize(terms.withColumn("needle", lower("term")))
    matches = substring_join(texts.withColumn("text", lower("text")), id_columns, terms)
    return lookup(matches, terms, ["needle"], "inner").drop("needle")


def tag_titles(works: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `keywords`: the terms in each title, in vocabulary order and joined by `; `."""
    titles = works.select("title").distinct().withColumn("text", col("title"))
    sorted_terms = sort_array(collect_list(struct("term_order", "term")))["term"]
    tags = (
        find_mentioned_terms(titles, ["title"], terms)
        .groupBy("title")
        .agg(array_join(sorted_terms, "; ").alias("keywords"))
    )
    return lookup(works, tags, ["title"]).fillna({"keywords": ""})


def tag_articles(master: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row per master row and matched term, with `in_title` and `in_abstract` flags."""
    texts = master.unpivot("row_id", ["title", "abstract"], "field", "text")
    return (
        find_mentioned_terms(texts, ["row_id", "field"], terms)
        .groupBy("row_id", "term")
        .agg(
            bool_or(col("field") == "title").alias("in_title"),
            bool_or(col("field") == "abstract").alias("in_abstract"),
        )
    )


def get_keyword_occurrences(master: DataFrame) -> DataFrame:
    """Return one (`row_id`, `keyword`) row per keyword occurrence."""
    return master.select(
        "row_id", explode(parse_keyword_occurrences(col("keywords"))).alias("keyword")
    )


def count_keyword_uses(master: DataFrame) -> DataFrame:
    """Count the occurrences (`n_uses`) of each distinct `keyword`."""
    return (
        get_keyword_occurrences(master)
        .groupBy("keyword")
        .agg(count("*").alias("n_uses"))
    )


def categorize_keywords(master: DataFrame, categories: DataFrame) -> DataFrame:
    """Return `count_keyword_uses` with each keyword's first matching `term` and its `category`.

    A term and a keyword match if either is a substring of the other.
    """
    keywords = materialize(count_keyword_uses(master))
    terms = get_category_terms(categories)
    keyword_texts = keywords.select("keyword", col("keyword").alias("text"))
    terms_in_keywords = find_mentioned_terms(keyword_texts, ["keyword"], terms)
    containing_terms = substring_join(
        terms.withColumn("text", lower("term")),
        ["term"],
        keywords.select(col("keyword").alias("needle")),
    )
    keywords_in_terms = lookup(
        containing_terms.withColumnRenamed("needle", "keyword"), terms, ["term"]
    )
    first_matches = first_per_key(
        terms_in_keywords.unionByName(keywords_in_terms), ["keyword"], ["term_order"]
    )
    return lookup(
        keywords, first_matches.select("keyword", "term", "category"), ["keyword"]
    )


def count_by_category(occurrences: DataFrame) -> DataFrame:
    """Count keyword occurrences per category and rank the categories by descending count.

    There are few categories, so the window needs no partitioning.
    """
    categorized = occurrences.dropna(subset="category")
    counts = categorized.groupBy("category").agg(count("*").alias("n_keywords"))
    rank_window = Window.orderBy(desc("n_keywords"), "category")
    return counts.withColumn("place", row_number().over(rank_window))


def count_by_subject_node(master: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the distinct titles and authors under each node of the dot-separated code hierarchy."""
    code_segments = listings.select("term", "code", posexplode(split("code", r"\.")))
    nodes = code_segments.select(
        lower("term").alias("keyword"),
        expr("substring_index(code, '.', pos + 1) AS node"),
    ).distinct()
    occurrences = filter_visible(master).select(
        "title", "author_name", explode(keyword_set(col("keywords"))).alias("keyword")
    )
    counts = (
        lookup(occurrences, nodes, ["keyword"], "inner")
        .groupBy("node")
        .agg(
            count_distinct("title").alias("n_titles"),
            count_distinct("author_name").alias("n_authors"),
        )
    )
    depth = size(split("node", r"\.")).alias("depth")
    return counts.select("node", depth, "n_titles", "n_authors")
