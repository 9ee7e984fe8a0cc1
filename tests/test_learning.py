"""Tests for model accuracy on held-out data and behaviour on edge-case and very small inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean, pstdev

import pytest
from pyspark.sql.functions import xxhash64

from pubworks.learning import tagger, titles
from pubworks.learning.categories import predict_categories
from pubworks.learning.citations import predict_citations
from pubworks.learning.embeddings import extract_keyphrases
from pubworks.learning.matching import match_records
from pubworks.learning.topics import assign_topics
from pubworks.queries import learned
from pubworks.queries.inputs import load, load_clean
from pubworks.sources.schemas import CATEGORIES, MASTER, PUBMED, REPLIES, SCOPUS
from pubworks.workspace import materialize
from tests import plain
from tests.building import make_table_df, values


def test_tagger_outperforms_most_frequent_keywords_baseline(spark, tables):
    articles = plain.read_articles(tables("sf0.1"))
    labels = {n: plain.keyword_set(row["keywords"]) for n, row in articles.items()}
    years = {
        n: row["pub_year"] for n, row in articles.items() if row["pub_year"] is not None
    }
    train_ids = {n for n, year in years.items() if labels[n] and year < 2023}
    top_keywords = [
        k for k, _ in Counter(k for n in train_ids for k in labels[n]).most_common(3)
    ]

    predictions = learned.keyword_tagger_learned(spark, tables("sf0.1")).collect()
    assert Counter(row.row_id for row in predictions) == dict.fromkeys(
        articles.keys() - train_ids, 3
    )
    labelled_rows = [row for row in predictions if labels[row.row_id]]
    baseline = mean(
        top_keywords[row.place - 1] in labels[row.row_id] for row in labelled_rows
    )
    assert (
        mean(row.keyword in labels[row.row_id] for row in labelled_rows) > 2 * baseline
    )


def test_predicted_keywords_match_brute_force_scoring(spark):
    rng = random.Random(3)

    def make_article() -> dict:
        subjects = rng.sample(range(90), 3)
        words = [f"word{n // 2}" for n in subjects]
        words += [f"any{n}" for n in rng.sample(range(9), 4)]
        return {
            "title": " ".join(words),
            "keywords": ", ".join(f"k{n}" for n in subjects),
        }

    model = materialize(
        tagger.train(
            make_table_df(spark, MASTER, *(make_article() for _ in range(900)))
        )
    )
    weights = model.collect()
    assert Counter(row.word for row in weights)["any0"] > 20

    test_articles = [make_article() for _ in range(40)] + [
        {"title": "any1 any2"},
        {"title": ""},
    ]
    expected = []
    for row in test_articles:
        scores, words = Counter(), {"", *row["title"].split()}
        for word, keyword, weight in weights:
            scores[keyword] += weight * (word in words)
        expected += sorted(
            scores, key=lambda keyword: (-round(scores[keyword], 9), keyword)
        )[:3]
    predictions_df = tagger.predict_keywords(
        model, make_table_df(spark, MASTER, *test_articles)
    )
    assert values(predictions_df, "keyword", by="row_id place") == expected


def test_categories_are_predicted_from_spelling(spark, tables):
    labelled_rows = (
        learned.keyword_category_learned(spark, tables("sf0.01")).dropna().collect()
    )
    assert (
        mean(row.known_category == row.predicted_category for row in labelled_rows)
        > 0.9
    )


def test_category_prediction_has_no_target_leakage(spark):
    terms = {
        "Otitis": "Ills",
        "Colitis": "Ills",
        "Gastritis": "Places",
        "GASTRITIS": "Places",
    }
    categories_df = make_table_df(
        spark, CATEGORIES, *({"term": t, "category": c} for t, c in terms.items())
    )
    master_df = make_table_df(spark, MASTER, {"keywords": "Gastritis"})
    assert predict_categories(master_df, categories_df).collect() == [
        ("gastritis", "Places", "Ills")
    ]
    assert predict_categories(master_df, categories_df.limit(0)).collect() == [
        ("gastritis", None, None)
    ]


def test_citation_model_explains_most_of_the_variance(spark, tables):
    rows = (
        learned.expected_citations_learned(spark, tables("sf0.01")).dropna().collect()
    )
    rmse = math.sqrt(mean((row.actual - row.predicted) ** 2 for row in rows))
    assert rmse < 0.6 * pstdev(row.actual for row in rows)


def test_citation_prediction_has_no_target_leakage(spark):
    master_df = make_table_df(
        spark, MASTER, {"title": "Only", "citations": 50, "readers": 9}
    )
    assert values(predict_citations(master_df, 2025), "predicted") == [0.0]


def test_topics_are_balanced_and_correlate_with_authors(spark, tables):
    articles = plain.read_articles(tables("sf0.1"))
    assignments = learned.research_topics(spark, tables("sf0.1")).collect()
    topic_sizes = Counter(row.topic for row in assignments)
    assert len(topic_sizes) >= 10 and max(topic_sizes.values()) < 0.4 * len(assignments)
    assert len({(row.topic, row.topic_words) for row in assignments}) == len(
        topic_sizes
    )

    topics_by_author = defaultdict(list)
    for row in assignments:
        topics_by_author[articles[row.row_id]["author_name"]].append(row.topic)
    within_author_agreement = [
        plain.equal_pair_fraction(t)
        for name, t in topics_by_author.items()
        if name and len(t) > 1
    ]
    assert mean(within_author_agreement) > 3 * plain.equal_pair_fraction(
        [row.topic for row in assignments]
    )


def test_abstracts_without_shared_words_get_labelled_topics(spark):
    abstracts = ["N/A", "n/a", "Zinc", "42", None]
    master_df = make_table_df(
        spark, MASTER, *({"title": str(a), "abstract": a} for a in abstracts)
    )
    first, second, third = values(assign_topics(master_df), "topic", "topic_words")
    assert first == second and first[0] != third[0]
    assert (first[1], third[1]) == ("a, n", "zinc")
    assert values(assign_topics(master_df.limit(1)), "topic") == [0]
    assert assign_topics(master_df.limit(0)).isEmpty()


def test_record_matching_has_high_precision_and_recall_without_dois(spark, tables):
    data_dir = tables("sf0.01")
    pubmed_dois, scopus_dois = (
        {
            row["row_id"]: plain.doi_key(row["doi"])
            for row in plain.read_rows(data_dir, name)
        }
        for name in ("pubmed_export", "scopus_export")
    )
    matches = learned.record_match_learned(spark, data_dir).collect()
    pairs = [
        (pubmed_dois[row.row_id], scopus_dois.get(row.match_row_id))
        for row in matches
        if pubmed_dois[row.row_id]
    ]
    assert (
        mean(
            doi == matched_doi
            for doi, matched_doi in pairs
            if doi in scopus_dois.values()
        )
        > 0.95
    )
    assert mean(doi == matched_doi for doi, matched_doi in pairs if matched_doi) > 0.95


def test_author_journal_and_year_outweigh_title_similarity(spark):
    pubmed_rows, scopus_rows = [], []
    for n in range(40):
        truncated_title = f"a{n} b{n} c{n} d{n} e{n} f{n}"
        shared_fields = {"journal": "J", "pub_year": "2020", "doi": f"10.1/{n}"}
        pubmed_rows.append(
            shared_fields | {"title": truncated_title, "full_name": f"Ann L{n}"}
        )
        scopus_rows.append(
            shared_fields
            | {"title": f"{truncated_title} and so on", "author_name": f"Ann L{n}"}
        )
        mismatched_fields = {
            "journal": "K",
            "pub_year": "1999",
            "doi": f"10.2/{n}",
            "author_name": "Bo Yu",
        }
        scopus_rows.append(mismatched_fields | {"title": f"{truncated_title} again"})
    matches_df = match_records(
        make_table_df(spark, PUBMED, *pubmed_rows),
        make_table_df(spark, SCOPUS, *scopus_rows),
    )
    assert values(matches_df, "match_row_id") == list(range(1, 80, 2))


def test_title_cleaner_reproduces_held_out_replies(spark, tables):
    examples_df = titles.build_training_examples(load(spark, tables("sf0.1"), REPLIES))
    is_held_out = xxhash64("title") % 4 == 0
    model = titles.train(examples_df.filter(~is_held_out))
    rows = titles.clean(model, examples_df.filter(is_held_out)).collect()
    citation_rows = [
        row for row in rows if len(row.title.split()) > len(row.reply.split()) + 2
    ]
    assert mean(row.predicted_title == row.reply for row in rows) > 0.9
    assert mean(row.predicted_title == row.reply for row in citation_rows) > 0.9


def test_keyphrases_exclude_off_topic_words(spark):
    rng = random.Random(6)
    vocabularies = [
        [f"{topic}{n}" for n in range(12)]
        for topic in ("heart", "lung", "bone", "skin")
    ]
    texts = [
        " ".join(rng.sample(vocabulary, 6))
        for vocabulary in vocabularies
        for _ in range(30)
    ]
    mixed_abstract = "heart1 heart2 lung3 heart4 heart5 heart6"
    master_df = make_table_df(
        spark,
        MASTER,
        *({"abstract": text} for text in [mixed_abstract, *texts, "of a", None]),
    )
    keyphrases_df = extract_keyphrases(master_df)
    phrases = values(keyphrases_df.filter("row_id = 1"), "phrase")
    assert len(set(phrases)) == 5 and not any("lung" in phrase for phrase in phrases)
    assert all(phrase in mixed_abstract for phrase in phrases)


def test_keyphrases_recover_held_out_keywords(spark, tables):
    master_df = load_clean(spark, tables("sf0.1"), MASTER)
    labelled_df = master_df.filter("abstract IS NOT NULL AND length(keywords) > 10")
    keyphrases_df = (
        extract_keyphrases(master_df)
        .filter("field = 'abstract'")
        .join(labelled_df, "row_id")
    )

    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"\w\w+", text.lower()))

    rows = keyphrases_df.select("phrase", "keywords", "abstract").collect()
    precision = mean(tokenize(row.phrase) <= tokenize(row.keywords) for row in rows)
    random_baseline = mean(
        mean(word in tokenize(row.keywords) for word in tokenize(row.abstract))
        for row in rows
    )
    assert precision > 2 * random_baseline

    abstracts = {row.abstract for row in rows}
    document_frequency = Counter(
        word for abstract in abstracts for word in tokenize(abstract)
    )
    stop_words = {
        word for word, n in document_frequency.items() if n > len(abstracts) / 20
    }
    assert mean(bool(tokenize(row.phrase) & stop_words) for row in rows) < 0.05


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (learned.keyword_tagger_learned, "place <= 3 AND keyword <> ''"),
        (learned.keyword_category_learned, "predicted_category IS NOT NULL"),
        (learned.expected_citations_learned, "predicted BETWEEN 0 AND 1e6"),
        (learned.research_topics, "topic BETWEEN 0 AND 19 AND topic_words IS NOT NULL"),
        (
            learned.record_match_learned,
            "nvl2(match_row_id, confidence <= 1, confidence IS NULL)",
        ),
        (learned.keyphrases_by_embedding, "place <= 5 AND similarity BETWEEN -1 AND 1"),
        (learned.title_cleaner_learned, "(title IS NULL) = (predicted_title IS NULL)"),
        (learned.author_disambiguation, "person_id IS NOT NULL"),
    ],
)
def test_predictions_are_valid_on_edge_case_tables(spark, odd_tables, query, rule):
    assert {row[0] for row in query(spark, odd_tables).selectExpr(rule).collect()} == {
        True
    }
