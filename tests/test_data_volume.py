"""Test intermediate data size, shuffle volume and partition skew. All rows are synthetic."""

import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from pubworks.learning import authors, embeddings, matching, tagger
from pubworks.operators import set_similarity
from pubworks.plans import consolidate, harvest, keyphrases, suggestions
from pubworks.sources import responses as api
from pubworks.sources.schemas import MASTER, PUBMED, RESPONSES, ROSTER, SCHOLAR, SCOPUS
from pubworks.workspace import materialize
from tests.building import (
    record_calls,
    make_df,
    make_table_df,
    session_settings,
    values,
)


def test_similarity_search_skips_exact_title_matches(spark, monkeypatch):
    search_calls = record_calls(monkeypatch, matching, "nearest_sets")
    titles = [f"a{n} b{n} c{n} d{n}" for n in range(10)]
    scopus_rows = [
        {"title": title, "journal": title, "pub_year": "2020"} for title in titles
    ]
    pubmed_rows = [*scopus_rows[:9], scopus_rows[9] | {"title": "a9 b9 c9"}]
    matches_df = matching.match_records(
        make_table_df(spark, PUBMED, *pubmed_rows),
        make_table_df(spark, SCOPUS, *scopus_rows),
    )
    assert values(matches_df, "match_row_id") == list(range(1, 11))
    assert [(left.count(), right.count()) for left, right, *_ in search_calls] == [
        (2, 11)
    ]


def test_idf_lookup_shuffles_few_phrases_for_long_texts(spark, monkeypatch):
    lookup_calls = record_calls(monkeypatch, keyphrases, "lookup")
    texts = [
        (n, " ".join(f"w{n}x{position}" for position in range(500))) for n in range(4)
    ]
    phrases_df = keyphrases.get_top_phrases(
        make_df(spark, "id long, text string", texts), "id"
    )
    assert phrases_df.count() == 20
    assert sum(df.count() for df, *_ in lookup_calls) < 200


@pytest.mark.parametrize(("n_common", "n_reserves"), [(1, 0), (150, 8), (10**6, 0)])
def test_candidate_pruning_preserves_top_phrases(
    spark, monkeypatch, n_common, n_reserves
):
    monkeypatch.setattr(keyphrases, "_COMMON_PHRASES", n_common)
    rng = random.Random(4)
    vocabulary = [f"{letter}{n}" for n in range(6) for letter in "zéa"]
    texts = [rng.choices(vocabulary, range(18, 0, -1), k=n % 70) for n in range(90)]
    ids = [*range(89), 5]
    term_freqs = [Counter() for _ in range(89)]
    doc_freq = Counter()
    for doc_id, words in zip(ids, texts):
        phrases = [*words, *map(" ".join, zip(words, words[1:]))]
        term_freqs[doc_id].update(phrases)
        doc_freq.update(set(phrases))
    expected = []
    for term_freq in term_freqs:
        scores = {
            p: n * (1 + math.log(91 / (1 + doc_freq[p]))) for p, n in term_freq.items()
        }
        expected += sorted(scores, key=lambda phrase: (-scores[phrase], phrase))[:5]

    texts_df = make_df(spark, "id long, text string", zip(ids, map(" ".join, texts)))
    phrases_df = keyphrases.get_top_phrases(texts_df, "id", n_reserves=n_reserves)
    assert values(phrases_df, "phrase", by="id place") == expected


def test_common_title_does_not_inflate_ranking_input(spark, monkeypatch):
    ranking_calls = record_calls(monkeypatch, suggestions, "top_per_key")
    rows = [
        {"author_name": f"{prefix}{n:03}", "title": title, "keywords": f"k{n % 2}"}
        for n in range(600)
        for prefix, title in (("a", f"Study {n}"), ("z", "Editorial"))
    ]
    suggestions_df = suggestions.suggest_colleagues(make_table_df(spark, MASTER, *rows))
    colleagues = values(
        suggestions_df.filter("author_name = 'z001'"), "colleague", by="place"
    )
    assert colleagues == ["a001", "a003", "a005"]
    assert sum(df.count() for df, keys, *_ in ranking_calls if "title" in keys) < 200


def test_expanded_sets_are_never_broadcast(spark, monkeypatch, capsys):
    materialize_calls = record_calls(monkeypatch, set_similarity, "materialize")
    sets_df = spark.range(60).selectExpr(
        "id", "array(id % 2, 2 + id % 5, 7 + id) AS tokens"
    )
    set_similarity.nearest_sets(sets_df, None, 2, 0.25)
    for (df,) in materialize_calls:
        if "accepted" in df.columns:
            df.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_sets_without_rare_tokens_have_few_candidates(spark, monkeypatch):
    verify_calls = record_calls(monkeypatch, set_similarity, "_verified")
    rng = random.Random(8)
    random_sets = [(n, rng.sample(range(300), 8)) for n in range(2000)]
    large_sets = [(-size, list(range(size * 100, size * 101))) for size in (30, 34, 60)]
    supersets = [(n, [*tokens, -n * 1000]) for n, tokens in large_sets]
    left_df, right_df = (
        make_df(spark, "id long, tokens array<int>", sets)
        for sets in (random_sets[:1001] + large_sets, random_sets[1000:] + supersets)
    )
    pairs_df = set_similarity.similar_sets(left_df, right_df, 0.8)
    assert values(pairs_df, "id", "other_id", by="id") == [
        (n, n) for n in (-60, -34, -30, 1000)
    ]
    assert verify_calls[0][0].count() < 1000


def test_disambiguation_does_not_materialize_long_texts(spark, monkeypatch):
    materialize_calls = record_calls(monkeypatch, authors, "materialize")
    work = {
        "author_name": "Annika Leeson",
        "title": "long " * 200,
        "affiliation": "far " * 200,
    }
    result_df = authors.disambiguate(
        {"m": make_table_df(spark, MASTER, work | {"orcid": "1"}, work)}
    )
    assert values(result_df, "person_id", "basis") == [
        ("orcid:1", "id"),
        ("orcid:1", "clues"),
    ]
    assert (
        max(len(str(row)) for (df,) in materialize_calls for row in df.collect()) < 600
    )


def test_keyword_weights_are_summed_with_one_shuffle_on_row_id(spark, capsys):
    weights = [("w", "a", 0.5), ("w", "b", 0.1), ("v", "b", 0.45), ("v", "c", 0.0001)]
    model_df = make_df(spark, "word string, keyword string, weight double", weights)
    words_df = make_df(
        spark, "row_id long, word string", [(1, "w"), (1, "v"), (2, "w")]
    )
    candidates_df = tagger._find_candidate_keywords(model_df, words_df, 1)
    candidates_df.explain()
    assert capsys.readouterr().out.count("hashpartitioning(row_id") == 1
    assert values(candidates_df, "row_id", "keyword") == [(1, "b"), (2, "a")]


def test_unmatched_rows_do_not_skew_partitions(spark, monkeypatch, many_partitions):
    materialize_calls = record_calls(monkeypatch, consolidate, "materialize")
    base_row = {"author_name": "Ann Lee", "pub_year": "2020", "orcid": "1"}
    scopus_df = make_table_df(
        spark, SCOPUS, *(base_row | {"title": f"Study {n}"} for n in range(400))
    )
    pubmed_df, scholar_df = (
        make_table_df(spark, table, {"title": "Other"}) for table in (PUBMED, SCHOLAR)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        consolidate.consolidate(pubmed_df, scopus_df, scholar_df)
        partition_counts_df = (
            materialize_calls[0][0].groupBy(spark_partition_id()).count()
        )
        sizes = values(partition_counts_df, "count", by="count")
    assert sum(sizes) == 400 and max(sizes) < 100


def test_scoring_does_not_shuffle_on_phrase(spark, capsys):
    texts_df = make_df(
        spark, "text_id long, words array<string>", [(1, ["up", "on", "lost", "up"])]
    )
    vectors_df = make_df(
        spark, "word string, vector array<float>", [("up", [3, 0]), ("on", [0, 4])]
    )
    ranked_df = embeddings.rank_phrases(materialize(texts_df), vectors_df)
    ranked_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert not any("phrase" in line for line in shuffles)
    up_score = 1.8 / math.sqrt(21.5)
    on_score = 3.2 / math.sqrt(28.5)
    assert values(ranked_df, "phrase", by="place") == ["on", "up on", "up"]
    assert values(ranked_df, "similarity", by="place") == pytest.approx(
        [on_score, (up_score + on_score) / 2, up_score], 1e-5
    )


@pytest.mark.parametrize("author", ["Ann Lee", None])
def test_abstracts_with_same_author_do_not_skew_partitions(
    spark, many_partitions, author
):
    base_row = {"author_name": author, "pub_year": "2020", "orcid": "1"}
    studies = (
        base_row | {"title": f"Study {n}", "abstract": f"Result {n}"}
        for n in range(400)
    )
    scopus_df = make_table_df(spark, SCOPUS, *studies)
    pubmed_df, scholar_df = (
        make_table_df(spark, table, {"title": "Other"}) for table in (PUBMED, SCHOLAR)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        consolidated_df = consolidate.consolidate(pubmed_df, scopus_df, scholar_df)
        rows = consolidated_df.withColumn("task", spark_partition_id()).collect()
    actual = sorted((row.title, row.abstract, row.standardized_name) for row in rows)
    assert actual == sorted(
        (f"Study {n}", f"Result {n}", author or "") for n in range(400)
    )
    assert max(Counter(row.task for row in rows).values()) < 100


def test_missing_record_ids_do_not_skew_partitions(spark, monkeypatch, many_partitions):
    # The author and responses are synthetic.
    entries = [{"dc:title": f"Study {n}"} for n in range(400)]
    entries[0]["dc:identifier"] = "SCOPUS_ID:7"
    record = {"item": {"bibrecord": {"head": {"abstracts": "Result"}}}}
    bodies = {
        (api.SCOPUS_SEARCH, "1"): {"search-results": {"entry": entries}},
        (api.SCOPUS_ABSTRACT, "7"): {"abstracts-retrieval-response": record},
    }
    responses = (
        {
            "endpoint": endpoint,
            "request_key": key,
            "http_status": 200,
            "body": json.dumps(body),
        }
        for (endpoint, key), body in bodies.items()
    )
    roster_df = make_table_df(
        spark, ROSTER, {"given_names": "Ann", "last_name": "Lee", "scopus_id": "1"}
    )
    fan_out_calls = record_calls(monkeypatch, harvest, "fan_out")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = harvest.scopus_publications(
            roster_df, make_table_df(spark, RESPONSES, *responses)
        )
        assert values(result_df, "abstract", by="entry_no") == [
            "Result",
            *[api.NOT_AVAILABLE] * 399,
        ]
        rows = fan_out_calls[0][0].withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 100
