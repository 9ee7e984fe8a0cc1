"""Test URL rules on hand-written cases and the language model fallback for unmatched URLs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg

from pubworks.llm.queries import URL_RULES, url_verdicts
from pubworks.llm.urls import (
    ALLOW,
    BLOCK,
    CharacterModel,
    Rule,
    fit_url_model,
    classify_urls,
)
from tests.building import make_df, values
from tests.llm.corpora import write_data_dir

# Words for synthetic allowed and blocked sites, under top-level domains with and without rules.
TOPICS = {
    ALLOW: "library science history museum journal school".split(),
    BLOCK: "casino pills cheap bonus jackpot winner".split(),
}
TOPIC_RULES = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "b.test", "/")]


def make_pages(spark, urls):
    return make_df(spark, "page_id long, url string", list(enumerate(urls)))


def generate_urls(verdict: str, domain: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    samples = (rng.sample(TOPICS[verdict], 3) for _ in range(n))
    return [f"http://{a}-{b}.{domain}/{c}/{rng.randrange(999)}" for a, b, c in samples]


def test_parses_host_and_path_and_matches_longest_rule(spark, tmp_path):
    cases = {
        "https://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://net/": ("net", "/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://planet/": ("planet", "/", None),
        "://É.org/fr/\n#a": ("É.org", "/fr/\n", "org/fr/"),
        "a/b://x.example.com/de/://c": ("x.example.com", "/de/://c", "example.com/de/"),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    data_dir = write_data_dir(tmp_path, pages=make_pages(spark, cases))
    rows = url_verdicts(spark, data_dir).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule) for row in rows] == list(cases.values())
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict in ((verdict_by_rule[row.rule],) if row.rule else (ALLOW, BLOCK))
        for row in rows
    )


@pytest.mark.parametrize("max_grams", [500_000, 600])
def test_model_classifies_urls_without_matching_rule(spark, max_grams):
    train_df = make_pages(
        spark,
        generate_urls(ALLOW, "a.test", 300, 1) + generate_urls(BLOCK, "b.test", 300, 2),
    )
    model = fit_url_model(train_df, TOPIC_RULES, max_grams)
    assert len({*model.allowed.grams, *model.blocked.grams}) <= max_grams
    unmatched_df = make_pages(
        spark,
        generate_urls(ALLOW, "example", 50, 3) + generate_urls(BLOCK, "example", 50, 4),
    )
    verdicts = values(
        classify_urls(unmatched_df, TOPIC_RULES, model), "verdict", by="page_id"
    )
    assert verdicts == [ALLOW] * 50 + [BLOCK] * 50


def test_probabilities_are_calibrated(spark):
    # The rules use two digits too far apart for the n-gram models, which learn only the base rate.
    rng = random.Random(6)
    rules = [
        Rule(BLOCK if (a + b) % 4 else ALLOW, "test", f"/{a}------{b}")
        for a in range(4)
        for b in range(4)
    ]
    urls = [
        f"http://test{rng.choice(rules).path}/{rng.randrange(10**6)}"
        for _ in range(4000)
    ]
    model = fit_url_model(make_pages(spark, urls[:3000]), rules)
    result_df = classify_urls(make_pages(spark, urls[3000:]), [], model)
    assert result_df.agg(avg("block_probability")).first()[0] == pytest.approx(
        0.75, abs=0.05
    )


def test_conditional_probabilities_sum_to_one():
    model = CharacterModel.of(np.array([0x161, 0x162, 0x16162]), np.array([5, 2, 2]))
    characters = np.arange(256)
    for context in (0x161, 0x17A):
        ngrams = [0x100 | characters, context << 8 | characters]
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_allows_unmatched_urls_when_training_data_has_one_class(spark):
    urls = [
        *generate_urls(BLOCK, "b.test", 20, 1),
        "http://casino.example/" + "x" * 300_000,
    ]
    unmatched_df = classify_urls(make_pages(spark, urls), TOPIC_RULES).filter(
        "rule IS NULL"
    )
    assert values(unmatched_df, "verdict", "block_probability", by="page_id") == [
        (ALLOW, 0.5)
    ]


@pytest.mark.parametrize("max_grams", [0, 600])
def test_ngram_broadcast_limit_does_not_change_probabilities(spark, max_grams):
    matched_urls = generate_urls(ALLOW, "a.test", 100, 1) + generate_urls(
        BLOCK, "b.test", 100, 2
    )
    unmatched_urls = [
        *generate_urls(ALLOW, "example", 9, 3),
        *generate_urls(BLOCK, "example", 9, 4),
        "x://é/",
        None,
    ]
    pages_df = make_pages(spark, matched_urls + unmatched_urls * 2)

    def predict_proba(model) -> list[float]:
        return values(
            classify_urls(pages_df, TOPIC_RULES, model),
            "block_probability",
            by="page_id",
        )

    actual = predict_proba(fit_url_model(pages_df, TOPIC_RULES, max_grams))
    assert actual == pytest.approx(
        predict_proba(fit_url_model(pages_df, TOPIC_RULES)), rel=1e-9
    )
