"""Test quality rules against a pure-Python reference and labelled documents."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from pubworks.llm.quality import Threshold, drop_low_quality, evaluate_quality
from pubworks.llm.queries import load, quality_verdicts
from tests.building import values
from tests.llm.corpora import collect_by_id, make_documents, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words),
    }


def test_counts_match_reference(spark, corpus):
    half_repeated = (
        f"{generate_text(1, 25)} x {generate_text(1, 25)} {generate_text(2, 49)}"
    )
    data_dir, texts = corpus("a a a a", "a b c a b c", "a\n a\na\n\n\n", half_repeated)
    actual = collect_by_id(quality_verdicts(spark, data_dir))
    for doc_id, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (actual[doc_id]["kept"] and expected["base_failed"])


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 10) for seed in range(8)]
    cases = {
        "": generate_text(1),
        "n_words": generate_text(1, 49),
        "symbol_ratio": generate_text(1).replace(" ", "# "),
        "upper_case_line_ratio": generate_text(1).upper(),
        "stop_word_ratio": " ".join(f"item{n}" for n in range(60)),
        "mean_word_length": " ".join(f"the {n:030}" for n in range(40)),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}..." for line in lines),
        "dup_line_ratio": generate_text(1, 150).replace("\n", " ") + "\nmenu" * 9,
        "repeat_word_ratio": " ".join([generate_text(1, 10)] * 8),
    }
    result_df = evaluate_quality(make_documents(spark, list(cases.values())))
    assert [
        ",".join(failed) for failed in values(result_df, "failed", by="doc_id")
    ] == list(cases)


def test_verdicts_agree_with_quality_labels(spark, tables):
    verdicts_df = quality_verdicts(spark, tables("sf0.01"))
    labelled_df = verdicts_df.join(load(spark, tables("sf0.01"), "labels"), "doc_id")
    by_quality = labelled_df.filter("quality = 0 OR NOT base_failed").groupBy("quality")
    pass_rates = dict(by_quality.agg(avg(col("kept").cast("int"))).collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_stop_word_rule_skips_unsupported_languages(spark):
    docs_df = make_documents(spark, [" ".join(f"sana{n}" for n in range(60))])
    assert drop_low_quality(docs_df).count() == 0
    assert drop_low_quality(docs_df.withColumn("lang", lit("fi"))).count() == 1


def test_custom_thresholds_are_inclusive_and_reject_unknown_metrics(spark):
    docs_df = make_documents(spark, ["a", "a b", "a b c", "a b c d"])
    filtered_df = drop_low_quality(docs_df, [Threshold("n_words", low=2, high=3)])
    assert values(filtered_df, "doc_id", by="doc_id") == [1, 2]
    with pytest.raises(ValueError, match="n_commas"):
        evaluate_quality(docs_df, [Threshold("n_commas", high=1)])


def test_plan_has_no_shuffle_udf_or_explode(spark, tables, capsys):
    quality_verdicts(spark, tables("sf0.001")).explain()
    assert not re.search("Exchange|Python|Arrow|Generate", capsys.readouterr().out)
