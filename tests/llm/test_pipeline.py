"""Test each stage of the corpus pipeline on deliberately dirty input."""

from collections import Counter

import pytest

import corpus_pipeline
from pubworks.workspace import materialize
from tests.building import make_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS,
    make_documents,
    replace_random_words,
    generate_text,
    write_data_dir,
    with_conflicting_columns,
)


def collect_stage_results(spark, docs_df) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, ""))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        results.append(result_df.collect())
    return results


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 100 + seed) for seed in range(40)]
    # The email address is fake.
    dirty_texts = [
        f"{generate_text(50)} a@b.example",
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 1),
        "spam " * 99,
        None,
    ]
    docs_df = make_documents(
        spark, clean_texts + dirty_texts, sources=["a", "b", None] * 15
    )
    filtered, deduplicated, redacted, mixed, packed = collect_stage_results(
        spark, docs_df
    )

    assert sorted(row.doc_id for row in filtered) == list(range(43))
    assert sorted(row.doc_id for row in deduplicated) == list(range(41))
    assert [row.text for row in sorted(redacted)] == [
        *clean_texts,
        f"{generate_text(50)} [EMAIL]",
    ]
    assert all(row.n_chars == len(row.text) for row in redacted)
    n_words = [sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.03)
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)

    end_to_end = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=docs_df)
    ).collect()
    assert sorted(row[:5] for row in end_to_end) == sorted(row[:5] for row in packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_handles_nulls_duplicates_and_conflicting_columns(spark, name, stage):
    duplicate_row = (1, generate_text(1), "en", "web", 9)
    rows = [
        (None,) * 5,
        duplicate_row,
        duplicate_row,
        (2, generate_text(2, 50_000), None, None, None),
        (3, "", "", "", 0),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS, rows))
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    actual_rows = result_df.collect()
    assert all(
        row[column] == "own" for row in actual_rows for column in CONFLICTING_COLUMNS
    )
    expected = {
        "quality_rules": {1: 2, 2: 1},
        "near_duplicates": {1: 1, 2: 1, 3: 1},
        "personal_data": {None: 1, 1: 2, 2: 1, 3: 1},
        "source_mixing": {1: 4, 2: 1},
    }
    assert Counter(row.doc_id for row in actual_rows) == expected[name]


def test_all_stages_handle_empty_input(spark):
    assert collect_stage_results(spark, make_df(spark, DOCUMENTS, [])) == [[]] * 5
