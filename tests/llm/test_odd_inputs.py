"""Test operators on empty tables, nulls, duplicate rows and conflicting column names."""

import pytest

from pubworks.llm.credentials import find_secrets
from pubworks.llm.neighbours import build_index, search
from pubworks.llm.quality import evaluate_quality
from pubworks.llm.tokenizer import Tokenizer
from tests.building import make_df, values
from tests.llm.corpora import DOCUMENTS, with_conflicting_columns


def test_vector_search_handles_conflicting_columns_and_empty_inputs(spark):
    schema = "vec_id long, embedding array<float>"
    df = with_conflicting_columns(make_df(spark, schema, [(0, [1.0]), (1, [2.0])]))
    index = build_index(df)
    empty_df = make_df(spark, schema, [])
    assert values(search(index, df, 5), "vec_id", "score", by="query_id") == [
        (1, 1.0),
        (0, 1.0),
    ]
    assert search(index, empty_df, 5).collect() == []
    assert search(build_index(empty_df), df, 5).collect() == []
