"""Shared tokenizer and data directory fixtures for the corpus tests."""

import pytest

from pubworks.llm import frames
from pubworks.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from pubworks.llm.tokenizer import Tokenizer
from tests.building import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    write_data_dir,
    load_texts,
)


@pytest.fixture(scope="session")
def piece_tokenizer():
    return Tokenizer.load(COUNTING_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.load(PACKING_TOKENIZER)


@pytest.fixture
def large_results(spark, monkeypatch):
    """Simulate a large corpus by treating every result table as too large to broadcast."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def corpus(spark, tables, tmp_path):
    """Return a factory that writes generated, edge-case and extra texts to a data directory."""

    def make_corpus(*texts: str) -> tuple[str, list[str]]:
        texts = [
            *load_texts(spark, tables("sf0.001")).values(),
            *EDGE_CASE_TEXTS,
            *texts,
        ]
        return write_data_dir(tmp_path, documents=make_documents(spark, texts)), [
            text or "" for text in texts
        ]

    return make_corpus
