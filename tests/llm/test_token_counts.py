"""Test token counts against full-text encoding by the tokenizer libraries."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pubworks.llm import tokenizer as tokenizer_module
from pubworks.llm.batches import to_byte_buffers
from pubworks.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from pubworks.llm.token_counts import LengthTable, count_tokens, build_length_table
from pubworks.llm.tokenizer import Tokenizer
from tests.building import values
from tests.llm.corpora import collect_by_id, make_documents, generate_text

TOKENIZER_FILES = [COUNTING_TOKENIZER, PACKING_TOKENIZER, "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    "a",
    "The",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "▁",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "'s",
]
TEXT_FRAGMENTS += [
    "\u0301",
    "Σ",
    "7",
    "}",
    "語",
    "😀",
    "\x00",
    "\x1f",
    "<|endoftext|>",
    "<s>",
]


@cache
def library_and_own(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=path
        ).encode, Tokenizer.load(name)
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: model.encode(
        text, add_special_tokens=False
    ).ids, Tokenizer.load(name)


def encode_token_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    pre_tokens = tokenizer.splitter.split(pa.array(texts))
    packed, offsets = to_byte_buffers(tokenizer.encode(pre_tokens.column()))
    return [
        ids.view("<u4").tolist()
        for ids in np.split(packed, offsets[pre_tokens.offsets[1:-1]])
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_pre_token_ids_match_full_text_encoding(name, texts):
    encode, tokenizer = library_and_own(name)
    assert tokenizer.splitter.separators
    assert encode_token_ids(tokenizer, texts) == [encode(text) for text in texts]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "CACHE_ENTRIES", 10)
    encode, tokenizer = library_and_own(COUNTING_TOKENIZER)
    for seed in (1, 2, 1, 3, 4, 1):
        assert encode_token_ids(tokenizer, [generate_text(seed)]) == [
            encode(generate_text(seed))
        ]


def test_counts_match_reference_tokenizer(spark, corpus):
    data_dir, texts = corpus(
        generate_text(1, 30_000), "a " * 4095 + "a", "a " * 4096, "x" * 5000
    )
    encode, _ = library_and_own(COUNTING_TOKENIZER)
    actual = collect_by_id(token_counts(spark, data_dir))
    for doc_id, text in enumerate(texts):
        n_tokens = len(encode(text))
        assert (*actual[doc_id].values(),) == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 4096,
        )


def test_length_table_distinguishes_keys_with_common_prefix(piece_tokenizer):
    table = LengthTable.of(pa.array([b"abcdefghijklmno"]), piece_tokenizer)
    keys = [
        b"abcdefghijklmno",
        b"abcdefghijklmnop",
        b"abcdefghijklmn",
        b"abcdefghijklmno\0",
        b"",
    ]
    data, offsets = to_byte_buffers(pa.array(keys))
    assert table.probe(data, offsets[:-1], offsets[1:])[1].tolist() == [1, 2, 3, 4]


def test_small_length_table_keeps_frequent_words_and_counts_without_shuffle(
    spark, piece_tokenizer, capsys
):
    texts = [generate_text(seed, 30) + " common" * 30 for seed in range(40)]
    docs_df = make_documents(spark, texts)
    table = build_length_table(docs_df, piece_tokenizer, capacity=4)
    data, offsets = to_byte_buffers(pa.array(["common", "unheard"]))
    assert table.probe(data, offsets[:-1], offsets[1:])[1].tolist() == [1]

    counts_df = count_tokens(docs_df, piece_tokenizer, table)
    encode, _ = library_and_own(COUNTING_TOKENIZER)
    assert values(counts_df, "n_tokens", by="doc_id") == [
        len(encode(text)) for text in texts
    ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
