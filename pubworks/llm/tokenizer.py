"""Encode texts one pre-token at a time, with the same ids as the tokenizer gives the whole text.

Most tokenizers never merge across the gap between two words. Cutting a text at such gaps gives
pre-tokens that recur all over a corpus, so that each worker encodes most of them only once.
"""

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from pubworks.llm.batches import (
    from_byte_buffers,
    slice_bytes,
    to_byte_buffers,
    factorize,
)

# A worker's cache of this many pre-tokens takes about 60 MB.
CACHE_ENTRIES = 1_500_000
_LONGEST_CACHED = 32
_MOST_CHUNKS = 1024

_SAMPLE_TEXTS = (
    "It's a  test, isn't it ?\nYes:\n\n  3.14 \n (x)\ty \r\nz ",
    " état \u0301 ΟΔΟΣ 語 の\u3000 a\u00a0 b▁ c ▁d\n 're <s> <|endoftext|> e  ",
    "a\nb\n",
)

Encode = Callable[[list[str]], Sequence[Sequence[int]]]


class PreTokens(NamedTuple):
    """Where the pre-tokens lie in `data`, and by `offsets` which of them make up each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def column(self, chosen: np.ndarray | slice = slice(None)) -> pa.Array:
        """The bytes of the chosen pre-tokens."""
        return slice_bytes(self.data, self.starts[chosen], self.ends[chosen])


@dataclass(frozen=True)
class Splitter:
    """Cuts at each of the `separators` that follows a word and does not end the text.

    The separator begins the next pre-token, unless the tokenizer ignores or supplies it anyway.
    """

    separators: bytes
    drops_separator: bool

    def split(self, texts: pa.Array) -> PreTokens:
        """The pre-tokens of texts without nulls. An empty text has one, which is empty."""
        data, offsets = to_byte_buffers(texts)
        is_cut = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            is_cut[:-1] |= data == separator
        # All Unicode white space beyond ASCII, and SentencePiece's own, has these lead bytes.
        is_cut[1:] &= data > 0x20
        is_cut[2:] &= data[:-1] != 0xC2
        is_cut[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_cut[offsets] = is_cut[offsets - 1] = False

        cuts = np.flatnonzero(is_cut)
        n_before = np.searchsorted(cuts, offsets)
        starts = np.insert(cuts + self.drops_separator, n_before[:-1], offsets[:-1])
        ends = np.insert(cuts, n_before[1:], offsets[1:])
        return PreTokens(data, starts, ends, n_before + np.arange(len(offsets)))

    def preserves(self, encode: Encode, texts: list[str]) -> bool:
        """Whether the pre-tokens of these texts get the same ids as the texts."""
        pieces = self.split(pa.array(texts)).column().cast(pa.string()).to_pylist()
        return list(chain(*encode(pieces))) == list(chain(*encode(texts)))


# From the finest to the one that never cuts, and so suits every tokenizer.
_SPLITTERS = (
    Splitter(b" \n", drops_separator=True),
    Splitter(b" \n", drops_separator=False),
    Splitter(b" ", drops_separator=True),
    Splitter(b" ", drops_separator=False),
    Splitter(b"", drops_separator=False),
)


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece `.model` or a `tokenizers` `.json` file, which travels with the tasks."""

    suffix: str
    content: bytes
    splitter: Splitter

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Read a file from `folder`, by default `$TOKENIZER_DIR`, and find how to cut its texts.

        A way of cutting is tried on awkward samples and on every vocabulary entry that spans a gap.
        """
        path = Path(
            os.environ.get("TOKENIZER_DIR", "") if folder is None else folder, name
        )
        content = path.read_bytes()
        encode, entries = _load_tokenizer(path.suffix, content)
        spanning = [f"{entry}x" for entry in entries() if re.search(r"\S\s", entry)]
        trials = [*_SAMPLE_TEXTS, *spanning]
        splitter = next(each for each in _SPLITTERS if each.preserves(encode, trials))
        return cls(path.suffix, content, splitter)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Each pre-token's ids as little-endian unsigned 32-bit numbers, through the cache."""
        numbers, distinct = factorize(pre_tokens)
        return _worker_cache(self).encode(distinct).take(numbers)


class _Cache:
    """The ids of the pre-tokens that were encoded last, one Arrow chunk for each call."""

    def __init__(self, encode: Encode):
        self._encode = encode
        self._entries = pa.schema(
            {"key": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def encode(self, distinct: pa.Array) -> pa.Array:
        asked_as = pc.index_in(self._entries["key"], distinct)
        known = self._entries["ids"].filter(asked_as.is_valid())
        hits = asked_as.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct)), hits)
        keys = distinct.take(misses)
        fresh = self._encode_afresh(keys)

        is_short = pc.less_equal(pc.binary_length(keys), _LONGEST_CACHED)
        added = pa.table({"key": keys, "ids": fresh}).filter(is_short)
        self._entries = pa.concat_tables([added, self._entries])[:CACHE_ENTRIES]
        if self._entries["key"].num_chunks > _MOST_CHUNKS:
            self._entries = self._entries.combine_chunks()
        return pa.concat_arrays([*known.chunks, fresh]).take(
            np.argsort(np.r_[hits, misses])
        )

    def _encode_afresh(self, pre_tokens: pa.Array) -> pa.Array:
        texts = [
            raw.decode(errors="replace")
            for raw in pre_tokens.to_numpy(zero_copy_only=False)
        ]
        lists = pa.array(self._encode(texts), pa.large_list(pa.uint32()))
        return from_byte_buffers(
            lists.values.to_numpy().astype("<u4"), 4 * lists.offsets.to_numpy()
        )


@lru_cache(maxsize=1)
def _worker_cache(tokenizer: Tokenizer) -> _Cache:
    return _Cache(_load_tokenizer(tokenizer.suffix, tokenizer.content)[0])


def _load_tokenizer(
    suffix: str, content: bytes
) -> tuple[Encode, Callable[[], list[str]]]:
    """Functions that encode texts on one thread, and that spell out the vocabulary."""
    if suffix == ".model":
        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return (
            lambda texts: pieces.encode(texts, num_threads=1),
            lambda: [pieces.decode([number]) for number in range(len(pieces))],
        )
    if suffix != ".json":
        raise ValueError(f"A tokenizer file ends in .model or .json, not in {suffix!r}")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return (
        lambda texts: [
            model.encode(text, add_special_tokens=False).ids for text in texts
        ],
        lambda: [model.decode([number]) for number in range(model.get_vocab_size())],
    )
