"""Small test corpora. All words, addresses and keys are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "\ufeffmark 😀 𝔘𝔫𝔦 e\u0301 ΟΔΟΣ İstanbul \u00a0 \u2028 語の並び ▁x \x00 nul",
    "line\r\nline\r\n\r\nline\nline\n",
    "<s> <|endoftext|> it's 3.14 </s>",
]

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo ür ña".split()
_FUNCTION_WORDS = "the of and to in that".split()


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate seeded random lines of synthetic words mixed with a few English stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return (word if position % 5 else rng.choice(_FUNCTION_WORDS)) + " \n"[
            position % 17 == 16
        ]

    return "".join(map(generate_word, range(n_words))).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts, ids=None, sources=None) -> DataFrame:
    """Build English documents from `texts`, by default with IDs from 0 and a single source."""
    ids = ids or range(len(texts))
    sources = sources or ["web"] * len(texts)
    lengths = [len(text or "") for text in texts]
    return make_df(
        spark, DOCUMENTS, zip(ids, texts, ["en"] * len(texts), sources, lengths)
    )


def write_data_dir(data_dir, **tables: DataFrame) -> str:
    """Write each table to `data_dir` as Parquet and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record[id_column]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def load_texts(spark: SparkSession, data_dir: str) -> dict[int, str]:
    """Load document texts keyed by ID, replacing nulls with empty strings."""
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    return {doc_id: row["text"] or "" for doc_id, row in collect_by_id(df).items()}


CONFLICTING_COLUMNS = (
    *(
        "_row",
        "_key_0",
        "digest",
        "size",
        "length",
        "block",
        "rate",
        "copies",
        "text_hash",
    ),
    *(
        "verdict",
        "kept",
        "n_tokens",
        "secrets",
        "personal_data",
        "class_id",
        "host",
        "vector",
    ),
    *("dimension", "offset", "piece", "a.b c"),
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal and output columns."""
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMNS})
