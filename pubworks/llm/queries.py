"""Predefined corpus queries, each applying one operator to a full table in a data directory.

They return counts and digests instead of text, so results are cheap to store and compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from pubworks.llm import credentials, neighbours, quality
from pubworks.llm.frames import text_or_empty
from pubworks.llm.mixing import MixtureConfig, cyclic_weights, plan_mixture
from pubworks.llm.near_duplicates import link_near_duplicates
from pubworks.llm.packing import chunk_documents, pack_chunks
from pubworks.llm.repeats import remove_repeats
from pubworks.llm.spans import Detector, count_kind, format_spans
from pubworks.llm.token_counts import count_tokens
from pubworks.llm.tokenizer import Tokenizer
from pubworks.llm.urls import ALLOW, BLOCK, Rule, classify_urls

MIXTURE = MixtureConfig(cyclic_weights([3, 1, 2]), budget=1.5, max_copies=2)
CONTEXT_LENGTH = 4096
END_OF_DOCUMENT = 1

# File names relative to `TOKENIZER_DIR`.
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

N_NEIGHBOURS = 5
QUERY_ID_STEP = 50


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    plan_df = plan_mixture(load(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "rate"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets and linked credential parts found in each document."""
    secrets_df = credentials.find_secrets(load(spark, data_dir, "documents"))
    summary_cols = _summarize_spans(
        col("secrets"), credentials.STRONG_DETECTORS, credentials.KINDS, by_kind=False
    )
    return secrets_df.select("doc_id", *summary_cols)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        load(spark, data_dir, "documents"), Tokenizer.load(COUNTING_TOKENIZER)
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit")
    return counts_df.select("doc_id", n_bytes, "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the trained models."""
    classified_df = classify_urls(
        load(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return link_near_duplicates(load(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest to each one whose id is divisible by 50."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, N_NEIGHBOURS)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(load(spark, data_dir, "documents"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack `docs` as in `sequence_packing`, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        docs, Tokenizer.load(PACKING_TOKENIZER), CONTEXT_LENGTH, END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_LENGTH
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the remainder."""
    deduped_df = remove_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, its failed rules, and whether it passes the filter."""
    quality_df = quality.evaluate_quality(load(spark, data_dir, "documents"))
    base_signals = lit([rule.signal for rule in quality.BASE_THRESHOLDS])
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed", base_signals).alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def _summarize_spans(
    spans: Column,
    base_detectors: Sequence[Detector],
    kinds: Sequence[str],
    by_kind: bool,
) -> list[Column]:
    """Return a count per base detector, a hash of their spans, and all spans as a string."""
    base_kinds = [detector.kind for detector in base_detectors]
    base_spans = F.filter(spans, lambda span: span.kind.isin(base_kinds))
    return [
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans, kinds, by_kind), 256).alias("base_sha256"),
        format_spans(spans, kinds, by_kind).alias("spans"),
    ]
