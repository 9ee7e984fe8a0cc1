"""Convert raw documents into a packed training sequence layout.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in
`spark.checkpoint.dir`, so executor loss never causes a completed stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pubworks.llm.frames import text_or_empty
from pubworks.llm.mixing import mix_sources
from pubworks.llm.near_duplicates import drop_near_duplicates
from pubworks.llm.personal_data import sanitize
from pubworks.llm.quality import drop_low_quality
from pubworks.llm.queries import MIXTURE, load, packing_layout
from pubworks.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def scrub_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and the terms that disclose it, keeping all documents.

    `n_chars` is adjusted by the change in text length.
    """
    n_chars = col("n_chars")
    length = F.length(text_or_empty())
    scrubbed = sanitize(docs.withColumn("n_chars", n_chars - length))
    return scrubbed.withColumn("n_chars", n_chars + length)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to `MIXTURE`, emitting zero, one or two copies of each."""
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and its position in that sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", scrub_personal_data),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
