"""Ingest vendor exports into typed tables and validate them before merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_list, sort_array

from pubworks.operators.joins import lookup
from pubworks.plans import attention, curation
from pubworks.plans.merge import PUBLICATION_KEY, append_subtitles
from pubworks.sources.readers import read_clean, read_table
from pubworks.sources.schemas import ATTENTION, EXPORT
from pubworks.sources.stores import VersionedTable
from pubworks.sources.writers import Output
from pubworks.workspace import materialize


def ingest_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Decode the profile export and append subtitles to titles. Writes `export`."""
    df = append_subtitles(read_clean(spark, export, EXPORT))
    return Output(spark, output, [export]).publish("export", df)


def ingest_attention(spark: SparkSession, metrics: str, output: str) -> DataFrame:
    """Load attention tracker exports, dropping columns not in the schema. Writes `attention`."""
    df = read_clean(spark, metrics, ATTENTION).select(*ATTENTION.types)
    return Output(spark, output, [metrics]).table("attention", df)


def validate_export(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Report the rule violations for each export row. Writes `accepted` and `quarantined`."""
    df = read_table(spark, export, EXPORT, PUBLICATION_KEY)
    violations = materialize(curation.export_findings(df))
    reasons_col = array_join(sort_array(collect_list("rule_name")), ", ").alias(
        "reasons"
    )
    reasons = violations.filter("quarantined").groupBy("row_id").agg(reasons_col)

    writer = Output(spark, output, [export])
    is_unlinkable = curation.is_unlinkable()
    writer.table("quarantined", lookup(df.filter(is_unlinkable), reasons, ["row_id"]))
    writer.table("accepted", df.filter(~is_unlinkable))
    return violations


def load_attention_history(spark: SparkSession, metrics: str, store: str) -> DataFrame:
    """Merge exports, in any order, into the `observations` table and rebuild `history`."""
    table = VersionedTable(spark, f"{store}/observations")
    existing = table.read() if table.versions() else None
    incoming = read_table(spark, metrics, ATTENTION, ["exported_at"])
    observations = table.commit(attention.build_observations(incoming, existing))
    return VersionedTable(spark, f"{store}/history").commit(
        attention.build_metric_history(observations)
    )
