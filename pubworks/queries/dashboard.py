"""Query that exports the dashboard files and summarizes their contents."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs.dashboard import export_dashboard
from pubworks.queries import sql_parts as sql
from pubworks.queries.consolidation import SOURCES_CONSOLIDATE_SQL
from pubworks.queries.inputs import table_paths
from pubworks.queries.keywords import ARTICLE_KEYWORDS_SQL
from pubworks.queries.vocabulary import CATEGORY_REPORT_SQL
from pubworks.sources import schemas
from pubworks.sources.schemas import CATEGORIES, MASTER, PUBMED, SCHOLAR, SCOPUS
from pubworks.workspace import new_temp_path


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four dashboard CSV files and return total and non-empty counts per column."""
    inputs = table_paths(data_dir, MASTER, PUBMED, SCOPUS, SCHOLAR, CATEGORIES)
    return export_dashboard(spark, *inputs, new_temp_path(spark, "dashboard"))


def _filled_cells_sql(name: str, layout: schemas.CsvLayout, rows: str) -> str:
    counts = ", ".join(
        f"count(nullif({column}::VARCHAR, ''))" for column in layout.headers.values()
    )
    return f"""
        SELECT '{name}' AS output_name, unnest(range({len(layout.headers)}))::INTEGER AS column_no,
            unnest({list(layout.headers)}) AS header, n_records, unnest(filled) AS n_filled
        FROM (SELECT count(*) AS n_records, [{counts}] AS filled FROM ({rows}))"""


DASHBOARD_EXPORT_SQL = " UNION ALL ".join(
    [
        _filled_cells_sql("master", schemas.MASTER_LAYOUT, sql.CLEAN_MASTER),
        _filled_cells_sql("keywords", schemas.KEYWORDS_LAYOUT, ARTICLE_KEYWORDS_SQL),
        _filled_cells_sql("dataset", schemas.DATASET_LAYOUT, SOURCES_CONSOLIDATE_SQL),
        _filled_cells_sql("categories", schemas.CATEGORIES_LAYOUT, CATEGORY_REPORT_SQL),
    ]
)
