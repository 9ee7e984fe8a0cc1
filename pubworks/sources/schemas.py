"""Input schemas: column types, required columns and vendor header mappings."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Audit columns added to output rows. They apply only to the run that wrote them, so readers drop
# them. The reserved prefix avoids collisions with user columns such as `Origin` or `Outcome`.
AUDIT_COLUMN_PREFIX = "pubworks_"
AUDIT_COLUMNS = (
    ORIGIN,
    OUTCOME,
    CHANGED,
    BLANKED,
    NEWLY_HIDDEN,
    ENTRY_ID,
    N_KEYWORDS,
) = tuple(
    AUDIT_COLUMN_PREFIX + name
    for name in "origin outcome changed blanked newly_hidden entry_id n_keywords".split()
)


@dataclass(frozen=True)
class TableSchema:
    """The declared schema of an input table. Columns not in `types` are passed through unchanged.

    `order` is the unique column that defines row order. When a job's output is read back as
    input, its `renumbered_as` column replaces the order column. If `first_column` is set, only
    the input's first column is read, aliased to that name.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    encoding: str = "utf-8"
    order: str = "row_id"
    has_markers: bool = True
    renumbered_as: str | None = None
    first_column: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def path(self, data_dir: str) -> str:
        """Return this table's path under `data_dir`, which holds one Parquet table per input."""
        return f"{data_dir}/{self.name}.parquet"


def _parse_column_types(column_spec: str) -> dict[str, str]:
    """Parse `name type, name, ...` into a name-to-type mapping. Types default to string."""
    columns = (column.strip().partition(" ") for column in column_spec.split(","))
    return {name: dtype or "string" for name, _, dtype in columns}


METRIC_TYPES = _parse_column_types(
    "news_mentions bigint, x_mentions bigint, readers bigint, citations bigint, "
    "attention_score double"
)
METRICS = tuple(METRIC_TYPES)

# Header-to-column mappings for vendor exports and manually maintained spreadsheets.
PUBLICATION_HEADERS = {
    "Name": "author_name",
    "Title": "title",
    "Subtitle": "subtitle",
    "Journal": "journal",
    "Year": "pub_year",
    "Type": "pub_type",
    "DOI": "doi",
    "Abstract": "abstract",
    "Keywords": "keywords",
    "Article Affiliation": "affiliation",
    "ORCID": "orcid",
    "Scopus ID": "scopus_id",
}
ATTENTION_HEADERS = {
    "Title": "title",
    "Authors at my Institution": "institution_authors",
    "Publication Date": "publication_date",
    "DOI": "doi",
    "Journal/Collection Title": "journal_title",
    "News mentions": "news_mentions",
    "X mentions": "x_mentions",
    "Number of Mendeley readers": "readers",
    "Number of Dimensions citations": "citations",
    "Altmetric Attention Score": "attention_score",
}
CURATION_HEADERS = {
    "CleanTitle": "clean_title",
    "CLEAN_DATA_FLAG": "clean_flag",
    "HIDE_ROW": "hide_row",
}
DASHBOARD_HEADERS = {"Article Index": "article_index", "Keyword": "keyword"}
ROSTER_HEADERS = {
    "FIRST, MIDDLE NAME(S)": "given_names",
    "LAST NAME": "last_name",
    "Full Name": "listed_name",
    "ORCID ID#": "orcid",
    "SCOPUS ID": "scopus_id",
}

EXPORT = TableSchema(
    "elements_export",
    _parse_column_types(
        "row_id bigint, exported_at timestamp, author_name, title, subtitle, journal, "
        "pub_year int, pub_type, doi, abstract, keywords"
    ),
    required=("title",),
    headers=PUBLICATION_HEADERS,
    encoding="cp1252",
)
INGESTED_EXPORT = replace(EXPORT, encoding="utf-8")
MASTER = TableSchema(
    "pub_master",
    _parse_column_types(
        "row_id bigint, author_name, title, journal, pub_year int, pub_type, doi, abstract, "
        "keywords, affiliation, orcid, scopus_id, institution_authors, publication_date"
    )
    | METRIC_TYPES
    | _parse_column_types("clean_title, clean_flag int, hide_row int"),
    required=("title",),
    headers=PUBLICATION_HEADERS
    | ATTENTION_HEADERS
    | CURATION_HEADERS
    | DASHBOARD_HEADERS,
    renumbered_as="article_index",
)
ATTENTION = TableSchema(
    "attention_export",
    _parse_column_types(
        "row_id bigint, exported_at timestamp, title, institution_authors, publication_date, "
        "doi, journal_title"
    )
    | METRIC_TYPES,
    required=tuple(ATTENTION_HEADERS.values()),
    headers=ATTENTION_HEADERS,
    encoding="cp1252",
)
ROSTER = TableSchema(
    "faculty_roster",
    _parse_column_types(
        "row_id bigint, given_names, last_name, listed_name, orcid, scopus_id"
    ),
    required=(),
    headers=ROSTER_HEADERS | {"full_name": "listed_name"},
)
PUBMED = TableSchema(
    "pubmed_export",
    _parse_column_types(
        "row_id bigint, full_name, title, journal, pub_year, doi, keywords"
    ),
    required=("full_name", "title", "pub_year"),
    headers=PUBLICATION_HEADERS | {"Full Name": "full_name"},
)
ORCID = TableSchema(
    "orcid_export",
    _parse_column_types(
        "row_id bigint, title, author, journal_title, pub_year, keywords"
    ),
    required=("title", "author", "pub_year"),
    headers={"year": "pub_year"},
)
SCOPUS = TableSchema(
    "scopus_export",
    _parse_column_types(
        "row_id bigint, author_name, orcid, scopus_id, title, affiliation, journal, pub_year, "
        "pub_type, doi, keywords, abstract"
    ),
    required=("title", "affiliation", "orcid", "scopus_id", "abstract"),
    headers=PUBLICATION_HEADERS,
)
SCHOLAR = TableSchema(
    "scholar_export",
    _parse_column_types(
        "row_id bigint, author_name, scholar_id, title, pub_year int, venue, keywords"
    ),
    required=("author_name", "title", "pub_year"),
    headers=PUBLICATION_HEADERS | {"Author ID": "scholar_id", "Venue": "venue"},
)
RESPONSES = TableSchema(
    "api_responses",
    _parse_column_types(
        "response_id bigint, endpoint, request_key, page_no int, attempt int, "
        "fetched_at timestamp, http_status int, body"
    ),
    required=("response_id", "endpoint", "request_key", "http_status", "body"),
    order="response_id",
    has_markers=False,
)
REPLIES = TableSchema(
    "model_replies",
    _parse_column_types(
        "reply_id bigint, task, title, abstract, attempt int, replied_at timestamp, "
        "http_status int, reply"
    ),
    required=("reply_id", "task", "title", "abstract", "http_status", "reply"),
    order="reply_id",
    has_markers=False,
)
HEADINGS = TableSchema(
    "vocab_lines",
    _parse_column_types("line_no bigint, line_text"),
    required=("line_text",),
    order="line_no",
    has_markers=False,
)
CATEGORIES = TableSchema(
    "vocab_categories",
    _parse_column_types("row_id bigint, term, category"),
    required=("term", "category"),
    headers={"MeSH": "term", "Category": "category"},
    has_markers=False,
)
KEYWORD_LIST = TableSchema(
    "keyword_list",
    _parse_column_types("row_id bigint, keywords"),
    required=("keywords",),
    headers={"Keywords": "keywords", "Keyword": "keywords", "keyword": "keywords"},
)
HIDE_LIST = TableSchema(
    "hide_list",
    _parse_column_types("row_id bigint, doi, title"),
    required=(),
    headers=PUBLICATION_HEADERS,
)
NAME_LIST = TableSchema(
    "name_list",
    _parse_column_types("row_id bigint, listed_name"),
    required=(),
    has_markers=False,
    first_column="listed_name",
)
DOCUMENTS = TableSchema(
    "documents",
    _parse_column_types("doc_id bigint, text"),
    required=("text",),
    order="doc_id",
    has_markers=False,
)


@dataclass(frozen=True)
class CsvLayout:
    """The layout of a dashboard CSV file: an ordered header-to-column mapping and sort keys.

    Rows are sorted by the `order` columns present in the DataFrame. Sort columns are written only
    if they are mapped to a header. Any other columns are appended after the mapped ones.
    """

    headers: Mapping[str, str]
    order: tuple[str, ...] = ()


def _build_header_mapping(
    names: str | Mapping[str, str], headers: Mapping[str, str]
) -> dict[str, str]:
    column_to_header = {name: header for header, name in headers.items()}
    names = names.split() if isinstance(names, str) else names
    return {column_to_header[name]: name for name in names if name in column_to_header}


MASTER_LAYOUT = CsvLayout(
    _build_header_mapping(MASTER.types, MASTER.headers),
    order=("article_index", "row_id"),
)
KEYWORDS_LAYOUT = CsvLayout(
    _build_header_mapping("article_index title keyword", MASTER.headers),
    order=("article_index", "keyword_no"),
)
DATASET_LAYOUT = CsvLayout(
    _build_header_mapping(
        "author_name title pub_year journal pub_type keywords abstract doi affiliation orcid "
        "scopus_id",
        PUBLICATION_HEADERS,
    )
    | {"Google Scholar ID": "scholar_id", "standardized_name": "standardized_name"}
)
CATEGORIES_LAYOUT = CsvLayout(
    {"Category": "category", "Count": "n_keywords"}, order=("place",)
)
NAMES_LAYOUT = CsvLayout(
    {"Full Name": "full_name", "Formatted Name": "formatted_name"},
    order=("site", "page_no", "name_no"),
)
PAPERS_LAYOUT = CsvLayout(
    _build_header_mapping(
        "author_name scholar_id title pub_year venue", SCHOLAR.headers
    ),
    order=("line_index", "paper_no"),
)
