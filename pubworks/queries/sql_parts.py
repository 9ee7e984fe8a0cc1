"""DuckDB SQL fragments shared across queries."""

from pubworks.operators.columns import MISSING_MARKERS
from pubworks.sources.schemas import EXPORT, MASTER, TableSchema

SPACE = r"\t-\r\x{85}\p{Z}"
MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
METRIC_LIST = "news_mentions, x_mentions, readers, citations, attention_score"


def trim(text: str) -> str:
    """Build an expression that strips leading and trailing whitespace from `text`."""
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def is_blank(text: str) -> str:
    """Build a predicate that checks whether `text` is null, empty or only whitespace."""
    return f"(coalesce({trim(text)}, '') = '')"


def is_nan(number: str) -> str:
    """Build a NaN check. DuckDB can optimize `isnan` away because Parquet statistics omit NaN."""
    return f"({number}::VARCHAR LIKE '%nan')"


def words(text: str) -> str:
    """Build an expression that tokenizes `text` on whitespace."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def before_comma(text: str) -> str:
    """Build an expression for the substring of `text` before the first comma."""
    return f"string_split({text}, ',')[1]"


def split_trimmed(text: str, pattern: str) -> str:
    """Build an expression that splits `text` on a regex into trimmed, non-empty tokens."""
    trimmed = f"[{trim('raw')} FOR raw IN regexp_split_to_array({text}, '{pattern}')]"
    return f"list_filter({trimmed}, lambda piece: piece <> '')"


def normalized_words(text: str) -> str:
    """Build an expression that splits `text` into lowercase alphanumeric tokens."""
    return rf"[lower(run) FOR run IN regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+')]"


def doi_key(doi: str = "doi") -> str:
    """Build an expression that extracts and lowercases a DOI, or yields null if there is none."""
    return rf"nullif(lower(regexp_extract({doi}, '10\.[0-9]+/[^{SPACE}]+')), '')"


def person_key(name: str) -> str:
    """Build a join key from the lowercased first and last words of `name` before any comma."""
    tokens = words(before_comma(name))
    return (
        f"lower(if(len({tokens}) > 1, {tokens}[1] || ' ' || {tokens}[-1], {tokens}[1]))"
    )


def annotator_terms(reply: str) -> str:
    """Build an expression for the lines in an annotator reply's first complete MeSH term block."""
    block = f"regexp_extract({reply}, '(?s)-- MeSH Terms --(.*?)--', 1)"
    return split_trimmed(block, r"[\n-\r\x{85}\x{2028}\x{2029}]")


def first(source: str, keys: str, order_by: str = "row_id") -> str:
    """Build a subquery that deduplicates `source` on `keys`, keeping the first row by `order_by`."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1)"


def null_safe_equal(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition between two relations on comma-separated `columns`."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def markers_to_null(table: TableSchema) -> str:
    """Build a subquery that replaces the table's missing-value markers with null."""
    predicates = {"string": f"{{}} IN ({MARKERS})", "double": is_nan("{}")}
    replacements = ", ".join(
        f"if({predicates[dtype].format(name)}, NULL, {name}) AS {name}"
        for name, dtype in table.types.items()
        if dtype in predicates
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table.name})"


def split_keywords(source: str, column: str = "keywords", key: str = "row_id") -> str:
    """Build a subquery that explodes `source` into one row per `keyword`, indexed by `piece_no`."""
    return f"""(
        SELECT *, if(is_number OR NOT after_number, piece, previous || ',' || piece) AS keyword
        FROM (
            SELECT *, regexp_full_match(piece, '[0-9]+') AS is_number,
                lag(piece, 1, '') OVER cell AS previous,
                regexp_full_match(previous, '[0-9]+') AS after_number,
                lead(piece) OVER cell IS NULL AS is_last
            FROM (
                SELECT *, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
                FROM (SELECT *, {split_trimmed(column, ",")} AS parts FROM {source}))
            WINDOW cell AS (PARTITION BY {key} ORDER BY piece_no))
        WHERE is_last OR NOT is_number)"""


def normalized_keywords(
    source: str, column: str = "keywords", key: str = "row_id"
) -> str:
    """Build a `split_keywords` subquery with keywords lowercased and outcome markers removed."""
    return f"""(
        SELECT * REPLACE (lower(keyword) AS keyword) FROM {split_keywords(source, column, key)}
        WHERE lower(keyword) NOT IN ('!error', 'na'))"""


def distinct_keywords(
    source: str, column: str = "keywords", key: str = "row_id"
) -> str:
    """Build a `normalized_keywords` subquery with keywords deduplicated per source row."""
    return first(
        normalized_keywords(source, column, key), f"{key}, keyword", "piece_no"
    )


def with_document(source: str) -> str:
    """Build a subquery that parses each response body into `doc`, null if not a JSON object."""
    return f"(SELECT *, if(try(json_type(body)) = 'OBJECT', body, NULL)::JSON AS doc FROM {source})"


def latest_documents(endpoint: str) -> str:
    """Build a subquery for each request's latest successful response, if its body parses."""
    successes = f"api_responses WHERE endpoint = '{endpoint}' AND http_status = 200"
    latest = first(successes, "request_key", "response_id DESC")
    return f"(FROM {with_document(latest)} WHERE doc IS NOT NULL)"


def items(
    source: str,
    json_path: str,
    index_col: str,
    json_col: str = "doc",
    item_col: str = "item",
) -> str:
    """Build a subquery that explodes a JSON array into `item_col` and a 0-based `index_col`."""
    return f"""(
        SELECT * EXCLUDE (listed), unnest(listed) AS {item_col},
            (generate_subscripts(listed, 1) - 1)::INTEGER AS {index_col}
        FROM (SELECT *, json_extract({json_col}, '{json_path}[*]') AS listed FROM {source}))"""


VISIBLE_ROWS = "(FROM pub_master WHERE hide_row IS DISTINCT FROM 1)"
ARTICLES = first(f"{VISIBLE_ROWS} WHERE title IS NOT NULL", "title")
PUBLICATIONS = first(
    f"{VISIBLE_ROWS} WHERE author_name IS NOT NULL AND title IS NOT NULL",
    "author_name, title",
)
CLEAN_MASTER = markers_to_null(MASTER)
INGESTED_EXPORT = f"""(
    SELECT * EXCLUDE (subtitle) REPLACE ({trim("title")} || if(
        lower({trim("subtitle")}) NOT IN ('', 'nan'), ': ' || {trim("subtitle")}, '') AS title)
    FROM {markers_to_null(EXPORT)})"""
LISTINGS = f"""(
    SELECT line_no, {trim("line_text")} AS term, lead(term) OVER (ORDER BY line_no) AS code
    FROM vocab_lines WHERE term <> ''
    QUALIFY row_number() OVER (ORDER BY line_no) % 2 = 1 AND code IS NOT NULL)"""
RECORD_ID = """nullif(string_split(item ->> '$."dc:identifier"', ':')[2], '')"""
SEARCH_ENTRIES = '$."search-results".entry'
ABSTRACT_HEAD = '$."abstracts-retrieval-response".item.bibrecord.head'
