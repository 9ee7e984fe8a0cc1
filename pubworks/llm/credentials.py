"""Detect secrets in text, using proximity to confirm credential parts that are ambiguous alone.

A user name, a random-looking string or a server address is usually harmless, but together they
form a credential. Strong matches are always reported; weak matches only when an interval join
finds a complementary part nearby in the same scope (a block of consecutive non-blank lines).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pubworks.llm.expressions import let, prefix_scan
from pubworks.llm.frames import DOCUMENT_KEY, join_to_texts, wrap_with_key, unwrap, wrap
from pubworks.llm.spans import Detector, detect, replace_spans, with_previous_max_end
from pubworks.operators.joins import lookup
from pubworks.workspace import materialize

_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME = rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
_ASSIGNMENT_OPERATORS = (":", "=")


def _has_long_value(assignment: Column) -> Column:
    return assignment.rlike(rf"\A{_SECRET_NAME}+.{{6}}")


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


STRONG_DETECTORS = (
    Detector(
        "assign",
        rf"{_SECRET_NAME}[A-Za-z0-9+/_.=-]+",
        _has_long_value,
        _ASSIGNMENT_OPERATORS,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", needs=["AKIA"]),
    Detector("hex", r"[0-9a-f]{24,}"),
)

WEAK_DETECTORS = (
    Detector(
        "account",
        r"(?i)(?<![a-z])(?:user(?:_?name)?|uid|login|(?:client|account|app|key)_?s?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "passphrase",
        rf"""(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|auth){_ASSIGNMENT_PATTERN}[^\s"';,]{{3,}}""",
        needs=_ASSIGNMENT_OPERATORS,
    ),
    Detector(
        "random", r"(?<![\w+/-])[\w+/-]{20,}+={0,2}", _looks_random, tuple("0123456789")
    ),
    Detector(
        "endpoint",
        r"(?i)(?<![a-z])"
        r"(?:(?:postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?|s?ftp|ssh|s3)://"
        rf"|https?://api[.-]|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})"
        r"""[^\s"';,<>]{3,}""",
        needs=_ASSIGNMENT_OPERATORS,
    ),
)

KINDS = tuple(detector.kind for detector in (*STRONG_DETECTORS, *WEAK_DETECTORS))

# These kinds identify an account or endpoint. They and the secrets (all other kinds) confirm each other.
_CONTEXT_KINDS = ("access", "account", "endpoint")

_SCOPE_BREAK = Detector("break", r"\n[\x20\t\r]*+\n")
_FINDINGS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, is_strong: boolean>>"
)


def find_secrets(docs: DataFrame, max_gap: int = 200) -> DataFrame:
    """Add `secrets`: each text's detected spans (`start`, `end`, `kind`, `is_strong`), by start.

    Two parts are linked if they share a scope, do not overlap, and are at most `max_gap` characters
    apart. A weak match contained in another part is ignored. Only the offsets
    of parts are shuffled. A null or empty text has no spans. Rows are scanned independently, even
    if their `doc_id` is null or duplicated, and an existing `secrets` column is overwritten.
    """
    wrapped = wrap_with_key(docs)
    # An inner explode would get a size filter pushed down below it, scanning each text twice.
    detected = wrapped.select(
        *DOCUMENT_KEY, inline_outer(_detect_scoped_parts(col("text")))
    )
    parts = materialize(detected.filter(col("kind").isNotNull()).distinct())
    confirmed = parts.filter("is_strong").unionByName(
        _confirm_weak_parts(parts, max_gap)
    )
    finding = struct("start", "end", "kind", "is_strong")
    findings = materialize(
        confirmed.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_list(finding)).alias("secrets")
        )
    )
    joined = join_to_texts(wrapped, findings, DOCUMENT_KEY, 64 + 72 * size("secrets"))
    secrets = coalesce("secrets", array().cast(_FINDINGS_SCHEMA))
    return unwrap(joined.withColumn("secrets", secrets), "secrets")


def redact_secrets(
    docs: DataFrame, max_gap: int = 200, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with `mask`, preserving all rows and columns."""
    with_secrets = find_secrets(
        wrap(docs, doc_id=col("doc_id"), text=col("text")), max_gap
    )
    replacements = transform(
        "secrets", lambda span: span.withField("replacement", lit(mask))
    )
    return unwrap(
        with_secrets.withColumn("text", replace_spans(col("text"), replacements)),
        "text",
    )


def _detect_scoped_parts(text: Column) -> Column:
    """Return all strong and weak parts, each with the start offset of its `scope`."""
    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]

    def to_scoped_part(item: Column, scope: Column) -> Column:
        span = item.span
        is_strong = span.kind.isin(strong_kinds)
        part = (
            span.dropFields("value")
            .withField("is_strong", is_strong)
            .withField("scope", scope)
        )
        is_standalone = (span.kind != _SCOPE_BREAK.kind) & (span.end > item.reach)
        return when(is_strong | is_standalone, part)

    def assign_scopes(items: Column) -> Column:
        breaks = transform(
            items,
            lambda item: when(
                item.span.kind == _SCOPE_BREAK.kind, item.span.end
            ).otherwise(0),
        )
        return array_compact(
            zip_with(items, prefix_scan(breaks, greatest), to_scoped_part)
        )

    def sort_and_assign_scopes(parts: Column) -> Column:
        ordered = with_previous_max_end(concat(parts, _SCOPE_BREAK.find(text)))
        return when(size(parts) > 0, let(ordered, assign_scopes))

    return let(
        detect(text, (*STRONG_DETECTORS, *WEAK_DETECTORS)), sort_and_assign_scopes
    )


def _confirm_weak_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak parts that have a complementary part within `max_gap` characters.

    Offsets go into buckets about `max_gap` wide, which turns the interval join into an equi-join.
    Each bucket holds few parts, so the cost stays linear even for a text full of credentials.
    """
    bucket_width = max(max_gap, 32)
    is_context = col("kind").isin(*_CONTEXT_KINDS)

    def to_bucket(offset: Column) -> Column:
        return floor(offset / bucket_width)

    start, end = col("start"), col("end")
    bucket = explode(sequence(to_bucket(start - max_gap), to_bucket(end + max_gap)))
    weak_parts = parts.filter("NOT is_strong").select(
        "*", bucket.alias("cell"), is_context.alias("side")
    )
    partners = parts.select(
        *DOCUMENT_KEY,
        "scope",
        explode(array_distinct(array(to_bucket(start), to_bucket(end)))).alias("cell"),
        (~is_context).alias("side"),
        start.alias("partner_start"),
        end.alias("partner_end"),
    )
    join_keys = [*DOCUMENT_KEY, "scope", "cell", "side"]
    gap = greatest(col("partner_start") - end, start - col("partner_end"))
    matches = lookup(weak_parts, partners, join_keys, "inner", nulls_match=True).filter(
        gap.between(0, max_gap)
    )
    return matches.select(*parts.columns).distinct()
