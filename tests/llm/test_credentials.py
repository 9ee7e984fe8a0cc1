"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

from pubworks.llm.credentials import find_secrets, redact_secrets
from pubworks.llm.queries import secret_scan
from tests.building import values
from tests.llm.corpora import collect_by_id, make_documents

KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "madeUp/Key4TheTest+notReal0123456789WXYZ"


def reference_spans(text: str) -> list[str]:
    spans = [
        *(
            (m.start(), 0, m.end())
            for m in ASSIGNMENT_PATTERN.finditer(text)
            if len(m[2]) >= 6
        ),
        *(
            (m.start(), 1, m.end())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            (m.start(), 2, m.end())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]


def detect_credential_kinds(spark, *texts, **options) -> list[list[str]]:
    doc_spans = values(
        find_secrets(make_documents(spark, texts), **options), "secrets", by="doc_id"
    )
    return [[span.kind for span in spans] for spans in doc_spans]


def test_base_spans_match_regex_reference(spark, corpus):
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCDEFGH",
    ]
    fragments += ["0123456789ab", "x", "😀", "\n", "\n\n", "\ufeff", "user=", "pwd="]
    rng = random.Random(2)
    data_dir, texts = corpus(
        *("".join(rng.choices(fragments, k=120)) for _ in range(300))
    )
    rows_by_id = collect_by_id(secret_scan(spark, data_dir))
    for doc_id, text in enumerate(texts):
        row, expected = rows_by_id[doc_id], reference_spans(text)
        assert [
            span for span in row["spans"].split(",") if span.startswith(KINDS)
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in KINDS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_weak_matches_require_complementary_match(spark):
    assert detect_credential_kinds(
        spark,
        RANDOM_KEY,
        "user=alice host=db.example.org",
        f"pwd=abc {RANDOM_KEY}",
        f"{ACCESS_KEY}\n{RANDOM_KEY}",
        "postgres://db.example.org user=alice pwd=abc",
    ) == [[], [], [], ["access", "random"], ["endpoint", "account", "passphrase"]]


def test_matches_are_not_linked_across_blank_lines_or_beyond_max_gap(spark):
    texts = [f"{ACCESS_KEY}{gap}{RANDOM_KEY}" for gap in ("\n \n", " " * 40, " " * 41)]
    assert detect_credential_kinds(spark, *texts, max_gap=40) == [
        ["access"],
        ["access", "random"],
        ["access"],
    ]


def test_matches_are_not_linked_across_rows_with_same_id(spark):
    docs_df = make_documents(
        spark, [ACCESS_KEY, " " * 25 + RANDOM_KEY, ACCESS_KEY], ids=[7, 7, 7]
    )
    assert sorted(len(row.secrets) for row in find_secrets(docs_df).collect()) == [
        0,
        1,
        1,
    ]


def test_detects_all_credentials_in_large_document(spark):
    text = "é user=alice pwd=abc\n" * 20_000
    assert detect_credential_kinds(spark, text) == [["account", "passphrase"] * 20_000]


def test_redaction_masks_overlapping_spans_once(spark):
    docs_df = make_documents(spark, [f"😀 token={'ab' * 12} end", "nothing", None])
    assert values(redact_secrets(docs_df), "text", by="doc_id") == [
        "😀 [SECRET] end",
        "nothing",
        None,
    ]
