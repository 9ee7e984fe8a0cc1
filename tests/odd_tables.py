"""Generate small test tables with many nulls, duplicates, ties and boundary values.

All names, titles, replies and corrupted text are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pubworks.queries.inputs import HARVESTS
from pubworks.sources import schemas
from tests.building import NOON, write_table

NAMES = [
    *(
        "Ann Lee",
        "Ann B. Lee",
        "ANN LEE",
        " ann\xa0b c lee , MD",
        "Anne Lee",
        "Ann-Lee",
        "Lee",
    ),
    *(
        "José O'Neil-Smith",
        "Jose\u0301 O'Neil-Smith",
        "Søren McKay",
        "Bo Yu",
        "Cy Di",
        "Di Fo",
    ),
    *("...", ", MD", " ", "", "NA", None),
]
NAME_PARTS = ["MARY-JO  ann", "O'NEIL ", "él", " ", "NA", None]
TITLES = [
    *(
        "Sleep",
        "Sleep: a review",
        " Sleep\t",
        "sleep: issue 2",
        "Sleep.",
        "Editorial",
        "...",
    ),
    *(
        "Heart failure in older men",
        "Heart failure in older men.",
        "heart FAILURE in older",
    ),
    *(
        "TNF-Œ± and cafÃ© use ‚Äúat‚Äù 5 m<sup>2</sup>",
        'A "quoted",\r\nbroken \\ line\r',
    ),
    *("𝒜 ear study", "No title found", ": x", "\xa0", "", "N/A", "nan", None),
]
ABSTRACTS = [
    "© The heart and the ear.",
    "Été was hot, hot, hot",
    "a",
    "42",
    " ",
    "",
    "N/A",
    None,
]
KEYWORDS = [
    *(
        "Heart, Ear, Sleep",
        "heart,ear,lung,sleep",
        "Ear,  EAR ,\xa0Lung",
        "Soil, 1,2,3-Tal, , 80",
    ),
    *(
        "Physicians, Family, Heart",
        "a; b",
        "['One', \"Two's\"]",
        "[]",
        "7",
        "1, 2",
        "None, na",
    ),
    *("!ERROR", " !ERROR\n", "NA", ",", " ", "", None, None),
]
TERMS = [
    "Heart",
    "heart",
    "Heart Failure",
    "Ear",
    " Lung",
    "Sleep",
    "2,3-Tal",
    "NA",
    " ",
    None,
]
DOIS = [
    *(
        "10.1/a",
        "10.1/A",
        "doi:10.1/a",
        "https://doi.org/10.2/b x",
        "10.3/c\xa0",
        "10.4/d",
    ),
    *("10.5/e", "10./x", "10.6/", "DOI not found", "N/A", " ", None),
]
ORCIDS = ["0-1", "0-2", "0-3", "0-4", "N/A", "", None, None]
SCOPUS_IDS = ["11", "11.0", "012", "1.03.0", "14", ".0", "nan", None]
MONTH_END = datetime(2025, 3, 31, 23, 59, 59, 999999, UTC)
COUNTS = [0, 0, 1, 2, 5, 40, -1, None]

EDGE_CASE_VALUES = {
    **dict.fromkeys(["author_name", "full_name", "author", "listed_name"], NAMES),
    **dict.fromkeys(["title", "clean_title"], TITLES),
    **dict.fromkeys(
        ["journal", "journal_title", "venue"], ["J", " J ", "K", " ", "N/A", None]
    ),
    **dict.fromkeys(["news_mentions", "x_mentions", "readers", "citations"], COUNTS),
    **dict.fromkeys(
        ["pub_type", "affiliation", "scholar_id"], ["One", "Two", "NULL", None]
    ),
    **dict.fromkeys(["given_names", "last_name"], NAME_PARTS),
    "subtitle": ["a review", " NaN ", "nan", " ", "HTTP://x", "NA", None, None, None],
    "abstract": ABSTRACTS,
    "text": ABSTRACTS + TITLES,
    "keywords": KEYWORDS,
    "doi": DOIS,
    "orcid": ORCIDS,
    "scopus_id": SCOPUS_IDS,
    "exported_at": [
        MONTH_END,
        MONTH_END + timedelta(microseconds=1),
        NOON - timedelta(hours=12),
    ],
    "institution_authors": ["Lee, A; Yu, B", " Lee, A ;;Lee, A", "€ š", "NA", None],
    "publication_date": [
        *(
            "2021-03-09",
            "1949-12-31",
            "1/1/1950",
            "12/31/1949",
            "2/29/1900",
            "1582-10-10",
            "1949",
        ),
        *("0000", "0001", "2021-3-9", " 1900", "13/1/2000", "soon", "N/A", None),
    ],
    "attention_score": [0.0, -0.0, 0.25, 3.5, -1.0, float("nan"), None],
    "clean_flag": [0, 1, 2, None],
    "hide_row": [0, 1, 2, None, None, None],
    "term": TERMS,
    "category": ["Body", "Ills", "Habits", " ", None],
    "task": ["keywords", "title", "annotator"],
    "http_status": [200, 200, 200, 200, 404, 429, 503, None],
    "attempt": [1, 2, None],
    "replied_at": [NOON, NOON + timedelta(seconds=1)],
    "reply": [
        *(" Heart, 2,4-D\n", "family, zinc", " NA ", "", None, "-- MeSH Terms ----"),
        "-- MeSH Terms --\r\n Heart\r\n\r\nPhysicians, Family\nHeart -- End",
        "-- MeSH Terms --\nOpen",
    ],
}
# Mix in typical values to create many small groups alongside the few edge-case groups.
PEOPLE = [f"Pat Doe{n}" for n in range(25)]
TYPICAL_VALUES = {
    **dict.fromkeys(["author_name", "full_name", "author", "listed_name"], PEOPLE),
    "title": [f"A study of case {n}" for n in range(50)],
    "doi": [f"10.8/{n}" for n in range(40)],
    "orcid": [f"1-{n}" for n in range(12)],
    "scopus_id": [f"2{n}" for n in range(12)],
}
YEARS = {
    "int": [2025, 2024, 2021, 2020, 2019, 2014, 1950, 1949, 2099, 0, 12345, None],
    "string": [
        "2021",
        "2020.0",
        "1999",
        "2021 Spring",
        "0000",
        " 2021",
        "N/A",
        None,
        None,
    ],
}
HEADINGS = [
    *(
        "Heart",
        "g.2",
        " ",
        "Ear\xa0",
        "g.3.4",
        "heart",
        "h",
        "",
        "Ear",
        "k.",
        "Sleep",
        "g",
    ),
    *("Physicians, Family", "m.5", "in", "n", "𝒜 e", "p", "Last"),
]
RECORD_IDS = [f"9{n}" for n in range(20)]
REQUEST_KEYS = {
    "author_search": [
        "Ann Lee",
        "Ann B. Lee",
        "Lee",
        "ann\xa0b c lee",
        "NA",
        "",
        *PEOPLE,
    ],
    "author_papers": ["", *"abcdefgh"],
    "orcid_works": ["0-1", "0-2", "0-3", "N/A", *TYPICAL_VALUES["orcid"]],
    "scopus_search": ["11", "012", "13", "", *TYPICAL_VALUES["scopus_id"]],
    "scopus_abstract": RECORD_IDS[:-1],
}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[{}]",
    '{"data":[',
    "{'data':[]}",
    '{"data":[]} x',
    "<html>",
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write every input table to `data_dir`."""
    rng = random.Random(seed)
    sizes = [
        (schemas.MASTER, 260),
        (schemas.EXPORT, 200),
        (schemas.ATTENTION, 120),
        (schemas.REPLIES, 900),
        *((table, 80) for table in HARVESTS.values()),
        *(
            (table, 60)
            for table in (schemas.ROSTER, schemas.CATEGORIES, schemas.DOCUMENTS)
        ),
    ]
    for table, size in sizes:
        rows = [_row(rng, table) for _ in range(size)]
        if table is schemas.MASTER:
            base_row = {"author_name": "Bo Yu", "hide_row": None}
            rows += [
                base_row | {"title": f"Sleep: {n}", "doi": f"10.7/{n}"}
                for n in range(20)
            ]
        write_table(data_dir, table, *_add_ids_and_duplicates(rng, table, rows))

    responses = [_generate_response(rng) for _ in range(400)]
    responses = _add_ids_and_duplicates(rng, schemas.RESPONSES, responses)
    write_table(data_dir, schemas.RESPONSES, *responses)
    write_table(data_dir, schemas.HEADINGS, *({"line_text": line} for line in HEADINGS))


def _row(rng: random.Random, table: schemas.TableSchema) -> dict:
    def sample_value(name: str, dtype: str):
        choices = YEARS[dtype] if name == "pub_year" else EDGE_CASE_VALUES[name]
        return rng.choice(
            TYPICAL_VALUES.get(name, choices) if rng.random() < 0.5 else choices
        )

    return {
        name: sample_value(name, dtype)
        for name, dtype in table.types.items()
        if name != table.order
    }


def _add_ids_and_duplicates(
    rng: random.Random, table: schemas.TableSchema, rows: list
) -> list[dict]:
    """Add duplicates and assign unique ids. Log tables also get redelivered rows that reuse ids."""
    rows = rows + rng.sample(rows, 8)
    ids = rng.sample(range(2**40), len(rows))
    rows = [row | {table.order: row_id} for row, row_id in zip(rows, ids)]
    is_log = table in (schemas.RESPONSES, schemas.REPLIES)
    return rows + rng.sample(rows, 20) if is_log else rows


def _generate_response(rng: random.Random) -> dict:
    def make_object(**fields) -> dict:
        """Build a JSON object with fields randomly omitted or set to null."""
        included = {key: value for key, value in fields.items() if rng.random() > 0.06}
        return {
            key: value if rng.random() > 0.06 else None
            for key, value in included.items()
        }

    def nest(path: str, value):
        for key in reversed(path.split(".")):
            value = make_object(**{key: value})
        return value

    def make_array(factory) -> list:
        return [factory() for _ in range(rng.choice([0, 1, 3, 5, 12]))]

    def sample_title() -> str | None:
        return rng.choice(TITLES)

    def make_work() -> dict:
        pub_date = nest("publication-date.year.value", rng.choice(YEARS["string"]))
        return (
            nest("title.title.value", sample_title())
            | nest("journal-title.value", "J")
            | pub_date
        )

    def make_entry() -> dict:
        record_id = rng.choice(RECORD_IDS)
        identifier = rng.choice([f"ID:{record_id}", "ID:91:x", "ID:92", "ID:", "91"])
        fields = {
            "dc:title": sample_title(),
            "dc:identifier": identifier,
            "affiliation": make_array(lambda: make_object(affilname=rng.choice(NAMES))),
            "prism:publicationName": "J",
            "prism:doi": rng.choice(DOIS),
            "prism:coverDate": rng.choice(["2021-03-09", "2019", "20", ""]),
            "subtypeDescription": "Note",
        }
        return make_object(**fields)

    def make_keyword() -> dict:
        return nest("$", rng.choice(["a", "b", ""]))

    keywords = rng.choice(
        [make_array(make_keyword), make_keyword(), "none", '[{"$": "text"}]']
    )
    head = make_object(abstracts=rng.choice(ABSTRACTS))
    head |= nest("citation-info.author-keywords.author-keyword", keywords)
    ids = REQUEST_KEYS["author_papers"]
    bodies = {
        "author_search": make_object(
            data=make_array(lambda: make_object(authorId=rng.choice(ids), name="N"))
        ),
        "author_papers": make_object(
            data=make_array(
                lambda: make_object(
                    title=sample_title(), year=rng.choice(YEARS["int"]), venue=""
                )
            )
        ),
        "orcid_works": make_object(
            group=make_array(lambda: nest("work-summary", make_array(make_work)))
        ),
        "scopus_search": nest("search-results.entry", make_array(make_entry)),
        "scopus_abstract": nest(
            "abstracts-retrieval-response.item.bibrecord.head", head
        ),
    }
    endpoint = rng.choice(list(bodies))
    body = json.dumps(bodies[endpoint])
    seconds = rng.choice(
        [0, 30, 60, 120, 120.000001, 180.5, 3600, 3660.000001, 7200, 20000]
    )
    return {
        "endpoint": endpoint,
        "request_key": rng.choice(REQUEST_KEYS[endpoint]),
        "page_no": rng.choice([None, None, None, 0]),
        "fetched_at": NOON + timedelta(seconds=seconds),
        "http_status": rng.choice(EDGE_CASE_VALUES["http_status"]),
        "body": body if rng.random() > 0.15 else rng.choice(MALFORMED_BODIES),
    }
