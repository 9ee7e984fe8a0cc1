"""Test author disambiguation. All authors and ids are synthetic."""

import random
from itertools import combinations

from pubworks.learning.authors import disambiguate
from pubworks.sources.schemas import MASTER
from tests.building import make_table_df, values


def resolve_person_ids(spark, *mentions: dict) -> list[str]:
    return values(
        disambiguate({"m": make_table_df(spark, MASTER, *mentions)}), "person_id"
    )


def test_splits_same_name_authors_and_merges_name_variants(spark):
    heart_author = {
        "author_name": "Annika Leeson",
        "affiliation": "North",
        "keywords": "heart",
    }
    lung_author = {
        "author_name": "Annika Leeson",
        "affiliation": "South",
        "keywords": "lung",
    }
    colleague = {"author_name": "Bo Yu", "orcid": "9"}
    maria = {"author_name": "Maria Costello"}
    cases = [
        (maria | {"title": "Soil", "journal": "Earth"}, "name:maria costello#m:1"),
        (maria | {"title": "Stars", "journal": "Sky"}, "name:maria costello"),
        (maria | {"title": "Moons", "journal": "Sky"}, "name:maria costello"),
        (maria, "name:maria costello"),
        (heart_author | {"orcid": "1", "scopus_id": "11.0"}, "orcid:1"),
        (lung_author | {"orcid": "2"}, "orcid:2"),
        ({"author_name": "ÁNNIKA B. LEESON, MD", "scopus_id": "11"}, "orcid:1"),
        (lung_author | {"author_name": "Anika Leeson"}, "orcid:2"),
        (heart_author | {"orcid": "9"}, "orcid:1"),
        *[(colleague, "orcid:9")] * 2,
        ({"author_name": "Cyril Dimas"}, "name:cyril dimas"),
        ({"author_name": "Li Wang", "orcid": "3", "title": "Rivers"}, "orcid:3"),
        ({"author_name": "Lu Yang", "title": "Deserts"}, "name:lu yang"),
    ]
    actual = resolve_person_ids(spark, *(row for row, _ in cases), {"author_name": " "})
    assert actual == [person_id for _, person_id in cases]


def test_disambiguates_by_coauthor_sorted_neither_first_nor_last(spark):
    def make_mentions(title: str, coauthor: str, orcid: str | None) -> list[dict]:
        coauthors = [
            {"title": title, "author_name": name}
            for name in ("Aa Aa", coauthor, "Zz Zz")
        ]
        return [*coauthors, {"title": title, "author_name": "Kim Park", "orcid": orcid}]

    known = [
        *make_mentions("One", "Lena Meyer", "1"),
        *make_mentions("Two", "Omar Nasser", "2"),
    ]
    assert (
        resolve_person_ids(spark, *known, *make_mentions("Three", "Omar Nasser", None))[
            -1
        ]
        == "orcid:2"
    )


def test_pairwise_precision_and_recall_on_synthetic_authors(spark):
    rng = random.Random(8)
    mentions = []
    true_labels = []

    def generate_word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuvz", k=6))

    names = [f"{generate_word()} {generate_word()}" for _ in range(20)]
    for person_id in range(60):
        name = names[person_id % 20]
        has_orcid = person_id % 20 < 15
        for paper_index in range(12):
            is_misspelt = has_orcid and paper_index > 1 and rng.random() < 0.1
            include_orcid = has_orcid and (paper_index < 2 or rng.random() < 0.2)
            keywords = [
                f"subject{(7 * person_id + rng.randrange(5)) % 300}" for _ in range(2)
            ]
            mention = {
                "author_name": name[:3] + name[4:] if is_misspelt else name,
                "title": f"{generate_word()} {generate_word()}",
                "orcid": str(person_id) if include_orcid else None,
                "affiliation": f"Unit {person_id % 7}" if rng.random() < 0.5 else None,
                "keywords": ", ".join(keywords),
            }
            mentions.append(mention)
            true_labels.append(person_id)

    def get_matching_pairs(labels: list) -> set[tuple[int, int]]:
        return {
            (a, b)
            for a, b in combinations(range(len(labels)), 2)
            if labels[a] == labels[b]
        }

    predicted = get_matching_pairs(resolve_person_ids(spark, *mentions))
    expected = get_matching_pairs(true_labels)
    assert len(predicted & expected) > 0.97 * len(predicted)
    assert len(predicted & expected) > 0.97 * len(expected)
