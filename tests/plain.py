"""Simple, unoptimized pure-Python reference implementations for testing the library."""

import re
from collections import Counter, defaultdict
from math import comb

import pyarrow.parquet as pq


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def split_keywords(cell: str | None) -> list[str]:
    parts = [part.strip() for part in (cell or "").split(",") if part.strip()]
    is_number = [bool(re.fullmatch("[0-9]+", part)) for part in parts]
    return [
        (
            f"{parts[i - 1]},{part}"
            if i and is_number[i - 1] and not is_number[i]
            else part
        )
        for i, part in enumerate(parts)
        if not is_number[i] or i == len(parts) - 1
    ]


def keyword_set(cell: str | None) -> set[str]:
    return {keyword.lower() for keyword in split_keywords(cell)} - {"!error", "na"}


def read_articles(data_dir: str) -> dict[int, dict]:
    """Return the first visible master row for each title, keyed by row id."""
    by_title = {}
    for row in read_rows(data_dir, "pub_master"):
        if row["hide_row"] != 1 and row["title"] is not None:
            by_title.setdefault(row["title"], row)
    return {row["row_id"]: row for row in by_title.values()}


def doi_key(doi: str | None) -> str | None:
    match = re.search(r"10\.[0-9]+/\S+", doi or "")
    return match and match.group().lower()


def person_key(name: str | None) -> str | None:
    words = (name or "").split(",")[0].split()
    return " ".join(words[:1] + words[1:][-1:]).lower() or None


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left and right else 0.0


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def find_component_roots(edges: list[tuple[str, str]]) -> dict[str, str]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = start
                stack.extend(neighbours[node])
    return roots


def equal_pair_fraction(values: list) -> float:
    return sum(comb(n, 2) for n in Counter(values).values()) / comb(len(values), 2)
