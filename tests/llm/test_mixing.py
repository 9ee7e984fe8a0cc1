"""Test source mixing against a reference budget allocation and check its sampling rates."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from pubworks.llm.mixing import MixtureConfig, mix_sources, named_weights, plan_mixture
from pubworks.llm.queries import MIXTURE, source_mixture
from tests.llm.corpora import make_documents


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: remaining * weight / uncapped_weight
            for s, weight in weights.items()
            if s not in capped
        }
        if not (
            newly_capped := {
                s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows: list) -> None:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    for source, target in reference_targets(sizes).items():
        group = groups[source]
        assert all(row.source_size == sizes[source] for row in group)
        assert all(row.target == pytest.approx(target) for row in group)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        abs_error = abs(sum(row.taken for row in group) - target)
        assert abs_error <= max(row.size for row in group) / 2 + 1e-3 * target


@pytest.fixture
def skewed(spark):
    sources = ["hot"] * 300 + ["Z", "é", None, "", "😀", "\uffff"] * 30 + ["blank"] * 2
    texts = ["w " * (1 + i * 37 % 90) for i in range(480)] + [None, " "]
    return make_documents(spark, texts, sources=sources)


def test_generated_sources_meet_their_targets(spark, tables):
    assert_meets_targets(source_mixture(spark, tables("sf0.01")).collect())


def test_skewed_null_and_empty_sources_meet_their_targets(skewed, many_partitions):
    plan_rows = (
        plan_mixture(skewed, MIXTURE)
        .withColumn("taken", expr("size * copies"))
        .collect()
    )
    assert_meets_targets(plan_rows)
    assert [row.copies for row in plan_rows if row.source == "blank"] == [0, 0]
    uncapped_rows = [row for row in plan_rows if row.source == "hot" and row.rate < 2]
    tilt_params = [math.log(row.rate) / row.size for row in uncapped_rows]
    assert tilt_params == pytest.approx([tilt_params[0]] * len(tilt_params))


def test_mixture_matches_plan_regardless_of_partitioning(skewed):
    planned_copies = {
        row.doc_id: row.copies for row in plan_mixture(skewed, MIXTURE).collect()
    }
    mixed_df = mix_sources(skewed.repartition(5), MIXTURE)
    assert mixed_df.columns == skewed.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(planned_copies)


def test_excludes_sources_without_weight(skewed):
    mixed_df = mix_sources(
        skewed, MixtureConfig(named_weights({"hot": 1, None: 1}), budget=0.2)
    )
    assert {row.source for row in mixed_df.collect()} == {"hot", None}
