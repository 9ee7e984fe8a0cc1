"""Mix sources to target weights by entropy balancing, with built-in Spark functions only.

Of all the sampling rates that give each source its target number of tokens, these are the closest
in relative entropy to taking every document once (Hainmueller, "Entropy Balancing for Causal
Effects", 2012). They have the form `min(max_copies, exp(tilt * size))`, where a source's `tilt` is
the dual variable of its constraint. Long documents therefore absorb most of the reweighting,
and as many documents as possible are sampled exactly once.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    nullif,
    octet_length,
    row_number,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from pubworks.llm.expressions import words
from pubworks.llm.frames import broadcast_if_small, text_or_empty, unwrap, wrap
from pubworks.operators.joins import lookup
from pubworks.operators.ordering import scan_groups, sum_before
from pubworks.workspace import materialize

_MAX_NEWTON_STEPS = 100

Weights = Callable[[Column], Column]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The key `None` matches the null source."""

    def get_weight(source: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in cycle])[index % len(cycle)]

    return get_weight


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating `budget` times the corpus size across sources by `weights`.

    A source's target is capped at `max_copies` times its size, and the excess is redistributed to
    the other sources. The expected sizes meet the targets within the relative `tolerance`.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0
    tolerance: float = 1e-4

    def __post_init__(self):
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "budget must not be negative, and max_copies must be at least 1"
            )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` per row.

    `size` defaults to the word count. `copies` is the rate rounded up or down, such that a source
    misses its target by at most half a document. The result depends only on the rows and the seed.
    A null source is treated as its own source. Null and empty texts have size 0 and get no copies.
    Duplicate rows are all counted and rounded the same way. Other columns are not read.
    """
    sizes = materialize(_wrap_with_size(docs, size).select("doc_id", "source", "size"))
    planned = _with_copies(sizes, _fit_source_params(sizes, config), config)
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Resample rows according to `plan_mixture`, preserving all columns. Copies keep their id.

    Copy counts are derived from a few parameters per source, which avoids shuffling the texts.
    """
    rows = _wrap_with_size(docs, size)
    sources = _fit_source_params(
        materialize(rows.select("doc_id", "source", "size")), config
    )
    copies = explode_outer(array_repeat(lit(True), col("copies").cast("int")))
    return unwrap(
        _with_copies(rows, sources, config).withColumn("taken", copies).filter("taken")
    )


def _wrap_with_size(docs: DataFrame, size: Column | None) -> DataFrame:
    size = F.size(words(text_or_empty())) if size is None else greatest(size, lit(0))
    source = col("source").cast("string")
    return wrap(docs, doc_id=col("doc_id"), source=source, size=size.cast("long"))


def _join_source_stats(rows: DataFrame, sources: DataFrame) -> DataFrame:
    return lookup(rows, sources, ["source"], nulls_match=True)


def _fit_source_params(sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute `source_size`, `target`, `tilt` and the round-up `cutoff` for each source."""
    # Documents with the same source and size share a rate, so pre-aggregate before iterating.
    histogram = materialize(
        sizes.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    sources = _solve_tilts(histogram, _allocate_targets(histogram, config), config)
    fitted = materialize(
        _join_source_stats(
            sources, _rounding_cutoffs(sizes, histogram, sources, config)
        )
    )
    return broadcast_if_small(fitted, 96 + octet_length(text_or_empty("source")))


def _allocate_targets(histogram: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate targets by water-filling: weight times a common level, up to a source's capacity.

    The unpartitioned windows process only one row per source, never the documents.
    """
    sources = histogram.groupBy("source").agg(
        F.sum("tokens").alias("source_size"),
        F.min(nullif("size", lit(0))).alias("shortest"),
    )
    weight = col("weight")
    capacity = col("source_size") * float(config.max_copies)
    weighted = sources.withColumn(
        "weight", greatest(config.weights(col("source")), lit(0.0))
    )

    # Each candidate level assumes all preceding sources are capped; the true level is the maximum.
    global_window = Window.partitionBy()
    fill_order = Window.orderBy(try_divide(capacity, weight).asc_nulls_last(), "source")
    running_window = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    budget = config.budget * F.sum("source_size").over(global_window)
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(running_window) + weight
    )
    level = when(
        weight > 0,
        try_divide(
            budget - F.sum(capacity).over(running_window) + capacity, remaining_weight
        ),
    )
    share = coalesce(weight * F.max("level").over(global_window), lit(0.0))
    allocated = weighted.withColumn("level", level).withColumn(
        "target", least(capacity, share)
    )
    return allocated.select("source", "source_size", "shortest", "target")


def _sampling_rate(config: MixtureConfig) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(config.max_copies)))
    return when((col("size") > 0) & (col("target") > 0), capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Minimise the dual with Newton's method, using one aggregation per step for all sources.

    The Hessian is diagonal because each document has one source. The cap makes the gradient
    non-smooth, so a step that would leave the bracket around the optimum falls back to bisection.
    """
    tilt = col("tilt")
    target = col("target")
    gradient = col("gradient")
    max_tilt = (math.log(config.max_copies) + 1e-9) / coalesce("shortest", lit(1))
    is_at_capacity = target >= col("source_size") * config.max_copies
    state = targets.select(
        *("source", "source_size", "target"),
        when(is_at_capacity, max_tilt).otherwise(0.0).alias("tilt"),
        lit(-800.0).alias("low"),
        max_tilt.alias("high"),
    )
    expected = col("tokens") * _sampling_rate(config)
    slope = when(_sampling_rate(config) < config.max_copies, expected * col("size"))
    slope = when(tilt <= 0, expected * col("size")).otherwise(slope)
    has_converged = F.abs(gradient) <= greatest(config.tolerance * target, lit(1e-3))
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(gradient, "hessian")
    next_tilt = when(has_converged, tilt).when((low < newton) & (newton < high), newton)

    state_columns = state.columns
    state = materialize(state)
    for _ in range(_MAX_NEWTON_STEPS):
        grouped = _join_source_stats(histogram, state).groupBy(*state_columns)
        derivatives = materialize(
            grouped.agg(
                (F.sum(expected) - target).alias("gradient"),
                F.sum(slope).alias("hessian"),
            )
        )
        if derivatives.filter(~has_converged).isEmpty():
            return derivatives.select("source", "source_size", "target", "tilt")
        updates = {
            "tilt": next_tilt.otherwise((low + high) / 2),
            "low": low,
            "high": high,
        }
        state = derivatives.withColumns(updates).select(*state_columns)
    raise ArithmeticError(
        f"Entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _rounding_priority(config: MixtureConfig) -> Column:
    """Return Rosén's Pareto key. Rounding up the lowest keys respects the fractional rates."""
    fraction = _sampling_rate(config) % 1
    row_hash = xxhash64("doc_id", "size", lit(config.seed))
    uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
    return log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))


def _rounding_cutoffs(
    sizes: DataFrame, histogram: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the round-up priority cutoff that brings each source closest to its token target."""
    rounded_down = F.sum(col("tokens") * floor(_sampling_rate(config)))
    deficits = (
        _join_source_stats(histogram, sources)
        .groupBy("source", "target", "tilt")
        .agg((col("target") - rounded_down).alias("owed"))
    )
    candidates = (
        _join_source_stats(sizes, materialize(deficits))
        .groupBy("source", "owed", _rounding_priority(config).alias("priority"))
        .agg(F.sum("size").alias("tokens"))
        .filter(col("priority").isNotNull())
    )
    running_totals = scan_groups(
        candidates, ["source"], ["priority"], paid=sum_before(col("tokens"))
    )
    selected = running_totals.filter(col("paid") + col("tokens") / 2 <= col("owed"))
    return selected.groupBy("source").agg(F.max("priority").alias("cutoff"))


def _with_copies(
    rows: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    extra_copy = when(_rounding_priority(config) <= col("cutoff"), 1).otherwise(0)
    new_columns = {
        "rate": _sampling_rate(config),
        "copies": floor(_sampling_rate(config)) + extra_copy,
    }
    return _join_source_stats(rows, sources).withColumns(new_columns)
