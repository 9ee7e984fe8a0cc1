"""Classify URLs with allow/block rules, falling back to a model for URLs that match no rule.

One character-level language model is trained on the allowed URLs and another on the blocked ones.
A URL's score is its per-character log-likelihood ratio under the two models. Platt scaling on
held-out URLs converts that score into the probability that the URL should be blocked.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    floor,
    lit,
    ln,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pubworks.llm.batches import (
    to_byte_buffers,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    text_chunk_slices,
)
from pubworks.llm.frames import text_or_empty, unwrap, wrap
from pubworks.operators.joins import lookup
from pubworks.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Start and end sentinels. The models read UTF-8, in which these two bytes never occur.
_BEGIN, _END = 0xFE, 0xFF
_MAX_CONTEXT_LENGTH = 5
_ORDER_MARKERS = [1 << 8 * (order + 1) for order in range(_MAX_CONTEXT_LENGTH + 1)]
_CLASS_COUNT_COLUMNS = ("n_allowed", "n_blocked")
_HOLDOUT_MODULUS = 5
_CHUNK_BYTES = 1 << 20


class Rule(NamedTuple):
    """Allows or blocks URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class CharacterModel:
    """A variable-order Markov model with Witten-Bell smoothing.

    Each n-gram (a context plus the next character) is packed into an integer after a leading 1 bit.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_followers: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-grams, sorted in ascending order, and their counts."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        contexts, codes, sizes = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        return cls(ngrams, counts, contexts, np.bincount(codes, counts), sizes)

    def probabilities(self, ngrams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Return each character's probability, interpolating known contexts, shortest first."""
        estimate = np.full(len(ngrams_by_order[0]), 1 / 256)
        if not len(self.grams):
            return estimate
        for ngrams in ngrams_by_order:
            ngram_idx = np.searchsorted(self.grams, ngrams, "right") - 1
            context_idx = np.searchsorted(self.contexts, ngrams >> 8, "right") - 1
            counts = np.where(
                self.grams[ngram_idx] == ngrams, self.counts[ngram_idx], 0
            )
            escapes = self.n_followers[context_idx]
            smoothed = (counts + escapes * estimate) / (
                self.totals[context_idx] + escapes
            )
            estimate = np.where(
                self.contexts[context_idx] == ngrams >> 8, smoothed, estimate
            )
        return estimate


@dataclass(frozen=True)
class UrlModel:
    """The allow and block language models, with a linear calibration from score to log-odds.

    If the n-grams do not fit on one machine, `allowed` and `blocked` hold only those of the most
    frequent contexts, and the `counts` DataFrame holds all of them.
    """

    allowed: CharacterModel
    blocked: CharacterModel
    slope: float = 1.0
    intercept: float = 0.0
    counts: DataFrame | None = None

    def log_odds(self, addresses: pa.Array) -> np.ndarray:
        """Return the log-odds that each address (host plus path) should be blocked."""
        if self.counts is not None:
            raise ValueError(
                "Part of this model is a table, so it is applied by judge_urls"
            )
        ngrams, offsets = _extract_ngrams(addresses)
        scores = np.add.reduceat(self._log_ratios(ngrams), offsets[:-1]) / np.diff(
            offsets
        )
        return self.slope * scores + self.intercept

    def partial_sums(self, addresses: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each address's log-ratio sum over in-memory contexts, and its unscored n-grams."""
        ngrams, offsets = _extract_ngrams(addresses)
        in_memory = np.isin(
            ngrams[-1] >> 8, np.r_[self.allowed.contexts, self.blocked.contexts]
        )
        sums = np.add.reduceat(self._log_ratios(ngrams) * in_memory, offsets[:-1])
        return sums, pa.ListArray.from_arrays(
            lengths_to_offsets(~in_memory)[offsets], ngrams[-1][~in_memory]
        )

    def _log_ratios(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        return np.log(
            self.blocked.probabilities(ngrams) / self.allowed.probabilities(ngrams)
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    max_probability: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` based on the `url` column.

    The longest matching rule applies, with ties broken by rule order. An unmatched URL is blocked
    if its probability exceeds `max_probability`. If `model` is omitted, one is fitted on `pages`.
    A null URL, or one without `://`, is classified with an empty host and path.
    Duplicate rows get the same verdict, and existing output columns are overwritten.
    """
    df = _with_log_odds(
        _apply_rules(pages, rules), model or fit_url_model(pages, rules)
    )
    scored = df.withColumn("block_probability", 1 / (1 + exp(-col("log_odds"))))
    model_verdict = when(col("block_probability") > max_probability, BLOCK).otherwise(
        ALLOW
    )
    classified = scored.withColumn("verdict", coalesce("verdict", model_verdict))
    return unwrap(classified, "host", "path", "rule", "block_probability", "verdict")


def fit_url_model(
    pages: DataFrame, rules: Sequence[Rule], max_ngrams: int = 500_000
) -> UrlModel:
    """Fit a model on the URLs that match a rule, using 80% for training and 20% for calibration.

    No n-grams are pruned. At most `max_ngrams` are broadcast (80 bytes each) and the rest are
    joined from a DataFrame, so the limit does not affect scores. If either class has no training
    examples, every URL gets probability 0.5.
    """
    matched = _apply_rules(pages, rules).filter(col("rule").isNotNull())
    examples = materialize(
        matched.select("address", (col("verdict") == BLOCK).alias("is_blocked"))
    )
    is_held_out = pmod(xxhash64("address"), lit(_HOLDOUT_MODULUS)) == 0

    counts = materialize(_count_ngrams(examples.filter(~is_held_out)))
    n_ngrams, *class_totals = counts.agg(
        count("*"), *map(F.sum, _CLASS_COUNT_COLUMNS)
    ).first()
    fits_in_memory = n_ngrams <= max_ngrams
    local_counts = (
        (counts if fits_in_memory else _filter_frequent_contexts(counts, max_ngrams))
        .toArrow()
        .sort_by("gram")
    )
    ngrams, n_allowed, n_blocked = (
        column.to_numpy() for column in local_counts.columns
    )
    model = UrlModel(
        CharacterModel.of(ngrams, n_allowed), CharacterModel.of(ngrams, n_blocked)
    )
    if not all(class_totals):
        return replace(model, slope=0.0)
    if not fits_in_memory:
        model = replace(model, counts=counts)

    # Scores are within a few hundred of zero, so the histogram is always small enough to collect.
    held_out = _with_log_odds(examples.filter(is_held_out), model)
    histogram = held_out.groupBy(F.round("log_odds", 2), "is_blocked").count().toArrow()
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in histogram.columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Wrap `pages` and add `host`, `path`, `address`, and the matching `rule` and its `verdict`."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {', '.join(sorted(unknown))}")
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def match_rule(rule: Rule) -> Column:
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        is_match = matches_host & col("path").startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    return wrap(pages, host=lower_host, path=path).withColumns(
        {
            "address": concat("host", "path"),
            "rule": best_match[0],
            "verdict": best_match[1],
        }
    )


def _extract_ngrams(addresses: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each order at every byte and end sentinel, plus per-address offsets."""
    data, offsets = to_byte_buffers(addresses)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(_MAX_CONTEXT_LENGTH + lengths + 1)
    padded = np.full(padded_offsets[-1], _BEGIN, np.uint8)
    padded[concat_ranges(padded_offsets[:-1] + _MAX_CONTEXT_LENGTH, lengths)] = data
    padded[padded_offsets[1:] - 1] = _END

    windows = sliding_uint64(padded)[
        concat_ranges(padded_offsets[:-1], lengths + 1)
    ].byteswap()
    longest = (windows >> 8 * (7 - _MAX_CONTEXT_LENGTH)).view(np.int64)
    return [
        longest & (marker - 1) | marker for marker in _ORDER_MARKERS
    ], lengths_to_offsets(lengths + 1)


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count `n_allowed` and `n_blocked` per `gram`, pre-aggregating batches before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["address"], _CHUNK_BYTES):
                ngrams_by_order, offsets = _extract_ngrams(
                    batch["address"][chunk_slice]
                )
                is_blocked = np.repeat(
                    np.asarray(batch["is_blocked"][chunk_slice]), np.diff(offsets)
                )
                for ngrams in ngrams_by_order:
                    ngrams, codes, n = np.unique(
                        ngrams, return_inverse=True, return_counts=True
                    )
                    n_blocked = np.bincount(codes[is_blocked], minlength=len(ngrams))
                    yield pa.record_batch(
                        {"gram": ngrams, ALLOW: n - n_blocked, BLOCK: n_blocked}
                    )

    grouped = examples.mapInArrow(
        count_partition, f"gram long, {ALLOW} long, {BLOCK} long"
    ).groupBy("gram")
    return grouped.agg(F.sum(ALLOW).alias("n_allowed"), F.sum(BLOCK).alias("n_blocked"))


def _filter_frequent_contexts(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Filter n-grams by context frequency, at the lowest threshold keeping at most `max_ngrams`.

    A context is never more frequent than its suffixes, so they are always retained with it.
    """
    context_window = Window.partitionBy(shiftright("gram", 8))
    context_frequency = F.sum(col("n_allowed") + col("n_blocked")).over(context_window)
    bucketed = counts.withColumn("level", floor(4 * log2(context_frequency)))
    n_ngrams = 0
    for level, level_count in sorted(
        bucketed.groupBy("level").count().collect(), reverse=True
    ):
        n_ngrams += level_count
        if n_ngrams > max_ngrams:
            return bucketed.filter(col("level") > level).drop("level")
    return counts


def _with_log_odds(df: DataFrame, model: UrlModel) -> DataFrame:
    """Add the `log_odds` of each row's `address`."""
    if model.counts is not None:
        return lookup(
            df, _joined_log_odds(df.select("address").distinct(), model), ["address"]
        )
    model_bc = df.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def log_odds_udf(addresses: pa.Array) -> pa.Array:
        values = np.zeros(len(addresses))
        for chunk_slice in text_chunk_slices(addresses, _CHUNK_BYTES):
            values[chunk_slice] = model_bc.value.log_odds(addresses[chunk_slice])
        return pa.array(values)

    return df.withColumn("log_odds", log_odds_udf("address"))


def _joined_log_odds(addresses: DataFrame, model: UrlModel) -> DataFrame:
    """Return (`address`, `log_odds`), shuffling only the n-grams whose context is not broadcast."""
    model_bc = addresses.sparkSession.sparkContext.broadcast(
        replace(model, counts=None)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["address"], _CHUNK_BYTES):
                chunk = batch["address"][chunk_slice]
                common_sums, rare_ngrams = model_bc.value.partial_sums(chunk)
                yield pa.record_batch(
                    {"address": chunk, "common": common_sums, "rare": rare_ngrams}
                )

    partial_scores = addresses.mapInArrow(
        score_partition, "address string, common double, rare array<long>"
    )
    partial_scores = materialize(
        partial_scores.withColumn("number", monotonically_increasing_id())
    )
    exploded = partial_scores.select("number", explode("rare").alias("longest"))
    ratios = materialize(
        _joined_log_ratios(exploded.select("longest").distinct(), model.counts)
    )
    rare_sums = (
        lookup(exploded, ratios, ["longest"])
        .groupBy("number")
        .agg(F.sum("ratio").alias("rest"))
    )
    score = (col("common") + zeroifnull("rest")) / (octet_length("address") + 1)
    log_odds = (model.slope * score + model.intercept).alias("log_odds")
    return materialize(
        lookup(partial_scores, rare_sums, ["number"]).select("address", log_odds)
    )


def _joined_log_ratios(longest_ngrams: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the log `ratio` per `longest` n-gram, mirroring `CharacterModel.probabilities`."""
    context = shiftright("gram", 8).alias("context")
    contexts = counts.groupBy(context).agg(
        *(
            F.sum(count_col).alias(f"{count_col}_total")
            for count_col in _CLASS_COUNT_COLUMNS
        ),
        *(
            count_if(col(count_col) > 0).alias(f"{count_col}_followers")
            for count_col in _CLASS_COUNT_COLUMNS
        ),
    )
    ngrams_by_order = array(
        *(
            col("longest").bitwiseAND(marker - 1).bitwiseOR(marker)
            for marker in _ORDER_MARKERS
        )
    )
    ngrams = longest_ngrams.withColumn("gram", explode(ngrams_by_order)).select(
        "*", context
    )
    ngram_stats = lookup(
        lookup(ngrams, counts, ["gram"]), contexts, ["context"]
    ).fillna(0)
    steps = sort_array(
        collect_list(struct(*contexts.columns, *_CLASS_COUNT_COLUMNS))
    ).alias("steps")

    def estimate_probability(count_col: str) -> Column:
        def interpolate(estimate: Column, step: Column) -> Column:
            total = step[f"{count_col}_total"]
            escapes = step[f"{count_col}_followers"]
            smoothed = try_divide(step[count_col] + escapes * estimate, total + escapes)
            return coalesce(smoothed, estimate)

        return aggregate("steps", lit(1 / 256), interpolate)

    ratio = ln(
        estimate_probability("n_blocked") / estimate_probability("n_allowed")
    ).alias("ratio")
    return ngram_stats.groupBy("longest").agg(steps).select("longest", ratio)


def _fit_platt_scaling(
    scores: np.ndarray, is_blocked: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit logistic regression to a histogram with Platt's smoothed labels, by damped Newton steps.

    A weak prior keeps the calibrated score at the raw score when the data is uninformative.
    """
    n_blocked = counts[is_blocked].sum()
    n_allowed = counts[~is_blocked].sum()
    labels = np.where(
        is_blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coefs = prior = np.array([1.0, 0.0])
    for _ in range(200):
        predicted = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (predicted - labels)) + 0.1 * (coefs - prior)
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + 0.1 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(np.abs(step).max(), 1.0)
    return float(coefs[0]), float(coefs[1])
