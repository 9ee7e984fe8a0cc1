"""Column expressions over full texts that run in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often a lambda references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine` in O(log n) doubling passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            prev_index = index - call_function("shiftleft", lit(1), power)
            return when(
                prev_index >= 0, combine(get(acc, prev_index), value)
            ).otherwise(value)

        return transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(powers, array, scan_step)

    return let(values, scan)
