"""Array expressions that scale near-linearly with document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_repeat,
    flatten,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    A named column does not guarantee this: the optimizer may inline it into a lambda, where it is
    re-evaluated for every element.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def tabulate(size: Column, element_fn: Callable[[Column], Column]) -> Column:
    """Build the array ``[element_fn(0), ..., element_fn(size - 1)]``; empty unless ``size`` is positive."""
    return transform(
        array_repeat(lit(0), size.cast("int")), lambda _, index: element_fn(index)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    The stride doubles on each pass, so n elements take log n passes; appending to an array would take n.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        num_passes = length(F.bin(F.size(array)))
        return aggregate(
            tabulate(
                num_passes, lambda pass_index: F.pow(lit(2), pass_index).cast("int")
            ),
            array,
            scan_step,
        )

    return let(values, scan)


def expand_spans(spans: Column) -> Column:
    """Expand half-open ``[start, end)`` spans into sorted, distinct indices. Requires ``start < end``."""
    indices = flatten(
        transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
    )
    return sort_array(array_distinct(indices))


def collapse_to_ranges(indices: Column) -> Column:
    """Merge sorted, distinct indices into contiguous half-open ``[start, end)`` ranges."""
    next_indices = transform(indices, lambda index: index + 1)
    starts = array_except(indices, next_indices)
    ends = array_except(next_indices, indices)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
