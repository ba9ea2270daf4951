"""Helpers for building column expressions over arrays."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call; `lit` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`. Stride doubling is O(n log n); appending would be O(n^2)."""
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return F.aggregate(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        scan_step,
    )


def search_sorted(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending `bounds` that are <= `value` using binary search. Returns 0 for a null value."""
    bounds_array = array_literal(bounds, "array<bigint>")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
