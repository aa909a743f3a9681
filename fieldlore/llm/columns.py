"""Column expressions shared by corpus operators, using only Spark built-in functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    sequence,
    transform,
    when,
)

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used inside a lambda for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def index_array(count: Column) -> Column:
    """Return the array ``0, 1, ..., count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array that stays a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<long>")


def bucketize(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` below ``value`` using binary search. Null maps to 0."""
    boundary_array = long_array(boundaries)
    steps = [1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, step: Column) -> Column:
        return index + when(
            get(boundary_array, index + step - 1) < value, step
        ).otherwise(0)

    return aggregate(lit(steps), lit(0), advance)
