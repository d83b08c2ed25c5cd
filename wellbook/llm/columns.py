"""Array expressions for the operators that use built-in Spark functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)


def bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Evaluate each value once and pass the results to ``func``.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    bound = F.array(struct(*[value.alias(f"v{i}") for i, value in enumerate(values)]))
    return transform(
        bound, lambda row: func(*[row[f"v{i}"] for i in range(len(values))])
    )[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the stride (Hillis and Steele, 1986), so n elements take O(n log n) steps.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind_once(scan, values)
