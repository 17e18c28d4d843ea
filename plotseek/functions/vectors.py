"""Vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bround,
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
)


def zip_arrays(**arrays: Column | str) -> Column:
    """Zip parallel arrays into an array of structs, using the argument names as field names."""
    columns = {
        name: col(arr) if isinstance(arr, str) else arr for name, arr in arrays.items()
    }
    return arrays_zip(*(column.alias(name) for name, column in columns.items()))


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: Column | str) -> Column:
    """Return the Euclidean (L2) norm of an array of doubles."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if it is undefined, e.g. cosine similarity with a zero vector."""
    return coalesce(try_divide(dividend, divisor), lit(0.0))


def to_float32(score: Column) -> Column:
    """Round to float32 precision so that summation order does not break ties in rankings."""
    return score.cast("float").cast("double")


def round_similarity(score: Column) -> Column:
    """Round a score to four decimal places for display, using half-even rounding."""
    return bround(score, 4)
