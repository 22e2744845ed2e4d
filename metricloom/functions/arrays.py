"""Column expressions for arrays and fixed lists of options."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column | str, dtype: str = "double") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(dtype), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of equal length."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def explode_options(options: Iterable[Sequence], schema: str) -> Column:
    """Explode each row into one row per option, with the option's values in new columns.

    ``schema`` is a DDL string for the new columns, e.g. ``"alpha double, beta double"``.
    """
    structs = (F.struct(*map(F.lit, option)) for option in options)
    return F.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))
