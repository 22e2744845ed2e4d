"""Ratio and change expressions. Division by zero returns null, never an error or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def rounded_ratio(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """Compute the ratio of two counts, rounded half to even.

    Scaling before dividing keeps a tie such as 1/400 exact; rounding the quotient would not.
    """
    scale = float(10**places)
    return F.rint(F.try_divide(numerator * scale, denominator)) / scale


def change_pct(value: Column, earlier: Column) -> Column:
    """Compute the percentage change from ``earlier`` to ``value``."""
    return F.try_divide(value, earlier) * 100 - 100


def change_direction(value: Column, earlier: Column) -> Column:
    """Return 'up', 'down' or 'none', or null if either input is null."""
    return (
        F.when(value > earlier, "up")
        .when(value < earlier, "down")
        .when(value == earlier, "none")
    )


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values within ``tolerance`` of zero with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
