"""Tail probabilities computed with the Commons Math library bundled with Spark.

These calls use reflection and are slow per row: apply them to test statistics, not to raw events.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.ratios import snap_to_zero

MIN_P_VALUE = 1e-12


def student_p_value(t_stat: Column, df: Column) -> Column:
    """Compute the two-sided p-value under Student's t distribution."""
    x = df / (df + t_stat * t_stat)
    return snap_to_zero(
        _call_special_function("Beta", "regularizedBeta", x, df / 2, F.lit(0.5)),
        MIN_P_VALUE,
    )


def normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at ``z``, capped at 1."""
    return F.when(z <= 0, 1.0).otherwise(snap_to_zero(2 * normal_tail(z), MIN_P_VALUE))


def normal_tail(z: Column) -> Column:
    """Compute the standard normal survival function, P(Z > ``z``)."""
    return _call_special_function("Erf", "erfc", z / math.sqrt(2)) / 2


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.try_reflect(java_class, F.lit(method), *args).cast("double")
