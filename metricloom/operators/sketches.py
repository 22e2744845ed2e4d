"""Approximate distinct counts using bounded-size HyperLogLog (HLL) sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.operators.layout import fill_missing_rows
from metricloom.operators.metrics import Metrics

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
SKETCH_BITS = 14


def approximate_distinct(
    events: DataFrame, keys: Sequence[str], metrics: Metrics
) -> DataFrame:
    """Compute the exact ``row_count`` and an ``estimate`` of distinct IDs per key and metric."""
    agg_exprs = []
    for name, metric in metrics.items():
        matching_id = F.when(F.expr(metric.where), F.col(metric.distinct))
        agg_exprs.append(F.count(matching_id).alias(f"{name}_rows"))
        agg_exprs.append(
            F.hll_sketch_agg(matching_id, SKETCH_BITS).alias(f"{name}_sketch")
        )
    stack_args = ", ".join(f"'{name}', {name}_rows, {name}_sketch" for name in metrics)
    unpivoted = (
        events.groupBy(*keys)
        .agg(*agg_exprs)
        .selectExpr(
            *keys, f"stack({len(metrics)}, {stack_args}) AS (metric, row_count, sketch)"
        )
    )
    return unpivoted.filter("row_count > 0").select(
        "metric",
        *keys,
        "row_count",
        _estimate_cardinality(F.col("sketch")).alias("estimate"),
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch of user IDs per service and day."""
    return events.groupBy("service", "event_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_rolling_active_users(
    sketches: DataFrame,
    first_day: date,
    last_day: date,
    window_sizes: Sequence[int] = (1, 7, 30),
) -> DataFrame:
    """Estimate active users in trailing windows ending each day, per service and for the 'app'."""
    span_days = F.explode(F.lit(list(window_sizes))).alias("span_days")
    window_ends = F.expr(
        "explode(sequence(event_date, date_add(event_date, span_days - 1)))"
    )
    window_sketches = (
        sketches.select("*", span_days)
        .withColumn("event_date", window_ends)
        .filter(F.col("event_date").between(first_day, last_day))
        .withColumn("service", F.expr("explode(array(service, 'app'))"))
    )
    active_users = window_sketches.groupBy("service", "event_date", "span_days").agg(
        F.sum("row_count").alias("row_count"),
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("active_users"),
    )
    spine = (
        sketches.sparkSession.tvf.explode(F.lit(["feed", "messenger", "app"]))
        .toDF("service")
        .withColumn(
            "event_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .select("*", span_days)
    )
    return fill_missing_rows(active_users, spine, ["row_count", "active_users"])


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count of a sketch.

    The self-union forces a register-only estimate, which is independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
