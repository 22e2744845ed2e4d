"""Exact ranks, quartiles and histograms of a ``value`` column, for groups of any size.

To avoid sorting a whole group in one task, values are deduplicated with counts and split into
narrow, order-preserving buckets (the ``band`` column). Sorting happens within each bucket, and
group-wide windows process only one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.operators.layout import Groups

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
NUM_BINS = 20

# Buckets are 0.2% wide on a symmetric log scale, which also covers negative values.
_VALUE_BUCKET_SQL = "coalesce(floor(signum(value) * log1p(abs(value) * 1e9) * 512), 0)"


def value_bucket() -> Column:
    """Return a bucket ID that is non-decreasing in ``value`` and shared only by nearby values."""
    return F.expr(_VALUE_BUCKET_SQL)


def exclusive_running_sum(column: str, keys: Sequence[str], order: str) -> Column:
    """Return a column's running sum within each group, excluding the current row."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))


def rank_distinct_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each group's distinct values in ascending order. Keys must not be null.

    ``copies`` is the value's frequency, ``below`` the count of smaller values and ``place`` its
    zero-based dense rank. ``n`` and ``mean`` are computed over the whole group.
    """
    value_counts = (
        values.filter("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("band", value_bucket())
    )
    bucket_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    bucket_totals = value_counts.groupBy(*bucket_keys).agg(
        F.expr("sum(copies) AS copies"),
        F.expr("count(*) AS places"),
        F.expr("sum(copies * value) AS total"),
    )
    offsets = bucket_totals.select(
        *bucket_keys,
        exclusive_running_sum("copies", keys, "band").alias("below_band"),
        exclusive_running_sum("places", keys, "band").alias("places_below_band"),
        F.sum("copies").over(group_window).alias("n"),
        (F.sum("total").over(group_window) / F.sum("copies").over(group_window)).alias(
            "mean"
        ),
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("value")) - 1
    )
    return value_counts.join(offsets, bucket_keys).select(
        *keys,
        "value",
        "copies",
        (
            F.col("below_band") + exclusive_running_sum("copies", bucket_keys, "value")
        ).alias("below"),
        (F.col("places_below_band") + rank_in_bucket).alias("place"),
        "n",
        "mean",
    )


def describe(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles for each group."""

    def value_at_sql(position: str) -> str:
        return f"max(if(below <= {position}, value, NULL))"

    def quantile_sql(probability: float) -> str:
        position = f"({probability}D * (n - 1))"
        low = value_at_sql(f"floor({position})")
        high = value_at_sql(f"ceil({position})")
        return f"{low} + ({high} - {low}) * max({position} % 1)"

    stddev = "sqrt(sum(copies * pow(value - mean, 2)) / (max(n) - 1))"
    statistics = {
        "n": "max(n)",
        "mean": "max(mean)",
        "sd": f"CASE WHEN max(n) = 1 THEN NULL WHEN count(*) = 1 THEN 0 ELSE {stddev} END",
        "minimum": "min(value)",
        **{name: quantile_sql(probability) for name, probability in QUARTILES.items()},
        "maximum": "max(value)",
    }
    ranked = rank_distinct_values(values, keys).groupBy(*keys)
    return ranked.agg(*(F.expr(sql).alias(name) for name, sql in statistics.items()))


def approx_describe(
    values: DataFrame, keys: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Compute exact count, min and max, and quartiles with rank error at most ``1 / accuracy``."""
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return values.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.min("value").alias("minimum"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("value").alias("maximum"),
    )


def compute_histogram(
    values: DataFrame,
    groups: Groups,
    label_column: str,
    labels: Sequence[str],
    bins: int = NUM_BINS,
) -> DataFrame:
    """Compute each label's ``frequency`` in equal-width bins spanning its group's value range.

    All ``labels`` in a group share the same bins and get a row per bin, so they can be overlaid.
    """
    value_ranges = values.groupBy(*groups.keys).agg(
        F.expr("min(value) AS range_min"), F.expr("max(value) - min(value) AS extent")
    )
    # The epsilon prevents a value on a bin edge from being rounded into the lower bin.
    raw_bin = f"floor({bins} * (value - range_min) / extent + 1e-9)"
    bin_index = F.expr(f"int(if(extent = 0, 0, least({bins - 1}, {raw_bin}))) AS bin")
    histogram_keys = [*groups.keys, "range_min", "extent"]
    counts = (
        groups.attach(values, value_ranges)
        .groupBy(*histogram_keys, label_column, bin_index)
        .agg(F.count("value").alias("frequency"))
        .filter("frequency > 0")
    )
    frequency_map = F.expr(
        f"map_from_entries(collect_list(struct(struct({label_column}, bin), frequency)))"
    )
    return (
        counts.groupBy(*histogram_keys)
        .agg(frequency_map.alias("cells"))
        .withColumn(label_column, F.explode(F.lit(list(labels))))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *groups.keys,
            label_column,
            "bin",
            "range_min",
            f"extent / {bins} AS bin_width",
            f"coalesce(cells[struct({label_column}, bin)], 0) AS frequency",
        )
    )
