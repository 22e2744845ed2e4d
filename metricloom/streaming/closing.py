"""Publish each 15-minute bucket exactly once, after it has closed.

A bucket's deadline is its end plus a short grace period, and it closes once a row has been loaded
after that. The watermark follows ingestion time (``loaded_at``): devices can report event times
hours ahead, and a watermark on ``time`` would let one such row close every open bucket. Each log's
files must therefore land in ``loaded_at`` order.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    EPOCH,
    MICROSECOND,
    QUARTER_HOUR,
    bucket_start,
    shift_timestamp,
)
from metricloom.operators.arrivals import GRACE_PERIOD, missed_bucket_deadline
from metricloom.operators.metrics import (
    ENGAGEMENT,
    FEED_USERS,
    ROWS,
    Metric,
    Metrics,
    aggregate_metrics,
)
from metricloom.sources.folders import Folder
from metricloom.sources.schemas import FEED, SCHEMAS
from metricloom.streaming.landing import (
    build_checkpointed_writer,
    run_streams,
    stream_log,
)

_PUBLISHED_METRICS = {"row_count": ROWS, "feed_users": FEED_USERS, **ENGAGEMENT}


def publish_closed_buckets(
    spark: SparkSession,
    landing: str,
    target: str,
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
) -> DataFrame:
    """Append closed 15-minute feed buckets to ``buckets``, and late-arriving rows to ``late``.

    Returns the buckets published so far.
    """
    folder = Folder(spark, target)
    feed_df = stream_log(spark, landing, FEED, SCHEMAS[FEED])
    outputs = {
        "buckets": aggregate_closed_buckets(
            [feed_df], _PUBLISHED_METRICS, grace
        ).filter("row_count > 0"),
        "late": feed_df.filter(missed_bucket_deadline(grace)).select(*SCHEMAS[FEED]),
    }
    writers = [
        build_checkpointed_writer(df, folder, name)
        .format("parquet")
        .option("path", (folder / name).path)
        for name, df in outputs.items()
    ]
    run_streams(writers, every)
    return (folder / "buckets").read(dict(outputs["buckets"].dtypes))


def aggregate_closed_buckets(
    log_streams: Sequence[DataFrame], metrics: Metrics, grace: timedelta
) -> DataFrame:
    """Aggregate on-time rows into an append-only stream of per-bucket metrics.

    Each log also produces a progress stream: the latest bucket closed by its ``loaded_at``. Spark
    uses the minimum watermark across inputs, so these streams, rather than event times, determine
    when a bucket is emitted. Progress rows and late rows do not contribute to the metrics, but
    they ensure that the latest closed bucket is emitted even if it is empty.
    """
    last_closed_bucket = bucket_start(
        shift_timestamp("loaded_at", -(grace + QUARTER_HOUR + MICROSECOND))
    )
    progress_columns = (
        last_closed_bucket.alias("bucket_start"),
        last_closed_bucket.alias("due"),
    )
    progress_streams = [
        df.select(*progress_columns).withWatermark("due", "0 seconds")
        for df in log_streams
    ]

    is_on_time = ~missed_bucket_deadline(grace)
    bucket = F.when(is_on_time, bucket_start("time")).otherwise(last_closed_bucket)
    # The watermark starts at the epoch, so any earlier bucket would be treated as already closed.
    watermark_time = F.greatest(bucket, F.lit(EPOCH + QUARTER_HOUR))
    events_df = _union(log_streams).withColumns(
        {"on_time": is_on_time, "bucket_start": bucket, "due": watermark_time}
    )

    combined_df = _union(
        [events_df.withWatermark("due", "0 seconds"), *progress_streams]
    )
    on_time_metrics = {
        name: Metric(f"on_time AND ({m.where})", m.distinct)
        for name, m in metrics.items()
    }
    return aggregate_metrics(
        combined_df, ["due", "bucket_start"], on_time_metrics
    ).drop("due")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
