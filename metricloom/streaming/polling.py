"""Check each 15-minute bucket for anomalies as it ends, using baselines that include late data.

A *poll* at the end of a bucket sees the rows loaded by then: those of its own bucket, and late
rows of the buckets used to compute its anomaly band. An ingestion delay can therefore trigger an
alert once, but no longer skews the baseline after the rows have arrived.

Keyed state holds the distinct users of those recent buckets, so a late row counts its user only
if they are new to the bucket. State is keyed by day and user shard, which distributes each bucket
across many tasks. A poll closes once both logs contain a row loaded after it.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from metricloom.functions.clock import (
    DAY,
    EPOCH,
    QUARTER_HOUR,
    bucket_start_from_number,
    bucket_number,
    start_of_day,
)
from metricloom.operators import anomalies, wording
from metricloom.operators.arrivals import first_poll_index
from metricloom.operators.kernels import recent_buckets
from metricloom.operators.metrics import MONITORED, sum_by
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.increments import from_label, to_label
from metricloom.sources.outbox import Outbox
from metricloom.sources.results import run_concurrently
from metricloom.sources.schemas import SERVICES, to_ddl
from metricloom.sources.tables import Bookmark, replace_partitions
from metricloom.streaming.landing import (
    build_checkpointed_writer,
    run_streams,
    stream_files,
    stream_log,
)

_POLL_RESULT_SCHEMA = {
    "metric": "string",
    "bucket_start": "timestamp",
    "value": "bigint",
    "low": "double",
    "up": "double",
    "is_alert": "boolean",
}
_DELTA_KEYS = ("closed", "bucket", "poll")


def poll_for_anomalies(
    spark: SparkSession,
    landing: str,
    target: str,
    first_day: date,
    last_day: date | None = None,
    channel: str | None = None,
    iqr_factor: float = anomalies.IQR_FACTOR,
    lookback: int = anomalies.LOOKBACK,
    every: timedelta | None = None,
    dashboard: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Evaluate every 15-minute bucket from ``first_day`` on as it ends, and queue each alert once.

    Each log's files should land in ``loaded_at`` order; an out-of-order file still counts toward
    open polls. An idle log blocks the polls unless ``send_heartbeat`` advances the watermark.
    Allow about one shard per 10,000 users in the peak bucket; the default is one per shuffle
    partition. ``shards`` and ``lookback`` cannot change after the first run. Returns all poll
    results so far.
    """
    folder = Folder(spark, target)
    start = start_of_day(first_day)
    shards = _resolve_shard_count(folder, lookback, shards)
    retention_buckets = anomalies.memory(lookback)
    heartbeats_df = stream_files(
        folder / "heartbeats", {"loaded_at": "timestamp"}, ["loaded_at"]
    )
    heartbeat_events_df = heartbeats_df.selectExpr(
        "loaded_at", "loaded_at AS time", "string(NULL) AS action"
    )
    log_streams = (
        stream_log(spark, landing, table, ["action", "loaded_at"]) for table in SERVICES
    )
    feed_df, messages_df = (
        _count_events_by_poll(
            df.unionByName(heartbeat_events_df, True), start, retention_buckets
        )
        for df in log_streams
    )

    is_distinct = {name: bool(metric.distinct) for name, metric in MONITORED.items()}
    processor = recent_buckets.RecentBucketsProcessor(
        is_distinct, retention_buckets, 1000 * QUARTER_HOUR.seconds
    )
    state_keys = {
        "day": f"bucket div {DAY // QUARTER_HOUR}",
        "shard": f"pmod(hash(user_id), {shards})",
    }
    keyed_df = feed_df.union(messages_df).withColumns(
        {name: F.expr(sql) for name, sql in state_keys.items()}
    )
    deltas_df = keyed_df.groupBy(*state_keys).applyInPandasWithState(
        lambda *args: processor.update(*args),
        outputStructType=to_ddl(dict.fromkeys([*_DELTA_KEYS, *MONITORED], "bigint")),
        stateStructType="tallies binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    end = start_of_day(last_day + DAY) if last_day else None
    evaluator = _PollEvaluator(
        folder, start, end, channel, iqr_factor, lookback, dashboard
    )
    run_streams(
        [
            build_checkpointed_writer(deltas_df, folder, "verdicts").foreachBatch(
                evaluator.take
            )
        ],
        every,
    )
    return (folder / "verdicts").read(_POLL_RESULT_SCHEMA)


def _count_events_by_poll(
    log_df: DataFrame, start: datetime, retention_buckets: int
) -> DataFrame:
    """Count a log's events per bucket, user and first poll, with a watermark on arrival time.

    Rows too late for any poll are dropped, so an erroneous far-future ``loaded_at`` cannot close a
    poll. Neither can an erroneous ``time``, since the watermark does not use it.
    """
    bucket = bucket_number("time")
    arrival = F.greatest(first_poll_index(), F.lit(_to_bucket_index(start)))
    indicators_df = log_df.select(
        bucket.alias("bucket"),
        F.expr("coalesce(user_id, 0) AS user_id"),
        F.greatest(bucket, arrival).alias("poll"),
        arrival.alias("arrival"),
        *(
            F.expr(f"if({metric.where}, 1L, 0L) AS {name}")
            for name, metric in MONITORED.items()
        ),
    ).where(f"poll - bucket <= {retention_buckets}")
    counts_df = indicators_df.mapInArrow(
        recent_buckets.tally, to_ddl(dict(indicators_df.dtypes))
    )
    delay_seconds = (retention_buckets + 1) * QUARTER_HOUR.seconds
    return counts_df.withColumn(
        "arrival", bucket_start_from_number(F.col("arrival"))
    ).withWatermark("arrival", f"{delay_seconds} seconds")


@dataclass(frozen=True)
class _PollEvaluator:
    """Evaluates the polls closed by a micro-batch and appends the results.

    The bookmark is committed last, so a retried batch either repeats the same writes or is a no-op.
    """

    folder: Folder
    start: datetime
    end: datetime | None
    channel: str | None
    iqr_factor: float
    lookback: int
    dashboard: str | None

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        deltas_df = materialize(sum_by(batch_df, _DELTA_KEYS, list(MONITORED)))
        (last_closed_poll,) = deltas_df.agg(F.max("closed")).first()
        bookmark = Bookmark(self.folder / "_judged_until")
        since = from_label(bookmark.read()) or self.start
        until = (
            since
            if last_closed_poll is None
            else EPOCH + (last_closed_poll + 1) * QUARTER_HOUR
        )
        until = min(until, self.end or until)
        if until <= since:
            return

        polls = range(_to_bucket_index(since), _to_bucket_index(until))
        first_bucket = _to_bucket_index(self.start)
        evaluated_df = anomalies.evaluate_polls(
            deltas_df, polls, first_bucket, self.iqr_factor, self.lookback
        )
        results_df = materialize(evaluated_df)
        output_df = results_df.select(
            *_POLL_RESULT_SCHEMA, F.lit(to_label(since)).alias("since")
        ).coalesce(1)
        alerts_df = wording.route_to_channel(results_df.where("is_alert"), self.channel)
        messages_df = wording.build_alert_messages(alerts_df, self.dashboard)
        run_concurrently(
            self.folder.spark,
            lambda: replace_partitions(output_df, self.folder / "verdicts", "since"),
            lambda: Outbox(self.folder / "outbox").add(messages_df, since),
        )
        bookmark.advance(to_label(until))


def _resolve_shard_count(folder: Folder, lookback: int, shards: int | None) -> int:
    """Return the target's shard count, persisting the state settings on the first run.

    Later runs must use the same settings, or the users already in state would be miscounted.
    """
    if lookback < 1 or (shards is not None and shards < 1):
        raise ValueError("the lookback and the shards must each be at least 1")
    settings = Bookmark(folder / "_state_settings")
    if not settings.read():
        shuffle_partitions = folder.spark.conf.get("spark.sql.shuffle.partitions")
        settings.advance(f"{lookback}_{shards or shuffle_partitions}")
    saved_lookback, saved_shards = map(int, settings.read().split("_"))
    if (lookback, shards or saved_shards) != (saved_lookback, saved_shards):
        raise ValueError(
            f"the target began with lookback {saved_lookback}, {saved_shards} shards"
        )
    return saved_shards


def _to_bucket_index(bucket_start: datetime) -> int:
    return (bucket_start - EPOCH) // QUARTER_HOUR
