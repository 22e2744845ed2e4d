"""Check each 15-minute bucket for anomalies as it closes, and queue every alert exactly once."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import (
    DAY,
    QUARTER_HOUR,
    as_utc,
    from_micros,
    start_of_day,
)
from metricloom.operators import anomalies, wording
from metricloom.operators.arrivals import GRACE_PERIOD
from metricloom.operators.metrics import MONITORED
from metricloom.operators.series import fill_missing_buckets, unpivot_metrics
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.increments import from_label, to_label
from metricloom.sources.outbox import Outbox
from metricloom.sources.results import run_concurrently
from metricloom.sources.schemas import FEED, MESSAGES
from metricloom.sources.tables import SnapshotTable, replace_partitions
from metricloom.streaming.closing import aggregate_closed_buckets
from metricloom.streaming.landing import (
    build_checkpointed_writer,
    run_streams,
    stream_files,
    stream_log,
)

_REQUIRED_COLUMNS = ("action", "loaded_at")
_ALERT_SCHEMA = {
    "metric": "string",
    "bucket_start": "timestamp",
    "value": "bigint",
    **dict.fromkeys(("low", "up", "change_pct"), "double"),
}


def watch_for_anomalies(
    spark: SparkSession,
    landing: str,
    target: str,
    first_day: date,
    last_day: date | None = None,
    channel: str | None = None,
    iqr_factor: float = anomalies.IQR_FACTOR,
    lookback: int = anomalies.LOOKBACK,
    grace: timedelta = GRACE_PERIOD,
    every: timedelta | None = None,
    dashboard: str | None = None,
) -> DataFrame:
    """Detect anomalies in closed 15-minute buckets from ``first_day`` on, queuing each alert once.

    A bucket closes when both logs have passed its deadline. An idle log blocks this unless
    ``send_heartbeat`` advances the watermark. Returns the alerts raised so far.
    """
    folder = Folder(spark, target)
    heartbeats_df = stream_files(
        folder / "heartbeats", {"loaded_at": "timestamp"}, ["loaded_at"]
    )
    log_streams = [
        stream_log(spark, landing, table, _REQUIRED_COLUMNS).unionByName(
            heartbeats_df, allowMissingColumns=True
        )
        for table in (FEED, MESSAGES)
    ]
    end = start_of_day(last_day + DAY) if last_day else None
    detector = _AnomalyDetector(
        folder, start_of_day(first_day), end, channel, iqr_factor, lookback, dashboard
    )
    writer = build_checkpointed_writer(
        aggregate_closed_buckets(log_streams, MONITORED, grace), folder, "alerts"
    )
    run_streams([writer.foreachBatch(detector.take)], every)
    return (folder / "alerts").read(_ALERT_SCHEMA)


def send_heartbeat(
    spark: SparkSession, target: str, complete_through: datetime
) -> None:
    """Signal to an anomaly stream that all rows loaded up to ``complete_through`` have landed.

    This advances the watermark even without new rows, so alerts can fire during a total outage.
    """
    loaded_at = F.lit(as_utc(complete_through)).alias("loaded_at")
    heartbeat_df = spark.range(1, numPartitions=1).select(loaded_at)
    heartbeat_df.write.mode("append").parquet(
        (Folder(spark, target) / "heartbeats").path
    )


@dataclass(frozen=True)
class _AnomalyDetector:
    """Checks the buckets closed by a micro-batch against a stored baseline of recent buckets.

    The baseline's label records progress and is committed last, so a retried batch either repeats
    the same writes or is a no-op.
    """

    folder: Folder
    start: datetime
    end: datetime | None
    channel: str | None
    iqr_factor: float
    lookback: int
    dashboard: str | None

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        closed_df = materialize(batch_df)
        (latest_bucket_micros,) = closed_df.agg(
            F.unix_micros(F.max("bucket_start"))
        ).first()
        if latest_bucket_micros is None:
            return
        baseline = SnapshotTable(self.folder / "baseline", dict(closed_df.dtypes))
        since = from_label(baseline.latest()) or self.start
        until = from_micros(latest_bucket_micros) + QUARTER_HOUR
        until = min(until, self.end or until)
        if until <= since:
            return

        bucket = F.col("bucket_start")
        retention = anomalies.memory(self.lookback) * QUARTER_HOUR
        history_df = baseline.read().unionByName(
            closed_df.filter((bucket >= since) & (bucket < until))
        )
        filled_df = fill_missing_buckets(
            history_df, [], max(self.start, since - retention), until
        )
        series_df = unpivot_metrics(filled_df, ["bucket_start"], list(MONITORED))
        bands_df = anomalies.with_anomaly_bands(
            series_df, factor=self.iqr_factor, lookback=self.lookback
        )
        self._raise(
            materialize(bands_df.filter(F.col("is_alert") & (bucket >= since))), since
        )
        baseline.publish(
            to_label(until), history_df.filter(bucket >= until - retention)
        )

    def _raise(self, alerts_df: DataFrame, since: datetime) -> None:
        output_df = alerts_df.select(
            *_ALERT_SCHEMA, F.lit(to_label(since)).alias("since")
        )
        messages_df = wording.build_alert_messages(
            wording.route_to_channel(alerts_df, self.channel), self.dashboard
        )
        run_concurrently(
            self.folder.spark,
            lambda: replace_partitions(output_df, self.folder / "alerts", "since"),
            lambda: Outbox(self.folder / "outbox").add(messages_df, since),
        )
