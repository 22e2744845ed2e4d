"""Incrementally maintained tables that accept out-of-order and arbitrarily late events.

There is no lateness cutoff, so state must be retained indefinitely. It is kept in Parquet tables
under the target instead of the state store, and each batch writes only the IDs it contains. The
state tables are bucketed by ID, so a batch never shuffles them. ``buckets`` sets how many tasks can
scan a state table in parallel and defaults to one per core. ``batch_bytes`` splits a backlog into
batches of about that size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import bucket_start
from metricloom.operators import audience, experiments, kpis
from metricloom.operators.experiments import CTR_METRICS, CTR_SUM_TYPES, Comparisons
from metricloom.operators.filters import filter_known_city
from metricloom.operators.metrics import (
    ACTIVE_POSTS,
    ENGAGEMENT,
    FEED_USERS,
    MONITORED,
    Metrics,
    aggregate_metrics,
    aggregate_metrics_per_id,
    sum_by,
)
from metricloom.sources.buckets import BucketedTable
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.readers import Source, read_table
from metricloom.sources.schemas import FEED
from metricloom.sources.tables import Bookmark, DatePartitionedTable, SnapshotTable
from metricloom.streaming.landing import (
    build_checkpointed_writer,
    run_streams,
    stream_events,
    stream_log,
)

Transform = Callable[[DataFrame], DataFrame]

_ARM_SCHEMA = {"experiment_id": "bigint", "arm": "string"}
_CLICKS_SCHEMA = dict.fromkeys(CTR_METRICS, "bigint")
_USER_DAY_SCHEMA = {"exp_group": "int", "user_id": "bigint", "event_date": "date"}


def track_bucket_metrics(
    spark: SparkSession,
    landing: str,
    target: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
    buckets: int | None = None,
) -> DatePartitionedTable:
    """Incrementally update and return the table of monitored metrics per 15-minute bucket."""
    key_schema = {"event_date": "date", "bucket_start": "timestamp"}
    table = DatePartitionedTable(
        Folder(spark, target), key_schema | dict.fromkeys(MONITORED, "bigint")
    )
    events_df = stream_events(spark, landing, ["action"], batch_bytes)
    aggregator = _MetricAggregator(table, list(key_schema), MONITORED, buckets)
    _run_foreach_batch(
        events_df.withColumn("bucket_start", bucket_start("time")),
        table,
        aggregator.take,
        every,
    )
    return table


def track_daily_feed_kpis(
    spark: SparkSession,
    landing: str,
    target: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
    buckets: int | None = None,
) -> DatePartitionedTable:
    """Incrementally update and return the table of daily feed KPIs per city."""
    key_schema = {"city_id": "bigint", "event_date": "date"}
    metrics = {"dau": FEED_USERS, "active_posts": ACTIVE_POSTS, **ENGAGEMENT}
    schema = key_schema | dict.fromkeys(metrics, "bigint") | {"ctr": "double"}
    table = DatePartitionedTable(Folder(spark, target), schema)
    feed_df = stream_log(
        spark, landing, FEED, ["action", "post_id", "city_id"], batch_bytes
    )
    aggregator = _MetricAggregator(
        table, list(key_schema), metrics, buckets, kpis.with_reported_ctr
    )
    _run_foreach_batch(filter_known_city(feed_df), table, aggregator.take, every)
    return table


def track_new_users(
    spark: SparkSession,
    landing: str,
    target: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
    buckets: int | None = None,
) -> SnapshotTable:
    """Incrementally update and return the table of daily new users per service.

    A user is reassigned to an earlier date when an older event of theirs arrives late.
    """
    key_schema = {"service": "string", "event_date": "date"}
    table = SnapshotTable(Folder(spark, target), key_schema | {"new_users": "bigint"})
    keep_earliest_date = partial(_merge_rows, merge=F.min, values=["event_date"])
    user_schema = key_schema | {"user_id": "bigint"}
    users_table = BucketedTable(
        table.folder / "_users", user_schema, ["user_id"], buckets, keep_earliest_date
    )
    aggregator = _UserAggregator(
        table,
        list(key_schema),
        users_table,
        lambda df, keys: df.selectExpr(*keys, "1L AS new_users"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregator.update(
            _format_batch_label(batch_id), audience.get_first_active_days(batch_df)
        )

    _run_foreach_batch(
        stream_events(spark, landing, [], batch_bytes), table, process_batch, every
    )
    return table


def track_experiments(
    spark: SparkSession,
    landing: str,
    target: str,
    source: Source,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
    buckets: int | None = None,
) -> SnapshotTable:
    """Incrementally update and return the table of sample size and CTR per experiment arm.

    Experiments are read from ``source`` on every start. If one was added, changed or removed, the
    table is first rebuilt from the per-user daily clicks, which are retained for this purpose.
    """
    stats_schema = dict.fromkeys(("global_ctr", "mean_ctr", "sd_ctr"), "double")
    schema = (
        _ARM_SCHEMA
        | {"users": "bigint"}
        | _CLICKS_SCHEMA
        | stats_schema
        | CTR_SUM_TYPES
    )
    table = SnapshotTable(Folder(spark, target), schema)
    arm_keys = list(_ARM_SCHEMA)
    comparisons = Comparisons.of(materialize(read_table(spark, source, "experiments")))
    config_version = _resolve_config_version(comparisons, table.folder)
    history_folder = table.folder / "_clicks"
    sum_clicks = partial(_merge_rows, merge=F.sum, values=list(CTR_METRICS))
    user_schema = _ARM_SCHEMA | {"user_id": "bigint"} | _CLICKS_SCHEMA
    users_table = BucketedTable(
        table.folder / "_users" / config_version,
        user_schema,
        ["user_id"],
        buckets,
        sum_clicks,
    )
    aggregator = _UserAggregator(
        table,
        arm_keys,
        users_table,
        experiments.arm_shares,
        experiments.with_arm_statistics,
    )

    def aggregate_by_arm_and_user(clicks_df: DataFrame) -> DataFrame:
        return sum_clicks(
            comparisons.arms.join_on(clicks_df, "exp_group").select(*user_schema)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clicks_df = (history_folder / f"batch={batch_id}").write(
            aggregate_metrics(batch_df, list(_USER_DAY_SCHEMA), CTR_METRICS)
        )
        aggregator.update(
            f"{_format_batch_label(batch_id)}.{config_version}",
            aggregate_by_arm_and_user(clicks_df),
        )

    last_batch, _, last_config_version = (
        table.latest() or f".{config_version}"
    ).partition(".")
    if last_config_version != config_version:
        history_df = history_folder.read(
            _USER_DAY_SCHEMA | _CLICKS_SCHEMA | {"batch": "bigint"}
        )
        aggregator.rebuild(
            f"{last_batch}.{config_version}",
            aggregate_by_arm_and_user(history_df.filter(f"batch <= {last_batch}")),
        )
    _run_foreach_batch(
        stream_log(spark, landing, FEED, ["action", "exp_group"], batch_bytes),
        table,
        process_batch,
        every,
    )
    return table


@dataclass(frozen=True)
class _MetricAggregator:
    """Merges a batch's event counts and new distinct IDs per key into the affected partitions.

    Previously seen IDs are stored by date, and a batch reads only its own dates. New IDs are marked
    as seen only after the merge completes, so a retry identifies the same IDs as new.
    """

    table: DatePartitionedTable
    keys: Sequence[str]
    metrics: Metrics
    buckets: int | None
    derive: Transform = lambda rows: rows

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        folder = self.table.folder
        keys = [*self.keys, "service", "id_column"]
        per_id_df = (folder / "_batch" / "ids").write(
            aggregate_metrics_per_id(batch_df, keys, self.metrics)
        )
        dedup_keys = ["counted_id", *keys]
        ids_df = per_id_df.filter("counted_id IS NOT NULL")
        schema = dict(per_id_df.select(dedup_keys).dtypes)
        seen_table = BucketedTable(
            folder / "_seen", schema, dedup_keys, self.buckets, by_day=True
        )
        with seen_table.matching(ids_df) as seen_ids_df:
            new_ids_df = (folder / "_batch" / "new").write(
                ids_df.join(seen_ids_df, dedup_keys, "left_anti")
            )

        distinct_metrics = [
            name for name, metric in self.metrics.items() if metric.distinct
        ]
        distinct_deltas_df = new_ids_df.selectExpr(
            *self.keys, *(f"bigint({name} > 0) AS {name}" for name in distinct_metrics)
        )
        deltas_df = per_id_df.drop(*distinct_metrics).unionByName(
            distinct_deltas_df, allowMissingColumns=True
        )
        label = _format_batch_label(batch_id)
        changes_df = materialize(self._sum(deltas_df))
        seen_table.add(
            label,
            new_ids_df,
            meanwhile=partial(self.table.merge, label, changes_df, self._sum),
        )

    def _sum(self, rows: DataFrame) -> DataFrame:
        metric_columns = list(self.metrics)
        return self.derive(
            sum_by(rows.fillna(0, metric_columns), self.keys, metric_columns)
        )


@dataclass(frozen=True)
class _UserAggregator:
    """Maintains sums over users, where new events can retract a user's earlier contribution.

    ``shares`` maps the rows of ``users`` to the given key columns plus additive metrics, the first
    of which is the user count. A batch subtracts the affected users' old contributions and adds
    their new ones in a single scan. The summary is published before the user state is committed,
    so a retry cannot double-count.
    """

    table: SnapshotTable
    keys: Sequence[str]
    users: BucketedTable
    shares: Callable[[DataFrame, Sequence[str]], DataFrame]
    derive: Transform = lambda rows: rows

    def update(self, label: str, changes_df: DataFrame) -> None:
        """Apply a batch of changes to the user state and update the summary."""
        changes_df = (self.table.folder / "_batch").write(changes_df)
        with self.users.matching(changes_df) as existing_df:
            self.users.add(
                label,
                changes_df,
                meanwhile=partial(self._move, label, existing_df, changes_df),
            )

    def rebuild(self, label: str, rows: DataFrame) -> None:
        """Initialize an empty user table with ``rows`` and overwrite the summary."""
        rows = (self.table.folder / "_batch").write(rows)
        self.users.add(label, rows)
        self._publish(label, self.shares(rows, self.keys))

    def _move(self, label: str, existing_df: DataFrame, changes_df: DataFrame) -> None:
        duplicated_df = existing_df.selectExpr("*", "stack(2, true, false) AS is_old")
        states_df = self.users.combine(
            duplicated_df.unionByName(changes_df.withColumn("is_old", F.lit(False)))
        )
        contributions_df = self.shares(states_df, [*self.keys, "is_old"])
        metric_columns = contributions_df.drop(*self.keys, "is_old").columns
        signed_exprs = (
            f"if(is_old, -{name}, {name}) AS {name}" for name in metric_columns
        )
        deltas_df = contributions_df.selectExpr(*self.keys, *signed_exprs)
        self._publish(
            label, self.table.read().select(deltas_df.columns).union(deltas_df)
        )

    def _publish(self, label: str, contributions_df: DataFrame) -> None:
        metric_columns = contributions_df.drop(*self.keys).columns
        totals_df = sum_by(contributions_df, self.keys, metric_columns).filter(
            F.col(metric_columns[0]) > 0
        )
        self.table.publish(label, self.derive(totals_df))


def _merge_rows(
    rows: DataFrame, merge: Callable[[str], Column], values: Sequence[str]
) -> DataFrame:
    """Aggregate the ``values`` columns with ``merge``, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in values]
    return rows.groupBy(*keys).agg(*(merge(name).alias(name) for name in values))


def _resolve_config_version(comparisons: Comparisons, folder: Folder) -> str:
    """Return the config version, incrementing it if the experiment groups or dates have changed."""
    (checksum,) = comparisons.arms.rows.selectExpr("bit_xor(xxhash64(*))").first()
    bookmark = Bookmark(folder / "_edition")
    version, _, saved_checksum = (bookmark.read() or "0").partition("_")
    if saved_checksum != str(checksum):
        version = f"{int(version) + 1:06d}"
        bookmark.advance(f"{version}_{checksum}")
    return version


def _run_foreach_batch(
    events_df: DataFrame,
    table: DatePartitionedTable | SnapshotTable,
    process_batch: Callable[[DataFrame, int], None],
    every: timedelta | None,
) -> None:
    run_streams(
        [
            build_checkpointed_writer(events_df, table.folder, "events").foreachBatch(
                process_batch
            )
        ],
        every,
    )


def _format_batch_label(batch_id: int) -> str:
    return f"{batch_id:012d}"
