"""Daily feed and app report jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.clock import start_of_day
from metricloom.jobs.sightings import first_seen_table
from metricloom.operators import audience, kpis, wording
from metricloom.operators.filters import filter_date_range, get_trailing_date_range
from metricloom.sources.folders import Folder, materialize
from metricloom.sources.outbox import Outbox
from metricloom.sources.readers import Source, read_arrivals, read_events, read_feed
from metricloom.sources.results import export_csv, run_concurrently


def send_feed_report(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    channel: str | None = None,
) -> DataFrame:
    """Queue a message with yesterday's four feed KPIs and write their seven-day chart series.

    Returns one row for each of the seven days, with the message in the last day's ``body``.
    """
    first_day, last_day = get_trailing_date_range(run_date, 7)
    kpis_df = materialize(
        kpis.compute_feed_kpis(read_feed(spark, source), first_day, last_day)
    )
    report_df = kpis_df.withColumn(
        "body", F.when(F.col("event_date") == last_day, wording.format_feed_summary())
    )
    summaries_df = report_df.filter("body IS NOT NULL").withColumn(
        "kind", F.lit("Feed")
    )
    messages_df = wording.build_report_messages(summaries_df, channel)

    folder = Folder(spark, target)
    run_concurrently(
        spark,
        lambda: Outbox(folder / "outbox").add(messages_df, start_of_day(last_day)),
        lambda: (folder / f"feed_charts/run_date={run_date}").write(
            kpis.to_chart_series(kpis_df)
        ),
    )
    return report_df


def send_app_report(
    spark: SparkSession,
    source: Source,
    target: str,
    run_date: date,
    channel: str | None = None,
    export_folder: str | None = None,
    first_seen: str | None = None,
) -> DataFrame:
    """Queue yesterday's audience and activity messages and export eight days of KPIs as CSV.

    Set ``first_seen`` to the target of ``update_first_seen`` to identify new users without
    scanning the full history. Returns the exported rows.
    """
    first_day, last_day = get_trailing_date_range(run_date, 8)
    events_df = read_events(spark, source)
    if first_seen:
        first_seen_df = first_seen_table(spark, first_seen).including(
            read_arrivals(spark, source)
        )
    else:
        first_seen_df = audience.id_sightings(
            filter_date_range(events_df, None, last_day)
        )
    kpis_df = materialize(
        kpis.compute_app_kpis(events_df, first_seen_df, first_day, last_day)
    )
    summaries_df = wording.format_app_summaries(kpis_df).filter(
        F.col("event_date") == last_day
    )
    messages_df = wording.build_report_messages(summaries_df, channel)

    folder = Folder(spark, target)
    run_partition = f"run_date={run_date}"
    export_root = (
        Folder(spark, export_folder) if export_folder else folder / "app_report"
    )
    exported_df, *_ = run_concurrently(
        spark,
        lambda: export_csv(kpis_df, export_root / run_partition, F.desc("event_date")),
        lambda: Outbox(folder / "outbox").add(messages_df, start_of_day(last_day)),
        lambda: (folder / "app_charts" / run_partition).write(
            kpis.to_chart_series(kpis_df)
        ),
    )
    return exported_df
