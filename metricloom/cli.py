"""Command-line interface with one subcommand per schedulable job and named query.

Options are generated from function signatures so that the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from metricloom.jobs import (
    adhoc,
    alerts,
    experiments,
    forecast,
    impact,
    ingest,
    reports,
    sightings,
    slices,
)
from metricloom.plans import QUERIES
from metricloom.session import build_session
from metricloom.streaming import alerting, closing, polling, running

JOBS = (
    ingest.ingest_feed,
    ingest.ingest_messages,
    ingest.audit_ingest,
    ingest.parse_exports,
    sightings.update_first_seen,
    sightings.update_profiles,
    slices.load_daily_slices,
    slices.publish_slices,
    slices.backfill_slices,
    slices.load_on_time_slices,
    slices.merge_late_slices,
    reports.send_feed_report,
    reports.send_app_report,
    alerts.check_last_bucket,
    alerts.queue_alerts,
    alerts.explain_alerts,
    experiments.check_split,
    experiments.analyse_ab_test,
    experiments.analyse_linearized,
    experiments.bootstrap_experiments,
    experiments.rank_test_segments,
    impact.estimate_campaign_impact,
    impact.check_training_fits,
    forecast.forecast_activity,
    forecast.forecast_despite_outliers,
    forecast.check_forecast_horizon,
    forecast.plan_capacity,
    adhoc.run_sql,
    running.track_bucket_metrics,
    running.track_daily_feed_kpis,
    running.track_new_users,
    running.track_experiments,
    closing.publish_closed_buckets,
    alerting.watch_for_anomalies,
    polling.poll_for_anomalies,
    alerting.send_heartbeat,
)

# Parameter type -> (value parser, metavar). All other types are parsed as strings.
_FORMATS = {
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (lambda text: timedelta(seconds=float(text)), "SECONDS"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job or query, creating a SparkSession if none is provided."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    func, output_path, num_rows = (
        options.pop(name, None) for name in ("function", "output", "rows")
    )
    with nullcontext(spark) if spark else build_session(func.__name__) as session:
        try:
            result = func(session, **options)
        except ValueError as error:
            parser.exit(1, f"{parser.prog}: {error}\n")
        if result is None:
            return
        df = result if isinstance(result, DataFrame) else result.read()
        if output_path:
            df.write.parquet(output_path)
        else:
            df.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``metricloom job <name> ...`` and ``metricloom query <name> ...``."""
    parser = argparse.ArgumentParser(
        "metricloom", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for group_name, group_help, functions in (
        ("job", "run a batch or streaming job with your own dates and folders", JOBS),
        ("query", "run a named query on the app's calendar", QUERIES.values()),
    ):
        group = subparsers.add_parser(group_name, help=group_help)
        commands = group.add_subparsers(required=True, metavar="NAME")
        for func in functions:
            docstring = inspect.getdoc(func)
            summary = docstring.splitlines()[0].replace("%", "%%")
            command = commands.add_parser(
                func.__name__, help=summary, description=docstring
            )
            _add_function_arguments(command, func)
    return parser


def _add_function_arguments(parser: argparse.ArgumentParser, func: Callable) -> None:
    signature = inspect.signature(func)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        annotation = _unwrap_optional(parameter.annotation)
        parse, metavar = _get_argument_format(annotation)
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=parse,
            metavar=metavar,
            nargs="+" if get_origin(annotation) in (Sequence, Mapping) else None,
            required=required,
            default=argparse.SUPPRESS,
            help=(
                f"default: {parameter.default}"
                if parameter.default and not required
                else None
            ),
        )
    if signature.return_annotation is not None:
        parser.add_argument(
            "--output", metavar="FOLDER", help="store the result in a new folder"
        )
        parser.add_argument(
            "--rows", type=int, default=20, metavar="N", help="rows to show"
        )
    parser.set_defaults(function=func)


def _unwrap_optional(annotation: type) -> type:
    if isinstance(annotation, UnionType):
        return next(arg for arg in get_args(annotation) if arg is not NoneType)
    return annotation


def _get_argument_format(
    annotation: type,
) -> tuple[Callable[[str], object], str | None]:
    """Return the parser and metavar for a value, or for one item of a sequence or mapping."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Sequence:
        return _get_argument_format(type_args[0])
    if origin is Mapping:
        return _make_pair_parser(str, "="), "NAME=VALUE"
    if origin is tuple:
        parse, metavar = _get_argument_format(type_args[0])
        return _make_pair_parser(parse, ","), f"{metavar},{metavar}"
    return _FORMATS.get(annotation, (str, None))


def _make_pair_parser(
    parse: Callable[[str], object], separator: str
) -> Callable[[str], tuple]:
    def pair(text: str) -> tuple:
        first, second = text.split(separator, maxsplit=1)
        return parse(first), parse(second)

    return pair
