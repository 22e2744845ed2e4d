"""Test CLI argument parsing and job execution."""

import pytest

from metricloom import cli
from metricloom.plans import QUERIES
from tests.made_up import day, view
from tests.results import rows


def test_every_command_prints_help(capsys):
    commands = [("job", job.__name__) for job in cli.JOBS] + [
        ("query", name) for name in QUERIES
    ]
    for command in [("job",), ("query",), *commands]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*command, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: metricloom" in capsys.readouterr().out
        )


def test_dates_pairs_and_lists_are_parsed():
    options = cli.build_parser().parse_args(
        "job analyse_linearized --source in --target out --first-day 2023-07-30"
        " --last-day 2023-08-05 --pairs 0,3 1,2".split()
    )
    assert (options.last_day, options.pairs) == (day("2023-08-05"), [(0, 3), (1, 2)])


def test_job_runs_and_prints_result(spark, tables, target, capsys):
    source = tables(feed_actions=[view(1, "2024-02-29")])
    options = ["--source", source, "--target", target, "--run-date", "2024-03-01"]
    cli.main(["job", "send_feed_report", *options, "--channel", "editors"], spark)
    assert "Key feed metrics for Thu 29 Feb" in capsys.readouterr().out
    assert rows(spark.read.parquet(f"{target}/outbox"), "channel") == [("editors",)]


def test_sql_takes_named_parameters_and_never_overwrites_its_output(
    spark, tables, target
):
    source = tables(feed_actions=[view(1, "2023-08-01"), view(2, "2023-08-02")])
    sql = "SELECT user_id FROM feed_actions WHERE event_date = :day"
    options = ["--source", source, "--sql", sql, "--parameters", "day=2023-08-02"]
    cli.main(["job", "run_sql", *options, "--output", target], spark)
    assert rows(spark.read.parquet(target)) == [(2,)]
    with pytest.raises(Exception, match="already exists"):
        cli.main(["job", "run_sql", *options, "--output", target], spark)


def test_invalid_arguments_exit_with_error_message(spark, silent, target, capsys):
    periods = [
        "--training",
        "2023-08-01,2023-08-20",
        "--campaign",
        "2023-08-13,2023-08-19",
    ]
    options = ["--source", silent, "--target", target, *periods]
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["job", "estimate_campaign_impact", *options], spark)
    assert exc_info.value.code == 1 and "must end before" in capsys.readouterr().err
