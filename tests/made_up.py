"""Builders for test input tables. All data, including the malformed text, is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metricloom.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DEFAULT_PROFILE = {"gender": 1, "age": 30, "os": "iOS", "city_id": 1}
_MICROSECOND = timedelta(microseconds=1)
_QUARTER_HOUR = timedelta(minutes=15)
_LAUNCH = datetime(2023, 7, 3)
_EXTREME_TIMESTAMPS = (
    "0001-01-01",
    "1582-10-10",
    "1969-12-31 23:59:59.5",
    "1970-01-01",
    "9999-12-31",
)

day = date.fromisoformat


def utc_timestamp(value: datetime | date | str) -> datetime:
    """Convert a UTC date or timestamp given without a time zone to a naive datetime."""
    return datetime.fromisoformat(str(value))


def make_action(
    user_id: int, kind: str | None, time: datetime | date | str, **columns
) -> dict:
    """Build a feed action row. ``loaded_at`` defaults to the event time."""
    defaults = {
        "user_id": user_id,
        "post_id": 1,
        "action": kind,
        "exp_group": 0,
        **_DEFAULT_PROFILE,
    }
    return _with_timestamps(defaults | columns, time)


def view(user_id: int, time: datetime | date | str, **columns) -> dict:
    return make_action(user_id, "view", time, **columns)


def make_like(user_id: int, time: datetime | date | str, **columns) -> dict:
    return make_action(user_id, "like", time, **columns)


def make_message(
    user_id: int, receiver_id: int | None, time: datetime | date | str, **columns
) -> dict:
    return _with_timestamps(
        {"user_id": user_id, "receiver_id": receiver_id, **_DEFAULT_PROFILE} | columns,
        time,
    )


def make_daily_views(
    views: Sequence[int],
    users: Iterable[int] = (),
    posts: Iterable[int] = (),
    **columns,
) -> list[dict]:
    """Build feed rows from daily counts of views, distinct users and posts, starting at launch."""
    daily_counts = enumerate(zip_longest(views, users, posts, fillvalue=1))
    return [
        view(
            n % int(num_users),
            _LAUNCH + timedelta(offset),
            post_id=n % int(num_posts),
            **columns,
        )
        for offset, (num_views, num_users, num_posts) in daily_counts
        for n in range(num_views)
    ]


def make_group_clicks(
    exp_group: int, time: str, users: Iterable[tuple[int, int]]
) -> list[dict]:
    """Build feed rows for one experiment group from per-user (likes, views) counts."""
    return [
        make_action(exp_group * 10**6 + user, kind, time, exp_group=exp_group)
        for user, (likes, views) in enumerate(users)
        for kind in ["like"] * likes + ["view"] * views or ["share"]
    ]


def _with_timestamps(row: dict, time: datetime | date | str) -> dict:
    return row | {
        "time": utc_timestamp(time),
        "loaded_at": utc_timestamp(row.get("loaded_at", time)),
    }


def write_table(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write rows to one Parquet file. Each row is a mapping or a sequence in schema order."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Build all input tables, populated with schema-valid edge cases."""
    rng = random.Random(seed)
    feed = [
        _make_edge_case_event(rng)
        | {
            "post_id": rng.choice(
                [7, 7, None, -(2**63), *rng.choices(range(400), k=4)]
            ),
            "action": rng.choice(
                ["view"] * 9 + ["like"] * 4 + [None, "", "View", "like "]
            ),
            "exp_group": rng.choice([0, 1, 2, 3] * 3 + [None, -1]),
        }
        for _ in range(2_500)
    ]
    messages = [
        _make_edge_case_event(rng)
        | {"receiver_id": rng.choice([1, None, rng.randrange(90)])}
        for _ in range(900)
    ]
    feed += [feed[0]] * 600 + rng.choices(feed, k=200)
    messages += [messages[0]] * 200
    feed += [view(2, "1970-01-01", loaded_at="1970-01-01")]
    # City 20 has constant activity, 21 has no views, 22 has one event and 23 has only messages.
    daily_timestamps = [_LAUNCH + timedelta(days, hours=12) for days in range(77)]
    for user in range(500, 508):
        feed += [
            view(user, time, city_id=20, exp_group=5 + user % 2)
            for time in daily_timestamps
        ]
    feed += [
        make_like(510, time, city_id=21, exp_group=7) for time in daily_timestamps[::9]
    ]
    feed += [make_action(511, None, "2023-08-01", city_id=22, post_id=None)]
    messages += [
        make_message(512, 512, time, city_id=23) for time in daily_timestamps[20:35]
    ]
    rng.shuffle(feed)
    rng.shuffle(messages)
    lines = [
        (line_number, "extract.tsv", service, line)
        for line_number, (service, line) in enumerate(_make_edge_case_lines())
    ]
    logs = {"feed_actions": feed, "message_actions": messages, "export_lines": lines}
    return logs | make_edge_case_settings()


def make_edge_case_settings() -> dict[str, list]:
    """Build valid and invalid experiments, campaigns, outlier days and alert rules."""
    return {
        "experiments": [
            (1, "usual", "ab", day("2023-07-30"), day("2023-08-05"), 1, 2),
            (2, "usual split check", "aa", day("2023-07-23"), day("2023-07-29"), 2, 3),
            (3, "never ends", "ab", day("1969-01-01"), None, 0, -1),
            (4, "against itself", "aa", day("2023-07-25"), day("2023-08-03"), 1, 1),
            (
                5,
                "ends before it starts",
                "aa",
                day("2023-08-09"),
                day("2023-08-01"),
                0,
                1,
            ),
            (6, "no test users", "AA", day("2023-08-01"), day("2023-08-09"), 0, 99),
            (7, "no control users", "aa", day("2023-08-01"), day("2023-08-09"), 99, 0),
            (8, "all users alike", "aa", day("2023-07-10"), day("2023-07-19"), 5, 6),
            (
                9,
                "control never views",
                "ab",
                day("2023-07-03"),
                day("9999-12-31"),
                7,
                3,
            ),
        ],
        "campaigns": [
            (1, "usual", day("2023-07-03"), day("2023-08-13"), day("2023-08-19")),
            (
                2,
                "just long enough",
                day("2023-08-01"),
                day("2023-08-15"),
                day("2023-08-15"),
            ),
            (
                3,
                "a day too short",
                day("2023-08-02"),
                day("2023-08-15"),
                day("2023-08-16"),
            ),
            (
                4,
                "ends before it starts",
                day("2023-07-03"),
                day("2023-08-20"),
                day("2023-08-10"),
            ),
            (5, "no training", day("2023-07-20"), day("2023-07-04"), day("2023-07-10")),
            (
                6,
                "outlasts the logs",
                day("2023-06-01"),
                day("2023-09-10"),
                day("2023-09-30"),
            ),
            (
                7,
                "before the launch",
                day("2023-05-01"),
                day("2023-06-01"),
                day("2023-06-07"),
            ),
        ],
        "outlier_days": [
            (day("2023-07-03"), "views", None),
            (day("2023-09-17"), "likes", None),
            (day("2023-08-11"), "dau", None),
            (day("2023-08-12"), "dau", None),
            (day("2023-08-12"), "dau", "again"),
            (day("2023-08-05"), "DAU", None),
            (day("2023-08-06"), None, None),
            (day("2020-01-01"), "dau", None),
        ],
        "alert_rules": [
            (1, "views", None, None, None),
            (2, "views", 1.5, 8, ""),
            (3, "views", 0.0, 1, "default"),
            (4, "messages", 2.0, 2, "дежурный"),
            (5, "messages", 0.5, 96, "дежурный"),
            (6, "likes", float("nan"), 5, " "),
            (7, "likes", float("inf"), 5, "a/b=c"),
            (8, "likes", -1.0, 5, None),
            (9, "feed_users", 4.0, 0, "duty"),
            (10, "feed_users", 4.0, 2**31 - 1, "duty"),
            (11, "Views", 4.0, 5, "duty"),
        ],
    }


def _make_edge_case_event(rng: random.Random) -> dict:
    """Generate the columns shared by both event logs.

    The data is skewed: one user and one city each account for a third of the rows.
    """
    bucket = rng.choice(
        [
            _LAUNCH + _QUARTER_HOUR * rng.randrange(-96, 7_460),
            _LAUNCH + timedelta(days=rng.randrange(79)),
            utc_timestamp("2023-07-29 22:00") + _QUARTER_HOUR * rng.randrange(16),
            utc_timestamp("2023-09-18 08:30") + _QUARTER_HOUR * rng.randrange(12),
        ]
    )
    time = bucket + rng.choice(
        [timedelta(0), -_MICROSECOND, _QUARTER_HOUR * rng.random()]
    )
    arrival_time = rng.choice(
        [
            *[time] * 5,
            bucket + _QUARTER_HOUR * rng.randrange(1, 9),
            bucket + timedelta(minutes=20),
            utc_timestamp(time.date()) + timedelta(hours=27),
            time + timedelta(days=rng.randrange(-2, 5)),
        ]
    )
    if rng.random() < 0.01:
        time = utc_timestamp(rng.choice(_EXTREME_TIMESTAMPS))
    return {
        "user_id": rng.choice(
            [1, rng.randrange(-3, 60), 2**63 - rng.randrange(1, 200)]
        ),
        "time": time,
        "loaded_at": arrival_time + rng.choice([timedelta(0), _MICROSECOND]),
        "gender": rng.choice([0, 1, 1, None]),
        "age": rng.choice([30, 30, 30, -1, None]),
        "os": rng.choice(["iOS"] * 8 + [None, "", "unknown", " iOS", 'a/b="c", д\n']),
        "city_id": rng.choice([1, 1, 2, -3, 2**40, None]),
    }


def _make_edge_case_lines() -> list[tuple[str, str | None]]:
    ids = [
        "7",
        "007",
        "0" * 30 + "1",
        str(2**63 - 1),
        str(2**63),
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
    ]
    ids += ["", "\\N", "٣", "user_id"]
    times = [
        "2023-08-01 10:00:00",
        "1970-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "\\N",
        "",
    ]
    times += [
        "1969-12-31 23:59:59",
        "2023-02-29 10:00:00",
        "2024-02-29 10:00:00",
        "2023-08-01",
    ]
    times += ["2023-08-01 24:00:00", "2023-08-01 23:59:60", "2023-8-1 10:00:00"]
    times += ["2023-08-01T10:00:00", "2023-08-01 10:00:00\r", "2023-00-10 10:00:00"]
    valid_time = times[0]
    return [
        *(("feed", f"{user}\t1\tview\t{valid_time}") for user in ids),
        *(("feed", f"1\t{post}\t\\N\t{valid_time}") for post in ids),
        *(("feed", f"1\t2\t{kind}\t{valid_time}") for kind in ["", " Like", '"view"']),
        *(("messenger", f"1\t{receiver}\t{valid_time}") for receiver in ids),
        *(("messenger", f"1\t2\t{time}") for time in times),
        *(
            ("feed", line)
            for line in [None, "", "user_id", "\t\t\t", f"1\t2\tview\t{valid_time}\t"]
        ),
        *(("Feed", line) for line in [None, "user_id\tx", f"1\t2\tview\t{valid_time}"]),
    ]
