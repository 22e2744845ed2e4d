"""Test the named queries on small inputs against hand-calculated results."""

from datetime import timedelta
from math import sqrt

import pytest
from pytest import approx

from metricloom.plans import QUERIES
from metricloom.plans.app_calendar import LAUNCH
from tests.made_up import (
    make_action,
    utc_timestamp,
    make_group_clicks,
    make_daily_views,
    day,
    make_like,
    make_message,
    view,
)
from tests.results import rows

DAY = "2023-08-01"
EXPERIMENT = [(1, None, "ab", day(DAY), day("2023-08-07"), 1, 2)]
CAMPAIGN = [(1, None, LAUNCH, day(DAY), day("2023-08-02"))]


@pytest.fixture
def query(spark, tables):
    def run_query(name, feed, **extra_tables):
        source = tables(
            feed_actions=feed,
            experiments=EXPERIMENT,
            campaigns=CAMPAIGN,
            **extra_tables,
        )
        return QUERIES[name](spark, source)

    return run_query


def test_cuped_pre_period_includes_events_with_null_or_different_group(query):
    # (user, pre-period group, pre-period views, group, views). The regression on the four users
    # is 2 + 2x, with residuals -1, 0 in control and 1, 0 in test, and an R-squared of 16/18.
    users = [(1, 1, 0, 1, 1), (2, None, 2, 1, 6), (3, 2, 0, 2, 3), (4, 1, 2, 2, 6)]
    feed = [
        view(1, "2023-07-17 23:59:59", exp_group=1),
        view(5, "2023-07-20", exp_group=1),
    ]
    for user, pre_group, pre_views, group, views in users:
        feed += [view(user, "2023-07-18", exp_group=pre_group)] * pre_views
        feed += [view(user, DAY, exp_group=group)] * views
    result = query("ab_cuped_ttest", feed).filter("metric = 'views'")
    columns = "n_control", "n_test", "explained", "difference", "t_stat", "df"
    assert rows(result, *columns) == [approx((2, 2, 16 / 18, 1, sqrt(2), 2))]


def test_delta_method(query):
    # Control has 2 likes in 8 views. Its users' residual likes divided by mean views are 1/8 and
    # -1/8, so its CTR variance is 1/64. Both test users match their arm's CTR of 1/2.
    feed = make_group_clicks(1, DAY, [(1, 2), (1, 6)]) + make_group_clicks(
        2, DAY, [(1, 2), (2, 4)]
    )
    result = query("ab_delta_method", feed)
    columns = "ctr_control", "ctr_test", "standard_error", "t_stat", "df", "p_value"
    assert rows(result, *columns) == [approx((0.25, 0.5, 1 / 8, 2, 1, 0.2951672))]


def test_minimum_detectable_effect(query):
    # Both arms have variance 2, so the standard error is sqrt(2). A 5% lift is 0.1 views.
    feed = make_group_clicks(1, DAY, [(0, 1), (0, 3)]) + make_group_clicks(
        2, DAY, [(0, 2), (0, 4)]
    )
    result = query("ab_detectable_effect", feed).filter("metric = 'views'")
    mde_multiplier = 2.801585
    expected = mde_multiplier * sqrt(2), mde_multiplier / sqrt(2), 3140
    assert rows(result, "detectable", "detectable_share", "users_needed") == [
        approx(expected)
    ]


def test_segment_effects(query):
    feed = make_group_clicks(1, DAY, [(0, 2), (1, 2)]) + make_group_clicks(
        2, DAY, [(1, 2), (2, 2), (5, 0)]
    )
    feed.append(feed[0] | {"os": None})
    result = query("ab_segment_effects", feed).filter("dimension = 'os'")
    assert rows(
        result, "dimension_value", "n_control", "n_test", "mean_control", "t_stat"
    ) == [
        ("iOS", 2, 2, 0.25, approx(sqrt(2))),
        ("unknown", 1, 0, 0, None),
    ]


def test_split_balance_detects_sample_ratio_mismatch(query):
    # A 12:4 user split is two standard deviations from an even split.
    feed = [view(n, DAY, exp_group=1) for n in range(12)]
    feed += [view(n, DAY, exp_group=2) for n in range(11, 15)]
    result = query("split_balance_check", feed)
    columns = "n_control", "n_test", "n_both", "p_value", "unbalanced"
    assert rows(result, *columns) == [(12, 4, 1, approx(0.04550026), True)]


def test_consecutive_alert_hours_merge_into_one_incident(query):
    # On a flat baseline any event triggers an alert. At 04:00 only one of the previous five
    # hours deviates from that baseline.
    feed = [
        view(1, f"{DAY} 03:10"),
        make_like(1, f"{DAY} 04:10"),
        view(1, f"{DAY} 20:00"),
    ]
    assert rows(query("city_alert_incidents", feed).drop("city_id")) == [
        (
            utc_timestamp(f"{DAY} 03:00"),
            utc_timestamp(f"{DAY} 05:00"),
            4,
            0,
            "feed_users, likes, views",
        ),
        (
            utc_timestamp(f"{DAY} 20:00"),
            utc_timestamp(f"{DAY} 21:00"),
            2,
            0,
            "feed_users, views",
        ),
    ]


def test_arrival_delays(query):
    # The 15-minute bucket is published 20 minutes after these events, and the day 27 hours after.
    delays = (-1, 1200, 1201, 27 * 3600, 27 * 3600 + 1)
    feed = [
        view(1, DAY, loaded_at=utc_timestamp(DAY) + timedelta(seconds=delay))
        for delay in delays
    ]
    assert rows(query("arrival_delay_daily", feed)) == [
        ("feed", day(DAY), 5, 1, 3, 1, 97_201)
    ]


def test_peak_load(query):
    feed = [view(1, f"{DAY} 0{hour}:05") for hour in (1, 2, 3, 4, 4)] + [
        make_action(1, None, DAY)
    ] * 9
    messages = [
        make_message(2, 1, f"{DAY} 04:14:59"),
        make_message(3, None, f"{DAY} 03:00"),
    ]
    assert rows(
        query("daily_peak_load", feed, message_actions=messages).drop("event_date")
    ) == [
        (1, utc_timestamp(f"{DAY} 04:00"), 3, 2, 3 / 6),
        (2, utc_timestamp(f"{DAY} 01:00"), 1, 1, 1 / 6),
        (3, utc_timestamp(f"{DAY} 02:00"), 1, 1, 1 / 6),
    ]


def test_latest_points(query):
    # The as-of time is 11:07, so the 15-minute bucket starting at 11:00 is still open.
    times = ["08:00"] * 2 + ["09:00"] * 4 + ["10:44"] + ["11:00"]
    result = query(
        "latest_points_per_city", [view(1, f"2023-09-18 {time}") for time in times]
    )
    assert rows(result, "place", "value", "change_pct", "direction", "age_minutes") == [
        (1, 1, -75, "down", 22),
        (2, 4, 100, "up", 112),
    ]


def test_weekly_cohorts(query):
    visits = [(1, "07-03"), (2, "07-09"), (1, "07-17"), (1, "07-18"), (3, "07-10")]
    result = query(
        "cohort_activity_weekly", [view(user, f"2023-{date}") for user, date in visits]
    )
    assert rows(result.drop("service")) == [
        (LAUNCH, 0, 2, 2, 1),
        (LAUNCH, 2, 2, 1, 0.5),
        (day("2023-07-10"), 0, 1, 1, 1),
    ]


def test_post_lifetimes(query):
    view_days = {1: [1], 2: [1, 2, 2], 3: [1, 4, 9], None: [1, 9]}
    feed = [
        view(1, f"2023-08-0{n}", post_id=post)
        for post in view_days
        for n in view_days[post]
    ]
    assert rows(query("post_lifetime_by_cohort", feed)) == [(day(DAY), 3, 3, 1, 8, 2)]


def test_top_posts(query):
    # Post 1 predates the campaign, and post 5 gets its likes after the campaign ends.
    feed = [
        view(1, "2023-07-31", post_id=1),
        *(view(1, DAY, post_id=post) for post in range(1, 6)),
    ]
    feed += [make_like(1, DAY, post_id=post) for post in (1, 1, 1, 4, 4, 3)]
    feed += [make_like(1, "2023-08-03", post_id=5)] * 9
    assert rows(
        query("campaign_top_posts", feed), "place", "post_id", "likes", "likers"
    ) == [
        (1, 4, 2, 1),
        (2, 3, 1, 1),
        (3, 2, 0, 0),
    ]


def test_audience_split(query):
    # The campaign lasts two days, so its pre-period is July 30 and 31.
    visits = {
        1: ["07-30", "08-01", "08-02"],
        2: ["07-31"],
        3: ["07-29", "08-02"],
        4: ["08-01"],
    }
    feed = [view(user, f"2023-{date}") for user in visits for date in visits[user]]
    result = query(
        "campaign_audience_split", [*feed, view(5, "2023-08-03"), make_like(6, DAY)]
    )
    assert rows(
        result, "audience", "users", "views_before", "views_during", "likes_during"
    ) == [
        ("absent", 1, 1, 0, 0),
        ("engaged", 1, 1, 2, 0),
        ("new", 2, 0, 1, 1),
        ("returning", 1, 0, 1, 0),
    ]


def test_trend_filter(query):
    # On day two the level variance is 1 + 1 + 0.1, and the innovation of 31 has variance 3.1.
    result = query(
        "local_trend_filter", make_daily_views([10, 41, 41], users=[10, 41, 41])
    )
    assert [
        row[1:] for row in rows(result, "event_date", "predicted", "level", "slope")[:3]
    ] == [
        (None, 10, 0),
        approx((10, 31, 10)),
        approx((41, 41, 10)),
    ]


def test_smoothing_fit(query):
    # The last three days have residuals 1, -2 and 1, which leave the linear trend unchanged. The
    # smallest smoothing parameters react least to them, giving errors of 1, -2.108 and 1.113264.
    views = [5 + n for n in range(67)] + [73, 71, 75]
    result = query("damped_trend_fit", make_daily_views(views))
    expected = 0.1, 0.1, 5, 1, 1 + 2.108**2 + 1.113264**2
    assert rows(result, "alpha", "beta", "global_level", "global_slope", "sse") == [
        approx(expected)
    ]


def test_baseline_scores(query):
    # On a series that rises by 1 a day, the last value underpredicts by 1 to 7, and the last
    # week's mean by a further 3. The mean of k weeks is (7k - 1) / 2 below the last value.
    result = query("backtest_baseline_scores", make_daily_views(range(1, 71)))
    assert rows(
        result.filter("window_type = 'rolling'"), "baseline", "mae", "mse", "rmsse"
    ) == [
        ("last_value", 4, 20, approx(sqrt(20))),
        ("train_mean", 7, 53, approx(sqrt(53))),
    ]
    assert rows(result.filter("window_type = 'expanding'"), "mae") == [(4,), (21,)]
