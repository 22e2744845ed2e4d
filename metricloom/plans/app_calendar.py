"""Date constants for the named queries. Jobs and operators take dates as arguments instead."""

from datetime import UTC, date, datetime

from metricloom.functions.clock import DAY, start_of_day

LAUNCH = date(2023, 7, 3)
NOW = datetime(2023, 9, 18, 11, 7, tzinfo=UTC)
TODAY = NOW.date()
YESTERDAY = TODAY - DAY

# All complete days since launch, as an inclusive date range and a half-open timestamp range.
HISTORY_DATE_RANGE = (LAUNCH, YESTERDAY)
HISTORY_TIME_RANGE = (start_of_day(LAUNCH), start_of_day(TODAY))

AA_TEST_WEEK = (date(2023, 7, 23), date(2023, 7, 29))
RANKING_TEST_WEEK = (date(2023, 7, 30), date(2023, 8, 5))

CONTEST_WEEK = (date(2023, 8, 13), date(2023, 8, 19))
PRE_CONTEST_PERIOD = (LAUNCH, CONTEST_WEEK[0] - DAY)
# Activity was unusual on the day before and the day after the contest as well.
CONTEST_FLAG_PERIOD = (CONTEST_WEEK[0] - DAY, CONTEST_WEEK[1] + DAY)

FORECAST_TRAINING_PERIOD = (LAUNCH, date(2023, 9, 10))
NEXT_CAMPAIGN_WEEK = (date(2023, 9, 25), date(2023, 10, 1))
