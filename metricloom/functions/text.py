"""Format numbers, dates and percentage changes for messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "n/a"
ARROW_UP = "\N{UPWARDS BLACK ARROW}\N{VARIATION SELECTOR-16}"
ARROW_DOWN = "\N{DOWNWARDS BLACK ARROW}\N{VARIATION SELECTOR-16}"


def day_label(day: Column | str) -> Column:
    """Format a date, e.g. 'Tue 05 Sep'."""
    return F.date_format(day, "EEE dd MMM")


def hour_minute(instant: Column | str) -> Column:
    """Format a timestamp as the UTC time of day, e.g. '09:45'."""
    seconds = F.pmod(F.unix_seconds(instant), F.lit(86_400))
    return F.format_string(
        "%02d:%02d", F.floor(seconds / 3600), F.floor(seconds % 3600 / 60)
    )


def count_text(count: Column) -> Column:
    """Format a count with spaces as thousands separators, e.g. '12 345'."""
    return F.translate(F.format_number(count, 0), ",", " ")


def ratio_text(ratio: Column) -> Column:
    """Format a ratio to three decimal places and trim trailing zeros, e.g. '0.21' or '1.0'."""
    formatted = F.regexp_replace(F.format_string("%.3f", ratio), "0{1,2}$", "")
    return F.when(ratio.isNull(), UNDEFINED).otherwise(formatted)


def change_text(value: Column, earlier: Column) -> Column:
    """Format the percentage change between two integers, rounded half to even, e.g. '-7.50%'."""
    basis_points = F.rint(F.try_divide((value - earlier) * 10_000.0, earlier)).cast(
        "bigint"
    )
    formatted = F.format_string("%.2f%%", basis_points / 100)
    return F.when(basis_points.isNull(), UNDEFINED).otherwise(formatted)


def change_with_arrow(value: Column, earlier: Column) -> Column:
    """Return ``change_text`` with an arrow appended for an increase or decrease."""
    arrow = F.when(value > earlier, ARROW_UP).when(value < earlier, ARROW_DOWN)
    return F.concat_ws(" ", change_text(value, earlier), F.when(earlier != 0, arrow))
