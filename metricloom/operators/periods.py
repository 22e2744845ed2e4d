"""Range-join events to the periods in a settings table, such as experiments or campaigns."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from metricloom.functions.clock import sql_literal
from metricloom.operators.filters import filter_date_range
from metricloom.operators.layout import join_lookup

_BLOCK_DAYS = 32


@dataclass(frozen=True)
class Periods:
    """A table of inclusive ``first_day`` to ``last_day`` ranges, with summary statistics.

    The statistics are computed once, up front. They limit the date range of the event scan and
    determine the join strategy.
    """

    rows: DataFrame
    count: int
    total_days: int
    first_day: date | None
    last_day: date | None

    @classmethod
    def of(cls, df: DataFrame) -> "Periods":
        """Build from rows with ``first_day`` and ``last_day`` (null if open-ended)."""
        stats = df.selectExpr(
            "count(*)",
            "coalesce(sum(abs(datediff(last_day, first_day)) + 1), 0)",
            f"greatest(min(first_day), {sql_literal(date.min)})",
            "if(count(last_day) = count(*), max(last_day), NULL)",
        )
        return cls(df, *stats.first())

    @property
    def span_days(self) -> int:
        """The number of days in the range used by ``cover``. All periods must have an end date."""
        return (self.last_day - self.first_day).days + 1 if self.count else 0

    def cover(self, events: DataFrame) -> DataFrame:
        """Filter events to the range from the earliest period start to the latest period end."""
        if not self.count:
            return events.filter("false")
        return filter_date_range(events, self.first_day, self.last_day)

    def join_on(self, df: DataFrame, join_key: str) -> DataFrame:
        """Join each row to the periods that match on ``join_key`` and contain ``event_date``."""
        return _filter_within_period(join_lookup(df, self.rows, [join_key], self.count))

    def join(self, df: DataFrame) -> DataFrame:
        """Join each row to every period that has an end date and contains its ``event_date``.

        Dates are binned into blocks for the join key, so rows are only compared to nearby periods.
        """
        first_block, last_block, event_block = map(
            _block, ("first_day", "last_day", "event_date")
        )
        blocks = self.rows.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        max_rows = self.total_days // _BLOCK_DAYS + 2 * self.count
        candidates = join_lookup(
            df.selectExpr("*", f"{event_block} AS block"), blocks, ["block"], max_rows
        )
        return _filter_within_period(candidates).drop("block")


def _block(day: str) -> str:
    return f"floor(unix_date({day}) / {_BLOCK_DAYS})"


def _filter_within_period(joined: DataFrame) -> DataFrame:
    return joined.filter(
        "event_date >= first_day AND (event_date <= last_day OR last_day IS NULL)"
    )
