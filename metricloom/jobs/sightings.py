"""Maintain small first/last-seen tables so that daily jobs avoid scanning the full history.

The app report needs to identify new users, and the nightly load needs each user's profile history.
Both depend on all rows since the launch, but can be updated incrementally from new rows alone.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metricloom.operators import audience
from metricloom.sources.folders import Folder
from metricloom.sources.increments import Increment, IncrementTracker
from metricloom.sources.readers import Arrivals, Source, read_arrivals
from metricloom.sources.tables import LayeredTable

_SEEN_COLUMN_TYPES = {
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "row_count": "bigint",
}


@dataclass(frozen=True)
class FirstLastSeenTable:
    """First/last-seen timestamps and row counts for each key that ``sight`` extracts from events."""

    stored: LayeredTable
    sight: Callable[[DataFrame], DataFrame]

    def progress(self) -> IncrementTracker:
        """Return the tracker that records which events the table includes."""
        return IncrementTracker(self.stored.folder / "_manifest", self.stored.latest())

    def layers_with(self, arrivals: Arrivals) -> DataFrame:
        """Union the stored layers with rows derived from unprocessed events, without merging.

        A stale or missing table therefore slows the query but does not change the merged result.
        """
        return self.stored.layers().unionByName(
            self.sight(self.progress().unread(arrivals))
        )

    def including(self, arrivals: Arrivals) -> DataFrame:
        """Return the table merged with unprocessed events, without updating it."""
        return audience.merge_sightings(self.layers_with(arrivals))

    def merge(self, increment: Increment) -> None:
        """Append an increment idempotently, without reading the stored rows."""
        self.stored.add(increment.label, self.sight(increment.events))

    def catch_up(self, arrivals: Arrivals) -> DataFrame:
        """Merge all arrivals since the last run in monthly increments and return the table."""
        for increment in self.progress().increments(arrivals, monthly=True):
            self.merge(increment)
        return self.stored.read()


def first_seen_table(spark: SparkSession, folder: str) -> FirstLastSeenTable:
    """Return the first/last-seen table for feed users, messenger users and posts."""
    schema = {"entity": "string", "entity_id": "bigint", **_SEEN_COLUMN_TYPES}
    table = LayeredTable(Folder(spark, folder), schema, audience.merge_sightings)
    return FirstLastSeenTable(table, audience.id_sightings)


def profile_table(spark: SparkSession, folder: str) -> FirstLastSeenTable:
    """Return the first/last-seen table for each user's profiles."""
    schema = {
        "user_id": "bigint",
        "gender": "int",
        "age": "int",
        "os": "string",
        **_SEEN_COLUMN_TYPES,
    }
    table = LayeredTable(Folder(spark, folder), schema, audience.merge_sightings)
    return FirstLastSeenTable(table, audience.profile_sightings)


def update_first_seen(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Incrementally update and return the first-seen table of users and posts."""
    return first_seen_table(spark, target).catch_up(read_arrivals(spark, source))


def update_profiles(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Incrementally update and return the user profile history table."""
    return profile_table(spark, target).catch_up(read_arrivals(spark, source))
