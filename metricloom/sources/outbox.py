"""An outbox table of messages awaiting delivery to a chat or pager."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from metricloom.functions.clock import sql_literal
from metricloom.sources.folders import Folder
from metricloom.sources.schemas import validate_schema

SCHEMA = {
    "channel": "string",
    "kind": "string",
    "period_start": "timestamp",
    "subject": "string",
    "body": "string",
}
KEY = ["channel", "kind", "period_start", "subject"]


@dataclass(frozen=True)
class Outbox:
    """An idempotent message store: rerunning a job does not duplicate its messages."""

    folder: Folder

    def read(self) -> DataFrame:
        """Read all stored messages."""
        return self.folder.read(SCHEMA)

    def add(self, messages: DataFrame, since: datetime) -> None:
        """Append messages that are not already stored. Existing messages are never updated.

        No message's period may start before ``since``, as deduplication skips older messages.
        """
        validate_schema(messages, SCHEMA, "outbox")
        recent_df = self.read().filter(f"period_start >= {sql_literal(since)}")
        new_df = messages.join(recent_df, KEY, "left_anti").select(*SCHEMA)
        # An empty partitioned write creates no data file, so idle polls do not accumulate files.
        new_df.write.mode("append").partitionBy("kind").parquet(self.folder.path)
