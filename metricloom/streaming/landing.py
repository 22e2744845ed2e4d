"""Read the logs as file streams, and run streaming queries."""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from metricloom.sources.folders import Folder
from metricloom.sources.readers import as_events
from metricloom.sources.schemas import FEED, MESSAGES, SCHEMAS, Schema, to_ddl

# Per-type default for a column missing from a file. Null would be indistinguishable from real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-8070450532247928833L",
    "int": "-2023406815",
    "string": "'<absent from the file>'",
    "timestamp": "TIMESTAMP '1901-02-03 04:05:06.070809Z'",
}


def stream_files(
    folder: Folder,
    schema: Schema,
    required_columns: Collection[str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read all Parquet files under the folder, recursively, as a stream.

    If a file lacks one of ``required_columns``, the stream fails without committing that batch.
    ``batch_bytes`` splits a backlog into batches of about that size; all files are still read.
    """
    read_schema = StructType.fromDDL(to_ddl(schema))
    checks = []
    for name in (name for name in schema if name in required_columns):
        sentinel = _MISSING_COLUMN_SENTINELS[schema[name]]
        read_schema[name].metadata = {"EXISTS_DEFAULT": sentinel}
        error_message = f"'{name} is missing in ' || _metadata.file_path"
        checks.append(
            f"assert_true({name} IS DISTINCT FROM {sentinel}, {error_message}) IS NULL"
        )
    reader = folder.spark.readStream.schema(read_schema).option(
        "recursiveFileLookup", "true"
    )
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    validated_df = reader.parquet(folder.create().path).filter(" AND ".join(checks))
    # Replace the column metadata so the sentinel defaults do not propagate to downstream tables.
    return validated_df.select(
        *(F.col(name).alias(name, metadata={"landed": True}) for name in schema)
    )


def stream_log(
    spark: SparkSession,
    landing: str,
    table: str,
    required_columns: Collection[str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read one log as an event stream, requiring ``user_id``, ``time`` and ``required_columns``."""
    folder = Folder(spark, landing) / table
    required_columns = {"user_id", "time", *required_columns}
    return as_events(
        stream_files(folder, SCHEMAS[table], required_columns, batch_bytes), table
    )


def stream_events(
    spark: SparkSession,
    landing: str,
    required_columns: Collection[str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Union the feed and message logs into a single event stream."""
    feed_df, messages_df = (
        stream_log(spark, landing, table, required_columns, batch_bytes)
        for table in (FEED, MESSAGES)
    )
    return feed_df.unionByName(messages_df, allowMissingColumns=True)


def build_checkpointed_writer(
    stream_df: DataFrame, target: Folder, name: str
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint under ``target``, next to its output."""
    return stream_df.writeStream.option(
        "checkpointLocation", (target / "_progress" / name).path
    )


def run_streams(writers: Sequence[DataStreamWriter], every: timedelta | None) -> None:
    """Run the queries until all available data is processed, or indefinitely if ``every`` is set.

    If a query fails, the others are stopped and its error is raised.
    """
    trigger = {"availableNow": True}
    if every is not None:
        trigger = {"processingTime": f"{every.total_seconds()} seconds"}
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
