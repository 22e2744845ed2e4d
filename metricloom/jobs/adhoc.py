"""Ad hoc SQL queries over the event logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from metricloom.sources.readers import Source, read_feed, read_messages
from metricloom.sources.schemas import FEED, MESSAGES


def run_sql(
    spark: SparkSession,
    source: Source,
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL with both event logs registered as temp views under their table names.

    Each view includes ``event_date``, the UTC date. Named parameters such as ``:first_day`` are
    bound as values after parsing, which prevents SQL injection through parameters.
    """
    read_feed(spark, source).drop("service").createOrReplaceTempView(FEED)
    read_messages(spark, source).drop("service").createOrReplaceTempView(MESSAGES)
    return spark.sql(sql, args=dict(parameters or {}))
