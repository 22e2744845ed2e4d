"""Write a job's output tables and reports."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from metricloom.sources.folders import Folder

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs share the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def write_results(
    folder: Folder, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table to a subfolder of the same name, and read them back."""
    writes = [partial((folder / name).write, df) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(folder.spark, *writes), strict=True))


def export_csv(report: DataFrame, folder: Folder, order: Column) -> DataFrame:
    """Write a small report as a single sorted CSV file with a header, and read it back."""
    folder.require_replaceable("csv")
    sorted_df = report.repartition(1).sortWithinPartitions(order)
    sorted_df.write.mode("overwrite").csv(folder.path, header=True)
    return folder.spark.read.csv(
        folder.path, report.schema, header=True, mode="FAILFAST"
    )
