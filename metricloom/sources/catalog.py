"""Named tables registered in the session catalog."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metricloom.functions.clock import sql_literal
from metricloom.operators.layout import repartition_by_keys
from metricloom.sources.folders import Folder, scratch_folder
from metricloom.sources.schemas import Schema, SchemaError, to_ddl, validate_schema


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(*parts: str) -> str:
    """Quote a name, or the parts of a qualified name, as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class NamedTable:
    """A single-writer catalog table of aggregates, partitioned by ``event_date``."""

    spark: SparkSession
    name: str
    schema: Schema

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, schema: Schema, location: str | None = None
    ) -> "NamedTable":
        """Open a table by qualified name, creating it if it does not exist.

        A new table is created at ``location``, recovering any partitions there, or in the warehouse
        by default. An existing table is rejected if its columns do not match the schema or it is
        not partitioned by ``event_date`` alone.
        """
        if not spark.catalog.tableExists(name):
            _create_table(
                spark, name, schema, Folder(spark, location) if location else None
            )
        table_df = spark.table(name)
        validate_schema(table_df, schema, name)
        if extra_columns := [
            column for column in table_df.columns if column not in schema
        ]:
            raise SchemaError(
                f"{name}: no column is expected beside the declared, found {extra_columns}"
            )
        partition_columns = [
            col.name for col in spark.catalog.listColumns(name) if col.isPartition
        ]
        if partition_columns != ["event_date"]:
            raise SchemaError(
                f"{name}: to replace single days, partition it by event_date alone"
            )
        metadata = spark.catalog.getTable(name)
        return cls(
            spark,
            sql_name(metadata.catalog, *metadata.namespace, metadata.name),
            schema,
        )

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self.spark.sql(
            f"SELECT {', '.join(map(sql_name, self.schema))} FROM {self.name}"
        )

    def replace_days(
        self, df: DataFrame, start_date: date | None, end_date: date | None
    ) -> None:
        """Overwrite an inclusive date range with ``df``, whose rows must fall within that range.

        All rows are staged before any partition is modified. Existing partitions in the range that
        have no new rows are truncated.
        """
        validate_schema(df, self.schema, self.name)
        columns = self.spark.table(self.name).columns
        bounds = f"{sql_literal(start_date or date.min)} AND {sql_literal(end_date or date.max)}"
        with scratch_folder(self.spark) as staging:
            new_dates_df = staging.write(df.select(*columns)).select("event_date")
            old_dates_df = (
                self.read().filter(f"event_date BETWEEN {bounds}").select("event_date")
            )
            stale_dates = old_dates_df.subtract(new_dates_df).collect()
            staged_df = Folder(self._overwriting_session(), staging.path).read(
                self.schema
            )
            repartition_by_keys(
                staged_df.select(*columns), ["event_date"]
            ).write.insertInto(self.name, True)
        for (day,) in stale_dates:
            self.spark.sql(
                f"""INSERT OVERWRITE {self.name} PARTITION (event_date = {sql_literal(day)})
                    SELECT {", ".join(["NULL"] * (len(columns) - 1))} WHERE false"""
            )
        self.spark.catalog.refreshTable(self.name)

    def _overwriting_session(self) -> SparkSession:
        """Create a session with the same SQL settings and dynamic partition overwrite enabled.

        For catalog tables the overwrite mode is session-wide, and the default clears all
        partitions. Setting it on the caller's session would affect the caller's other threads.
        """
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for key, value in self.spark.conf.getAll.items():
            if key.startswith("spark.sql.") and inherited_conf.get(key) != value:
                session.conf.set(key, value)
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        return session


def _create_table(
    spark: SparkSession, name: str, schema: Schema, folder: Folder | None
) -> None:
    if folder:
        folder.require_replaceable("parquet", ["event_date"])
    location_clause = (
        f"LOCATION {to_sql_literal(folder.create().absolute())}" if folder else ""
    )
    spark.sql(f"""CREATE TABLE IDENTIFIER({to_sql_literal(name)}) ({to_ddl(schema)})
            USING parquet PARTITIONED BY (event_date) {location_clause}""")
    if folder:
        spark.catalog.recoverPartitions(name)
