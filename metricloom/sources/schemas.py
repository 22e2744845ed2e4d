"""Schema definitions and validation for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

FEED = "feed_actions"
MESSAGES = "message_actions"
SERVICES = {FEED: "feed", MESSAGES: "messenger"}

SCHEMAS: dict[str, Schema] = {
    FEED: {
        "user_id": "bigint",
        "post_id": "bigint",
        "action": "string",
        "time": "timestamp",
        "gender": "int",
        "age": "int",
        "os": "string",
        "exp_group": "int",
        "city_id": "bigint",
        "loaded_at": "timestamp",
    },
    MESSAGES: {
        "user_id": "bigint",
        "receiver_id": "bigint",
        "time": "timestamp",
        "gender": "int",
        "age": "int",
        "os": "string",
        "city_id": "bigint",
        "loaded_at": "timestamp",
    },
    "export_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "service": "string",
        "line": "string",
    },
    "experiments": {
        "experiment_id": "bigint",
        "title": "string",
        "kind": "string",
        "start_date": "date",
        "end_date": "date",
        "control_group": "int",
        "test_group": "int",
    },
    "campaigns": {
        "campaign_id": "bigint",
        "title": "string",
        "pre_start": "date",
        "start_date": "date",
        "end_date": "date",
    },
    "outlier_days": {"outlier_date": "date", "metric": "string", "remark": "string"},
    "alert_rules": {
        "rule_id": "bigint",
        "metric": "string",
        "iqr_factor": "double",
        "lookback": "int",
        "channel": "string",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a Spark DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def validate_schema(df: DataFrame, schema: Schema, table: str) -> None:
    """Raise ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: " + "; ".join(errors))
