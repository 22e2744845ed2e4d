"""Named ``(spark, source)`` queries that run the jobs and operators on the app calendar's dates.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds DuckDB reference queries used to test the corresponding plan module.
"""

from inspect import getmembers, isfunction

from metricloom.plans import (
    campaigns,
    experiments,
    forecasts,
    loading,
    monitoring,
    reporting,
    streams,
)

# Register every public function defined in these modules as a query, keyed by function name.
QUERIES = {
    name: function
    for module in (
        loading,
        reporting,
        monitoring,
        experiments,
        campaigns,
        forecasts,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
