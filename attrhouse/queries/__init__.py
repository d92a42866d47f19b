"""Ready-made runs of the library's jobs and reports over a folder of input tables.

Each query takes a session and a folder that holds ``<table>.parquet`` for the tables it reads, and
returns a DataFrame. Queries that store something do so in a new warehouse in the session's shared
folder, so they never change their input.

Where SQL can state a query's result, an independent DuckDB statement lies beside it as
``<query>.sql``. The tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """The public functions of all topics in this package, by name."""
    topics = [
        import_module(each.name)
        for each in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for topic in topics
        for name, function in inspect.getmembers(topic, inspect.isfunction)
        if function.__module__ == topic.__name__ and not name.startswith("_")
    }


def get_expected_sql(query: Query) -> str | None:
    """The DuckDB statement for what a query returns, over views named after the input tables."""
    statement = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not statement.is_file():
        return None
    common = (resources.files(__name__) / "common_tables.sql").read_text("utf-8")
    return f"{common}SELECT * FROM (\n{statement.read_text('utf-8')})"
