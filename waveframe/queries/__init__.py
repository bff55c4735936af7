"""Entry points that run each job and report on a folder of input tables: ``query(spark, data_dir) -> DataFrame``.

Jobs that write output use an application-scoped scratch folder and return the data read back from it.
Queries expressible in plain SQL are tested against a DuckDB reference implementation in ``sql/<name>.sql``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waveframe.queries import learned, records, signals, steps


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (
            steps,
            records,
            signals,
            learned,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
