"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

These statements define the expected results of the Spark jobs and are not meant to scale.
"""

import re
from importlib.resources import files

# Shared CTEs in dependency order: each may reference those listed before it.
_SHARED_CTES = (
    "samples",
    "lead_samples",
    "graded_seconds",
    "clean_series",
    "common_ticks",
    "marks",
    "timed_beats",
    "extents",
    "lead_names",
    "normal_intervals",
    "file_lines",
    "delivered_samples",
    "delivered_marks",
)


def list_sql_queries() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def build_query_sql(query_name: str) -> str:
    """Return the full SQL statement for a query, including the shared CTEs it depends on."""
    body = files(__name__).joinpath(f"{query_name}.sql").read_text()
    ctes = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"(FROM|JOIN) {name}\b", "".join([body, *ctes])):
            ctes.insert(
                0,
                f"{name} AS (\n{files(__name__).joinpath('shared', f'{name}.sql').read_text()})",
            )
    return "WITH " + ",\n".join(ctes) + "\n" + body if ctes else body
