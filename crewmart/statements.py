"""Reference SQL implementations of the jobs, in DuckDB's dialect.

They are written for clarity and share no code with the jobs, so the tests use them as an independent
check. Each is stored in the ``sql`` folder of its job's package and may use the shared CTEs in the
``sql`` folder next to this module.
"""

import re
from collections.abc import Callable
from importlib import resources

# Shared CTEs in dependency order. Three apply the same parsing SQL to different text record sources.
CTE_NAMES = (
    "split_lines",
    "line_fields",
    "file_records",
    "staged",
    "delivered",
    "effective",
    "calendar",
    "dimensions",
    "members",
    "lookup_ids",
    "staged_mentions",
    "fact_pointers",
    "conformed",
    "file_facts",
    "file_situation_ids",
    "reloaded_members",
    "reloaded_rows",
    "computed_fact",
    "on_payroll",
    "employments",
)
TEXT_RECORD_SOURCES = {
    "file_records": "line_fields",
    "staged": "hr_staging",
    "delivered": "hr_snapshots",
}


def build_statement(job: Callable, name: str | None = None) -> str:
    """Build the self-contained SQL statement for a job, or for the query ``name`` in the job's package."""
    return with_ctes(_read_sql(job.__module__.rpartition(".")[0], name or job.__name__))


def with_ctes(query: str) -> str:
    """Prepend the definitions of the shared CTEs that a query depends on."""
    definitions: list[str] = []
    for cte_name in reversed(CTE_NAMES):
        if re.search(rf"\b(FROM|JOIN) {cte_name}\b", " ".join([query, *definitions])):
            definitions.insert(
                0, f"{cte_name} AS MATERIALIZED (\n{_get_cte_definition(cte_name)})"
            )
    return (
        "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM (\n{query}\n)"
        if definitions
        else query
    )


def _get_cte_definition(cte_name: str) -> str:
    if cte_name in TEXT_RECORD_SOURCES:
        return _read_sql(__package__, "record_values").replace(
            "text_records", TEXT_RECORD_SOURCES[cte_name]
        )
    return _read_sql(__package__, cte_name)


def _read_sql(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
