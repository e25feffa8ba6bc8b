"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crewmart.model import DIMENSIONS, FIELDS, PLACEHOLDER_DATE, SCHEMAS
from crewmart.operators.joins import BROADCAST_BYTES_SETTING

ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}

# Disable broadcast joins and partition coalescing so small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A synthetic employee, as a valid source record and as a fact row.
DEFAULT_RECORD = {
    "emp_id": "1001",
    "employee_name": "Ann Example",
    "sex": "F",
    "hire_date": "05/01/2015",
    "position_id": "77",
    "position_desc": "Clerk",
    "department_desc": "Admin Offices",
    "shift_desc": "First Shift",
    "contract_type_desc": "Full Time",
    "marital_status_desc": "Single",
    "birth_date": "15/03/1980",
    "citizenship_desc": "Local",
    "race_desc": "Group A",
    "salary": "1 234,56",
    "termination_date": "01/01/1900",
    "situation_id": "1",
    "situation_desc": "Active",
    "termination_reason": None,
}
DEFAULT_FACT_ROW = {
    **{name: 1 for name in SCHEMAS["fact_employee"] if name.endswith("_id")},
    "employee_name": "Ann Example",
    "sex": "F",
    "birth_date": date(1980, 3, 15),
    "salary": 1234.56,
    "hire_date": date(2015, 1, 5),
    "termination_date": PLACEHOLDER_DATE,
    "termination_reason": None,
    "retention_days": -42007,
}

# Dimension members for the default employee, all with key 1.
DEFAULT_MEMBERS = {
    dim.table: [(1, DEFAULT_RECORD[dim.description])] for dim in DIMENSIONS
} | {"dim_position": [(1, "Clerk", 1)]}


def make_record(emp_id: int | str | None = 1001, **overrides: str | None) -> dict:
    return {
        **DEFAULT_RECORD,
        "emp_id": None if emp_id is None else str(emp_id),
        **overrides,
    }


def make_fact_row(emp_id: int, **overrides) -> dict:
    return {**DEFAULT_FACT_ROW, "emp_id": emp_id, **overrides}


def make_delivery(
    record_id: int,
    snapshot_date: date,
    emp_id: int | str | None,
    received_at: datetime | None = None,
    **overrides,
) -> dict:
    received_at = received_at or datetime(
        snapshot_date.year, snapshot_date.month, snapshot_date.day, 23
    )
    return {
        "record_id": record_id,
        "snapshot_date": snapshot_date,
        "received_at": received_at,
        **make_record(emp_id, **overrides),
    }


def make_staging_rows(*records: dict) -> list[dict]:
    return [{"row_id": row_id, **record} for row_id, record in enumerate(records, 1)]


def to_tsv_line(record: Mapping[str, str | None]) -> str:
    return "\t".join(record[name] or "" for name in FIELDS)


def make_archived_lines(*rows: dict | str) -> list[tuple]:
    """Build the archive rows for one file: a header followed by the given records or raw lines."""
    lines = [
        "header",
        *(row if isinstance(row, str) else to_tsv_line(row) for row in rows),
    ]
    return [
        (line_number, "a.txt", line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def write_extract(
    path: Path,
    rows: Iterable[dict | str],
    encoding: str = "utf-8",
    line_end: str = "\n",
) -> str:
    """Write records or raw lines to a TSV file with a header, and return its parent directory."""
    lines = [
        "\t".join(FIELDS),
        *(row if isinstance(row, str) else to_tsv_line(row) for row in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode(encoding))
    return str(path.parent)


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], columns: Mapping[str, str]
) -> pyarrow.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(
        records,
        pyarrow.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a table name in ``SCHEMAS`` or DDL such as ``"a int, b string"``."""
    columns = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(",")
    )
    return spark.createDataFrame(
        make_arrow_table(rows, columns), ", ".join(map(" ".join, columns.items()))
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(make_arrow_table(rows, SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def run_sql(folder: str, sql: str) -> pyarrow.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pyarrow.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def assert_results_equal(
    actual: DataFrame | pyarrow.Table, expected: pyarrow.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (table.schema.names, table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert table.num_rows == expected.num_rows
    sort_columns = sorted(
        table.column_names, key=lambda name: table[name].type == pyarrow.float64()
    )
    for actual_row, expected_row in zip(
        rows(table, *sort_columns), rows(expected, *sort_columns)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written as Parquet within the context, including intermediate results."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
        yield written_dfs


def count_shuffled_rows(dfs: Iterable[DataFrame], column: str) -> int:
    """Re-execute the DataFrames and count the rows written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        children = node.children()
        shuffles_column = (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        child_nodes = [children.apply(i) for i in range(children.size())]
        return records_written + sum(
            map(
                count_in_subtree,
                (
                    [node.plan()]
                    if node.nodeName().endswith("QueryStage")
                    else child_nodes
                ),
            )
        )

    total = 0
    for df in dfs:
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plan = execution.executedPlan()
        total += count_in_subtree(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    return total


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
