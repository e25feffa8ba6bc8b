"""Definitions of the employee extract, the star schema loaded from it and their shared business constants."""

from dataclasses import dataclass
from datetime import date
from typing import Literal

# The HR system's sentinel for a missing date. As a termination date it means "still employed".
PLACEHOLDER_DATE = date(1900, 1, 1)

# The status code of a dismissal, and the tenure in days below which a dismissal counts as a bad hire.
FIRED_SITUATION_ID = 4
BAD_HIRE_DAYS = 60

# Start and end times of the regular shifts, keyed by normalized name. The third shift ends the next day.
SHIFT_TIMES = {
    "first shift": ("07:00:00", "15:00:00"),
    "second shift": ("15:00:00", "23:00:00"),
    "third shift": ("23:00:00", "07:00:00"),
}

# Normalized job titles that map to a fixed department id, regardless of the department in the source.
PINNED_POSITIONS = {"accountant i": 1}

# Upper limits for staged field length, malformed lines per extract and 16-bit keys.
STAGING_WIDTH = 1000
MAX_MALFORMED_LINES = 10
SMALLINT_MAX = 32767

# The default as-of date for reports.
REPORTING_DAY = date(2025, 6, 30)


@dataclass(frozen=True)
class Field:
    """An extract field: how it is parsed and whether the star schema requires it."""

    name: str
    kind: Literal["text", "int", "smallint", "date", "amount"]
    width: int | None = None
    required: bool = False


# The fields of an extract line, in file order.
FIELDS = {
    field.name: field
    for field in (
        Field("emp_id", "int", required=True),
        Field("employee_name", "text", 50),
        Field("sex", "text", 1),
        Field("hire_date", "date"),
        Field("position_id", "text", 1000),
        Field("position_desc", "text", 50, required=True),
        Field("department_desc", "text", 50, required=True),
        Field("shift_desc", "text", 15, required=True),
        Field("contract_type_desc", "text", 50, required=True),
        Field("marital_status_desc", "text", 15, required=True),
        Field("birth_date", "date"),
        Field("citizenship_desc", "text", 50, required=True),
        Field("race_desc", "text", 50, required=True),
        Field("salary", "amount"),
        Field("termination_date", "date"),
        Field("situation_id", "smallint", required=True),
        Field("situation_desc", "text", 50),
        Field("termination_reason", "text", 1000),
    )
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table: a surrogate key, a description and optional extra attributes."""

    name: str
    attributes: tuple[tuple[str, str], ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The key column name in both the dimension and the fact table."""
        return f"{self.name}_id"

    @property
    def description(self) -> str:
        """The description column name in both the dimension and the extract."""
        return f"{self.name}_desc"

    @property
    def width(self) -> int:
        return FIELDS[self.description].width

    @property
    def columns(self) -> dict[str, str]:
        return {self.key: "bigint", self.description: "string", **dict(self.attributes)}


DEPARTMENT = Dimension("department")
POSITION = Dimension("position", (("department_id", "bigint"),))
MARITAL_STATUS = Dimension("marital_status")
SHIFT = Dimension(
    "shift", (("shift_start_time", "string"), ("shift_end_time", "string"))
)
RACE = Dimension("race")
SITUATION = Dimension("situation")
CITIZENSHIP = Dimension("citizenship")
CONTRACT_TYPE = Dimension("contract_type")

DIMENSIONS = (
    DEPARTMENT,
    POSITION,
    MARITAL_STATUS,
    SHIFT,
    RACE,
    SITUATION,
    CITIZENSHIP,
    CONTRACT_TYPE,
)

# The fact load looks up these keys by description. The situation key comes directly from the extract.
LOOKUP_DIMENSIONS = (
    MARITAL_STATUS,
    POSITION,
    DEPARTMENT,
    SHIFT,
    CITIZENSHIP,
    CONTRACT_TYPE,
    RACE,
)

FILE_LINES = "hr_file_lines"
STAGING = "hr_staging"
SNAPSHOTS = "hr_snapshots"
FACT = "fact_employee"
ERROR_LOG = "error_log"
QUARANTINE = "quarantine"
MEMBER_LOG = "member_log"
LOAD_REPORT = "load_report"
MERGE_LOG = "fact_merge_log"
NEW_MEMBERS = "new_members"

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT)

STAGED_COLUMNS = dict.fromkeys(FIELDS, "string")

FACT_COLUMNS = {
    "emp_id": "bigint",
    "employee_name": "string",
    "sex": "string",
    "birth_date": "date",
    **{dimension.key: "bigint" for dimension in LOOKUP_DIMENSIONS},
    "salary": "double",
    "hire_date": "date",
    "termination_date": "date",
    "situation_id": "bigint",
    "termination_reason": "string",
    "retention_days": "int",
}

# Column names and Spark types of the declared tables. Schemas are never inferred from files.
SCHEMAS = {
    FILE_LINES: {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    STAGING: {"row_id": "bigint", **STAGED_COLUMNS},
    SNAPSHOTS: {
        "record_id": "bigint",
        "snapshot_date": "date",
        "received_at": "timestamp_ntz",
        **STAGED_COLUMNS,
    },
    FACT: FACT_COLUMNS,
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
}
