"""Small adversarial tables with frequent edge-case values and one heavily skewed key.

All data is synthetic, and the malformed text is intentional.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from crewmart.model import FIELDS, PLACEHOLDER_DATE
from tests.support import to_tsv_line, make_staging_rows, write_tables

NUM_EMPLOYEES = 150
SNAPSHOT_DAYS = [
    date(2024, 3, 31),
    date(2024, 6, 30),
    date(2024, 9, 30),
    date(2024, 12, 31),
]

STORED_DIMENSIONS = {
    "dim_department": [
        (1, "Finance"),
        (2, "Café"),
        (4, "Sales "),
        (5, "SALES"),
        (6, None),
        (9, "Closed"),
        (10, "x" * 51),
    ],
    "dim_position": [
        (1, "Accountant I", 2),
        (2, "Clerk", 4),
        (3, "clerk ", 5),
        (5, "Cook", 3),
        (6, None, 1),
        (8, "Gone", 9),
    ],
    "dim_marital_status": [(1, "Single"), (32766, "Married")],
    "dim_shift": [
        (1, "First Shift", "07:00:00", "15:00:00"),
        (2, "Second Shift", "14:00:00", None),
        (3, "Third Shift", "23:00:00", "07:00:00"),
        (4, "third shift", None, "07:00:00"),
        (5, "Weekend", "09:30:00", "18:00:01"),
        (6, "Odd", "25:00:00", "7:00:00"),
        (7, "Endless", "08:00:00", "08:00:00"),
    ],
    "dim_race": [],
    "dim_situation": [
        (1, "Active"),
        (2, "Resigned"),
        (4, "Fired"),
        (5, "Unused"),
        (6, None),
        (7, "ACTIVE"),
    ],
    "dim_citizenship": [(3, "Local"), (4, "")],
    "dim_contract_type": [(1, "Permanent"), (2, "Agency")],
}

EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    "007",
    " +7 ",
    "-3",
    "7.0",
    "x",
    "2147483648",
    "40000",
    "٧",
    "1 1",
    "\x0b4",
]
EDGE_CASE_DATES = [
    None,
    "",
    "  ",
    "31/02/2019",
    "29/02/2020",
    " 1/2/2003 ",
    "01/02/03",
    "5/13/2021",
]
EDGE_CASE_DATES += ["01/01/0000", "10/10/1582"]
EDGE_CASE_AMOUNTS = [
    None,
    " ",
    "1.234,56",
    "NaN",
    "1d",
    "1e3",
    "2,5E+02",
    "1e999",
    "-100",
    ",5",
    "5,",
    "+",
    "2\xa0000",
    "-0",
]


def write_adversarial_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        hr_staging=make_staging_rows(
            *_make_extract(rng, 4), {name: "a\tb\r\nc" for name in FIELDS}
        ),
        hr_file_lines=_make_file_lines(rng),
        hr_snapshots=_make_deliveries(rng),
        fact_employee=_make_fact_rows(rng),
        **STORED_DIMENSIONS,
    )


def _make_employee(emp_id: int, period: int) -> dict:
    """Return an employee's ground-truth record for a period. A third of employees share a name and birth date."""
    employee_rng = random.Random(emp_id)
    period_rng = random.Random(emp_id * 100 + (period + emp_id) // 2)
    hire_date = date(2023, 1, 1) + timedelta(days=employee_rng.randrange(0, 960, 20))
    tenure_days = employee_rng.choice(
        [None] * 9 + [-5, 0, 59, 60, 365, 366, (SNAPSHOT_DAYS[1] - hire_date).days]
    )
    termination_date = (
        PLACEHOLDER_DATE
        if tenure_days is None or period < emp_id % 3
        else hire_date + timedelta(days=tenure_days)
    )
    has_skewed_key = emp_id % 3 == 0
    return {
        "employee_name": (
            "Sam Sample" if has_skewed_key else f"Åse {period_rng.randrange(90)}"
        ),
        "sex": employee_rng.choice(["F", "M", "f", "m ", "X", None]),
        "birth_date": (
            date(1980, 1, 1)
            if has_skewed_key
            else employee_rng.choice(
                [date(1945, 6, 30), date(2010, 7, 1), PLACEHOLDER_DATE]
            )
        ),
        "hire_date": hire_date,
        "termination_date": termination_date,
        "salary": period_rng.choice(
            [3000.0, 3000.0, 3100.5, 2900.0, 3050.25, 3200.0, 2950.0, 310000.0]
        ),
        "situation_id": employee_rng.choice(
            [1, 1, 1, 4, 8] if termination_date == PLACEHOLDER_DATE else [2, 4, 4, 5]
        ),
        "termination_reason": employee_rng.choice(
            [None, " ", ";note", "Late; twice", "LATE ", *"abcdéf"]
        ),
        "position_desc": period_rng.choice(
            ["Clerk", "Clerk", "Accountant I", "Cook", f"Temp {period % 2}"]
        ),
        "department_desc": period_rng.choice(
            ["Sales", "Sales", "Finance", "CAFÉ", f"Pop-up {period % 3}"]
        ),
        "shift_desc": employee_rng.choice(
            ["First Shift", "Second Shift", "Third Shift", "Weekend", "Dawn"]
        ),
        "contract_type_desc": employee_rng.choice(["Permanent", "Agency"]),
        "marital_status_desc": employee_rng.choice(
            ["Single", "Married", "\U0001f48d" * 15]
        ),
    }


def _make_noisy_record(rng: random.Random, emp_id: int, period: int) -> dict:
    employee = _make_employee(emp_id, period)
    fields = {
        **employee,
        **{
            name: f"{employee[name]:%d/%m/%Y}"
            for name in ("birth_date", "hire_date", "termination_date")
        },
        "emp_id": str(emp_id),
        "position_id": "9",
        "citizenship_desc": "Local",
        "race_desc": "Group A",
        "salary": f"{employee['salary']:,.2f}".replace(",", " ").replace(".", ","),
        "situation_id": str(employee["situation_id"]),
        "situation_desc": {1: "Active", 2: "Resigned", 4: "Fired"}.get(
            employee["situation_id"], "Under review"
        ),
    }
    return {
        name: (
            _corrupt_field(rng, name, fields[name])
            if rng.random() < 0.03
            else fields[name]
        )
        for name in FIELDS
    }


def _corrupt_field(rng: random.Random, name: str, text: str | None) -> str | None:
    field, text = FIELDS[name], text or "x"
    if field.kind != "text":
        return rng.choice(
            {"date": EDGE_CASE_DATES, "amount": EDGE_CASE_AMOUNTS}.get(
                field.kind, EDGE_CASE_INTEGERS
            )
        )
    padded = text.ljust(min(field.width + 3, 1000))
    too_long = text.ljust(min(field.width + 1, 1000), "é")
    variants = [text.upper(), f" {text}", f"{text}\xa0", f'"{text}\\', text[1:]]
    return rng.choice([None, "", " ", *variants, "Ж€", padded, too_long])


def _make_extract(rng: random.Random, period: int) -> list[dict]:
    records = [
        _make_noisy_record(rng, emp_id, period)
        for emp_id in range(1, NUM_EMPLOYEES)
        if rng.random() < 0.9
    ]
    zero_id_records = [
        {**rng.choice(records), "emp_id": "0"} for _ in range(NUM_EMPLOYEES // 2)
    ]
    large_id_records = [
        _make_noisy_record(rng, emp_id, period) for emp_id in (2**20, 2**31 - 1)
    ]
    return records + zero_id_records + large_id_records + rng.sample(records, 4)


def _make_file_lines(rng: random.Random) -> list[tuple]:
    header = "\t".join(FIELDS)
    texts = [to_tsv_line(fields) for fields in _make_extract(rng, 5)]
    texts += ["", " ", "\t" * 17, "END", header, texts[0][:30], f"{texts[1]}\t"]
    texts += ["é" * 1001 + "\t" * 17, "\t" * 17 + "é" * 1000]
    rng.shuffle(texts)
    files = {
        "a.txt": [header, *texts[:120]],
        "b c+50%.txt": [f"{text}\r" for text in texts[119:200]],
        "_é=1.gz": ["", *texts[200:], ""],
        "header only.txt": [header],
    }
    lines = [
        (name, line_number, text)
        for name, content in files.items()
        for line_number, text in enumerate(content, 1)
    ]
    rng.shuffle(lines)
    return [(line_id, *row) for line_id, row in enumerate(lines, 1)]


def _make_deliveries(rng: random.Random) -> list[dict]:
    records = []
    for period, day in enumerate(SNAPSHOT_DAYS):
        corrected_ids = (
            rng.choice([3, rng.randrange(1, NUM_EMPLOYEES)]) for _ in range(60)
        )
        corrections = [
            _make_noisy_record(rng, emp_id, period + 2) for emp_id in corrected_ids
        ]
        for fields in _make_extract(rng, period) + corrections:
            delay = timedelta(hours=rng.choice([24, 30, 30, 47, 60, 61, 192, 2900]))
            records.append(
                {
                    "snapshot_date": day,
                    "received_at": datetime(day.year, day.month, day.day) + delay,
                    **fields,
                }
            )
    # A snapshot date with no valid employee IDs does not count as an extract.
    records.append({**records[0], "snapshot_date": date(2024, 8, 1), "emp_id": "0"})
    rng.shuffle(records)
    records_with_ids = [
        {"record_id": record_id, **row} for record_id, row in enumerate(records, 1)
    ]
    return (
        records_with_ids
        + rng.sample(records_with_ids, 40)
        + [records_with_ids[0]] * 500
    )


def _make_fact_rows(rng: random.Random) -> list[dict]:
    def make_row(emp_id: int) -> dict:
        employee = _make_employee(emp_id, 3)
        base_row = {
            **employee,
            "emp_id": emp_id,
            "retention_days": (
                employee["termination_date"] - employee["hire_date"]
            ).days,
            "position_id": rng.choice([2, 2, 2, 1, 3, 5, 6, 7]),
            "department_id": rng.choice([4, 4, 4, 1, 2, 3, 5, 6, 9]),
            "shift_id": rng.randrange(1, 9),
            "contract_type_id": rng.choice([1, 2]),
            "marital_status_id": 1,
            "citizenship_id": 3,
            "race_id": 1,
        }
        edge_cases = {
            "salary": [None, 0.0, -5.0, float("nan"), float("inf")],
            "employee_name": [None, " ", "SAM SAMPLE  ", "n" * 51],
            "sex": ["FF"],
            "retention_days": [None],
            **dict.fromkeys(
                ["birth_date", "hire_date", "termination_date"],
                [None, PLACEHOLDER_DATE, date(1899, 12, 31)],
            ),
        }
        return base_row | {
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.05
        }

    rows = [make_row(emp_id) for emp_id in range(10, NUM_EMPLOYEES + 10)]
    return (
        rows
        + [{**make_row(emp_id), "emp_id": 0} for emp_id in range(NUM_EMPLOYEES // 2)]
        + rows[:6]
        + [make_row(20), make_row(-3)]
    )
