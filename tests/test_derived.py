"""Boundary tests for the fact table's computed columns."""

from datetime import date, timedelta

from crewmart.functions.derived import with_computed_columns
from crewmart.model import PLACEHOLDER_DATE
from tests.support import make_fact_row, make_df, rows

AS_OF_DATE = date(2022, 11, 18)


def collect_computed_columns(spark, row_overrides, *columns, as_of=AS_OF_DATE):
    fact_df = make_df(
        spark,
        "fact_employee",
        [
            make_fact_row(emp_id, **overrides)
            for emp_id, overrides in enumerate(row_overrides)
        ],
    )
    return [
        row[1:]
        for row in rows(with_computed_columns(fact_df, as_of), "emp_id", *columns)
    ]


def test_age_uses_365_25_day_years(spark):
    expected = {
        date(1980, 3, 15): (42, "40-49"),
        date(2004, 11, 18): (17, "15-19"),
        date(1993, 11, 18): (28, "20-29"),
        date(2002, 11, 18): (20, "20-29"),
        date(2002, 11, 19): (19, "15-19"),
        date(1942, 11, 18): (80, ">80"),
        date(1942, 11, 19): (79, "70-79"),
        date(2008, 1, 1): (14, "Not Informed"),
        date(2030, 1, 1): (-8, "Not Informed"),
        None: (None, "Not Informed"),
    }
    assert collect_computed_columns(
        spark,
        [{"birth_date": birth_date} for birth_date in expected],
        "age",
        "age_group",
    ) == list(expected.values())


def test_age_as_of_date_defaults_to_today(spark):
    birth_date = date.today() - timedelta(days=365 * 30 + 100)
    assert collect_computed_columns(
        spark, [{"birth_date": birth_date}], "age", as_of=None
    ) == [(30,)]


def test_retention_group_and_bad_hiring(spark):
    termination_date = date(2021, 4, 29)
    expected = {
        (PLACEHOLDER_DATE, -42007, 1): ("Still Employeed", 0),
        (PLACEHOLDER_DATE, -42007, 4): ("Still Employeed", 1),
        (termination_date, -1, 4): ("Less than 60 days", 1),
        (termination_date, 59, 4): ("Less than 60 days", 1),
        (termination_date, 59, 2): ("Less than 60 days", 0),
        (termination_date, 60, 4): ("Between 60 and 365 days", 0),
        (termination_date, 365, 2): ("Between 60 and 365 days", 0),
        (termination_date, 366, 2): ("Greater than 365 days", 0),
        (None, None, 4): (None, 0),
    }
    row_overrides = [
        dict(zip(("termination_date", "retention_days", "situation_id"), case))
        for case in expected
    ]
    assert collect_computed_columns(
        spark, row_overrides, "retention_days_group", "bad_hiring"
    ) == list(expected.values())
