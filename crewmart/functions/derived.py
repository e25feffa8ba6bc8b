"""Derived attributes computed from the fact table at read time."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    date_diff,
    floor,
    lit,
    when,
)

from crewmart.model import BAD_HIRE_DAYS, FIRED_SITUATION_ID, PLACEHOLDER_DATE

DAYS_PER_YEAR = 365.25


class Band(NamedTuple):
    """A labeled integer range with inclusive bounds. ``None`` means unbounded on that side."""

    low: int | None
    high: int | None
    label: str


# Age groups in years and retention groups in days. Reports filter on the labels as spelled here.
AGE_BANDS = (
    Band(15, 19, "15-19"),
    Band(20, 29, "20-29"),
    Band(30, 39, "30-39"),
    Band(40, 49, "40-49"),
    Band(50, 59, "50-59"),
    Band(60, 69, "60-69"),
    Band(70, 79, "70-79"),
    Band(80, None, ">80"),
)
UNKNOWN_AGE = "Not Informed"
STILL_EMPLOYED = "Still Employeed"
RETENTION_BANDS = (
    Band(None, 59, "Less than 60 days"),
    Band(60, 365, "Between 60 and 365 days"),
    Band(366, None, "Greater than 365 days"),
)


def get_band_label(
    value: Column, bands: Sequence[Band], default: str | None = None
) -> Column:
    """Return the label of the first band containing ``value``, or ``default`` if none does."""

    def is_in_range(low: int | None, high: int | None) -> Column:
        if low is None:
            return value <= high
        return value >= low if high is None else value.between(low, high)

    label_exprs = [when(is_in_range(low, high), label) for low, high, label in bands]
    return coalesce(*label_exprs, lit(default))


def map_values(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Map column values using a small static mapping. Unmapped keys return null."""
    return coalesce(*(when(key == old, new) for old, new in mapping.items()), lit(None))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional years from ``start`` to ``end``, using 365.25 days per year."""
    return date_diff(end, start) / DAYS_PER_YEAR


def whole_years(start: Column | str, end: Column | str) -> Column:
    """Return completed 365.25-day years. On an anniversary this can be one less than the calendar count."""
    return floor(years_between(start, end)).cast("int")


def retention_days() -> Column:
    """Return days from hire to termination. The placeholder date gives active employees a large negative value."""
    return date_diff("termination_date", "hire_date")


def is_real_date(name: str) -> Column:
    """Check whether a date column is later than the placeholder date."""
    return col(name) > lit(PLACEHOLDER_DATE)


def is_employed(name: str = "termination_date") -> Column:
    """Check whether the termination date is the placeholder. Returns null for a null date."""
    return col(name) == lit(PLACEHOLDER_DATE)


def has_salary() -> Column:
    """Check whether the salary is positive and finite."""
    return (col("salary") > 0) & (col("salary") < float("inf"))


def is_flagged_bad_hire() -> Column:
    """Flag employees fired with under 60 retention days, including negative values from placeholder dates."""
    return (col("retention_days") < BAD_HIRE_DAYS) & (
        col("situation_id") == FIRED_SITUATION_ID
    )


def is_confirmed_bad_hire() -> Column:
    """Check whether a flagged bad hire has an actual termination date on or after the hire date."""
    return (
        is_flagged_bad_hire()
        & is_real_date("termination_date")
        & (col("retention_days") >= 0)
    )


def with_age(fact_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``age`` and ``age_group`` at the ``as_of`` date, which defaults to the current date."""
    reference_date = current_date() if as_of is None else lit(as_of)
    with_age_df = fact_df.withColumn("age", whole_years("birth_date", reference_date))
    return with_age_df.withColumn(
        "age_group", get_band_label(col("age"), AGE_BANDS, UNKNOWN_AGE)
    )


def retention_group() -> Column:
    """Return the retention band for former employees, ``STILL_EMPLOYED`` for active ones, or null if unknown."""
    return when(is_employed(), STILL_EMPLOYED).otherwise(
        get_band_label(col("retention_days"), RETENTION_BANDS)
    )


def with_computed_columns(fact_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add ``age``, ``age_group``, ``retention_days_group`` and ``bad_hiring`` to fact rows."""
    return with_age(fact_df, as_of).withColumns(
        {
            "retention_days_group": retention_group(),
            "bad_hiring": when(is_flagged_bad_hire(), 1).otherwise(0),
        }
    )
