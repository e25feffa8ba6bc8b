"""Normalization and parsing of extract text fields.

Only U+0020 counts as a space. Parsers return null for null input, the type's zero value for blank text and
null for unparseable text, so that one bad field never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    replace,
    reverse,
    rtrim,
    split,
    trim,
    when,
)

from crewmart.model import PLACEHOLDER_DATE

# Formats the parsers accept. Spark's casts alone would also accept '1d', 'NaN' or a leading tab.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DATE_PATTERN = r"\A *+[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *+\z"
AMOUNT_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def fold(text: Column | str) -> Column:
    """Normalize a description for comparison by lowercasing it and trimming trailing spaces.

    Normalizing to a plain string allows hash joins and hash aggregates, which collated keys would prevent.
    """
    return lower(rtrim(text))


def is_blank(text: Column | str) -> Column:
    """Check whether text is empty or contains only spaces."""
    return rtrim(text) == ""


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse a signed integer within the range of ``sql_type`` and return it as a bigint."""
    number = when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type)).when(
        is_blank(text), 0
    )
    return number.cast("bigint")


def parse_date(text: Column) -> Column:
    """Parse a day/month/year date. Blank text maps to the HR system's "no date" placeholder."""
    # Casting year-month-day is faster than parsing with a date format, and no session setting affects it.
    parsed_date = array_join(reverse(split(trim(text), "/")), "-").try_cast("date")
    return when(text.rlike(DATE_PATTERN), parsed_date).when(
        is_blank(text), lit(PLACEHOLDER_DATE)
    )


def parse_amount(text: Column) -> Column:
    """Parse a finite amount formatted like ``3 456,78`` into a double."""
    normalized = replace(replace(text, lit(" ")), lit(","), lit("."))
    number = normalized.try_cast("double")
    is_valid = normalized.rlike(AMOUNT_PATTERN) & (F.abs(number) < float("inf"))
    return when(is_valid, number).when(normalized == "", 0.0)


def parse_time(text: Column) -> Column:
    """Return the text if it is a valid ``HH:mm:ss`` time, otherwise null. This format sorts correctly as a string."""
    return when(text.rlike(TIME_PATTERN), text)
