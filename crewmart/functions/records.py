"""Parsing and validation for the 18 text fields of a record."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from crewmart.functions.text import fold, parse_amount, parse_date, parse_integer
from crewmart.model import FIELDS, STAGING_WIDTH

CONVERTED_FIELDS = tuple(name for name, field in FIELDS.items() if field.kind != "text")

# SQL failure conditions by error type (in order of precedence) and field. They require ``with_parsed_values``.
VALIDATION_RULES = {
    "missing": {
        name: f"{name} IS NULL" for name, field in FIELDS.items() if field.required
    },
    "too_wide": {
        name: f"length(rtrim({name})) > {field.width}"
        for name, field in FIELDS.items()
        if field.width
    },
    "unreadable": {
        name: f"({name} IS NOT NULL AND {name}_value IS NULL)"
        for name in CONVERTED_FIELDS
    },
}


def value(name: str) -> Column:
    """Parse a field, keeping its column name. Returns null if the text is unparseable or too long."""
    field, raw_col = FIELDS[name], col(name)
    match field.kind:
        case "text":
            parsed_col = expr(
                f"if({VALIDATION_RULES['too_wide'][name]}, NULL, left({name}, {field.width}))"
            )
        case "date":
            parsed_col = parse_date(raw_col)
        case "amount":
            parsed_col = parse_amount(raw_col)
        case integer_type:
            parsed_col = parse_integer(raw_col, integer_type)
    return parsed_col.alias(name)


def values(*names: str) -> list[Column]:
    """Return a parsed column for each of the given fields."""
    return [value(name) for name in names]


def normalize_columns(*names: str) -> list[Column]:
    """Lowercase and right-trim the given columns, keeping their names."""
    return [fold(name).alias(name) for name in names]


def with_parsed_values(records_df: DataFrame) -> DataFrame:
    """Add ``<field>_value`` for each numeric and date field, so that it is parsed only once."""
    return records_df.withColumns(
        {f"{name}_value": value(name) for name in CONVERTED_FIELDS}
    )


def has_validation_error(*error_types: str) -> Column:
    """Check whether any field has one of the given error types. Never null. Requires ``with_parsed_values``."""
    predicate = " OR ".join(
        condition
        for error_type in error_types
        for condition in VALIDATION_RULES[error_type].values()
    )
    return expr(f"coalesce({predicate}, false)")


def is_valid_record() -> Column:
    """Check whether a record passes all validation rules. Requires ``with_parsed_values``."""
    return ~has_validation_error(*VALIDATION_RULES)


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add parsed values and the ``reason`` and ``field_name`` of each record's first validation error.

    Both columns are null for a valid record.
    """
    return with_first_error(with_parsed_values(records_df), VALIDATION_RULES)


def with_first_error(
    parsed_df: DataFrame, rules: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Add the ``reason`` and ``field_name`` of the first violated rule. Requires ``with_parsed_values``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{error_type}' AS reason, '{name}' AS field_name)"
        for error_type, conditions in rules.items()
        for name, condition in conditions.items()
    )
    validated_df = parsed_df.withColumn("fault", expr(f"CASE {when_clauses} END"))
    return validated_df.selectExpr("* EXCEPT (fault)", "fault.*")


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Split the tab-delimited ``line`` column into the 18 declared text fields.

    There is no quoting, escaping or trimming, and empty fields become null. One trailing carriage return is
    stripped from ``line``. Malformed lines have null fields and the reason in ``defect``.
    """
    df = lines_df.withColumn(
        "line", expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )
    df = df.selectExpr(
        "*",
        r"octet_length(line) - octet_length(replace(line, '\t')) + 1 AS field_count",
    )
    # A field can only exceed the limit if its line does, so the regex runs on few lines.
    defect_expr = rf"""
        CASE WHEN field_count < {len(FIELDS)} THEN 'too_few_fields'
             WHEN field_count > {len(FIELDS)} THEN 'too_many_fields'
             WHEN octet_length(line) > {STAGING_WIDTH}
              AND line RLIKE r'(?:\A|\t)[^\t]{{{STAGING_WIDTH + 1}}}' THEN 'field_too_long'
        END"""
    # The lambda also breaks whole-stage codegen here. If this step were fused with the conversions that
    # usually follow, the generated method would be too large for the JVM to compile.
    parts_expr = r"if(defect IS NULL, transform(split(line, '\t'), part -> if(part = '', NULL, part)), NULL)"
    split_df = df.selectExpr("*", f"{defect_expr} AS defect", f"{parts_expr} AS parts")
    field_exprs = [
        f"get(parts, {index}) AS {name}" for index, name in enumerate(FIELDS)
    ]
    return split_df.selectExpr("* EXCEPT (parts)", *field_exprs)


def concat_fields() -> Column:
    """Serialize a record as a tab-delimited line, the inverse of ``split_lines``."""
    fields_sql = ", ".join(f"coalesce({name}, '')" for name in FIELDS)
    return expr(rf"concat_ws('\t', {fields_sql})")
