"""Estimate typical salary from job attributes and tenure."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    percentile_approx,
    when,
)

from crewmart.functions.derived import (
    has_salary,
    is_employed,
    is_real_date,
    years_between,
)
from crewmart.model import FACT, REPORTING_DAY
from crewmart.models.features import (
    JOB_KEYS,
    data_split,
    get_training_rows,
    with_features,
)
from crewmart.operators.joins import lookup
from crewmart.reports.populations import filter_unique_employee_ids
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import open_tables

# Breakpoints, in years, of the piecewise linear tenure effect.
TENURE_BREAKPOINTS = (2, 5, 10, 15, 40)

# Salaries further than this from the job's median, on a natural log scale, are treated as data errors.
MAX_LOG_DEVIATION = 1.0

# The estimate when there is no training data: positive, but clearly not a real salary.
FALLBACK_ESTIMATE = 1.0

PRIOR_PRECISION = 10.0
NUM_FEATURES = 2**9


def salary_estimate_model(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Estimate every current employee's salary, for imputing missing values and detecting outliers.

    ``data_split`` is ``train``, ``test`` or, for rows without a salary, ``missing``. If there are no
    training rows, every estimate is 1.
    """
    employees = filter_unique_employee_ids(open_tables(spark, folder)[FACT])
    tenure_years = greatest(years_between("hire_date", lit(as_of)), lit(0))
    active_employees = employees.filter(is_employed()).select(
        "emp_id",
        *JOB_KEYS,
        "salary",
        when(has_salary(), data_split()).otherwise("missing").alias("data_split"),
        when(is_real_date("hire_date"), tenure_years).alias("service"),
    )
    return estimate_salaries(materialize(active_employees, "salaries")).select(
        "emp_id", "data_split", "salary", "estimate"
    )


def estimate_salaries(df: DataFrame) -> DataFrame:
    """Add ``estimate`` from a model fitted on the job keys, ``service`` and ``salary`` of the training rows.

    The baseline is the position's median salary, falling back to the department and then the global median,
    so it is robust to bad values. Ridge regression, excluding outliers, adjusts for tenure, shift and contract type.
    """
    train = get_training_rows(df)
    median = percentile_approx(log("salary"), 0.5)
    global_median = train.agg(median).first()[0]
    if global_median is None:
        return df.withColumn("estimate", lit(FALLBACK_ESTIMATE))

    enriched = df
    for key in ("position_id", "department_id"):
        enriched = lookup(
            enriched, train.groupBy(key).agg(median.alias(f"median_by_{key}")), [key]
        )
    tenure_cols = {
        f"service_to_{cap}": expr(f"least(coalesce(service, 0), {cap})")
        for cap in TENURE_BREAKPOINTS
    }
    enriched = enriched.withColumns(
        {
            **tenure_cols,
            "service_known": isnotnull("service"),
            "base": coalesce(
                "median_by_position_id", "median_by_department_id", lit(global_median)
            ),
        }
    )
    encoded = with_features(
        enriched,
        ["shift_id", "contract_type_id", "service_known"],
        list(tenure_cols),
        NUM_FEATURES,
    )
    residuals = get_training_rows(encoded).selectExpr(
        "features", "ln(salary) - base AS label"
    )
    estimator = LinearRegression(
        regParam=PRIOR_PRECISION / train.count(), standardization=False, solver="normal"
    )
    model = estimator.fit(residuals.filter(F.abs("label") <= MAX_LOG_DEVIATION))
    return model.transform(encoded).selectExpr(
        *df.columns, "exp(base + prediction) AS estimate"
    )
