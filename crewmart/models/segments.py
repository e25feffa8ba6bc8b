"""Cluster employees by age, tenure and salary."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, lit, log

from crewmart.functions.derived import is_real_date, years_between
from crewmart.model import FACT, REPORTING_DAY
from crewmart.reports.populations import filter_unique_employee_ids, on_payroll
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import open_tables


def workforce_segments(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DAY,
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster current employees into segments of similar age, tenure and salary for workforce planning.

    Salary is log-transformed so that distances reflect relative differences. Segment numbers are
    unordered labels.
    """
    employees = on_payroll(filter_unique_employee_ids(open_tables(spark, folder)[FACT]))
    has_valid_dates = (
        is_real_date("birth_date")
        & is_real_date("hire_date")
        & (greatest("birth_date", "hire_date") <= as_of)
    )
    features = employees.filter(has_valid_dates).select(
        "emp_id",
        years_between("birth_date", lit(as_of)).alias("age_years"),
        years_between("hire_date", lit(as_of)).alias("tenure_years"),
        log("salary").alias("log_salary"),
    )
    return assign_segments(
        materialize(features, "people"), features.columns[1:], segments, seed
    )


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add a one-based ``segment`` using k-means on features standardized to zero mean and unit variance."""
    stats = df.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in feature_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumn("segment", lit(1))
    scaled = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    ]
    vectorized = df.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.005).fit(vectorized)
    return model.transform(vectorized).selectExpr(
        *df.columns, "prediction + 1 AS segment"
    )
