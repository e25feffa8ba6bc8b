"""Predict the risk that a new hire is fired within 60 days."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, log, when

from crewmart.functions.derived import has_salary, is_confirmed_bad_hire, retention_days
from crewmart.model import BAD_HIRE_DAYS, FACT, REPORTING_DAY
from crewmart.models.features import (
    JOB_KEYS,
    data_split,
    get_training_rows,
    with_features,
)
from crewmart.reports.populations import (
    get_employment_periods,
    filter_unique_employee_ids,
)
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import open_tables

# L2 regularization, as the inverse variance of the prior on each weight. It shrinks rare positions
# toward the mean and weakens as the training set grows.
PRIOR_PRECISION = 4.0
NUM_FEATURES = 2**13


def bad_hire_risk_model(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score each hire's risk of early dismissal using logistic regression on job attributes and salary.

    Only employees hired at least 60 days before ``as_of`` are used, since later outcomes are not yet known.
    """
    df = filter_unique_employee_ids(open_tables(spark, folder)[FACT])
    hires = get_employment_periods(
        df, as_of - timedelta(days=BAD_HIRE_DAYS)
    ).withColumn("retention_days", retention_days())
    labelled = hires.select(
        "emp_id",
        *JOB_KEYS,
        when(has_salary(), log("salary")).alias("log_salary"),
        data_split().alias("data_split"),
        when(is_confirmed_bad_hire(), 1).otherwise(0).alias("label"),
    )
    return score_risk(materialize(labelled, "hires")).select(
        "emp_id", "data_split", "label", "risk"
    )


def score_risk(labelled: DataFrame) -> DataFrame:
    """Add ``risk`` from a model fitted on the job keys, ``log_salary`` and ``label`` of the training rows."""
    num_hires, num_bad_hires, salary_quantiles = (
        get_training_rows(labelled)
        .selectExpr(
            "count(*)",
            "count_if(label = 1)",
            "percentile_approx(log_salary, array(0.01, 0.5, 0.99))",
        )
        .first()
    )
    if num_bad_hires in (0, num_hires):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return labelled.withColumn("risk", lit((num_bad_hires + 1) / (num_hires + 2)))

    # Clip outliers so that a salary missing its decimal comma cannot distort the coefficient.
    p01, median, p99 = salary_quantiles or (0.0, 0.0, 0.0)
    clipped = least(greatest(coalesce("log_salary", lit(median)), lit(p01)), lit(p99))
    pay_level = (clipped - median) / ((p99 - p01) / 4 or 1.0)
    encoded = with_features(
        labelled.withColumn("pay_level", pay_level),
        JOB_KEYS,
        ["pay_level"],
        NUM_FEATURES,
    )
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / num_hires,
        standardization=False,
        maxIter=60,
        tol=1e-4,
    )
    scored = estimator.fit(get_training_rows(encoded)).transform(encoded)
    return scored.select(
        *labelled.columns, vector_to_array(col("probability"))[1].alias("risk")
    )
