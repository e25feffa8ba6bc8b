"""Shared model helpers: the train/test split and feature encoding of job attributes."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Attributes of the job rather than the employee. Personal attributes are never used as features.
JOB_KEYS = ("position_id", "department_id", "shift_id", "contract_type_id")

# Hold out every fifth employee id, so the split is deterministic.
HOLD_OUT_EVERY = 5


def data_split() -> Column:
    """Assign each row to the ``train`` or ``test`` split."""
    return when(col("emp_id") % HOLD_OUT_EVERY == 0, "test").otherwise("train")


def get_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter("data_split = 'train'")


def with_features(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], num_features: int
) -> DataFrame:
    """Add a sparse ``features`` vector. Feature hashing needs no fitting pass and handles unseen categories."""
    hasher = FeatureHasher(
        inputCols=[*categorical, *numeric],
        categoricalCols=list(categorical),
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(df)
