"""Classify free-text termination reasons into status codes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    lit,
    regexp_extract_all,
    substring_index,
    trim,
)

from crewmart.functions.derived import is_real_date
from crewmart.functions.text import fold
from crewmart.model import FACT
from crewmart.models.features import data_split, get_training_rows
from crewmart.reports.populations import filter_unique_employee_ids
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import open_tables

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Terms are hashed into a fixed number of buckets, so no term is dropped and no vocabulary is collected.
# Smoothing applies to every bucket, including empty ones, so it is kept small.
NUM_TERM_FEATURES = 2**16
SMOOTHING = 0.01


def termination_reason_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each terminated employee's status code from the reason, and flag mismatches in ``disagrees``.

    Every fifth employee id is held out, so the ``test`` rows can be used to evaluate the model.
    """
    employees = filter_unique_employee_ids(open_tables(spark, folder)[FACT])
    terminated = employees.filter(is_real_date("termination_date")).select(
        "emp_id",
        data_split().alias("data_split"),
        "situation_id",
        fold("termination_reason").alias("reason"),
    )
    return predict_situations(
        materialize(terminated.filter("reason <> ''"), "reasons")
    ).selectExpr(
        "emp_id",
        "data_split",
        "situation_id",
        "predicted_id",
        "predicted_id <> situation_id AS disagrees",
    )


def predict_situations(df: DataFrame) -> DataFrame:
    """Add ``predicted_id`` from a naive Bayes model fitted on the training rows' ``reason`` and ``situation_id``.

    The terms are all words in the text, including notes, plus the text before the first semicolon as one phrase.
    """
    if get_training_rows(df).isEmpty():
        return df.withColumn("predicted_id", lit(None).cast("bigint"))
    words = regexp_extract_all("reason", lit(WORD_PATTERN), 0)
    tokenized = df.withColumn(
        "terms", array_append(words, trim(substring_index("reason", ";", 1)))
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="situation_id", outputCol="label"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=NUM_TERM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=SMOOTHING),
        ]
    )
    indexer, hasher, model = pipeline.fit(get_training_rows(tokenized)).stages
    decoder = IndexToString(
        inputCol="prediction", outputCol="code", labels=indexer.labelsArray[0]
    )
    predictions = decoder.transform(model.transform(hasher.transform(tokenized)))
    return predictions.selectExpr(*df.columns, "bigint(code) AS predicted_id")
