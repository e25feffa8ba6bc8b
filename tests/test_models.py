"""Tests for the models on held-out rows and on synthetic tables with minimal training data."""

import math
from datetime import date

import numpy
import pytest

from crewmart.models.bad_hires import bad_hire_risk_model
from crewmart.models.reasons import termination_reason_classifier
from crewmart.models.salaries import salary_estimate_model
from crewmart.models.segments import workforce_segments
from tests.support import (
    assert_results_equal,
    make_fact_row,
    rows,
    run_sql,
    write_tables,
)

UNIQUE_EMPLOYEES_SQL = """(
    SELECT *, if(emp_id % 5 = 0, 'test', 'train') AS split, termination_date = DATE '1900-01-01' AS employed,
           salary > 0 AND isfinite(salary) AS paid
    FROM fact_employee WHERE emp_id > 0 QUALIFY count(*) OVER (PARTITION BY emp_id) = 1)"""

# Maps each model to its prediction column and a query for its expected rows, excluding that column.
POPULATIONS = {
    bad_hire_risk_model: (
        "risk",
        f"""SELECT emp_id, split AS data_split,
                   (situation_id = 4 AND termination_date - hire_date BETWEEN 0 AND 59)::INTEGER AS label
            FROM {UNIQUE_EMPLOYEES_SQL}
            WHERE hire_date BETWEEN '1900-01-02' AND '2025-05-01' AND (employed OR termination_date >= hire_date)""",
    ),
    salary_estimate_model: (
        "estimate",
        f"SELECT emp_id, if(paid, split, 'missing') AS data_split, salary FROM {UNIQUE_EMPLOYEES_SQL} WHERE employed",
    ),
    termination_reason_classifier: (
        "predicted_id",
        f"""SELECT emp_id, split AS data_split, situation_id FROM {UNIQUE_EMPLOYEES_SQL}
            WHERE termination_date > '1900-01-01' AND trim(termination_reason, ' ') <> ''""",
    ),
    workforce_segments: (
        "segment",
        f"""SELECT emp_id, (DATE '2025-06-30' - birth_date) / 365.25 AS age_years,
                   (DATE '2025-06-30' - hire_date) / 365.25 AS tenure_years, ln(salary) AS log_salary
            FROM {UNIQUE_EMPLOYEES_SQL}
            WHERE employed AND paid AND birth_date BETWEEN '1900-01-02' AND '2025-06-30'
              AND hire_date BETWEEN '1900-01-02' AND '2025-06-30'""",
    ),
}

EARLY_TERMINATION_FIELDS = {
    "termination_date": date(2015, 1, 15),
    "situation_id": 4,
    "termination_reason": "Late",
}


def predict_and_verify(spark, folder, model):
    """Return a model's output after checking that it has the expected rows, each with a positive, finite prediction."""
    prediction_column, population_sql = POPULATIONS[model]
    result = model(spark, folder).toArrow()
    expected = run_sql(folder, population_sql)
    assert_results_equal(result.select(expected.column_names), expected)
    assert all(
        value is not None and 0 < value < math.inf
        for value in result[prediction_column].to_pylist()
    )
    return result.to_pandas()


@pytest.mark.parametrize("tables", ["hostile", "empty"])
@pytest.mark.parametrize("model", POPULATIONS)
def test_edge_case_rows_get_predictions(spark, folders, model, tables):
    predict_and_verify(spark, folders[tables], model)


@pytest.mark.parametrize("model", POPULATIONS)
def test_predicts_with_minimal_training_data(spark, tmp_path, model):
    unseen_values = {
        "position_id": 99,
        "shift_id": 99,
        "salary": None,
        "termination_reason": "?!",
    }
    fact_rows = [
        make_fact_row(1),
        make_fact_row(2, **EARLY_TERMINATION_FIELDS),
        make_fact_row(5, **unseen_values),
        make_fact_row(10, **EARLY_TERMINATION_FIELDS | unseen_values),
    ]
    predict_and_verify(spark, write_tables(tmp_path, fact_employee=fact_rows), model)


def test_estimates_salary_without_training_data(spark, tmp_path):
    folder = write_tables(
        tmp_path, fact_employee=[make_fact_row(5), make_fact_row(6, salary=None)]
    )
    assert [row.estimate for row in salary_estimate_model(spark, folder).collect()] == [
        1.0,
        1.0,
    ]


def test_reason_classifier_uses_rare_token_in_large_vocabulary(spark, tmp_path):
    filler_text = " ".join(f"w{i}" for i in range(270_000))
    reasons = {1: filler_text, 2: filler_text, 3: "left; embezzled", 5: "embezzled"}
    fact_rows = [
        make_fact_row(
            emp_id,
            **EARLY_TERMINATION_FIELDS
            | {
                "termination_reason": text,
                "situation_id": 2 if text == filler_text else 4,
            },
        )
        for emp_id, text in reasons.items()
    ]
    predictions_df = termination_reason_classifier(
        spark, write_tables(tmp_path, fact_employee=fact_rows)
    )
    assert predictions_df.where("emp_id = 5").first().predicted_id == 4


@pytest.mark.parametrize(
    "model", [bad_hire_risk_model, salary_estimate_model, termination_reason_classifier]
)
def test_held_out_rows_do_not_leak_into_training(spark, tmp_path, model):
    training = [
        make_fact_row(1),
        make_fact_row(2, salary=2000.0),
        make_fact_row(3, **EARLY_TERMINATION_FIELDS),
    ]
    resigned = EARLY_TERMINATION_FIELDS | {"situation_id": 2}
    held_out = [
        make_fact_row(5, salary=9000.0),
        make_fact_row(10, **resigned),
        make_fact_row(15, **resigned),
    ]
    without_held_out, with_held_out = (
        rows(
            model(spark, write_tables(tmp_path / name, fact_employee=fact_rows)).where(
                "emp_id < 5"
            ),
            POPULATIONS[model][0],
        )
        for name, fact_rows in {
            "alone": training,
            "together": training + held_out,
        }.items()
    )
    assert with_held_out == [pytest.approx(row) for row in without_held_out]


def test_bad_hire_risk_meets_auc_threshold_and_is_calibrated(spark, folders):
    held_out = predict_and_verify(spark, folders["sf0.1"], bad_hire_risk_model).query(
        "data_split == 'test'"
    )
    positives = held_out.label.sum()
    negatives = (held_out.label == 0).sum()
    roc_auc = (
        held_out.risk.rank()[held_out.label == 1].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert roc_auc >= 0.7
    assert held_out.risk.max() <= 1 and held_out.risk.mean() == pytest.approx(
        held_out.label.mean(), rel=0.25
    )


def test_salary_estimate_halves_median_baseline_error(spark, folders):
    result = predict_and_verify(spark, folders["sf0.01"], salary_estimate_model)
    held_out = result.query("data_split == 'test'")
    median_salary = result.query("data_split == 'train'").salary.median()

    def median_relative_error(estimate):
        return ((estimate - held_out.salary).abs() / held_out.salary).median()

    assert (
        median_relative_error(held_out.estimate)
        <= median_relative_error(median_salary) / 2
    )


def test_reason_classifier_beats_majority_class_baseline(spark, folders):
    result = predict_and_verify(spark, folders["sf0.01"], termination_reason_classifier)
    held_out = result.query("data_split == 'test'")
    train_labels = result.query("data_split == 'train'").situation_id
    assert set(result.predicted_id) <= set(train_labels)
    assert (result.disagrees == (result.predicted_id != result.situation_id)).all()
    assert (~held_out.disagrees).mean() >= (
        held_out.situation_id == train_labels.mode()[0]
    ).mean() + 0.15


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_segments_have_low_within_cluster_variance(spark, folders, tables):
    result = predict_and_verify(spark, folders[tables], workforce_segments)
    features = result[["age_years", "tenure_years", "log_salary"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == result.segment).mean() >= 0.95
    assert (
        squared_distances[numpy.arange(len(result)), result.segment - 1].sum()
        <= 0.45 * (scaled_features.values**2).sum()
    )
