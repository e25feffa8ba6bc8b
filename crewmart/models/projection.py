"""Project headcount over the next few years, assuming no new hires."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
    when,
)

from crewmart.functions.records import value
from crewmart.history.snapshots import build_timeline
from crewmart.model import DEPARTMENT, PLACEHOLDER_DATE, SNAPSHOTS
from crewmart.operators.joins import coalesce_if_small
from crewmart.plans.members import with_dimension_keys
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import open_tables


def headcount_projection(
    spark: SparkSession, folder: str, steps: int = 12
) -> DataFrame:
    """Project each department's headcount ``steps`` extracts ahead using a Markov chain.

    Retention, transfer and attrition rates are estimated from the transitions between all past extracts.
    """
    tables = open_tables(spark, folder)
    department = when(
        value("termination_date") == PLACEHOLDER_DATE, col("department_key")
    ).alias("department_id")
    transitions = (
        build_timeline(
            with_dimension_keys(tables[SNAPSHOTS], tables, [DEPARTMENT]), department
        )
        .selectExpr(
            "now.department_id AS origin",
            "next.department_id AS destination",
            "next_date",
        )
        .filter("origin IS NOT NULL")
        .groupBy("origin", "destination")
        .agg(
            expr("count(next_date) AS moved"),
            expr("count_if(next_date IS NULL) AS present"),
        )
    )
    projected = run_markov_chain(
        coalesce_if_small(materialize(transitions, "flows")), steps
    )
    return projected.selectExpr(
        "step", "state AS department_id", "amount AS expected_headcount"
    )


def run_markov_chain(transitions: DataFrame, steps: int) -> DataFrame:
    """Run a Markov chain and return the ``amount`` in each ``state`` at every ``step``, starting from 0.

    In ``transitions``, ``moved`` is the transition count from ``origin`` to ``destination`` (null for an
    exit), and ``present`` is the current population of each origin.
    """
    rates = materialize(_transition_rates(transitions), "rates")
    states = transitions.groupBy("origin").agg(
        expr("array(double(sum(present))) AS amounts")
    )
    # Accumulate each state's history in an array, so the query plan grows by only one join per step.
    history = expr("max(amounts) FILTER (WHERE origin = destination)")
    next_amount = expr("sum(element_at(amounts, -1) * rate)")
    for _ in range(steps):
        joined = states.join(rates, "origin", "left")
        states = (
            joined.groupBy("destination")
            .agg(array_append(history, next_amount))
            .toDF("origin", "amounts")
        )
    return states.selectExpr("origin AS state", "posexplode(amounts) AS (step, amount)")


def _transition_rates(transitions: DataFrame) -> DataFrame:
    """Compute each transition's ``rate``. Every state has a self-loop, with rate 1 if no transition was observed."""
    self_loops = transitions.selectExpr(
        "origin", "origin AS destination", "0L AS moved"
    )
    all_transitions = transitions.select(*self_loops.columns).union(self_loops)
    counts = all_transitions.groupBy("origin", "destination").agg(
        F.sum("moved").alias("moved")
    )
    probability = try_divide("moved", F.sum("moved").over(Window.partitionBy("origin")))
    rates = counts.select(
        "origin", "destination", coalesce(probability, lit(1.0)).alias("rate")
    )
    return rates.filter("destination IS NOT NULL")
