from collections.abc import Iterator

import pytest


@pytest.fixture
def without_python(spark) -> Iterator[None]:
    """Fail the test if any of its queries has a Python operator in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 200), 200
        )
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    prior_executions = get_recent_executions()
    yield
    plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id not in prior_executions
    ]
    assert plans and not [
        plan
        for plan in plans
        if any(operator in plan for operator in ("Python", "Pandas", "InArrow"))
    ]
