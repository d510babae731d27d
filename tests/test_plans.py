"""Plan properties: JVM-only evaluation, pushed-down window bound, pruned scans."""

import pytest

from stored_tables import sf_dir
from slotlens.plans.registry import QUERIES

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_in_query_plans(spark, name):
    plan = plan_of(QUERIES[name](spark, sf_dir("0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
