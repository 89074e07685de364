"""Batch jobs stay inside the JVM: no Python UDFs or pandas operators in their plans."""

import inspect

import pytest

from logtide.plans import audit, bank, colours, issues, tweets

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that run Python on executors by design (bounded-memory summaries) or that
# fit a model while being built.
EXEMPT = {"trending_terms", "near_duplicate_groups", "issue_close_predictions"}


def jobs():
    for module in (audit, bank, colours, issues, tweets):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in EXEMPT:
                yield pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}")


@pytest.mark.parametrize("job", list(jobs()))
def test_no_python_in_batch_plans(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
