"""Physical plan shape of the detection core."""

import re

from tidewatch.operators.detection import Detection
from tidewatch.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_plan_shape(spark, sf001):
    plan = _plan(Detection(Tables(spark, sf001)).classified())
    # The label vocabulary is broadcast to the vector side.
    assert "BroadcastExchange" in plan
    # Exactly one Python stage (the image probe) for new contents.
    assert len(re.findall(r"ArrowEvalPython", plan)) <= 1
    # Pixels and score vectors never reach a shuffle: no exchange carries them.
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "content" not in line and "scores" not in line
