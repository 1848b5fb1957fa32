import time

import pytest

from tallygate import workspace
from tallygate.session import run_concurrently
from tallygate.sources.folders import new_temp_path


def test_concurrent_steps_inherit_caller_workspace(spark):
    with workspace(spark):
        step_path, row_count = run_concurrently(
            spark, lambda: new_temp_path(spark, "step"), spark.range(3).count
        )
    assert "/workspace-" in step_path and row_count == 3


def test_first_error_in_argument_order_is_raised_after_all_steps_finish(spark):
    finished_steps = []

    def fail(delay_seconds, message):
        time.sleep(delay_seconds)
        finished_steps.append(message)
        raise ValueError(message)

    with pytest.raises(ValueError, match="first"):
        run_concurrently(
            spark,
            lambda: fail(0.1, "first"),
            lambda: fail(0, "second"),
            lambda: fail(0.3, "third"),
        )
    assert len(finished_steps) == 3
