"""Independent steps run side by side keep their order and surface the first failure."""

import threading
import time

import pytest

from vitrine.plans.common import run_together


def test_results_keep_step_order_while_steps_overlap():
    running, peak, lock = [0], [0], threading.Lock()

    def step(value, pause):
        def run():
            with lock:
                running[0] += 1
                peak[0] = max(peak[0], running[0])
            time.sleep(pause)
            with lock:
                running[0] -= 1
            return value
        return run

    assert run_together([step("a", 0.3), step("b", 0.1), step("c", 0.2)]) == ["a", "b", "c"]
    assert peak[0] > 1
    assert run_together([step("only", 0.0)]) == ["only"]
    assert run_together([]) == []


def test_a_failing_step_raises():
    def fail():
        raise ValueError("step failed")

    with pytest.raises(ValueError, match="step failed"):
        run_together([lambda: 1, fail, lambda: 3])
