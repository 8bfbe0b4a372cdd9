"""Jobs that don't need each other run side by side."""

from __future__ import annotations

from functools import partial
from threading import Barrier

import pytest

from racelake.session import at_once


def test_jobs_run_side_by_side(spark):
    together = Barrier(7, timeout=30)

    def job(n: int) -> int:
        together.wait()
        return spark.range(n).count()

    assert at_once(spark, *(partial(job, n) for n in range(7))) == [*range(7)]


def test_a_failure_is_raised_after_the_other_jobs_have_ended(spark):
    done = []
    with pytest.raises(ZeroDivisionError):
        at_once(spark, lambda: 1 // 0, lambda: done.append(spark.range(3).count()))
    assert done == [3]
