"""Tests for running steps concurrently."""

import threading
import time

import pytest

from tallyweir.runtime import run_concurrently


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def count_rows(size: int) -> int:
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(2)) == [
        3,
        2,
    ]
    assert run_concurrently(spark) == []


def test_failure_is_raised_after_other_steps_complete(spark):
    completed = []

    def slow_step() -> None:
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed


def test_steps_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    job_group_key = "spark.jobGroup.id"
    sc.setLocalProperty(job_group_key, "weekly")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(job_group_key)) == [
            "weekly"
        ]
    finally:
        sc.setLocalProperty(job_group_key, None)
