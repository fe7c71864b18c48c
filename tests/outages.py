"""Fault injection that simulates executor loss within a single process."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.01
_PAUSE_SECONDS = 0.1


@contextmanager
def outages(spark: SparkSession) -> Iterator[set[int]]:
    """Repeatedly unregister all shuffle output and kill running tasks.

    Yields a set that is populated with the retried stage ids on exit.
    Spark aborts a stage after repeated failures, so each stage is disrupted at most once.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    retried_stages = set()
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()

    def inject_faults() -> None:
        disrupted_stages = set()
        while not stop_event.wait(_POLL_SECONDS):
            active_stages = set(tracker.getActiveStageIds())
            if active_stages and not active_stages & disrupted_stages:
                disrupted_stages |= active_stages
                jvm_sc.env().mapOutputTracker().removeOutputsOnExecutor(
                    jvm_sc.env().executorId()
                )
                next_task_id = jvm_sc.taskScheduler().nextTaskId()
                for task_id in range(
                    next_task_id - sc.defaultParallelism, next_task_id
                ):
                    jvm_sc.killTaskAttempt(task_id, False, "outage")
                stop_event.wait(_PAUSE_SECONDS)
        retried_stages.update(
            stage
            for stage in disrupted_stages
            if (info := tracker.getStageInfo(stage)) and info.currentAttemptId
        )

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        injector_thread.join()
