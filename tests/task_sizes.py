"""Run jobs in a dedicated Spark session and read per-task shuffle metrics from its event log.

Usage: ``python -m tests.task_sizes <data_dir> <event_dir> <job>...``
"""

import json
import sys
from collections import Counter
from pathlib import Path

from coinmill.registry import all_jobs
from coinmill.runtime import build_session
from tests.support import LARGE_DATA_SETTINGS, SESSION_SETTINGS, run_concurrently

NUM_TASKS = 16

_JOB_PROPERTY = "coinmill.test.job"


def run_with_event_log(data_dir: str, event_dir: str, *job_names: str) -> None:
    conf_overrides = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        # Scaled down for the test data: Spark splits a day's write across tasks above this size.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": event_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session(
        "coinmill-task-sizes", SESSION_SETTINGS | LARGE_DATA_SETTINGS | conf_overrides
    )
    jobs = all_jobs()

    def run_job(name: str) -> None:
        spark.sparkContext.setLocalProperty(_JOB_PROPERTY, name)
        jobs[name](spark, data_dir).write.format("noop").mode("append").save()

    futures = run_concurrently(job_names, run_job)
    spark.stop()
    for future in futures.values():
        future.result()


def read_shuffle_row_counts(event_dir: Path) -> dict[str, list[list[int]]]:
    """Return the number of shuffle records read by each task, grouped by job and stage."""
    counts_by_job, counts_by_stage = {}, {}
    with next(event_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                task_counts = counts_by_stage[event["Stage Info"]["Stage ID"]] = []
                counts_by_job.setdefault(
                    event["Properties"].get(_JOB_PROPERTY), []
                ).append(task_counts)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                counts_by_stage[event["Stage ID"]].append(records_read)
    return counts_by_job


def count_physical_operators(event_dir: Path) -> Counter:
    """Count occurrences of each physical operator across all job plans."""
    with next(event_dir.glob("local-*")).open() as event_log:
        plans = (json.loads(line).get("sparkPlanInfo") for line in event_log)
        return Counter(
            name for plan in plans if plan for name in _collect_node_names(plan)
        )


def _collect_node_names(plan: dict) -> list[str]:
    return [
        plan["nodeName"],
        *(name for child in plan["children"] for name in _collect_node_names(child)),
    ]


if __name__ == "__main__":
    run_with_event_log(*sys.argv[1:])
