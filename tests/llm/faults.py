"""Run each job twice, first as a baseline and then with injected task and shuffle failures, and print the outcomes.

Needs a session with retries enabled, so it runs as a script: ``python -m tests.llm.faults CORPUS CHECKPOINT_DIR``.
"""

import json
import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from tests.compare import assert_rows, collect_sorted_tuples
from tickloom.llm import queries
from tickloom.session import build_session

JOBS = {
    "near_duplicates": queries.near_duplicates,
    "benchmark_contamination": queries.benchmark_contamination,
    "toxicity_scores": queries.toxicity_scores,
    "token_shards": queries.token_shards,
    "web_archive": queries.web_archive,
    "quality_rules": queries.quality_rules,
    "token_counts": queries.token_counts,
    "languages": queries.languages,
    "quality_scores": queries.quality_scores,
    "packed_pieces": queries.packed_pieces,
    "pipeline": corpus_pipeline.run,
}


def keep_losing_work(spark: SparkSession, stop: Event) -> dict[str, int]:
    """Simulate worker loss once per stage by killing running tasks and unregistering all shuffle output."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    faulted_stage_ids, killed_tasks = set(), 0
    while not stop.wait(0.005):
        stages = map(
            tracker.getStageInfo, set(tracker.getActiveStageIds()) - faulted_stage_ids
        )
        target_stage_ids = {
            stage.stageId
            for stage in stages
            if stage and (stage.numCompletedTasks or stage.numTasks == 1)
        }
        if target_stage_ids:
            faulted_stage_ids |= target_stage_ids
            context.dagScheduler().workerRemoved("worker", host, "lost by the test")
            next_task_id = context.taskScheduler().nextTaskId()
            killed_tasks += sum(
                context.killTaskAttempt(
                    next_task_id - offset, False, "lost by the test"
                )
                for offset in (1, 2)
            )
    stage_retries = sum(
        stage.currentAttemptId
        for stage in map(tracker.getStageInfo, faulted_stage_ids)
        if stage
    )
    return {"killed_tasks": killed_tasks, "repeated_stages": stage_retries}


def run_fault_trial(
    spark: SparkSession, job: Callable[[SparkSession, str], DataFrame], corpus_dir: str
) -> dict:
    expected = collect_sorted_tuples(job(spark, corpus_dir))
    stop = Event()
    error_message = None
    with ThreadPoolExecutor(1) as pool:
        fault_stats_future = pool.submit(keep_losing_work, spark, stop)
        try:
            assert_rows(job(spark, corpus_dir), expected)
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"
        finally:
            stop.set()
    return {
        "rows": len(expected),
        "problem": error_message,
        **fault_stats_future.result(),
    }


def main(corpus_dir: str, checkpoint_dir: str) -> None:
    spark_conf = {
        "spark.master": "local[4,4]",
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.stage.maxConsecutiveAttempts": "100",
        # Run stages in several waves, so some tasks have already committed when the others fail.
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Report each task completion to the status tracker immediately.
        "spark.ui.liveUpdate.period": "0",
    }
    with build_session("faults", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        print(
            json.dumps(
                {
                    name: run_fault_trial(spark, job, corpus_dir)
                    for name, job in JOBS.items()
                }
            )
        )


if __name__ == "__main__":
    main(*sys.argv[1:])
