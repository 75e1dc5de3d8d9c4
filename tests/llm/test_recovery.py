"""Fault tolerance tests: every job must return the same rows despite task failures and lost shuffle files."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.llm.faults import JOBS


@pytest.fixture(scope="module")
def trials(data_dir, tmp_path_factory):
    command = [
        sys.executable,
        "-m",
        "tests.llm.faults",
        data_dir,
        str(tmp_path_factory.mktemp("faults")),
    ]
    return json.loads(
        subprocess.check_output(
            command, cwd=Path(__file__).parents[2], timeout=900
        ).splitlines()[-1]
    )


@pytest.mark.parametrize("job", JOBS)
def test_injected_faults_do_not_change_results(trials, job):
    assert trials[job]["problem"] is None and trials[job]["rows"] > 0


def test_injected_faults_cause_task_failures_and_stage_retries(trials):
    assert all(
        sum(trial[metric] for trial in trials.values())
        for metric in ("killed_tasks", "repeated_stages")
    )
