"""Checkpoint the completed steps of a long-running job so that an interrupted run can resume."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from propenso.sources.files import Folder

_PLAN_FILE = "plan.json"


def open_job_folder(
    spark: SparkSession, path: str, plan: dict, plan_description: str
) -> Folder:
    """Open a job folder, raising ValueError if it was created with a different `plan`.

    `plan_description` names the plan's contents in the error message.
    """
    folder = Folder(spark, path)
    if run_once(folder, _PLAN_FILE, lambda: plan) != plan:
        raise ValueError(f"{path} was begun with other {plan_description}")
    return folder


def run_once(
    folder: Folder, marker_file: str, step: Callable[..., Any], *args: Any
) -> Any:
    """Run `step` unless its JSON `marker_file` exists, and return the result stored in that file.

    An interrupted step is rerun, so each attempt must write its output to a unique path.
    """
    if not folder.exists(marker_file):
        folder.write_json(marker_file, step(*args))
    return folder.read_json(marker_file)
