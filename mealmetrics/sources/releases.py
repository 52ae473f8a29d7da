"""Tables that are replaced together, or not at all.

Every run writes its tables to a folder of its own under ``home``.  It is
published by creating one empty file whose name holds a rising number and the
run's name; readers take the run with the highest.  So a run that fails or is
stopped changes nothing for them, and a rerun starts afresh.  Earlier runs stay
for readers that still use them; clear them away by age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from mealmetrics.sources.storage import _fs_path


def _releases(spark: SparkSession, home: str) -> list[str]:
    fs, folder = _fs_path(spark, f"{home}/_releases")
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def new_run(home: str) -> str:
    """An unused folder for the tables of one run."""
    return f"{home}/runs/{uuid.uuid4().hex}"


def publish(spark: SparkSession, home: str, run: str) -> None:
    """Make the tables in ``run`` the current ones.  Call it once they are all written."""
    last = _releases(spark, home)[-1:]
    number = int(last[0].split("-")[0]) + 1 if last else 1
    fs, path = _fs_path(spark, f"{home}/_releases/{number:012d}-{run.rsplit('/', 1)[1]}")
    if not fs.createNewFile(path):
        raise FileExistsError(f"{run} is published already")


def current_run(spark: SparkSession, home: str) -> str | None:
    """The folder of the published run, if there is one."""
    last = _releases(spark, home)[-1:]
    return f"{home}/runs/{last[0].split('-')[1]}" if last else None
