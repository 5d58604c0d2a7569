"""Where jobs keep intermediate and warehouse files.

Everything a job writes goes below the session's checkpoint folder, which on a cluster
is a shared filesystem every executor can reach. A local session without one gets a
fresh temporary folder so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return sc.getCheckpointDir().rstrip("/")


def new_stamp() -> str:
    """A name that sorts by creation time and never repeats."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def name_after(newest: str | None) -> str:
    """A fresh name that sorts after `newest`, whatever the clock says."""
    number = int(newest.split("-")[0]) + 1 if newest else 1
    return f"{number:010d}-{uuid.uuid4().hex[:8]}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, for one run of one job."""
    return f"{shared_folder(spark)}/{purpose}-{new_stamp()}"


def raise_unless_missing(error: AnalysisException) -> None:
    """Raise `error` again, unless it says that a path does not exist yet."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
