"""Session helpers: a configured SparkSession for users, and the shared work
folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for: AQE re-plans joins and coalesces small
# shuffle partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cartlens", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


class WorkRootUnset(RuntimeError):
    """No shared folder is configured for job output on a cluster."""


def work_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Reads ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting. Only a local-mode session without either gets a fresh folder of
    its own, which is then also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise WorkRootUnset("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="cartlens-")
    sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``."""
    return os.path.join(work_root(spark), "cartlens", job, uuid.uuid4().hex)


def resumable_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder under the work root for ``job`` over the files in ``inputs``.

    A job that is started again over the same files finds what it left there;
    changed files give a new folder. Only the files' names, sizes and times
    are read.
    """
    files = spark.read.format("binaryFile").load(list(inputs))
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0] or 0
    return os.path.join(work_root(spark), "cartlens", job, f"{mark & (2**64 - 1):016x}")
