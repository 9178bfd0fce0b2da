"""Session helpers: a tuned session builder and the shared work folder.

Jobs that must cut a long lineage, or that keep streaming progress, write into
the shared folder the cluster names in ``spark.checkpoint.dir``. That folder is
read from the running session; this module never invents one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a job's checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Tasks that list the folders and files of an input with very many of them.
LISTING_TASKS = 32


def build_session(master: str | None = None, app_name: str = "gradewise",
                  conf: dict[str, str] | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution on.

    ``checkpoint_dir`` is a folder that all executors share; without it the one that the
    cluster's settings name is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def listing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for inputs of very many files.

    It lists them in a few tasks. Else each path takes a task of its own, which sends the driver
    a few KB besides what it found.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    return own


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Raises when the session has none: a machine-local fallback would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can read and write")
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A path below the shared folder that stays the same within the session
    (and, with ``source``, for that input folder).

    Used where running a job twice must replace, not add to, its output.
    """
    if source is None:
        return f"{shared_dir(spark)}/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}-{digest}"
