"""Session settings the jobs rely on, and the shared work folder.

Jobs that write (mart outputs, published tables, stream progress) put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
The library never invents a machine-local folder: when the setting is absent it
refuses to write.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
REMOVE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_TASKS_KEY = "spark.sql.shuffle.partitions"
LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; the jobs need a shared folder to write to")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint root>/basketlens``."""
    return "/".join([checkpoint_root(spark), "basketlens", *parts])


def new_run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex[:16]


def default_output(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Default output folder of a job: one fixed place per job (and per input folder
    ``source``, so jobs over different data sets never share tables) under the work folder."""
    if source is None:
        return work_path(spark, "outputs", job)
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "outputs", job, key)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session with another value of one setting for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def listing_many_folders(spark: SparkSession):
    """The session while it lists folders of many small files: a few per task slot, not a task for each file."""
    return setting(spark, LISTING_TASKS_KEY, str(4 * spark.sparkContext.defaultParallelism))


def checkpointed(build: Callable[[], DataFrame], spark: SparkSession) -> DataFrame:
    """The checkpoint of the DataFrame that ``build`` returns; Spark removes its shuffle files at once.

    Otherwise they stay on the executors' disks until the driver's next garbage collection, so a job of several
    steps holds the shuffles of all of them.
    """
    with setting(spark, REMOVE_SHUFFLES_KEY, "true"):
        return build().checkpoint()
