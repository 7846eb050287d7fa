"""Session settings and the shared folder that writers use."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, ANSI casts (a bad strict cast
# fails the job instead of silently becoming NULL), JSON objects that may repeat a
# key (the last one counts) and adaptive execution so shuffles coalesce and skewed
# join partitions split at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "fareline",
                  local_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Without ``master`` and ``shuffle_partitions`` the session keeps those it was
    submitted with; a local session without a partition count gets 8. On a local
    master every task runs inside the driver JVM; ``local_memory`` sizes its heap
    when given. On a cluster the deployment sizes it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if local_memory:
        builder = builder.config("spark.driver.memory", local_memory)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    submitted = spark.sparkContext.getConf()
    local = spark.sparkContext.master.startswith("local")
    if shuffle_partitions is None and local and not submitted.contains("spark.sql.shuffle.partitions"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if local:
        # On one machine, listing date folders on the driver beats a listing job.
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Pin the runtime settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only
    when it is unset on a local master is a private folder created, as tests do.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote session exposes only its conf
    value = sc.getConf().get("spark.checkpoint.dir", None) if sc is not None else None
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value and sc is not None:
        value = sc.getCheckpointDir()
    if value:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(value)
        return value
    if sc is None or not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    value = tempfile.mkdtemp(prefix="fareline-checkpoints-")
    sc.setCheckpointDir(value)
    return value


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one run of one job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "fareline", purpose, uuid.uuid4().hex)


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the same run made under its ``work_dir``; a remote session, which has no access to files, leaves it."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is not None:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
