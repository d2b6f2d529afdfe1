"""Session settings and the shared work folder.

Jobs never create their own session; callers pass one in.  ``build_session``
is a convenience for scripts and tests with the settings these jobs are
tuned for: adaptive execution (runtime broadcast of small aggregates,
partition coalescing, skew-join splitting), UTC timestamps, and Arrow for
the few pandas steps.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "fennec",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a local session uses its warehouse folder, and any
    other raises an error, as its executors may not reach that folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's tables."""
    return os.path.join(shared_dir(spark), "fennec", *parts)


def output_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """Stable output folder of ``job`` for the input tables in ``base_dir``.

    The folder depends on the input location, so runs over different inputs
    never overwrite each other while a rerun over the same input replaces
    its own output.
    """
    name = os.path.basename(base_dir.rstrip("/")) or "input"
    digest = hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:10]
    return job_dir(spark, job, f"{name}-{digest}")


def run_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """A new output folder for one run, so that no later run changes what this one returns."""
    return f"{output_dir(spark, job, base_dir)}/run-{uuid.uuid4().hex[:12]}"
