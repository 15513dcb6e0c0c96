"""Session helpers: a tuned local session and the shared folder for written tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that suit the study's plans: adaptive execution re-plans joins and coalesces
# partitions at run time; UTC keeps timestamp arithmetic independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "crosslift") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession, default: str | None = None) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's `spark.checkpoint.dir`, or the checkpoint folder its context was given;
    `default` is used only where neither is set, as in tests, and then becomes that folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir() or default
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, default_root: str | None = None) -> str:
    """A fresh folder for one run of `job` inside the shared root."""
    return f"{shared_root(spark, default_root)}/crosslift/{job}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The one folder inside the shared root for the tables that `job` makes from `source`."""
    return f"{shared_root(spark)}/crosslift/{job}-of-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
