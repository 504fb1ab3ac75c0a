"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on for good plans at scale.  They are Spark defaults
# in recent versions; ``recommended_conf`` lists them so a launcher can pass
# them explicitly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def recommended_conf() -> dict[str, str]:
    """Spark settings under which the jobs were designed and measured."""
    return dict(RECOMMENDED_CONF)


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and streaming checkpoints go below it, so that they
    survive the loss of an executor and are visible to every node.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "intermediate tables and streaming checkpoints"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{work_dir(spark)}/estrella-{label}-{uuid.uuid4().hex[:12]}"
