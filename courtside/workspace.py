"""Where jobs keep intermediate and output tables.

Jobs write only under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the context's checkpoint directory), so an
executor loss never strands data on one machine. Each run takes a fresh,
uniquely named folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/courtside/{job}-{uuid.uuid4().hex[:12]}"
