"""Where jobs keep the tables they write.

Tables written by a job (staging, history, current tables, reports, stream
checkpoints) must live on storage every executor and the Spark driver share,
so they are placed under the folder the cluster names in
``spark.checkpoint.dir``. Each job run takes a new, uniquely named folder there
and never deletes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local fallback would break on
    a cluster, where executors do not see the Spark driver's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlake/{label}-{uuid.uuid4().hex}"
