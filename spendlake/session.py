"""Where jobs keep intermediate and materialised data.

Jobs that cut lineage or stage a table write under the shared checkpoint
folder the cluster names (``spark.checkpoint.dir`` or the context's
checkpoint directory). When neither is set, a folder under the session's
warehouse directory is used and registered as the checkpoint directory, so
every executor sees the same place. No machine-local temporary folder is
ever used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the warehouse if absent."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_spendlake_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/spendlake/{label}-{uuid.uuid4().hex}"


def is_missing_path(err: Exception) -> bool:
    """Whether a read failed only because its path does not exist (yet)."""
    from pyspark.errors import AnalysisException

    if not isinstance(err, AnalysisException):
        return False
    condition = err.getCondition() if hasattr(err, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)
