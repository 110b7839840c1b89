"""Where lineage is cut and tables are kept: folders that all machines share."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def warehouse_folder(spark: SparkSession) -> str:
    """The session's warehouse folder, which all machines of a cluster share as its tables live there."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir``; where none is set, a folder inside its warehouse folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or warehouse_folder(spark) + "/_checkpoints")


def release_unused(spark: SparkSession) -> None:
    """Let Spark delete shuffle files and checkpoints of tables that nothing refers to any more.

    Spark does so only when the driver collects garbage, which an idle driver seldom does.
    Loops with many small steps call this once a step, so their files do not pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.java.lang.System.gc()
