"""Session helpers: where jobs keep their outputs, state and checkpoints.

Every table a job writes (landing tables, quarantines, stream checkpoints,
saved running state) goes below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so
intermediate results written there survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when the session has none: a job must not fall back to a
    machine-local folder, which other executors cannot see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "job outputs and stream checkpoints"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillflow/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of a named parquet table inside a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Compute timestamps and their text forms in UTC, and read JSON objects
    that repeat a key (the last one counts)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
