"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "quillmark",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g",
                  checkpoint_fallback: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    AQE re-plans joins at run time from measured stage sizes (so a small
    join side is broadcast only once its size is known), coalesces small
    shuffle partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": driver_memory,
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_fallback:
        use_checkpoint_fallback(spark, checkpoint_fallback)
    return spark


def use_checkpoint_fallback(spark: SparkSession, path: str) -> None:
    """Use ``path`` for checkpoints only when the session names no folder
    (local runs and tests); a cluster's own setting always wins."""
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it. On a cluster
    it must be set (a machine-local folder would not survive executor loss);
    a local-mode session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    # The setting comes first: Spark's own path ends in a folder per session, and saved models must outlive one.
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # A single-machine session without a setting: a fresh folder of its own.
        path = tempfile.mkdtemp(prefix="quillmark-checkpoints-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written once under the shared folder and read back, which cuts the lineage and survives lost executors."""
    path = scratch_path(rows.sparkSession, "tables", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_output(spark: SparkSession, name: str) -> str:
    """A path of its own for one run's output: ``outputs/<name>/<unique id>`` under the shared folder."""
    return scratch_path(spark, "outputs", name, uuid.uuid4().hex)
