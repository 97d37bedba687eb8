"""Session settings and the shared work folder used by jobs that write.

Jobs that materialise intermediate tables or run streams need a folder every
executor can reach. A cluster names it in ``spark.checkpoint.dir``; the jobs
read it from the session. Only a local session without that setting gets a
fresh scratch folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC wall clock for rendered instants and the
# adaptive planner for runtime join and partition decisions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "soundtrail", extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``master=None`` keeps the master chosen by ``spark-submit``;
    ``shuffle_partitions=None`` keeps the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a directory set through
    ``SparkContext.setCheckpointDir``). A local session without one gets a
    new scratch folder; a cluster without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="soundtrail-")
    sc.setCheckpointDir(scratch)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")
