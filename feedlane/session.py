"""Session helpers: a local session for tests and tools, and shared work folders.

Jobs that write intermediate tables, streaming checkpoints, saved models or sink output
place them under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
expected to be shared storage (HDFS, S3, ...) visible to every executor, so a lost
executor never takes job state with it. Only when the setting is absent *and* Spark runs
in local mode does :func:`work_dir` fall back to a fresh local folder, which it then
records as the session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app: str = "feedlane",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with UTC time, AQE and no web UI; used by tests and tools.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, a static setting that can only be
    given when the session starts.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` from the session (SQL conf first, then the Spark conf,
    then the context's checkpoint folder). When nothing is set and the master is local, a
    new local folder is created and registered; on a cluster a missing setting is an error,
    because a machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that keep state")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlane-ckpt-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one job run.

    The path is not created here; Spark writers create it. Every call returns a fresh
    path, so reruns never overwrite or delete earlier output.
    """
    root = checkpoint_root(spark)
    path = f"{root}/feedlane/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
