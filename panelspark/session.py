"""Session helpers: the shared work folder and a local session for the CLI.

Jobs that stage or version data write below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). Only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session.

    Reads ``spark.checkpoint.dir``, then the context's checkpoint folder. A
    local-mode session with neither gets a new temporary folder, which also
    becomes its checkpoint folder; a cluster session without one is an
    error, since executors need a shared path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the work root for one run of a job."""
    return f"{work_root(spark)}/panelspark/{label}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession) -> int:
    """Tasks for work whose cost is not in its bytes: several a core, and no fewer than the session's shuffles have."""
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def local_session(app: str = "panelspark", cores: str = "*") -> SparkSession:
    """A local session configured for panel work (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
