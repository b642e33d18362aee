"""Session settings, work folders and size limits shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a side may hold before it is joined by broadcast.
# Sides above it are joined by a (salted) shuffle instead.
BROADCAST_ROW_LIMIT = 200_000

# Conf key naming the folder where jobs write their tables. When unset, jobs
# write under the session's checkpoint folder.
OUTPUT_DIR_CONF = "spark.caudal.outputDir"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "caudal",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to a shared folder.
    In local mode, where the machine is the whole cluster, an unset folder is
    replaced by a fresh temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="caudal-checkpoint-"))
        return sc.getCheckpointDir()
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/caudal-output"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; no two runs share one."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of it.

    Used to cut long lineages and to keep a result that is read several times
    from being recomputed (or lost with an executor). The path must be new:
    nothing that exists is replaced.
    """
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
