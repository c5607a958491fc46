"""Session helpers: a configured local session and the shared output folder of a job."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting naming the folder jobs write their tables to.
OUTPUT_DIR_CONF = "spark.panelcraft.output.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "panelcraft") -> SparkSession:
    """A local session with adaptive execution on, the UI off and UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh folder of its own; on a
    cluster the setting must name a shared file system.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on the shared file system")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcraft-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``spark.panelcraft.output.dir``, else
    a folder beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/panelcraft-output"


def output_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Output folder of table ``name``; ``source`` keeps outputs of different inputs apart."""
    root = output_root(spark)
    if source is None:
        return f"{root}/{name}"
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{root}/{tag}/{name}"


def cut_lineage(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and return a
    DataFrame reading it.

    Used for small aggregated results that several later steps read: they are
    computed once (one job, unlike an uncached ``checkpoint()``), the planner sees
    their real size, and a lost executor does not send the job back to the raw scans.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/panelcraft-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
