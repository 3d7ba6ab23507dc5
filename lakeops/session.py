"""Session helpers: a tuned local session for tests and tools, and shared work folders.

Library functions never create a session themselves; callers pass one in.  Jobs that
store tables write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder, so a lost executor or a
rerun never sees a half-written table from another run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Small inputs still spread over all local cores after adaptive coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Local disks need no checksum side files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.fs.file.impl.disable.cache": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "lakeops",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the library is tested under."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _configured_checkpoint_dir(spark):
        folder = checkpoint_dir or tempfile.mkdtemp(prefix="lakeops-ckpt-")
        spark.sparkContext.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return spark


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = _context(spark)
    return sc.getCheckpointDir() if sc is not None else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a private temporary folder stands in; on a
    cluster an unset folder is an error, since executors cannot share a local disk.
    """
    root = _configured_checkpoint_dir(spark)
    sc = _context(spark)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = (sc.master if sc is not None else "") or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="lakeops-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/lakeops-work/{name}-{uuid.uuid4().hex[:12]}"
