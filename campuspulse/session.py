"""Session defaults and the shared work folder.

Jobs that must write intermediate or final tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). A caller may pass an explicit folder instead.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for TIMESTAMP_NTZ <-> epoch conversions, adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "campuspulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local temporary folder is never a safe substitute on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; pass an explicit output folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system on which Spark would put it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", fs.makeQualified(hadoop_path).toString())


def work_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """A fresh folder for one run of ``job``: ``out`` when given, else a new folder under the checkpoint root."""
    return qualified(spark, out.rstrip("/") if out else f"{checkpoint_root(spark)}/campuspulse/{job}/{uuid.uuid4().hex}")
