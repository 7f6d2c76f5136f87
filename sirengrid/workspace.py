"""Where jobs write their tables, checkpoints and models.

Jobs that persist results write under one shared root folder.  The root is
the folder the cluster names in ``spark.checkpoint.dir`` (every executor can
reach it), so written tables and checkpoints survive the loss of an
executor.  A caller may pass its own ``output_dir`` instead.

When the session names no checkpoint folder, a local session (tests, a
laptop) gets a fresh scratch folder; a cluster session raises, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_APP_FOLDER = "sirengrid-v1"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that "
                "every executor can reach (HDFS, S3, a shared mount)."
            )
        root = tempfile.mkdtemp(prefix="sirengrid-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> str:
    """Folder for the tables derived from ``data_dir``.

    Outputs of different inputs never mix: the folder name carries a short
    digest of the input path.  Paths with a scheme (``hdfs://...``) count as they
    are, others from the working directory.
    """
    if output_dir:
        return output_dir.rstrip("/")
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/{_APP_FOLDER}/{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str, output_dir: str | None = None) -> str:
    """Path of the named output table for the input ``data_dir``."""
    return f"{output_root(spark, data_dir, output_dir)}/{name}"
