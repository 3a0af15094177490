"""Session helpers: UTC time zone and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all calendar columns are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    sc = _context(spark)
    return sc.getCheckpointDir() if sc is not None else None


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the cluster's shared checkpoint folder.

    Written tables and streaming checkpoints live under
    ``spark.checkpoint.dir``, which every executor can reach. Only a local-mode
    session without that setting gets a fresh temporary folder of its own (and
    the session's RDD checkpoint folder is pointed at it); a cluster session
    without it is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    base = _configured_checkpoint_dir(spark)
    if not base:
        sc = _context(spark)
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running jobs that write tables"
            )
        app = sc.applicationId
        base = _LOCAL_WORK_DIRS.get(app)
        if base is None:
            base = tempfile.mkdtemp(prefix="seismic-work-")
            _LOCAL_WORK_DIRS[app] = base
            sc.setCheckpointDir(os.path.join(base, "rdd"))
    return "/".join([base.rstrip("/"), *parts]) if parts else base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the working folder for one run's outputs."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
