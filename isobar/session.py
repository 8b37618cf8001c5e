"""Session helpers: shared work folders and the one load time of a run."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Only when neither is set, as in a local test session, a fresh
    local folder is made and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="isobar-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/isobar-runs/{label}-{uuid.uuid4().hex[:12]}"


def load_time(value: str | _dt.datetime | None = None) -> _dt.datetime:
    """The single load timestamp stamped on every row written by one run.

    Evaluated once on the driver, so every task of the run writes the same value.
    """
    if value is None:
        return _dt.datetime.now().replace(microsecond=0)
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(value)
