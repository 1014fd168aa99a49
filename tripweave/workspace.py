"""Where jobs write tables when the caller gives no output path.

Written tables and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``, so executors on any node can read
them and a lost executor never takes data with it.  A session without that
setting gets an error on a cluster; in local mode (a test or a laptop) it gets a fresh private folder, registered as its
checkpoint directory so later calls use the same place.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_DIRS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh private folder only when unset.

    Also makes sure ``DataFrame.checkpoint`` has a folder to write to.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(sc)
    if key not in _OWN_DIRS:
        _OWN_DIRS[key] = tempfile.mkdtemp(prefix="tripweave-")
        sc.setCheckpointDir(_OWN_DIRS[key])
    return _OWN_DIRS[key]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path no other run uses, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tripweave/{name}-{uuid.uuid4().hex[:12]}"
