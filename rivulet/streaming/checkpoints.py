"""Where streaming state, sink tables and cut lineage live.

Everything goes under the shared folder the cluster names in ``spark.checkpoint.dir`` (read
from the session), so a lost executor or a restarted driver finds it again. A job run gets a
fresh sub-folder unless the caller passes an existing location to resume from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class CheckpointDirMissing(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``.

    Sessions without a local SparkContext (Spark Connect) read the setting from the session.
    """
    try:
        context = spark.sparkContext
        root = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")
    except Exception:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
