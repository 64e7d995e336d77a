"""Session settings and shared storage the package relies on.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that are
not given an output folder write under a fresh folder there.  Both use the
folder the cluster names as its checkpoint directory (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which must be shared storage that every
executor can reach.  The package chooses that folder itself only for a
local session that has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the package's queries assume; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` or the folder already set on the context.  A
    cluster session without one is an error; only a local session falls back to
    a fresh temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage; its own temp folder serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage"
        )
    return found


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint on shared storage.

    Used between iterations of iterative jobs so plans stay small and a lost
    executor does not force recomputation from the start.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
