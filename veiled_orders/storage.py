"""Where jobs keep durable intermediate and published data.

Lineage cuts and stream progress must live in a folder every executor can reach, never on a
machine-local disk: the folder is the one the cluster names in ``spark.checkpoint.dir`` (or set
with ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: For tables of ids and hashes: their hex digits take half the space that they do without entropy coding.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises if the cluster names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()

